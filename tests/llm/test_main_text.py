"""Tests for main-text extraction on pages not seen in training. All pages defined here are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from entiloom.llm import lstm, queries
from entiloom.llm.html_blocks import split_blocks
from entiloom.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from entiloom.llm.recipe import read_table
from tests.llm.corpora import EDGE_CASE_PAGES, with_conflicting_columns
from tests.support import model
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import get_sample_dir

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower road lay under a foot of brown water."
SECOND_PARAGRAPH = "Engineers expect the bridge to open again on Friday if the rain holds off, the council said in a statement."
ARTICLE_HTML = f"<h1>Flood closes bridge</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood closes bridge\n{FIRST_PARAGRAPH}\nWhat next\n{SECOND_PARAGRAPH}"
COMMENT_TEXT = "I have lived here for thirty years and have never seen the water come up as fast as it did this time."
NAV_LINKS = "".join(
    f"<li><a href=/>{name}</a>" for name in ("Home", "World", "Sport", "About us")
)
LAYOUTS = [
    f"""<header><h1>Daily Owl</h1><nav><ul>{NAV_LINKS}</ul></nav></header><div class="cookie-banner"><p>{COMMENT_TEXT}</div>
    <main><article>{ARTICLE_HTML}<div class=ad-slot>Buy boots</div><section id=comments><h2>Replies</h2><article><p>{COMMENT_TEXT}
    </article></section></article><aside><p>{COMMENT_TEXT}</aside></main><form><label>Mail</label></form><footer>{COMMENT_TEXT}""",
    f"""<body class=has-sidebar><div id=header>Daily Owl</div><div class="wrap with-sidebar">
    <div id=content>{ARTICLE_HTML}</div><div class=sideBar><p>{COMMENT_TEXT}</div></div>
    <div class=comment><p>{COMMENT_TEXT}</div><div hidden>x</div><div id=footer>Bye""",
    f"<form><div role=navigation><ul>{NAV_LINKS}</ul></div><main>{ARTICLE_HTML}</main></form>",
    f"<div><ul>{NAV_LINKS}</ul></div><div>{ARTICLE_HTML}</div><div><a href=/>Imprint</a> | <a href=/>Privacy</a></div>",
    ARTICLE_HTML,
    f"<div class=x1><p>{COMMENT_TEXT}</div><ul>{NAV_LINKS * 5}</ul><article>{ARTICLE_HTML}</article><div>{f'<p>{COMMENT_TEXT}' * 30}</div>",
    f"<div id=topnav>Daily Owl</div><div class=cookiebar><p>{COMMENT_TEXT}</div>{ARTICLE_HTML}<div class=commentbox><p>{COMMENT_TEXT}",
]
TEASERS = "<article><h3><a href=/>Rain again</a></h3></article><article><h3><a href=/>Boots sold out</a></h3></article>"
MISLEADING_LAYOUTS = {
    "wrapper": f"<div class='page sidebar-left'><ul>{NAV_LINKS}</ul><article>{ARTICLE_HTML}<aside><p>{COMMENT_TEXT}</aside></article>",
    "page_form": f"<form><div id=header>Daily Owl</div><div id=content>{ARTICLE_HTML}</div><div id=footer>Bye</div></form>",
    "main_role": f"<form><div id=header>Daily Owl</div><div role=main>{ARTICLE_HTML}</div><div id=footer>Bye</div></form>",
    "open_menu": f"<nav><ul>{NAV_LINKS}</ul><article>{ARTICLE_HTML}</article><footer>Bye</footer>",
    "own_class": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class=comments><p>{COMMENT_TEXT}</div>",
    "long_comment": f"<article>{ARTICLE_HTML}</article><div id=comments><article><h4>Ann</h4>{f'<p>{COMMENT_TEXT}' * 9}</div>",
    "long_thread": f"<article>{ARTICLE_HTML}</article><div>{f'<p>{COMMENT_TEXT}' * 500}</div>",
    "side_story": f"<div>{ARTICLE_HTML}</div><aside><article><h1>Rain again</h1><p>{COMMENT_TEXT}</article></aside>",
    "anchors": f"<article>{ARTICLE_HTML.replace('<h1', '<h1 id=flood-alert').replace('<h2', '<h2 class=section-header')}",
    "hidden_words": f"<article>{ARTICLE_HTML.replace('</h2>', '<span style=display:none>edit</span></h2>')}</article>",
    "aria": f"<article>{ARTICLE_HTML}<div aria-hidden=true>{COMMENT_TEXT}</div><div aria-label=Advertisement><p>{COMMENT_TEXT}</div>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><section class=more><h2>More stories</h2>{TEASERS}</section></main>",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_block_labeller(read_table(spark, get_sample_dir("sf0.001"), "pages"))


def extract_sample_article(page: str | None) -> str:
    """Extract the expected article text from a sample page using its known layout."""
    match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", match[1] if match else "")
    )
    return "\n".join(filter(None, blocks))


def test_html_main_text_extracts_exact_article_text(spark, corpus):
    expected = [
        (row["page_id"], row["url"], text, len(text))
        for row in model.table(corpus, "pages")
        for text in [
            EDGE_CASE_PAGES.get(row["html"], extract_sample_article(row["html"]))
        ]
    ]
    assert_rows_equal(queries.html_main_text(spark, corpus), expected)


def test_generalizes_to_crawl_50x_larger_than_training_set(weights):
    pages = [row["html"] for row in model.table(get_sample_dir("sf0.1"), "pages")]
    assert (
        np.mean(
            [
                text == extract_sample_article(page)
                for text, page in zip(extract_main_text_batch(pages, weights), pages)
            ]
        )
        > 0.995
    )


@pytest.mark.parametrize(
    "page", LAYOUTS, ids="semantic classes form nameless bare context compounds".split()
)
def test_extracts_article_from_unseen_layouts(weights, page):
    assert extract_main_text_batch([page], weights) == [ARTICLE_TEXT]


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_despite_misleading_markup(weights, layout):
    assert extract_main_text_batch([MISLEADING_LAYOUTS[layout]], weights) == [
        ARTICLE_TEXT
    ]


def test_handles_long_pages_nulls_duplicates_and_extra_columns(spark, weights):
    lines = [
        " ".join(Random(n).choices(FIRST_PARAGRAPH.split(), k=1 + n % 9))
        for n in range(10_000)
    ]
    long_page = f"<nav><ul>{NAV_LINKS}</ul></nav><article><p>{'<p>'.join(lines)}</article><footer>Bye</footer>"
    rows = [
        (1, long_page),
        (None, None),
        (2, LAYOUTS[0]),
        (2, LAYOUTS[0]),
        (3, f"<nav><ul>{NAV_LINKS}</ul></nav>"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, ["page_id", "html"]), "text"
    )
    extracted = extract_main_text(pages, weights)
    assert extracted.columns == pages.columns
    expected = [
        (1, "\n".join(lines)),
        (None, ""),
        (2, ARTICLE_TEXT),
        (2, ARTICLE_TEXT),
        (3, ""),
    ]
    assert_rows_equal(extracted.select("page_id", "text"), expected)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p> a\n<b>b</b>c &amp;amp; &lt;i&gt;&nbsp;&#x1F600; <p>d<br>e",
            ["a bc &amp; <i> 😀", "d", "e"],
        ),
        (
            '<title>t</title><style>p{}</style>a<script>"</p>"</script><!-- <p> -->b<svg><g>x</g></svg>',
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>1 < 2",
            [*"abcdefg", "1 < 2"],
        ),
        ("<p>a<![if IE]>b<![endif]></p>", ["ab"]),
    ],
)
def test_split_blocks_returns_expected_texts(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_unclosed_element_does_not_enclose_following_blocks():
    blocks = split_blocks(
        "<ul><li class=ad>a<li>b</ul><p class=notice><a href=/>c<p>d<nav><div>e</nav>f"
    )
    plain_blocks = [
        block
        for block in blocks
        if not block.linked and not any("cue:" in token for token in block.path)
    ]
    assert [block.text for block in plain_blocks] == [*"bdf"]


@given(
    st.lists(
        st.sampled_from([*"< > </ <![ <!-- <? & &# &#x ; p li a svg 9".split(), " x='"])
    )
)
def test_split_blocks_accepts_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def build_small_network():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in lstm.initial_weights(3, 4, 2, rng).items()
    }
    return weights, rng.normal(size=(9, 3)), np.array([2, 0, 6, 1])


def test_gradients_agree_with_finite_differences():
    weights, features, lengths = build_small_network()
    labels = np.array([1, 0, 0, 1, np.nan, 1, 0, 0, 1])

    def compute_loss() -> float:
        logits = lstm.logits(weights, lstm.compute_logits(weights, features), lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_logits_use_bidirectional_context_from_same_page_only():
    weights, features, lengths = build_small_network()
    logits_before = lstm.logits(
        weights, lstm.compute_logits(weights, features), lengths
    )
    features[4] += 1
    changed = (
        lstm.logits(weights, lstm.compute_logits(weights, features), lengths)
        != logits_before
    )
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6, 7]
