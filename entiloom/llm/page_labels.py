"""Generate training labels for main-text extraction without manual annotation.

Many pages identify the article in their markup, which provides weak labels for their blocks. Since one
crawl may cover few layouts, synthetic pages with random layouts and varied boilerplate are generated too.
"""

from collections.abc import Sequence
from html import escape
from random import Random

import numpy as np

from entiloom.llm.html_blocks import (
    BOILERPLATE_CUES,
    CONTENT_CUES,
    CUES,
    HEADINGS,
    Block,
    split_blocks,
)

# Maps each kind of boilerplate to its semantic tag and typical content templates.
_BOILERPLATE_TEMPLATES = {
    "menu": ("nav", ["<ul>{items}</ul>", "{links}", "<h2>Menu</h2><ol>{items}</ol>"]),
    "header": (
        "header",
        [
            "<h1>{link}</h1><p>{phrase}",
            "<div>{phrase}</div>{links}",
            "<h1>{phrase}</h1>",
            "{phrase}",
        ],
    ),
    "footer": (
        "footer",
        [
            "&copy; {sentence}",
            "<p>{sentence} All rights reserved.</p>{links}",
            "<p>{paragraph}</p>",
        ],
    ),
    "sidebar": (
        "aside",
        [
            "<h3>Related</h3><ul>{items}</ul>",
            "<h2>{phrase}</h2><p>{paragraph}</p>",
            "Share: {links}",
        ],
    ),
    "notice": (
        "dialog",
        [
            "<p>We use cookies. {sentence}<button>Accept</button>",
            "{sentence} {link}",
            "{paragraph}",
        ],
    ),
    "advert": (
        "",
        ["{sentence}", "<p>Advertisement</p><p>{link}</p>", "<p>{paragraph}</p>"],
    ),
    "form": (
        "form",
        [
            "<label>{phrase}</label><input><button>Send</button>",
            "<p>Subscribe: {sentence}</p><input>",
        ],
    ),
    "comment": (
        "",
        [
            "<h3>Comments</h3>{comments}",
            "{comments}",
            "<p>{paragraph}</p><p>{sentence}</p>",
        ],
    ),
}
_COMMENTS = [
    "<p>{sentence}</p><p>{paragraph}</p>",
    "<div><b>{phrase}</b><p>{paragraph}</p><a href=#>Reply</a></div>",
    "<article><h4>{phrase}</h4><div class=content><p>{sentence}</p></div></article>",
    "<ul><li>{sentence}<li>{paragraph}</ul>",
]
# Teasers linking to other articles are often marked up as articles themselves.
_TEASER_SHARE = 0.3
_TEASERS = [f"<article><{tag}>{{link}}</{tag}></article>" for tag in ("h2", "h3", "h4")]
_SIDE_STORY = "<article><h1>{phrase}</h1><p>{sentence}</p></article>"
_ARTICLE_PARTS = [
    *["<p>{paragraph}</p>"] * 6,
    *[
        "<p>{sentence}</p>",
        "<p>{phrase}</p>",
        "<p>{sentence} {link} <em>{phrase}</em></p>",
        "<p>{link}</p>",
    ],
    *[
        "<h2>{phrase}</h2>",
        "<h3>{phrase}</h3>",
        "<h4>{phrase}</h4>",
        "<div>{paragraph}</div>",
        "{sentence}<br>",
    ],
    "<section><h2>{phrase}</h2><p>{paragraph}</p></section>",
    "<ul><li>{sentence}<li>{phrase}<li>{phrase} {link}</ul>",
    "<ol><li>{phrase}<li>{sentence}</ol>",
    "<dl><dt>{phrase}<dd>{sentence}</dl>",
    "<blockquote>{paragraph}</blockquote>",
    "<pre><code>{sentence}</code></pre>",
    "<table><tr><th>{phrase}<td>{phrase}<tr><td>{sentence}</table>",
    "<figure><img><figcaption>{sentence}</figcaption></figure>",
    "<div class={name}><p class={name}>{paragraph}</p></div>",
]
# Some articles end in many short, possibly identical lines, which must not be classified as a menu.
_VERSE_SHARE = 0.06
# Some pages contain only a few words, all of which are main text.
_FRAGMENT_SHARE = 0.15
_FRAGMENTS = [
    wrapper % text
    for wrapper in ("%s<br>", "<p>%s", "<div>%s</div>")
    for text in ("{phrase}", "{sentence}")
]
_ARTICLE_CONTAINERS = [
    *["<article>{}</article>"] * 3,
    "<main><article>{}</article></main>",
    *[
        "<main>{}</main>",
        "<main><article class=post>{}</article></main>",
        "<div role=main>{}</div>",
    ],
    *[
        "<div id=content>{}</div>",
        "<div class=entry-content>{}</div>",
        "<section class=story>{}</section>",
    ],
    *["<div>{}</div>", "<table><tr><td>{}</table>", "{}"],
]


def labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Label blocks from their markup: 1 for main content, 0 for boilerplate and NaN for unknown."""
    not_boilerplate = np.array([not _boilerplate_cues(block) for block in blocks], bool)
    in_article, in_main = (
        not_boilerplate & np.array([cue in block.path for block in blocks], bool)
        for cue in ("cue:article", "cue:main")
    )
    is_content = in_article if in_article.any() else in_main
    is_unknown = in_main & ~is_content if is_content.any() else not_boilerplate
    return np.where(is_unknown, np.nan, is_content).astype(np.float32)


def random_page(words: Sequence[str], rng: Random) -> tuple[list[Block], np.ndarray]:
    """Return the blocks and labels of a synthetic page with a random layout and text sampled from ``words``."""
    filler = _TemplateFiller(words, rng)

    def sample_boilerplate(
        kinds: str, include_prob: float, omit_cues_prob: float = 0
    ) -> list[tuple[str, bool]]:
        sampled_kinds = [kind for kind in kinds.split() if rng.random() < include_prob]
        return [
            (filler.clutter(kind, rng.random() < omit_cues_prob), False)
            for kind in sampled_kinds
        ]

    if rng.random() < _FRAGMENT_SHARE:
        blocks = split_blocks(
            "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 3))).format_map(filler)
        )
        return blocks, np.ones(len(blocks), np.float32)
    article = (
        [("<h1>{phrase}</h1>".format_map(filler), True)] if rng.random() < 0.8 else []
    )
    body = rng.choices(_ARTICLE_PARTS, k=rng.choice([1, 2, 4, 8, 16]))
    if rng.random() < _VERSE_SHARE:
        body += [
            rng.choice(["<p>{phrase}</p>", f"<p>{filler['name']}</p>"])
        ] * rng.randint(5, 60)
    for part in body:
        article += [
            (part.format_map(filler), True),
            *sample_boilerplate("advert sidebar form notice menu", 0.03),
        ]
    article += sample_boilerplate("sidebar footer comment", 0.15)
    container = rng.choice(_ARTICLE_CONTAINERS)
    if (
        "<article" in container
        and article[0][0].startswith("<h1>")
        and rng.random() < 0.3
    ):
        article[:1] = [
            (f"<header>{article[0][0]}</header>", True),
            (f"<header><p>{filler['phrase']}</header>", False),
        ]
    include_prob = rng.choice([0, 0.3, 0.5, 0.5, 0.8])
    # When the markup identifies the article, everything outside it is boilerplate even without a cue.
    omit_cues_prob = (
        rng.choice([0, 0.5, 1])
        if split_blocks(container.format("text"))[0].path & CONTENT_CUES
        else 0
    )
    teasers = (
        [(filler.teasers(), False)]
        if "<article" in container and rng.random() < _TEASER_SHARE
        else []
    )
    parts = [
        *sample_boilerplate(
            "notice header menu form advert sidebar", include_prob, omit_cues_prob
        ),
        *((container.format(html), is_main) for html, is_main in article),
        *(
            (container.partition("<article")[0] + html, is_main)
            for html, is_main in teasers
        ),
        *sample_boilerplate(
            "advert comment form sidebar menu footer notice",
            include_prob,
            omit_cues_prob,
        ),
    ]
    wrapper = rng.choice(["", "<div>", f"<div class={filler['name']}>"])
    labelled = [
        (block, is_main)
        for html, is_main in parts
        for block in split_blocks(wrapper + html, is_whole_page=False)
    ]
    return [block for block, _ in labelled], np.array(
        [is_main for _, is_main in labelled], np.float32
    )


def _boilerplate_cues(block: Block) -> frozenset[str]:
    """Return the block's boilerplate cues. An article's header is boilerplate, except for its heading."""
    cues = block.path & BOILERPLATE_CUES
    return (
        cues - {"cue:header"}
        if "cue:article" in block.path and block.leaf in HEADINGS
        else cues
    )


class _TemplateFiller:
    """A mapping for ``str.format_map`` that generates a new random value for each placeholder."""

    _WORDS = {"phrase": (1, 6), "sentence": (4, 25), "paragraph": (15, 120)}

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng

    def __getitem__(self, name: str) -> str:
        rng = self._random
        if name in self._WORDS:
            start = rng.randrange(len(self._words))
            indices = range(start, start + rng.randint(*self._WORDS[name]))
            return escape(
                " ".join(self._words[index % len(self._words)] for index in indices)
            )
        templates = {
            "name": "".join(rng.choices("bcdfgklmnprstvz", k=6)),
            "link": "<a href=#>{phrase}</a>",
            "links": "{link} | " * rng.randint(1, 4) + "{link}",
            "items": "<li>{link}</li>" * rng.choice([2, 3, 4, 6, 20]),
            "comments": rng.choice(_COMMENTS) * rng.choice([1, 1, 2, 4, 16]),
        }
        return templates[name].format_map(self)

    def teasers(self) -> str:
        """Render a heading and linked headlines of other articles in an element with a random class name."""
        rng = self._random
        opening = (
            f"<{rng.choice(['div', 'section'])} class={{name}}><h2>{{phrase}}</h2>"
        )
        return (opening + rng.choice(_TEASERS) * rng.randint(1, 6)).format_map(self)

    def clutter(self, kind: str, omit_cues: bool) -> str:
        """Render a boilerplate element that is hidden, has a tag or attribute cue, or has a random class name."""
        tag, templates = _BOILERPLATE_TEMPLATES[kind]
        tag, class_name = (
            ("div", self["name"])
            if omit_cues
            else (tag, self._random.choice(CUES[kind].split()))
        )
        tags_with_attrs = [
            f"div class={class_name}",
            f"section id={class_name}",
            f"div class='{self['name']} {class_name}-{self['name']}'",
        ]
        start_tag = self._random.choice(
            [*tags_with_attrs * 2, "div hidden", *[tag] * (4 if tag else 0)]
        )
        if kind in ("sidebar", "advert") and not omit_cues:
            templates = [*templates, _SIDE_STORY]
        content = self._random.choice(templates).format_map(self)
        if not content.startswith("<") and self._random.random() < 0.3:
            start_tag = (
                f"{self._random.choice(['p', 'span', 'li', 'td'])} class={class_name}"
            )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"
