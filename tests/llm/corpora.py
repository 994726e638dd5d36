"""Test corpora and plain Python reference implementations for the LLM jobs.

The edge-case corpus is synthetic, including its malformed texts and pages.
"""

import re
import struct
import zlib
from functools import cache
from random import Random

import pytest
from tokenizers import Tokenizer

from entiloom.llm.recipe import VOCABULARY
from entiloom.llm.tokens import get_tokenizer_path
from tests.support import model
from tests.support.awkward import write_tables
from tests.support.fixtures import get_sample_dir

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One Two",
        "12 34 -- !!",
        "😀",
        "nul\x00 and\x1f unit\x85 no\xa0break",
    ),
    *(
        "a <|endoftext|> b <|ENDOFTEXT|>",
        "J̌ H̱ Å ΟΔΟΣ İstanbul ǅ",
        "IT'S don't 'll ''s x'RE",
        "漢字とかな",
    ),
    *(
        "x" * 30_000,
        "the long text goes on and on. " * 3_000,
        "tie tie tie",
        "TIE tie\ntie",
    ),
]
EDGE_CASE_VECTORS = [
    None,
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [float("nan")] * 4,
    [0.0, float("-inf"), 0.0, 1.0],
]
# Maps each page's HTML to its expected main text.
EDGE_CASE_PAGES = dict.fromkeys(
    [None, "", "<![if]>", "<script>never ends", "<div>" * 3_000 + "</p></b>"], ""
) | {
    "<article><p>&#" + "9" * 5_000: "\ufffd",
    "<article>" + "<div>" * 3_000 + "1 < 2 <": "1 < 2 <",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key salt node width open digest size length copies draw id label words score rank task aside_0".split()


def build_edge_case_corpus() -> dict[str, list[tuple]]:
    rng = Random(3)
    sample_dir = get_sample_dir("sf0.001")
    documents = [tuple(row.values()) for row in model.table(sample_dir, "documents")]
    doc_ids = [-(2**63), -7, 2**63 - 1, *range(1_000, 1_100)]
    edge_case_rows = [
        (
            doc_id,
            text,
            rng.choice([None, "en"]),
            rng.choice([None, "", "Z", "é", "😀", "￿"]),
            None,
        )
        for doc_id, text in zip(doc_ids, EDGE_CASE_TEXTS * 2)
    ]
    labels = [tuple(row.values()) for row in model.table(sample_dir, "labels")]
    labels += [(-7, 0, None), (1_000, None, 1), (9_999, 1, 0)]
    vectors = EDGE_CASE_VECTORS * 3 + [
        [rng.choice([-1.0, -0.001, 0.5, 2.0]) for _ in range(4)] for _ in range(120)
    ]
    return {
        "documents": [
            *documents,
            *edge_case_rows,
            (2_000, None, None, "wordless", None),
        ],
        "labels": labels,
        "embeddings": [
            (10 * index - 200, vector, None) for index, vector in enumerate(vectors)
        ],
        "pages": [
            (page_id, None, html) for page_id, html in enumerate(EDGE_CASE_PAGES)
        ],
    }


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory) -> str:
    """Return a directory containing the sample, edge-case or empty tables."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    tables = (
        build_edge_case_corpus()
        if request.param == "odd"
        else dict.fromkeys(build_edge_case_corpus(), [])
    )
    return write_tables(
        tmp_path_factory.mktemp(request.param), tables, get_sample_dir("sf0.001")
    )


def with_conflicting_columns(df, *extra_columns):
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    column_names = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns, "a.b c")
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


@cache
def tokenizer(name: str = VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text: str | None, eos_token_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_token_id]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
