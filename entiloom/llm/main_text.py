"""Extract the main text of web pages by classifying blocks with a recurrent network.

A page is modelled as a sequence of leaf blocks. Each block is encoded as a vector of its tag path and
hashed words, and a bidirectional LSTM labels it using the whole page as context (Leonhardt,
Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", WWW 2020).
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from entiloom.functions.arrow import values_of
from entiloom.llm.batches import map_texts
from entiloom.llm.html_blocks import BOILERPLATE_CUES, CONTENT_CUES, Block, split_blocks
from entiloom.llm.lstm import Weights, compute_logits, initial_weights, logits, train
from entiloom.llm.page_labels import labels_from_markup, random_page
from entiloom.llm.sampling import training_sample

# Cues and text structure tags each get a dedicated feature. All other path tokens use feature hashing.
_TEXT_TAGS = "blockquote body dd div dt figcaption h1 h2 h3 h4 h5 h6 label li p pre td th".split()
_CUES = CONTENT_CUES | BOILERPLATE_CUES
_BESIDE_CONTENT = "beside:content"
_NAMED_TOKENS = [*sorted(_CUES), _BESIDE_CONTENT, *_TEXT_TAGS]
_INPUT_OF_TOKEN = {token: index for index, token in enumerate(_NAMED_TOKENS)}
_PATH_BUCKETS = 64
_WORD_BUCKETS = 128
_SHAPE_INPUTS = 2
_PATH_INPUTS = len(_NAMED_TOKENS) + _PATH_BUCKETS
_EMBED_BATCH_SIZE = 4_096
# Maximum sequence length, in blocks, over which the network is unrolled during training.
_TRAINING_BLOCKS = 160
_FALLBACK_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.".split()

LabelledPage = tuple[list[Block], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the block labeller.

    Training uses at most ``sample_pages`` crawled pages, labelled from their markup, and ``random_pages``
    synthetic pages filled with their words. A fraction ``blind_share`` of both is presented as if built
    from plain ``div`` elements, so that the model learns to classify blocks without cues.
    """

    sample_pages: int = 256
    random_pages: int = 1_024
    blind_share: float = 0.2
    steps: int = 900
    batch_pages: int = 24
    width: int = 32
    hidden: int = 16
    seed: int = 0


def fit_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    config: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Train the network on a bounded sample of ``pages``. If the input is empty, only synthetic pages are used."""
    html_df = pages.select(col(html_column).cast("string").alias("html")).dropna()
    fraction = lit(config.sample_pages / max(pages.count(), 1))
    sampled_pages = map(
        split_blocks,
        training_sample(html_df, fraction, config.sample_pages)["html"].to_pylist(),
    )
    return fit_on_blocks(
        [(blocks, labels_from_markup(blocks)) for blocks in sampled_pages], config
    )


def fit_on_blocks(
    labelled_pages: Sequence[LabelledPage], config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train the network on pages with block labels derived from markup or supplied by annotators."""
    py_rng = Random(config.seed)
    np_rng = np.random.default_rng(config.seed)
    content_blocks = chain.from_iterable(
        compress(blocks, labels == 1) for blocks, labels in labelled_pages
    )
    words = [
        word for block in content_blocks for word in block.text.split()
    ] or _FALLBACK_WORDS
    sequences = []
    for blocks, labels in chain(
        labelled_pages, (random_page(words, py_rng) for _ in range(config.random_pages))
    ):
        if py_rng.random() < config.blind_share:
            blocks = list(map(_without_cues, blocks))
            labels = _cue_independent_labels(blocks, labels)
        blocks = _mark_paths_beside_content(blocks)
        for start in range(0, len(blocks), _TRAINING_BLOCKS):
            chunk = slice(start, start + _TRAINING_BLOCKS)
            sequences.append((block_features(blocks[chunk]), labels[chunk]))

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            features, labels = zip(*py_rng.choices(sequences, k=config.batch_pages))
            inputs = np.concatenate(features)
            # Apply dropout to the hashed features to avoid overfitting the sampled texts.
            hashed_features = inputs[:, len(_NAMED_TOKENS) : -_SHAPE_INPUTS]
            hashed_features *= (
                np_rng.random(hashed_features.shape, np.float32) < 0.7
            ) / np.float32(0.7)
            yield inputs, np.array(
                [len(sequence_labels) for sequence_labels in labels]
            ), np.concatenate(labels)

    weights = initial_weights(
        _PATH_INPUTS + _WORD_BUCKETS + _SHAPE_INPUTS,
        config.width,
        config.hidden,
        np_rng,
    )
    train(weights, generate_batches(), config.steps if sequences else 0)
    return weights


def extract_main_text(
    pages: DataFrame, weights: Weights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main content, joined by newlines in page order.

    An existing ``text`` column is replaced. Entities are decoded, whitespace within a block is collapsed,
    and ``br`` ends a block. Null pages, empty pages and pages without main text produce an empty
    string. Pages are never truncated by length or depth, and malformed markup does not raise.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            extract_main_text_batch(values_of(html_batch), weights), pa.string()
        )

    return pages.withColumn("text", map_texts(html_column, extract, "string"))


def extract_main_text_batch(html_batch: Sequence[str], weights: Weights) -> list[str]:
    """Return the main text of each page, running inference on all pages as one batch."""
    pages = [_mark_paths_beside_content(split_blocks(html)) for html in html_batch]
    blocks = list(chain.from_iterable(pages))
    batches = (
        blocks[start : start + _EMBED_BATCH_SIZE]
        for start in range(0, len(blocks) + 1, _EMBED_BATCH_SIZE)
    )
    embeddings = np.concatenate(
        [compute_logits(weights, block_features(batch)) for batch in batches]
    )
    is_main = iter(
        (
            logits(weights, embeddings, np.array([len(page) for page in pages], int))
            > 0
        ).tolist()
    )
    return ["\n".join(block.text for block in page if next(is_main)) for page in pages]


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: tag path, hashed word frequencies, length and link density."""
    features = np.zeros(
        (len(blocks), _PATH_INPUTS + _WORD_BUCKETS + _SHAPE_INPUTS), np.float32
    )
    path_vectors = {
        key: _path_vector(*key)
        for key in {(block.leaf, block.path) for block in blocks}
    }
    words_per_block = [block.text.lower().encode().split() for block in blocks]
    for row, block, words in zip(features, blocks, words_per_block):
        row[:_PATH_INPUTS] = path_vectors[block.leaf, block.path]
        row[-_SHAPE_INPUTS:] = math.tanh(math.log(len(words) / 10) / 2), block.linked
    lengths = np.array([len(words) for words in words_per_block], int)
    buckets = (
        np.fromiter(
            map(zlib.crc32, chain.from_iterable(words_per_block)),
            np.int64,
            lengths.sum(),
        )
        % _WORD_BUCKETS
    )
    flat_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, lengths) + buckets
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    features[:, _PATH_INPUTS:-_SHAPE_INPUTS] = counts / (lengths[:, None] + 10)
    return features


def _path_vector(leaf: str, path: frozenset[str]) -> np.ndarray:
    vector = np.zeros(_PATH_INPUTS, np.float32)
    for token in (leaf, *path):
        if token in _INPUT_OF_TOKEN:
            vector[_INPUT_OF_TOKEN[token]] = 1
        else:
            vector[len(_NAMED_TOKENS) + zlib.crc32(token.encode()) % _PATH_BUCKETS] = (
                0.2
            )
    return vector


def _mark_paths_beside_content(blocks: list[Block]) -> list[Block]:
    """Flag blocks without cues if the page marks its content elsewhere, as the LSTM would lose that distant context."""
    if not any(
        block.path & CONTENT_CUES and not block.path & BOILERPLATE_CUES
        for block in blocks
    ):
        return blocks
    return [
        (
            block
            if block.path & _CUES
            else block._replace(path=block.path | {_BESIDE_CONTENT})
        )
        for block in blocks
    ]


def _without_cues(block: Block) -> Block:
    leaf = block.leaf if block.leaf in _TEXT_TAGS else "div"
    return block._replace(leaf=leaf, path=frozenset(["tag:div", f"tag:{leaf}"]))


def _cue_independent_labels(blocks: Sequence[Block], labels: np.ndarray) -> np.ndarray:
    """Mask boilerplate labels with NaN where they cannot be inferred without cues.

    Prose that is not near links looks like content, so masking it biases the model towards keeping it.
    """
    is_link_heavy = np.array([False, *(block.linked > 0.5 for block in blocks), False])
    is_prose = np.array(
        [
            block.leaf not in ("div", "label") or len(block.text) > 200
            for block in blocks
        ],
        bool,
    )
    is_short = np.array([len(block.text) < 40 for block in blocks], bool)
    is_near_links = is_link_heavy[1:-1] | (
        is_short & (is_link_heavy[:-2] | is_link_heavy[2:])
    )
    return np.where((labels == 0) & is_prose & ~is_near_links, np.nan, labels)
