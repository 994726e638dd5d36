"""Language identification using error-correcting output codes over hashed n-grams.

Each language has a codeword. One logistic classifier per bit scores the byte n-grams of the full
text, and the language whose codeword has the lowest weighted loss is predicted. There are about
10 * log(number of languages) classifiers, and a few can be wrong without changing the prediction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from entiloom.functions.arrow import values_of
from entiloom.llm import output_codes
from entiloom.llm.batches import map_texts
from entiloom.llm.sampling import training_sample

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
BUCKET_BITS = 17

# For n-grams of 1 to 4 bytes: a mask that extracts the n-gram from a 32-bit window, and an odd hash multiplier.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_FACTORS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
# Digits and ASCII punctuation carry no language signal, so treat them as word separators.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Word counts of the passages that augment each training text, to improve accuracy on short texts.
_PASSAGE_WORDS = (1, 2, 3, 5, 8, 20)
# Texts with more windows than this are counted in chunks to bound memory usage.
_WINDOWS_AT_ONCE = 2**17
_EPOCHS, _STEP = 3, 0.5
_PREDICTION = "struct<lang_pred: string, score: double, ambiguous: boolean>"

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages, their codewords, per-language bit weights and classifier weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    bit_weights: np.ndarray
    ngram_weights: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return each text's codeword likelihoods, normalized to sum to 1."""
        margins = np.array(
            [_margins(self.ngram_weights, ngram_vector(text)) for text in texts],
            np.float64,
        )
        # Any two codewords differ in about half their bits, which all use the same evidence. Rescale to count it once.
        losses = (
            output_codes.decode(self.code, self.bit_weights, margins)
            * 2
            / (self.code.shape[1] + 1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_size: int = 4_000,
) -> LanguageModel:
    """Fit a model covering every language in ``language_column``, using at most ``sample_size`` documents.

    The sample is stratified equally across languages, so rare ones are represented. Rows with a null
    language or text are ignored, and duplicate rows count once. If there are no usable rows, the
    model has no languages.
    """
    labelled_df = documents.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).cast("string").alias("text"),
    ).dropna()
    counts = dict(
        sorted(labelled_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    codewords = output_codes.generate_codewords(len(counts))
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    if len(counts) < 2:
        return LanguageModel(tuple(counts), codewords, codewords, weights)
    fractions = map_from_arrays(
        lit(list(counts)), lit([sample_size / len(counts) / n for n in counts.values()])
    )
    sample = training_sample(labelled_df, fractions[col("language")], sample_size)
    examples = [
        example for text in sample["text"] for example in _with_passages(text.as_py())
    ]
    language_indices = pc.index_in(
        sample["language"], pa.array(list(counts))
    ).to_numpy()
    labels = np.repeat(language_indices, 1 + len(_PASSAGE_WORDS))
    validation_margins = _train(weights, examples, codewords[labels])
    return LanguageModel(
        tuple(counts),
        codewords,
        output_codes.bit_weights(codewords, validation_margins, labels),
        weights,
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, replacing any with the same names.

    A text is ambiguous if its top two scores differ by less than ``min_lead``. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0 and are not
    ambiguous; the same applies to every text if the model has no languages. Texts are never truncated.
    """
    prediction = _predict_language(documents, model, text_column, min_lead)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    text_column: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Return the rows unambiguously in one of ``languages`` (default: all model languages), unchanged."""
    prediction = _predict_language(documents, model, text_column, min_lead)
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages) & ~prediction["ambiguous"]
    )


def ngram_vector(text: str) -> Vector:
    """Return a sparse unit vector: n-gram hash buckets and the square roots of their relative frequencies."""
    normalized = b" " + text.lower().encode().translate(_LETTERS_ONLY) + b"   "
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1)
    if len(windows) <= _WINDOWS_AT_ONCE:
        buckets, counts = np.unique(_hash_ngrams(windows), return_counts=True)
    else:
        chunks = np.array_split(windows, len(windows) // _WINDOWS_AT_ONCE)
        bucket_counts = sum(
            np.bincount(_hash_ngrams(chunk), minlength=2**BUCKET_BITS)
            for chunk in chunks
        )
        buckets = np.flatnonzero(bucket_counts)
        counts = bucket_counts[bucket_counts > 0]
    return buckets, np.sqrt(
        counts.astype(np.float32) / (len(windows) * len(_NGRAM_MASKS))
    )


def _hash_ngrams(windows: np.ndarray) -> np.ndarray:
    return (
        (windows.astype(np.uint32) & _NGRAM_MASKS) * _NGRAM_FACTORS
        >> np.uint32(32 - BUCKET_BITS)
    ).ravel()


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str, min_lead: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**broadcast_model.value)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_ambiguous = np.zeros(len(texts), bool)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letter.any():
            probabilities = model.probabilities(values_of(texts.filter(has_letter)))
            second_scores, top_scores = np.sort(
                np.pad(probabilities, [(0, 0), (1, 0)])
            )[:, -2:].T
            labels[has_letter] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter], is_ambiguous[has_letter] = (
                top_scores,
                top_scores - second_scores < min_lead,
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores, is_ambiguous],
            ["lang_pred", "score", "ambiguous"],
        )

    return map_texts(text_column, predict, _PREDICTION)


def _with_passages(text: str) -> list[str]:
    words = text.split()
    rng = np.random.default_rng(len(text))
    starts = rng.integers(np.maximum(len(words) - np.array(_PASSAGE_WORDS), 0) + 1)
    return [
        text,
        *(
            " ".join(words[start : start + length])
            for start, length in zip(starts, _PASSAGE_WORDS)
        ),
    ]


def _margins(weights: np.ndarray, vector: Vector) -> np.ndarray:
    buckets, values = vector
    return values @ weights.take(buckets, axis=0)


def _train(weights: np.ndarray, examples: list[str], targets: np.ndarray) -> np.ndarray:
    """Fit all bit classifiers in place with AdaGrad. Return each example's margins from before training on it."""
    grad_sq_sums = np.full(len(weights), 1e-3, np.float32)
    validation_margins = np.zeros(targets.shape)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        for index in rng.permutation(len(examples)).tolist():
            # Recompute vectors instead of caching them, since each is several times the size of its text.
            buckets, values = ngram_vector(examples[index])
            active_weights = weights.take(buckets, axis=0)
            margins = values @ active_weights
            if not epoch:
                validation_margins[index] = margins
            errors = (targets[index] - np.tanh(margins / 2)) / 2
            if (mse := float(errors @ errors) / len(errors)) > 1e-6:
                grad_sq_sums[buckets] = updated_sums = (
                    grad_sq_sums.take(buckets) + mse * values**2
                )
                weights[buckets] = active_weights + np.outer(
                    _STEP * values / np.sqrt(updated_sums), errors
                )
    return validation_margins
