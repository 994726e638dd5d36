"""Tokenize text columns using a vocabulary file from the ``tokenizers`` library.

Token ids are stored in a binary column as little-endian unsigned integers, readable with
``numpy.frombuffer``. Spark copies a binary value as one buffer but processes arrays element by element.
"""

import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from entiloom.functions.arrow import values_of
from entiloom.llm.batches import binary_column, byte_view, map_texts

# Maximum number of words in each Python worker's token id cache, at about 40 bytes each.
CACHED_WORDS = 500_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 64
_PROBE_TEXT = (
    "The cat's HAT,  and\nthe\tMcDog... don't 12 x3 (a.b) état. Über-größe!\r\n\n end "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_path: str,
    end_id: int,
    id_bytes: int = 4,
) -> Column:
    """Encode text as token ids of ``id_bytes`` each and append ``end_id``; no other special token is added.

    Null or empty text yields only ``end_id``. Text is never truncated. The vocabulary is read on
    the driver and broadcast, so executors need no copy of the file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
        >= 256**id_bytes
    ):
        raise ValueError(
            f"the ids of {tokenizer_path} do not fit into {id_bytes} bytes"
        )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"]), end_id, id_bytes
            )
        return worker_state["encoder"].encode(texts)

    return map_texts(text, encode, "binary")


class Encoder:
    """Encodes text columns, caching the token ids of each distinct word when it is safe to do so.

    Caching requires a tokenizer that ignores case, drops whitespace and never merges a run of letters
    with what follows it, which is checked with a probe text. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, id_bytes: int = 4) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._type = np.dtype(f"<u{id_bytes}")
        self._special = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as one binary value."""
        use_word_cache = self.works_by_word and not self._spells_special_token(texts)
        data, offsets = self._by_word(texts) if use_word_cache else self._by_text(texts)
        id_bytes = self._type.itemsize
        ids = np.insert(data.view(self._type), offsets[1:] // id_bytes, self._end_id)
        return binary_column(ids, offsets + id_bytes * np.arange(len(offsets)))

    def _spells_special_token(self, texts: pa.Array) -> bool:
        lowercased = byte_view(texts)[0].tobytes().lower()
        return any(token in lowercased for token in self._special)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in values_of(texts)
        )
        return byte_view(
            pa.array(
                [
                    np.array(encoding.ids, self._type).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _words(texts)
        dictionary_array = words.dictionary_encode()
        data, offsets = byte_view(
            self._look_up(dictionary_array.dictionary).take(dictionary_array.indices)
        )
        return data, offsets[first_word_indices]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words from the LRU cache, encoding and caching any misses."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch(
            [words.take(misses), self._each_word(values_of(words.take(misses)))],
            _WORD_CACHE_SCHEMA,
        )
        older_entries = self._known.filter(word_indices.is_null())[
            : max(CACHED_WORDS - len(words), 0)
        ]
        self._known = pa.concat_batches(
            [self._known.filter(word_indices.is_valid()), new_entries, older_entries]
        )
        return self._known["ids"].take(np.argsort(np.concatenate([hits, misses])))

    def _each_word(self, words: list[str]) -> pa.Array:
        """Encode words in space-joined batches, which is faster than one by one, and split the ids by offset."""
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            if not unicodedata.is_normalized("NFC", joined := " ".join(batch)):
                # Unicode normalization can shift the offsets, so encode these words individually.
                chunks.append(binary_column(*self._by_text(pa.array(batch))))
                continue
            encoding = self._tokenizer.encode(joined, add_special_tokens=False)
            word_starts = np.cumsum([0, *(len(word) + 1 for word in batch)])
            token_offsets = np.searchsorted(
                [token_start for token_start, _ in encoding.offsets], word_starts
            )
            chunks.append(
                binary_column(
                    np.array(encoding.ids, self._type),
                    token_offsets * self._type.itemsize,
                )
            )
        return pa.concat_arrays(chunks)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words; return the words and the index of each text's first word.

    Splits occur before each space and after each run of ASCII letters. A letter is lowercased or ends
    a word only when the next byte is ASCII, so it is never separated from a possible combining mark.
    """
    data, offsets = byte_view(texts)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_letter_before_ascii = is_letter[:-1] & (data[1:] < 128)
    normalized = data.copy()
    normalized[:-1] |= is_letter_before_ascii.view(np.uint8) * np.uint8(32)
    normalized[data == ord("\n")] = ord(" ")
    is_boundary = np.append(normalized == ord(" "), True)
    is_boundary[1:-1] |= is_letter_before_ascii & ~is_letter[1:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_column(normalized, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, offsets
    )
