"""Length-limited canonical Huffman codes with vectorized encoding and decoding.

Code lengths come from package-merge (Larmore and Hirschberg, "A fast algorithm for optimal
length-limited Huffman codes", JACM 1990). Codes are written most significant bit first.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 25
_ENCODE_BATCH_SIZE = 2**16


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the code length per id that minimizes the total encoded size, or 0 for ids with a zero count."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[used_ids].astype(np.int64)
    packages, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaf_weights, packages])
        order = np.argsort(merged, kind="stable")
        leaf_masks.append(order < len(leaf_weights))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaf_weights) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by each id's code length. Codes are ordered by length, then by id."""

    lengths: np.ndarray

    @cached_property
    def longest(self) -> int:
        """The length of the longest code."""
        return int(self.lengths.max(initial=1))

    @cached_property
    def codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, slot_counts = self._canonical_order()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = (np.cumsum(slot_counts) - slot_counts).astype(
            np.uint64
        ) << np.uint64(64 - self.longest)
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """The decoding lookup table, mapping the next ``longest`` bits to ``id << 5 | length`` of their first code."""
        ids, slot_counts = self._canonical_order()
        return np.repeat((ids << 5 | self.lengths[ids]).astype(np.uint32), slot_counts)

    def _canonical_order(self) -> tuple[np.ndarray, np.ndarray]:
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self.longest - self.lengths[ids].astype(np.int64))

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream and the starting bit offset of each block of ``block_tokens`` ids."""
        words = np.zeros(len(ids) * self.longest // 32 + 2, np.uint32)
        checkpoints = [np.zeros(0, np.uint64)]
        total_bits = 0
        batch_size = max(_ENCODE_BATCH_SIZE // block_tokens, 1) * block_tokens
        for start in range(0, len(ids), batch_size):
            batch = ids[start : start + batch_size].astype(np.intp)
            lengths = self.lengths[batch].astype(np.uint64)
            if not lengths.all():
                raise ValueError("an id has no code")
            offsets = np.cumsum(lengths) - lengths + np.uint64(total_bits)
            # Codes that start in a 32-bit word end in that word or the next, and never overlap.
            word_indices = offsets >> np.uint64(5)
            group_starts = np.flatnonzero(
                np.append(True, word_indices[1:] != word_indices[:-1])
            )
            word_pairs = np.bitwise_or.reduceat(
                self.codes[batch] >> (offsets & np.uint64(31)), group_starts
            )
            output_words = words[total_bits // 32 :][: len(word_pairs) + 1]
            output_words[:-1] |= (word_pairs >> np.uint64(32)).astype(np.uint32)
            output_words[1:] |= word_pairs.astype(np.uint32)
            checkpoints.append(offsets[::block_tokens].copy())
            total_bits = int(offsets[-1] + lengths[-1])
        return words[: total_bits // 32 + 1].astype(">u4").tobytes()[
            : (total_bits + 7) // 8
        ], np.concatenate(checkpoints)

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode the blocks starting at the given ascending bit offsets and return their concatenated ids.

        All blocks are decoded in lockstep, with one table lookup per step. A partial final block
        is padded with arbitrary ids.
        """
        first_byte = int(checkpoints[0]) // 8
        num_bytes = (
            (int(checkpoints[-1]) + block_tokens * self.longest) // 8 - first_byte + 1
        )
        data = bytes(stream[first_byte : first_byte + num_bytes + 3]).ljust(
            num_bytes + 3, b"\0"
        )
        windows = np.ndarray(num_bytes, ">u4", data, strides=1).astype(np.uint32)
        offsets = checkpoints.astype(np.int64) - 8 * first_byte
        entries = np.empty((block_tokens, len(offsets)), np.uint32)
        for row in entries:
            lookahead = windows[offsets >> 3] << (offsets & 7).astype(np.uint32)
            row[:] = self.table.take(lookahead >> np.uint32(32 - self.longest))
            offsets += row & 31
        entries >>= 5
        return entries.T.ravel()
