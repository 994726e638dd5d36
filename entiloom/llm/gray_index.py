"""A tree index over Gray-ordered 64-bit fingerprints, for Hamming distance joins.

Neighbours in Gray order share many bits. Each node stores the bits common to all fingerprints in its
subtree as a pattern and a mask. Masks only gain bits towards the leaves, so the masked distance between
two nodes is a lower bound for their descendants, and the pair is pruned once it exceeds the threshold
(Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", EDBT 2015).
"""

from collections.abc import Iterator

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
# Maximum number of node pairs compared per join step, to bound memory usage.
_PAIR_BATCH_SIZE = 2**15


class GrayIndex:
    """A binary tree whose leaves, given in Gray order, are fingerprints or the roots of other trees."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        self.patterns = [patterns]
        self.masks = [np.full(len(patterns), ALL_BITS) if masks is None else masks]
        while (count := len(self.patterns[-1])) > 1:
            patterns = self.patterns[-1]
            masks = self.masks[-1]
            left = np.arange(0, count, 2)
            right = np.minimum(left + 1, count - 1)
            common_masks = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self.patterns.append(patterns[left] & common_masks)
            self.masks.append(common_masks)

    @property
    def leaves(self) -> np.ndarray:
        """The patterns that the tree was built from."""
        return self.patterns[0]

    @property
    def root(self) -> tuple[np.ndarray, np.ndarray]:
        """The pattern and mask of the bits common to all leaves, as single-element arrays."""
        return self.patterns[-1], self.masks[-1]

    def join(
        self, other: "GrayIndex", max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the indices of all leaf pairs with a Hamming distance of at most ``max_distance``.

        A self-join yields each unordered pair once and also pairs each leaf with itself.
        """
        if not len(self.leaves) or not len(other.leaves):
            return
        roots = np.zeros(1, np.intp)
        stack = [(len(self.masks) - 1, roots, len(other.masks) - 1, roots)]
        while stack:
            level, nodes, other_level, other_nodes = stack.pop()
            diff_bits = (
                self.patterns[level][nodes] ^ other.patterns[other_level][other_nodes]
            )
            diff_bits &= (
                self.masks[level][nodes] & other.masks[other_level][other_nodes]
            )
            is_candidate = np.bitwise_count(diff_bits) <= max_distance
            if other is self and level == other_level:
                is_candidate &= nodes <= other_nodes
            nodes = nodes[is_candidate]
            other_nodes = other_nodes[is_candidate]
            if level == other_level == 0:
                yield nodes, other_nodes
                continue
            if level >= other_level:
                level -= 1
                nodes, other_nodes = _children(
                    nodes, other_nodes, len(self.masks[level])
                )
            else:
                other_level -= 1
                other_nodes, nodes = _children(
                    other_nodes, nodes, len(other.masks[other_level])
                )
            for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((level, nodes[batch], other_level, other_nodes[batch]))


def _children(
    nodes: np.ndarray, partners: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair both children of each node with the node's partner. The last node may have only one child."""
    has_right_child = 2 * nodes + 1 < count
    return np.concatenate([2 * nodes, 2 * nodes[has_right_child] + 1]), np.concatenate(
        [partners, partners[has_right_child]]
    )
