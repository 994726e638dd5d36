"""Error-correcting output codes (ECOC): multiclass classification with one binary classifier per bit.

Codewords follow Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting
output codes" (JAIR 1995). Decoding follows Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding" (VISAPP 2008).
"""

import math

import numpy as np

# Up to this many classes, use an exhaustive code with one bit per binary partition of the classes.
EXHAUSTIVE_CLASSES = 6
_RANDOM_CANDIDATES = 50


def generate_codewords(num_classes: int, seed: int = 0) -> np.ndarray:
    """Generate one well-separated +1/-1 codeword per class. A single class gets an empty codeword."""
    if num_classes <= EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return (splits >> np.arange(num_classes)[:, None] & 1).astype(
            np.float32
        ) * 2 - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(num_classes)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_classes)),
    ).astype(np.float32)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CANDIDATES)),
        key=least_distance,
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance d between codewords. Fewer than d / 2 bit errors are correctable."""
    distances = (code.shape[1] - code @ code.T) / 2
    return int(distances[np.triu_indices(len(code), 1)].min())


def bit_weights(
    code: np.ndarray, margins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute decoding weights from each bit's per-class accuracy, normalized to a mean of 1 per class."""
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, labels, margins * code[labels] > 0)
    return (
        correct_counts
        * code.shape[1]
        / np.maximum(correct_counts.sum(axis=1, keepdims=True), 1)
    )


def decode(code: np.ndarray, weights: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the weighted logistic loss of each row of margins against each codeword."""
    loss_if_set = np.logaddexp(0, -margins)
    loss_if_clear = np.logaddexp(0, margins)
    return (
        loss_if_set @ (weights * (code > 0)).T
        + loss_if_clear @ (weights * (code < 0)).T
    )
