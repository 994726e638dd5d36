"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated in one array and processed in lockstep, so no padding is needed and each
timestep is a single matrix multiplication for both directions.
"""

from collections.abc import Iterable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(
    input_dim: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize a dense layer, an LSTM with ``hidden_dim`` units per direction, and an output layer over both."""
    shapes = {
        "dense": (input_dim, embed_dim),
        "gates": (2, embed_dim + hidden_dim, 4 * hidden_dim),
        "output": (embed_dim + 2 * hidden_dim,),
    }
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    weights |= {
        "dense_bias": np.zeros(embed_dim),
        "gates_bias": np.zeros((2, 1, 4 * hidden_dim)),
        "output_bias": np.zeros(1),
    }
    # Start with a high forget gate bias so that long-range dependencies can be learnt.
    weights["gates_bias"][:, :, hidden_dim : 2 * hidden_dim] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Embed features with the dense tanh layer. Rows are independent, so wide features can be processed in batches."""
    return np.tanh(features @ weights["dense"] + weights["dense_bias"])


def logits(weights: Weights, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one logit per element of the concatenated sequences with the given lengths."""
    return (
        _forward_pass(weights, embeddings, lengths) @ weights["output"]
        + weights["output_bias"]
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss by backpropagation through time. NaN labels are ignored."""
    embeddings = compute_logits(weights, features)
    cache = []
    states = _forward_pass(weights, embeddings, lengths, cache)
    d_logits = np.nan_to_num(
        _sigmoid(states @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"], grads["output_bias"] = d_logits @ states, d_logits.sum(
        keepdims=True
    )
    embed_dim = embeddings.shape[1]
    hidden_dim = weights["gates"].shape[2] // 4
    d_states = np.outer(d_logits, weights["output"])
    d_embeddings = d_states[:, :embed_dim]
    d_outputs = d_states[:, embed_dim:].reshape(-1, 2, hidden_dim)
    d_hidden_next, d_cell_next = np.zeros(
        (2, 2, len(lengths), hidden_dim), embeddings.dtype
    )
    for (
        indices,
        step_inputs,
        (input_gate, forget_gate, output_gate, candidate),
        prev_cell,
        cell_tanh,
    ) in reversed(cache):
        num_active = indices.shape[1]
        d_hidden = d_hidden_next[:, :num_active] + d_outputs[indices, [[0], [1]]]
        d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
            1 - cell_tanh**2
        )
        d_gates = np.concatenate(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        grads["gates"] += step_inputs.mT @ d_gates
        grads["gates_bias"] += d_gates.sum(axis=1, keepdims=True)
        d_step_inputs = d_gates @ weights["gates"].mT
        for direction in (0, 1):
            d_embeddings[indices[direction]] += d_step_inputs[direction, :, :embed_dim]
        d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
            d_step_inputs[:, :, embed_dim:],
            d_cell * forget_gate,
        )
    d_dense = d_embeddings * (1 - embeddings**2)
    return grads | {"dense": features.T @ d_dense, "dense_bias": d_dense.sum(axis=0)}


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train in place on (features, lengths, labels) batches, using Adam with linear learning rate decay."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, batch in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(weights, *batch).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )


def _forward_pass(
    weights: Weights,
    embeddings: np.ndarray,
    lengths: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Concatenate each embedding with both directions' hidden states. ``cache`` collects activations for backprop."""
    hidden_dim = weights["gates"].shape[2] // 4
    outputs = np.zeros((len(embeddings), 2, hidden_dim), embeddings.dtype)
    hidden, cell = np.zeros((2, 2, len(lengths), hidden_dim), embeddings.dtype)
    for indices in _iter_timesteps(lengths):
        num_active = indices.shape[1]
        step_inputs = np.concatenate(
            [embeddings[indices], hidden[:, :num_active]], axis=2
        )
        preactivations = step_inputs @ weights["gates"] + weights["gates_bias"]
        gates, candidate = _sigmoid(preactivations[:, :, : 3 * hidden_dim]), np.tanh(
            preactivations[:, :, 3 * hidden_dim :]
        )
        input_gate, forget_gate, output_gate = (
            gates[:, :, i * hidden_dim : (i + 1) * hidden_dim] for i in range(3)
        )
        prev_cell = cell[:, :num_active]
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        outputs[indices, [[0], [1]]] = hidden = output_gate * cell_tanh
        if cache is not None:
            cache.append(
                (
                    indices,
                    step_inputs,
                    (input_gate, forget_gate, output_gate, candidate),
                    prev_cell,
                    cell_tanh,
                )
            )
    return np.hstack([embeddings, outputs.reshape(len(embeddings), 2 * hidden_dim)])


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward element indices of the sequences still active at each timestep."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[longest_first]
    lengths = lengths[longest_first]
    start_indices = np.stack([ends - lengths, ends - 1])
    for step in range(lengths.max(initial=0)):
        yield start_indices[:, : np.count_nonzero(lengths > step)] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
