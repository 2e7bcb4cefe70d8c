"""A bidirectional GRU for per-byte classification, trained with backpropagation through time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding token after the end of a text. It saturates the update gate, leaving the hidden state unchanged.
PADDING = 256
_GATE_SATURATION = 40.0
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """GRU parameters, with direction as the first axis. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _Step(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def initialize_weights(
    hidden_size: int,
    num_labels: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> Weights:
    """Initialize small random weights, with the update gates biased towards keeping the previous state."""
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    inputs[:, 0] += 1.5
    inputs[:, 0, PADDING] = _GATE_SATURATION
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size))
    output = rng.normal(0, 0.5 / hidden_size**0.5, (2, num_labels, hidden_size))
    return Weights(
        *(
            param.astype(dtype)
            for param in (inputs, recurrent, output, np.zeros((num_labels, 1)))
        )
    )


def _forward_steps(
    inputs: np.ndarray, recurrent: np.ndarray, tokens: np.ndarray
) -> Iterator[_Step]:
    """Run the batched forward pass in one direction over ``tokens`` of shape (position, batch)."""
    state = np.zeros((tokens.shape[1], inputs.shape[2]), inputs.dtype)
    for step_tokens in tokens:
        gates = inputs.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent
        # Compute the sigmoid via tanh to avoid overflow.
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= update
        state += candidate
        yield _Step(state, prev_state, gates, hidden_proj[2])


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities of shape (position, label, batch) for ``tokens`` (position, batch)."""
    logits = np.tile(weights.bias, (len(tokens), 1, tokens.shape[1]))
    for direction, inputs, recurrent, output in zip(_DIRECTIONS, *weights[:3]):
        for step_logits, step in zip(
            logits[direction], _forward_steps(inputs, recurrent, tokens[direction])
        ):
            step_logits += output @ step.state.T
    return _softmax(logits)


def compute_gradients(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over non-padding bytes, each taking its sequence's label."""
    forward_passes = [
        list(_forward_steps(inputs, recurrent, tokens[direction]))
        for direction, inputs, recurrent in zip(_DIRECTIONS, *weights[:2])
    ]
    states = [
        np.stack([step.state for step in steps])[direction]
        for direction, steps in zip(_DIRECTIONS, forward_passes)
    ]
    grad_logits = _softmax(
        weights.bias
        + sum(output @ state.mT for output, state in zip(weights.output, states))
    )
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    token_mask = tokens != PADDING
    grad_logits *= token_mask[:, None] / token_mask.sum()
    direction_grads = [
        _backpropagate(
            recurrent, tokens[direction], steps, (grad_logits.mT @ output)[direction]
        )
        for direction, steps, recurrent, output in zip(
            _DIRECTIONS, forward_passes, weights.recurrent, weights.output
        )
    ]
    grad_output = np.stack([(grad_logits @ state).sum(axis=0) for state in states])
    return Weights(
        *map(np.stack, zip(*direction_grads)),
        grad_output,
        grad_logits.sum(axis=(0, 2))[:, None]
    )


def _backpropagate(
    recurrent: np.ndarray,
    tokens: np.ndarray,
    steps: list[_Step],
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction and return the gradients of its input and recurrent weights."""
    grad_gates = np.empty((3, *grad_states.shape), recurrent.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_from_next = 0
    for position in reversed(range(len(steps))):
        _, prev_state, (update, reset, candidate), hidden_proj = steps[position]
        grad_state = grad_states[position] + grad_from_next
        grad_candidate = grad_state * (1 - update)
        grad_step_gates = grad_gates[:, position]
        grad_step_gates[0] = grad_candidate * update * (prev_state - candidate)
        grad_step_gates[2] = grad_candidate * (1 - candidate * candidate)
        grad_step_gates[1] = grad_step_gates[2] * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = grad_step_gates.copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_from_next = grad_state * update + (grad_hidden_proj @ recurrent.mT).sum(
            axis=0
        )
    hidden_size = recurrent.shape[1]
    flat_indices = (
        tokens.astype(np.int64)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_inputs = [
        np.bincount(
            flat_indices, grad_gate.ravel(), (PADDING + 1) * hidden_size
        ).reshape(-1, hidden_size)
        for grad_gate in grad_gates
    ]
    return np.stack(grad_inputs, dtype=recurrent.dtype), grad_recurrent


def train(
    windows: list[np.ndarray],
    hidden_size: int,
    num_steps: int,
    batch_size: int = 128,
    learning_rate: float = 0.04,
) -> Weights:
    """Train with Adam and learning rate decay. ``windows[label]`` holds token rows; labels are sampled uniformly."""
    rng = np.random.default_rng(0)
    weights = initialize_weights(hidden_size, len(windows), rng)
    counts = np.array([len(rows) for rows in windows])
    samples = np.concatenate(windows)
    label_offsets = counts.cumsum() - counts
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(num_steps):
        labels = rng.integers(len(windows), size=batch_size)
        grads = compute_gradients(
            weights,
            samples[label_offsets[labels] + rng.integers(counts[labels])].T,
            labels,
        )
        # Clip the global norm to guard against occasional exploding gradients.
        norm = max(1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - step / num_steps)
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
