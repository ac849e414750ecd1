"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

Batches are time-major arrays of shape ``(steps, sequences)``, padded with ``PAD``. Every weight
array has a leading axis for the two directions; the gate order is update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

# Saturates the update gate at zero, so padding leaves the hidden state unchanged.
CLOSED_GATE_LOGIT = -100.0


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Each byte has one embedding per gate, including the bias."""
    inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
    inputs[:, 0] -= np.linspace(0, 1.5, hidden_size)
    inputs[:, 0, PAD] = CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, 0.1, (2, hidden_size, num_classes))
    return Weights(
        *(array.astype(np.float32) for array in (inputs, recurrent, outputs))
    )


def predict_proba(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return class probabilities of shape ``(classes, steps, sequences)``.

    If given, ``tape`` records each step's activations for backpropagation.
    """
    _, hidden_size, num_classes = weights.outputs.shape
    logits = np.zeros(
        (len(symbols), num_classes, symbols.shape[1]), weights.outputs.dtype
    )
    for direction, steps in enumerate(
        [range(len(symbols)), reversed(range(len(symbols)))]
    ):
        inputs, recurrent, outputs = (array[direction] for array in weights)
        state = np.zeros((symbols.shape[1], hidden_size), outputs.dtype)
        for step in steps:
            gates = inputs.take(symbols[step], axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= sigmoid_gates[0]
            state += prev_state
            logits[step] += outputs.T @ state.T
            if tape is not None:
                tape.append((direction, step, prev_state, gates, hidden_proj[2], state))
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs.swapaxes(0, 1)


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss through time, ignoring padded positions."""
    tape: list = []
    probs = predict_proba(weights, symbols, tape)
    valid_mask = symbols != PAD
    grad_logits = probs - (labels == np.arange(len(probs))[:, None, None])
    grad_logits *= valid_mask / valid_mask.sum()
    grads = Weights(*map(np.zeros_like, weights))
    hidden_size = weights.recurrent.shape[-1]
    grad_gates = np.zeros((2, 3, *symbols.shape, hidden_size), grad_logits.dtype)
    grad_next = [0.0, 0.0]
    for (
        direction,
        step,
        prev_state,
        (update, reset, candidate),
        hidden_proj,
        state,
    ) in reversed(tape):
        grads.outputs[direction] += state.T @ grad_logits[:, step].T
        grad_state = (
            grad_next[direction] + grad_logits[:, step].T @ weights.outputs[direction].T
        )
        grad_inputs = grad_gates[direction, :, step]
        grad_inputs[2] = grad_state * update * (1 - candidate**2)
        grad_inputs[1] = grad_inputs[2] * hidden_proj * 2 * reset * (1 - reset)
        grad_inputs[0] = (
            grad_state * (candidate - prev_state) * 2 * update * (1 - update)
        )
        grad_proj = grad_inputs.copy()
        grad_proj[2] *= reset
        grads.recurrent[direction] += prev_state.T @ grad_proj
        grad_via_gates = (grad_proj @ weights.recurrent[direction].swapaxes(1, 2)).sum(
            axis=0
        )
        grad_next[direction] = grad_state * (1 - update) + grad_via_gates
    unique_symbols = np.unique(symbols)
    one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(grad_logits.dtype)
    grads.inputs[:, :, unique_symbols] = one_hot @ grad_gates.reshape(
        2, 3, -1, hidden_size
    )
    return grads


def train(
    weights: Weights, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> Weights:
    """Run one Adam step per ``(symbols, labels)`` batch, using the corresponding learning rate."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for param, grad, m, v in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights
