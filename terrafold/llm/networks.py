"""Bidirectional recurrent layers and the Adam optimiser, implemented in NumPy.

Each forward pass returns its output together with a closure that backpropagates gradients through it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize normally distributed weights, scaled by 1 / sqrt(fan-in) to preserve activation variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2:][0])).astype(np.float32)


def recurrent_weights(
    rng: np.random.Generator, num_gates: int, input_size: int, hidden_size: int
) -> Weights:
    """Initialize `feed` (input-to-hidden, plus bias) and `recall` (hidden-to-hidden) weights per gate and direction."""
    return {
        "feed": random_weights(rng, num_gates, 2, input_size + 1, hidden_size),
        "recall": random_weights(rng, num_gates, 2, hidden_size, hidden_size),
    }


def gru_cell(
    fed: np.ndarray, recalled: np.ndarray, state: np.ndarray, memory: np.ndarray
) -> tuple:
    """Run one GRU step (Cho et al., 2014). Uses three gates and passes the cell state `memory` through unchanged."""
    reset, update = sigmoid(fed[:2] + recalled[:2])
    candidate = np.tanh(fed[2] + reset * recalled[2])

    def backward(d_state, d_memory):
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * recalled[2] * reset * (1 - reset)
        d_ih = np.stack([d_reset, d_update, d_candidate])
        d_hh = np.stack([d_reset, d_update, d_candidate * reset])
        return d_ih, d_hh, d_state * (1 - update), d_memory

    return state + update * (candidate - state), memory, backward


def lstm_cell(
    fed: np.ndarray, recalled: np.ndarray, state: np.ndarray, memory: np.ndarray
) -> tuple:
    """Run one LSTM step (Hochreiter and Schmidhuber, 1997). Uses four gates; `memory` is the cell state."""
    preact = fed + recalled
    gates = sigmoid(preact[:3])
    candidate = np.tanh(preact[3])
    input_gate, forget_gate, output_gate = gates
    new_memory = forget_gate * memory + input_gate * candidate
    tanh_memory = np.tanh(new_memory)

    def backward(d_state, d_memory):
        d_memory = d_memory + d_state * output_gate * (1 - tanh_memory**2)
        d_preact = np.stack(
            [
                d_memory * candidate,
                d_memory * memory,
                d_state * tanh_memory,
                d_memory * input_gate,
            ]
        )
        d_preact[:3] *= gates * (1 - gates)
        d_preact[3] *= 1 - candidate**2
        return d_preact, d_preact, 0.0, d_memory * forget_gate

    return output_gate * tanh_memory, new_memory, backward


def bidirectional(
    cell: Callable,
    weights: Weights,
    inputs: np.ndarray,
    lengths: np.ndarray,
    learning: bool,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run a bidirectional recurrent layer. Arrays have shape (time, batch, feature), right-padded beyond `lengths`.

    Returns the concatenated hidden states of both directions and a backward function. If `learning` is true, that
    function maps the output gradient, which must be zero at padded positions, to weight and input gradients.
    """
    w_ih, w_hh = weights["feed"], weights["recall"]
    steps, batch_size, _ = inputs.shape
    # Reverse each sequence within its own length, so that padding comes last in both directions.
    step = np.arange(steps)[:, None]
    reverse_indices = np.where(
        step < lengths, lengths - 1 - step, step
    ) * batch_size + np.arange(batch_size)

    def reverse_sequences(values: np.ndarray) -> np.ndarray:
        return values.reshape(steps * batch_size, -1).take(reverse_indices, axis=0)

    inputs_with_bias = np.concatenate([inputs, np.ones_like(inputs[..., :1])], axis=-1)
    bi_inputs = np.stack([inputs_with_bias, reverse_sequences(inputs_with_bias)])
    states = np.empty((2, steps, batch_size, w_hh.shape[-1]), inputs.dtype)
    state = memory = np.zeros_like(states[:, 0])
    tape = []
    for t in range(steps):
        prev_state = state
        state, memory, cell_backward = cell(
            bi_inputs[:, t] @ w_ih, prev_state @ w_hh, prev_state, memory
        )
        states[:, t] = state
        if learning:
            tape.append((prev_state, cell_backward))

    def backward(d_outputs: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_forward, d_reverse = np.split(d_outputs, 2, axis=-1)
        d_states = np.stack([d_forward, reverse_sequences(d_reverse)])
        d_bi_inputs = np.empty_like(bi_inputs)
        d_w_ih = np.zeros_like(w_ih)
        d_w_hh = np.zeros_like(w_hh)
        d_state = 0.0
        d_memory = 0.0
        for t, (prev_state, cell_backward) in reversed(list(enumerate(tape))):
            d_ih, d_hh, d_state, d_memory = cell_backward(
                d_states[:, t] + d_state, d_memory
            )
            d_state = d_state + (d_hh @ w_hh.mT).sum(axis=0)
            d_bi_inputs[:, t] = (d_ih @ w_ih.mT).sum(axis=0)
            d_w_ih += bi_inputs[:, t].mT @ d_ih
            d_w_hh += prev_state.mT @ d_hh
        return {"feed": d_w_ih, "recall": d_w_hh}, (
            d_bi_inputs[0] + reverse_sequences(d_bi_inputs[1])
        )[..., :-1]

    return np.concatenate([states[0], reverse_sequences(states[1])], axis=-1), backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over `steps`.

    `decay` is the decoupled weight decay coefficient, scaled by the learning rate at each step (as in AdamW).
    """

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._done = 0
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to the weights in place."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        bias_correction = (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, param in self._weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            param -= rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-6)
                + self._decay * param
            )
