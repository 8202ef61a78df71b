"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Gates and candidate states use the softsign activation x / (1 + |x|), at a quarter of the cost of tanh. Both directions
and all three gates are computed together, so arrays have shape (gate, direction, sequence, unit), or a suffix of it.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_SYMBOLS = PADDING + 1


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Bidirectional GRU weights. Methods take `symbols` of shape (time, sequence), containing bytes or `PADDING`."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> "BiGru":
        shapes = (
            (3, 2 * _SYMBOLS, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1, 1),
        )
        return cls(
            *(
                rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)
                for shape in shapes
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the label probabilities at every position, with shape (label, time, sequence)."""
        state = self._initial_state(symbols)
        states = np.empty((2, len(symbols), *state.shape[1:]), state.dtype)
        for t, inputs in enumerate(_bidirectional_indices(symbols)):
            state = states[:, t] = self._advance(state, inputs).state
        return self._label(states)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "BiGru":
        """Backpropagate the mean per-byte cross-entropy through time, given one label per sequence."""
        inputs = _bidirectional_indices(symbols)
        states = [self._initial_state(symbols)]
        steps = []
        for step_inputs in inputs:
            steps.append(self._advance(states[-1], step_inputs))
            states.append(steps[-1].state)
        states = np.stack(states, axis=1)

        d_logits = self._label(states[:, 1:])
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_output_states = (d_logits_by_direction.swapaxes(1, 2) @ self.output).reshape(
            states[:, 1:].shape
        )
        d_output = d_logits_by_direction @ states[:, 1:].reshape(
            2, -1, states.shape[-1]
        )

        d_inputs = np.empty((len(steps), 3, *states[:, 0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t, step in reversed(list(enumerate(steps))):
            (update, reset), prev_state, d_input = step.gates, states[:, t], d_inputs[t]
            d_state = d_state + d_output_states[:, t]
            d_input[2] = d_state * update * _softsign_slope(step.candidate)
            d_input[0], d_input[1] = (
                d_state * (step.candidate - prev_state),
                d_input[2] * step.recalled,
            )
            d_input[:2] *= _softsign_slope(2 * step.gates - 1) / 2
            d_hidden_proj = d_input.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        d_embedding = np.empty_like(self.embedding)
        for gate, unit in np.ndindex(3, d_embedding.shape[-1]):
            d_embedding[gate, :, unit] = np.bincount(
                inputs.ravel(), d_inputs[:, gate, ..., unit].ravel(), 2 * _SYMBOLS
            )
        return BiGru(
            d_embedding, d_recurrent, d_output, d_logits.sum(axis=(1, 2), keepdims=True)
        )

    def _initial_state(self, symbols: np.ndarray) -> np.ndarray:
        return np.zeros(
            (2, symbols.shape[1], self.recurrent.shape[-1]), self.recurrent.dtype
        )

    def _advance(self, state: np.ndarray, inputs: np.ndarray) -> _StepCache:
        input_proj = self.embedding.take(inputs, axis=1)
        hidden_proj = state @ self.recurrent
        update, reset = gates = 0.5 + 0.5 * _softsign(input_proj[:2] + hidden_proj[:2])
        candidate = _softsign(input_proj[2] + reset * hidden_proj[2])
        return _StepCache(
            gates, hidden_proj[2], candidate, state + update * (candidate - state)
        )

    def _label(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch, units = states.shape
        forward, backward = (
            self.output @ states.reshape(2, -1, units).swapaxes(1, 2)
        ).reshape(2, -1, seq_len, batch)
        logits = forward + backward[:, ::-1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the embedding indices for both directions, with shape (time, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + _SYMBOLS], axis=1, dtype=np.intp)


def _softsign(values: np.ndarray) -> np.ndarray:
    return values / (1 + np.abs(values))


def _softsign_slope(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2
