"""A bidirectional LSTM in NumPy that predicts a probability for each element of a sequence.

Arrays are indexed (direction, time, sequence, unit). Both directions are computed in the same step,
with the backward direction reading reversed input.
"""

from collections.abc import Iterable, Sequence

import numpy as np

_PADDED_STEPS_PER_BATCH = 1 << 13


class BiLstm:
    """A single-layer bidirectional LSTM with a sigmoid output layer."""

    def __init__(self, n_inputs: int, n_units: int, seed: int, dtype=np.float32):
        rng = np.random.default_rng(seed)
        bias = np.zeros((2, 1, 1, 4 * n_units))
        bias[..., n_units : 2 * n_units] = -1
        weights = {
            "input": rng.normal(0, 0.05, (2, n_inputs, 4 * n_units)),
            "state": rng.normal(0, 0.05, (2, n_units, 4 * n_units)),
            "bias": bias,
            "output": rng.normal(0, 0.5, (2, 1, 1, n_units)),
            "offset": np.zeros(1),
        }
        self.weights = {name: value.astype(dtype) for name, value in weights.items()}

    def predict(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict per-element probabilities for full sequences, batching them by similar length."""
        results = [np.empty(0)] * len(sequences)
        pending = sorted(
            range(len(sequences)), key=lambda index: -len(sequences[index])
        )
        while pending and (max_length := len(sequences[pending[0]])):
            batch_size = max(1, _PADDED_STEPS_PER_BATCH // max_length)
            batch = [
                i for i in pending[:batch_size] if 2 * len(sequences[i]) >= max_length
            ]
            probs = self._forward(*_pad([sequences[index] for index in batch]))[0]
            for column, index in enumerate(batch):
                results[index] = probs[: len(sequences[index]), column]
            pending = pending[len(batch) :]
        return results

    def fit(
        self, batches: Iterable[Sequence[tuple]], steps: int, lr: float = 0.03
    ) -> None:
        """Train with Adam and learning rate decay, one step per batch of (inputs, labels) pairs."""
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = lr * min(1, 2 * (1 - (step - 1) / steps))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in self.gradients(*zip(*batch)).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> dict:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        inputs, mask = _pad(sequences)
        probs, states, trace = self._forward(inputs, mask, keep_trace=True)
        d_logits = ((probs - _pad(labels)[0]) * mask / mask.sum())[None, :, :, None]
        d_outputs = _reverse_backward_direction(d_logits) * self.weights["output"]
        d_gates = np.empty((*states.shape[:3], 4 * states.shape[3]), states.dtype)
        d_state = d_cell = 0
        for t in reversed(range(len(inputs))):
            i_gate, f_gate, o_gate, candidate, prev_cell, cell_tanh, step_mask = trace[
                t
            ]
            d_state = d_state + d_outputs[:, t]
            d_cell = (d_cell + d_state * o_gate * (1 - cell_tanh**2)) * step_mask
            d_gates[:, t] = np.concatenate(
                [
                    d_cell * candidate * i_gate * (1 - i_gate),
                    d_cell * prev_cell * f_gate * (1 - f_gate),
                    d_state * cell_tanh * o_gate * (1 - o_gate),
                    d_cell * i_gate * (1 - candidate**2),
                ],
                axis=-1,
            )
            d_state = d_gates[:, t] @ self.weights["state"].mT
            d_cell = d_cell * f_gate
        return {
            "input": _flatten_steps(inputs).T
            @ _flatten_steps(_reverse_backward_direction(d_gates)),
            "state": _flatten_steps(states[:, :-1]).mT @ _flatten_steps(d_gates[:, 1:]),
            "bias": d_gates.sum(axis=(1, 2), keepdims=True),
            "output": (d_logits * _reverse_backward_direction(states)).sum(
                axis=(1, 2), keepdims=True
            ),
            "offset": d_logits.sum(),
        }

    def _forward(self, inputs: np.ndarray, mask: np.ndarray, keep_trace: bool = False):
        weights = self.weights
        units = self.weights["state"].shape[1]
        input_proj = (_flatten_steps(inputs) @ weights["input"]).reshape(
            2, *mask.shape, -1
        )
        input_proj = _reverse_backward_direction(input_proj) + weights["bias"]
        masks = np.stack([mask, mask[::-1]])[..., None]
        states = np.empty((2, *mask.shape, units), input_proj.dtype)
        trace = []
        state = cell = np.zeros_like(states[:, 0])
        for t in range(len(inputs)):
            preacts = input_proj[:, t] + state @ weights["state"]
            gates, candidate = _sigmoid(preacts[..., :-units]), np.tanh(
                preacts[..., -units:]
            )
            i_gate, f_gate, o_gate = (
                gates[..., n * units : (n + 1) * units] for n in range(3)
            )
            prev_cell = cell
            cell = (f_gate * cell + i_gate * candidate) * masks[:, t]
            cell_tanh = np.tanh(cell)
            states[:, t] = state = o_gate * cell_tanh
            if keep_trace:
                trace.append(
                    (
                        i_gate,
                        f_gate,
                        o_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                        masks[:, t],
                    )
                )
        logits = (_reverse_backward_direction(states) * weights["output"]).sum(
            axis=(0, 3)
        ) + weights["offset"]
        return _sigmoid(logits), states, trace


def _pad(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad sequences into a time-major batch and return it with a mask of valid steps."""
    shape = (max(map(len, sequences)), len(sequences))
    padded = np.zeros(shape + sequences[0].shape[1:], np.float32)
    mask = np.zeros(shape, np.float32)
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column], mask[: len(sequence), column] = sequence, 1
    return padded, mask


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the time axis of the backward direction."""
    return np.stack([values[0], values[-1, ::-1]])


def _flatten_steps(values: np.ndarray) -> np.ndarray:
    """Merge the time and sequence axes."""
    return values.reshape(*values.shape[:-3], -1, values.shape[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
