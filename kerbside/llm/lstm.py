"""A bidirectional LSTM in NumPy that outputs one logit per sequence item."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbside.llm.arrays import lengths_to_offsets, parent_indices, slice_by_weight

_ITEMS_PER_STEP = 1_024
_MAX_GRADIENT = 1.0
_WEIGHT_DECAY = 0.3


class _Schedule(NamedTuple):
    """Packed sequence layout: time-major and longest first, so each step is one unpadded slice.

    `items[direction]` holds the item indices in packed order; `steps` has one slice per time step.
    """

    items: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, offsets: np.ndarray) -> "_Schedule":
        sequence_ids = parent_indices(offsets)
        time_steps = np.arange(offsets[-1]) - offsets[sequence_ids]
        forward_order = np.lexsort(
            (sequence_ids, -np.diff(offsets)[sequence_ids], time_steps)
        )
        backward_order = (offsets[sequence_ids + 1] - 1 - time_steps)[forward_order]
        step_offsets = lengths_to_offsets(np.bincount(time_steps)).tolist()
        return cls(
            np.stack([forward_order, backward_order]),
            list(map(slice, step_offsets, step_offsets[1:])),
        )


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for backpropagation. Axis 0 is the direction."""

    schedule: _Schedule
    embedded: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cells_before: np.ndarray
    squashed: np.ndarray
    outputs: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense ReLU layer, one LSTM per direction, and a linear output layer over both.

    Features must include a constant, which serves as the dense layer's bias. Gate columns are
    ordered input, forget, output, candidate.
    """

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray

    @classmethod
    def random(
        cls, num_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, (2 * hidden_size) ** -0.5, shape).astype(np.float32)

        gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden_size), (2, 1, 1))
        return cls(
            init_weights(num_features, hidden_size),
            init_weights(2, 2 * hidden_size, 4 * hidden_size),
            gate_bias,
            init_weights(2, hidden_size, 1),
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.gates, self.gate_bias, self.readout

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per feature row; `offsets` marks the sequence boundaries."""
        return self._forward(features, offsets).logits

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the mean log loss through time; return gradients in `parameters` order."""
        cache = self._forward(features, offsets)
        hidden_size = self.readout.shape[1]
        d_logits = ((_sigmoid(cache.logits) - labels) / len(labels))[
            cache.schedule.items
        ][..., None]
        d_outputs = d_logits * self.readout.mT
        d_gates = np.empty_like(cache.gates)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(offsets) - 1, hidden_size), cache.gates.dtype
        )
        recurrent_weights = np.ascontiguousarray(self.gates[:, hidden_size:].mT)
        for step in reversed(cache.schedule.steps):
            num_active = step.stop - step.start
            cell_tanh = cache.squashed[:, step]
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[:, step]
            )
            d_hidden = d_outputs[:, step] + d_hidden_next[:, :num_active]
            d_cell = (
                d_hidden * output_gate * (1 - cell_tanh**2)
                + d_cell_next[:, :num_active]
            )
            gate_grads = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * cache.cells_before[:, step] * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_gates[:, step] = np.concatenate(gate_grads, axis=2)
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_gates[:, step] @ recurrent_weights,
                d_cell * forget_gate,
            )
        d_embedded = _sum_directions(
            d_gates @ self.gates[:, :hidden_size].mT, cache.schedule
        )
        d_embedded *= cache.embedded > 0
        return [
            features.T @ d_embedded,
            cache.inputs.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            cache.outputs.mT @ d_logits,
        ]

    def _forward(self, features: np.ndarray, offsets: np.ndarray) -> _ForwardCache:
        schedule = _Schedule.of(offsets)
        hidden_size = self.readout.shape[1]
        embedded = np.maximum(features @ self.embedding, 0)
        inputs = np.pad(embedded[schedule.items], ((0, 0), (0, 0), (0, hidden_size)))
        gates = np.empty((2, len(features), 4 * hidden_size), embedded.dtype)
        prev_cells, cell_tanh, outputs = np.empty(
            (3, 2, len(features), hidden_size), embedded.dtype
        )
        hidden = cell = np.zeros((2, len(offsets) - 1, hidden_size), embedded.dtype)
        for step in schedule.steps:
            num_active = step.stop - step.start
            inputs[:, step, hidden_size:], prev_cells[:, step] = (
                hidden[:, :num_active],
                cell[:, :num_active],
            )
            preactivations = inputs[:, step] @ self.gates + self.gate_bias
            gates[:, step, :-hidden_size] = _sigmoid(preactivations[..., :-hidden_size])
            gates[:, step, -hidden_size:] = np.tanh(preactivations[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, step]
            )
            cell = forget_gate * cell[:, :num_active] + input_gate * candidate
            cell_tanh[:, step] = np.tanh(cell)
            outputs[:, step] = hidden = output_gate * cell_tanh[:, step]
        logits = _sum_directions(outputs @ self.readout, schedule)[:, 0]
        return _ForwardCache(
            schedule, embedded, inputs, gates, prev_cells, cell_tanh, outputs, logits
        )


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> BiLstm:
    """Train on feature sequences and 0/1 labels with AdamW, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    examples = sorted(
        examples, key=lambda example: len(example[1]) * rng.uniform(0.5, 1.5)
    )
    lengths = np.array([len(labels) for _, labels in examples])
    batches = list(slice_by_weight(lengths, _ITEMS_PER_STEP))
    model = BiLstm.random(examples[0][0].shape[1], hidden_size, rng)
    moments = [
        np.zeros((2, *weights.shape), np.float32) for weights in model.parameters
    ]

    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_idx in enumerate(batch_order):
        features, labels = map(
            np.concatenate, zip(*examples[batches[batch_idx]], strict=True)
        )
        gradients = model.gradients(
            features, lengths_to_offsets(lengths[batches[batch_idx]]), labels
        )
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            model.parameters, gradients, moments, strict=True
        ):
            gradient = gradient / max(grad_norm / _MAX_GRADIENT, 1)
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                + _WEIGHT_DECAY * weights
            )
            weights -= learning_rate * (1 - step / len(batch_order)) * update
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, gates.shape[1], 4, -1).transpose(2, 0, 1, 3)


def _sum_directions(values: np.ndarray, schedule: _Schedule) -> np.ndarray:
    """Restore the original item order and sum the values of both directions."""
    total = np.zeros_like(values[0])
    for indices, direction_values in zip(schedule.items, values, strict=True):
        total[indices] += direction_values
    return total
