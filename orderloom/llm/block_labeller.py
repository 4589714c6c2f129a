"""A bidirectional LSTM that labels a page's blocks, based on Leonhardt, Anand and Khosla (WWW 2020).

Each block is represented by the mean embeddings of its hashed tag path and hashed words, plus a few
numeric features. Forward and backward LSTMs give each prediction the context of the whole page.
Pages are stored as packed sequences (time-major, longest first), so no padding is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)

NUM_BUCKETS = 1 << 11
_EMBEDDING, _HIDDEN = 8, 24
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.01
# Fraction of blocks whose path or words are masked in training, so the model also learns context.
_DROPOUT = {"paths": 0.1, "words": 0.5}


class Bags(NamedTuple):
    """Bags of hashed features: flattened bucket indices and the number of indices per block."""

    buckets: np.ndarray
    counts: np.ndarray

    def take(self, block_indices: np.ndarray) -> "Bags":
        """Return the bags for the given blocks."""
        indices = concat_ranges(
            lengths_to_offsets(self.counts)[block_indices], self.counts[block_indices]
        )
        return Bags(self.buckets[indices], self.counts[block_indices])


class Sequences(NamedTuple):
    """Block features for a batch of pages, concatenated in page order."""

    lengths: np.ndarray
    paths: Bags
    words: Bags
    measures: np.ndarray

    def take(self, page_indices: np.ndarray) -> tuple["Sequences", np.ndarray]:
        """Return the selected pages and the indices of their blocks."""
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[page_indices], self.lengths[page_indices]
        )
        features = (
            self.paths.take(indices),
            self.words.take(indices),
            self.measures[indices],
        )
        return Sequences(self.lengths[page_indices], *features), indices


class BlockLabeller:
    """BiLSTM block classifier. The first axis of the recurrent weights is the direction."""

    def __init__(self, num_features: int, seed: int = 0, dtype: type = np.float32):
        self._random = np.random.default_rng(seed)

        def init_weights(*shape: int, scale: float | None = None) -> np.ndarray:
            return self._random.normal(0, scale or shape[-2] ** -0.5, shape).astype(
                dtype
            )

        self.weights = {
            "paths": init_weights(NUM_BUCKETS, _EMBEDDING, scale=0.01),
            "words": init_weights(NUM_BUCKETS, _EMBEDDING, scale=0.01),
            "input": init_weights(2 * _EMBEDDING + num_features, _HIDDEN),
            "input_bias": np.zeros(_HIDDEN, dtype),
            "gates": init_weights(2, _HIDDEN, 4 * _HIDDEN),
            "recurrent": init_weights(2, _HIDDEN, 4 * _HIDDEN),
            "gate_bias": np.zeros((2, 1, 4 * _HIDDEN), dtype),
            "output": init_weights(3 * _HIDDEN, scale=0.1),
            "output_bias": np.zeros(1, dtype),
        }

    def predict(self, pages: Sequences) -> np.ndarray:
        """Return the probability that each block is main text."""
        return self._forward(pages)[0]

    def fit(self, pages: Sequences, labels: np.ndarray, steps: int) -> None:
        """Train with Adam. Labels are 1 for main text, 0 for boilerplate and NaN if unknown."""
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        non_empty = np.flatnonzero(pages.lengths)
        # Bucket pages by length to reduce the number of LSTM time steps per batch.
        by_length = non_empty[np.argsort(pages.lengths[non_empty], kind="stable")]
        length_buckets = np.array_split(by_length, min(4, len(non_empty)))
        for step in range(1, steps + 1):
            page_indices = self._random.choice(
                length_buckets[step % len(length_buckets)], _PAGES_PER_STEP
            )
            batch, block_indices = pages.take(page_indices)
            lr = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in self.gradients(
                batch, labels[block_indices], dropout=True
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= (
                    lr * first_moment / (np.sqrt(second_moment) + 1e-5)
                )

    def gradients(
        self, pages: Sequences, labels: np.ndarray, dropout: bool = False
    ) -> dict:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        w = self.weights
        cache = []
        probs, (bag_scales, inputs, order, step_offsets, outputs) = self._forward(
            pages, dropout, cache
        )
        d_logits = (np.nan_to_num(probs - labels) / len(labels)).astype(probs.dtype)
        d_block, *d_states = np.split(d_logits[:, None] * w["output"], 3, axis=1)
        d_states = np.stack([d_state[rows] for d_state, rows in zip(d_states, order)])
        d_gates, d_recurrent = self._recur_back(d_states, step_offsets, cache)

        blocks = outputs[:, :_HIDDEN]
        for rows, d_packed in zip(order, d_gates @ w["gates"].mT):
            d_block[rows] += d_packed
        d_block = d_block * (1 - blocks**2)
        grads = {
            "output": d_logits @ outputs,
            "output_bias": d_logits.sum(keepdims=True),
            "gates": blocks[order].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "input": inputs.T @ d_block,
            "input_bias": d_block.sum(axis=0),
        }
        d_means = np.split(d_block @ w["input"][: 2 * _EMBEDDING].T, 2, axis=1)
        for (name, scale), d_mean in zip(bag_scales.items(), d_means):
            buckets, counts = getattr(pages, name)
            d_embeddings = np.repeat((d_mean * scale).T, counts, axis=1)
            grads[name] = np.stack(
                [np.bincount(buckets, grad, NUM_BUCKETS) for grad in d_embeddings],
                axis=1,
            )
        return grads

    def _forward(
        self, pages: Sequences, dropout: bool = False, cache: list | None = None
    ) -> tuple[np.ndarray, tuple]:
        w, bag_scales, means = self.weights, {}, []
        for name in ("paths", "words"):
            buckets, counts = getattr(pages, name)
            keep_mask = (
                self._random.random(len(counts)) >= _DROPOUT[name] if dropout else 1
            )
            bag_scales[name] = (keep_mask / np.maximum(counts, 1)).astype(
                w[name].dtype
            )[:, None]
            means.append(
                row_sums(w[name].take(buckets, axis=0), lengths_to_offsets(counts))
                * bag_scales[name]
            )
        inputs = np.hstack([*means, pages.measures])
        blocks = np.tanh(inputs @ w["input"] + w["input_bias"])

        order, step_offsets = _pack_sequences(pages.lengths)
        states = self._recur(
            blocks[order] @ w["gates"] + w["gate_bias"], step_offsets, cache
        )
        unpacked = [packed[np.argsort(rows)] for packed, rows in zip(states, order)]
        outputs = np.hstack([blocks, *unpacked])
        probs = _sigmoid(outputs @ w["output"] + w["output_bias"])
        return probs, (bag_scales, inputs, order, step_offsets, outputs)

    def _recur(
        self, gate_inputs: np.ndarray, step_offsets: Sequence[int], cache: list | None
    ) -> np.ndarray:
        """Return packed hidden states for both directions, saving activations to ``cache`` if given."""
        states = np.empty_like(gate_inputs[..., :_HIDDEN])
        state = cell = np.zeros_like(states[:, : max(np.diff(step_offsets), default=0)])
        for start, end in zip(step_offsets, step_offsets[1:]):
            prev_state = state[:, : end - start]
            prev_cell = cell[:, : end - start]
            gates = gate_inputs[:, start:end] + prev_state @ self.weights["recurrent"]
            candidate = np.tanh(gates[..., :_HIDDEN])
            input_gate, forget_gate, output_gate = _split_gates(
                _sigmoid(gates[..., _HIDDEN:])
            )
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[:, start:end] = state = output_gate * tanh_cell
            if cache is not None:
                cache.append(
                    (
                        prev_state,
                        prev_cell,
                        candidate,
                        input_gate,
                        forget_gate,
                        output_gate,
                        tanh_cell,
                    )
                )
        return states

    def _recur_back(
        self, d_states: np.ndarray, step_offsets: Sequence[int], cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the gates at each time step and of the recurrent weights."""
        d_gates = np.empty((*d_states.shape[:2], 4 * _HIDDEN), d_states.dtype)
        d_next_state, d_next_cell = np.zeros(
            (2, 2, step_offsets[1], _HIDDEN), d_states.dtype
        )
        for start, end, activations in reversed(
            list(zip(step_offsets, step_offsets[1:], cache))
        ):
            _, prev_cell, candidate, input_gate, forget_gate, output_gate, tanh_cell = (
                activations
            )
            d_state = d_states[:, start:end] + d_next_state[:, : end - start]
            d_cell = d_next_cell[:, : end - start] + d_state * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * input_gate * (1 - candidate**2),
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
            ]
            np.concatenate(gate_grads, axis=-1, out=d_gates[:, start:end])
            d_next_state[:, : end - start] = (
                d_gates[:, start:end] @ self.weights["recurrent"].mT
            )
            d_next_cell[:, : end - start] = d_cell * forget_gate
        prev_states = np.concatenate([activations[0] for activations in cache], axis=1)
        return d_gates, prev_states.mT @ d_gates


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the packed block order for each direction and the offsets of the time steps."""
    pages = np.argsort(-lengths, kind="stable")
    page = pages[row_indices(lengths[pages])]
    step = concat_ranges(0, lengths[pages])
    by_step = np.argsort(step, kind="stable")
    page_offsets = lengths_to_offsets(lengths)
    order = np.stack([page_offsets[page] + step, page_offsets[page + 1] - 1 - step])
    return order[:, by_step], lengths_to_offsets(np.bincount(step)).tolist()


def _split_gates(values: np.ndarray) -> tuple[np.ndarray, ...]:
    return values[..., :_HIDDEN], values[..., _HIDDEN:-_HIDDEN], values[..., -_HIDDEN:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
