"""A causal self-attention language model that is small enough to train on a full corpus.

It has one layer and one head, with a learned relative position bias. A softmax over the full
vocabulary would cost hundreds of times more than the rest of the model, so the output is
class-factored: the network predicts the next token's class, and the token's probability within
that class is estimated from corpus counts (Goodman, ICASSP 2001).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clinifeed.llm.batches import sizes_to_offsets

BATCH_WINDOWS = 256
LEARNING_RATE = 0.15

# Logits are clipped to this magnitude, which prevents exp overflow without computing the row max.
_MAX_LOGIT = 30.0


class ModelConfig(NamedTuple):
    """Model dimensions. Each window scores its last ``stride`` tokens; the rest are context."""

    width: int = 16
    classes: int = 32
    window: int = 32
    stride: int = 24


class WindowBatch(NamedTuple):
    """A batch of windows: source text indices, input and target token ids, and the loss mask."""

    owners: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def windows(
    ids: np.ndarray,
    offsets: np.ndarray,
    eos_id: int,
    config: ModelConfig,
    mixed: bool = False,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows that score each token and each text's EOS exactly once.

    Texts are also left-padded with ``eos_id``, so no token attends to another text. For training,
    ``mixed`` shuffles the windows so that batches sample from all the texts instead of a few.
    """
    pad_size = config.window - config.stride + 1
    lengths = np.diff(offsets)
    text_starts = offsets[:-1] + pad_size * np.arange(len(lengths))
    padded = np.full(
        len(ids) + pad_size * len(lengths) + config.stride, eos_id, np.intp
    )
    for dest, start, end in zip(text_starts + pad_size, offsets, offsets[1:]):
        padded[dest : dest + end - start] = ids[start:end]
    window_counts = lengths // config.stride + 1
    text_idx = np.repeat(np.arange(len(lengths)), window_counts)
    positions = (
        np.arange(len(text_idx)) - sizes_to_offsets(window_counts)[text_idx]
    ) * config.stride
    starts = text_starts[text_idx] + positions
    remaining = lengths[text_idx] + 1 - positions
    view = sliding_window_view(padded, config.window + 1)
    order = (
        np.random.default_rng(0).permutation(len(text_idx))
        if mixed
        else np.arange(len(text_idx))
    )
    for start in range(0, len(text_idx), BATCH_WINDOWS):
        batch_idx = order[start : start + BATCH_WINDOWS]
        tokens = view[starts[batch_idx]]
        loss_mask = np.arange(config.stride) < remaining[batch_idx, None]
        yield WindowBatch(
            text_idx[batch_idx], tokens[:, :-1], tokens[:, pad_size:], loss_mask
        )


def assign_token_classes(vocab: list[bytes], num_classes: int) -> np.ndarray:
    """Bucket tokens into lexicographic ranges of roughly equal total frequency.

    Frequency is estimated from merge rank. The EOS token gets its own class.
    """
    order = np.array(sorted(range(len(vocab)), key=vocab.__getitem__))
    cum_freq = np.cumsum(1 / (order + 256))
    token_classes = np.full(len(vocab) + 1, num_classes - 1, np.intp)
    token_classes[order] = np.minimum(
        cum_freq / cum_freq[-1] * (num_classes - 1), num_classes - 2
    )
    return token_classes


def initialize_state(vocab_size: int, config: ModelConfig) -> np.ndarray:
    """Return the initial weight and AdaGrad accumulator matrices, with embedding rows first."""
    num_rows = vocab_size + -(-sum(_dense_sizes(config)) // config.width)
    weights = np.random.default_rng(0).normal(0, 0.1, (num_rows, config.width))
    return np.stack([weights, np.ones_like(weights)]).astype(np.float32)


def _dense_sizes(config: ModelConfig) -> list[int]:
    return [
        config.width**2,
        config.width**2,
        config.width * config.classes,
        config.window,
    ]


class AttentionNetwork:
    """The model's forward and backward passes. ``learn`` updates ``state`` in place."""

    def __init__(
        self, state: np.ndarray, token_classes: np.ndarray, config: ModelConfig
    ):
        self._weights, self._squares = state
        self._class_of = token_classes
        self._shape = config
        self._dense_rows = np.arange(len(token_classes), len(self._weights))
        dense = np.split(
            self._weights[len(token_classes) :].ravel(), np.cumsum(_dense_sizes(config))
        )
        # With one head, the query and key projections are one matrix, as are value and output.
        self._query, self._value, self._readout = (
            m.reshape(config.width, -1) for m in dense[:3]
        )
        self._distance_bias, self._spare = dense[3:]
        distances = np.arange(config.window)[-config.stride :, None] - np.arange(
            config.window
        )
        self._distances = np.maximum(distances, 0)
        self._visible = distances >= 0

    def class_log_probabilities(self, batch: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each target's class."""
        exp_logits = self._forward(batch.inputs)[-1]
        target_exp_logits = exp_logits.ravel()[self._target_cells(batch)]
        return np.log(target_exp_logits / _row_sums(exp_logits)).reshape(
            batch.targets.shape
        )

    def learn(self, batch: WindowBatch) -> None:
        """Apply one sparse AdaGrad step, skipping embeddings of tokens not in the batch."""
        rows, gradient = self.gradient(batch)
        sum_squares = self._squares[rows] + gradient * gradient
        self._squares[rows] = sum_squares
        self._weights[rows] -= LEARNING_RATE * gradient / np.sqrt(sum_squares)

    def gradient(self, batch: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the batch's summed loss as row indices and values."""
        width, _, window, stride = self._shape
        context, keys, residual, queries, attention, attended, hidden, exp_logits = (
            self._forward(batch.inputs)
        )
        loss_mask = batch.counted.ravel().astype(exp_logits.dtype)
        d_logits = np.multiply(
            exp_logits, (loss_mask / _row_sums(exp_logits))[:, None], out=exp_logits
        )
        d_logits.ravel()[self._target_cells(batch)] -= loss_mask
        d_hidden = d_logits @ self._readout.T
        d_attended = d_hidden @ self._value.T
        d_attended_3d = d_attended.reshape(queries.shape)
        d_scores = d_attended_3d @ keys
        d_scores -= _row_sums(d_attended * attended).reshape(-1, stride, 1)
        d_scores *= attention
        d_queries = (d_scores @ context).reshape(-1, width)
        d_context = attention.transpose(0, 2, 1) @ d_attended_3d
        d_context += d_scores.transpose(0, 2, 1) @ queries
        d_context[:, -stride:] += (d_hidden + d_queries @ self._query.T).reshape(
            queries.shape
        )
        d_bias = np.bincount(self._distances.ravel(), d_scores.sum(0).ravel(), window)
        d_projections = (
            residual.T @ d_queries,
            attended.T @ d_hidden,
            hidden.T @ d_logits,
        )
        d_dense = (*d_projections, d_bias, np.zeros_like(self._spare))
        tokens, d_tokens = self._by_token(
            batch.inputs.ravel(), d_context.reshape(-1, width)
        )
        gradient = np.concatenate(
            [d_tokens, *d_dense], axis=None, dtype=exp_logits.dtype
        )
        return np.concatenate([tokens, self._dense_rows]), gradient.reshape(-1, width)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        width, _, _, stride = self._shape
        context = self._weights.take(inputs, axis=0)
        keys = np.ascontiguousarray(context.transpose(0, 2, 1))
        residual = context[:, -stride:].reshape(-1, width)
        queries = (residual @ self._query).reshape(-1, stride, width)
        attention = _clipped_exp(queries @ keys)
        attention *= _clipped_exp(self._distance_bias[self._distances]) * self._visible
        attention /= _row_sums(attention.reshape(len(residual), -1)).reshape(
            -1, stride, 1
        )
        attended = (attention @ context).reshape(-1, width)
        hidden = attended @ self._value
        hidden += residual
        exp_logits = _clipped_exp(hidden @ self._readout)
        return context, keys, residual, queries, attention, attended, hidden, exp_logits

    def _target_cells(self, batch: WindowBatch) -> np.ndarray:
        classes = self._class_of.take(batch.targets).ravel()
        return classes + self._shape.classes * np.arange(len(classes))

    def _by_token(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group vectors by token id and return the distinct ids and their summed vectors."""
        present = np.zeros(len(self._class_of), bool)
        present[ids] = True
        unique_ids = np.flatnonzero(present)
        id_to_group = np.empty(len(present), np.intp)
        id_to_group[unique_ids] = np.arange(len(unique_ids))
        groups = id_to_group[ids]
        return unique_ids, np.stack(
            [np.bincount(groups, column) for column in vectors.T], axis=1
        )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row by multiplying by ones, several times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
