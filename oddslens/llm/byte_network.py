"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through a 1D
convolution, global max pooling and a small dense layer, and the chunk logits are averaged into the
text's logit. A convolution filter cannot compare two positions, so bytes that repeat a recent
sequence are replaced with a dedicated repeat token.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa

from oddslens.llm.arrays import lengths_to_offsets, concat_ranges
from oddslens.llm.batches import to_utf8_buffer

CHUNK_BYTES = 192
OVERLAP_BYTES = 16
FILTER_BYTES = 4
N_FILTERS = 32
N_HIDDEN = 16

# Pads the single chunk of a short text, which also signals to the network that the text is short.
_PADDING_TOKEN = 256
_REPEAT_TOKEN = 257
_REPEAT_LOOKBACK_BYTES = 20
_CHUNKS_PER_BATCH = 16

_TEXTS_PER_LABEL = 8
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def _mark_repeats(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Convert bytes to tokens, with `_REPEAT_TOKEN` at the start of each repeated 8-byte n-gram.

    An n-gram is repeated if it also occurs within the lookback window in the same text.
    """
    tokens = np.frombuffer(data, np.uint8).astype(np.uint16)
    ngrams = np.ndarray(offsets[-1], "<u8", data, strides=(1,)).copy()
    for lag in range(1, _REPEAT_LOOKBACK_BYTES + 1):
        match_starts = np.flatnonzero(ngrams[lag:] == ngrams[:-lag])
        text_ends = offsets[np.searchsorted(offsets, match_starts, side="right")]
        tokens[match_starts[match_starts + lag + 8 <= text_ends] + lag] = _REPEAT_TOKEN
    return tokens


class _Chunks:
    """Overlapping chunks of a batch of texts. Each text's last chunk is aligned to its end."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_utf8_buffer(texts)
        self._data = _mark_repeats(data + bytes(CHUNK_BYTES), offsets)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // stride) + 1
        text_idx = np.repeat(np.arange(len(texts)), self.counts)
        starts = np.minimum(
            concat_ranges(0, self.counts) * stride, last_starts[text_idx]
        )
        self._starts = offsets[text_idx] + starts
        self._text_ends = offsets[text_idx + 1]

    def __len__(self) -> int:
        return len(self._starts)

    def symbols(self, chunk_slice: slice, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at `positions` in the selected chunks, padding past the end of a text.

        The last axis indexes the chunks.
        """
        positions = positions + self._starts[chunk_slice]
        return np.where(
            positions < self._text_ends[chunk_slice],
            self._data[positions],
            np.intp(_PADDING_TOKEN),
        )

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], dtype=float)
            / self.counts
        )


@dataclass
class ByteNetwork:
    """The network weights. `filters[i, b]` holds each filter's weight for token `b` at offset `i`."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int = 0
    ) -> ByteNetwork:
        """Train on one boolean label per text with Adam. Deterministic for the same input and seed.

        If either class has no examples, the network predicts the smoothed positive rate for every
        text.
        """
        rng = np.random.default_rng(seed)
        initial_weights = [
            rng.normal(0, 0.1, (FILTER_BYTES, _REPEAT_TOKEN + 1, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        ]
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(*weights)
        class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1) if all(map(len, class_indices)) else ():
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_LABEL) for indices in class_indices]
            )
            grads = astuple(network.gradient(texts.take(batch), labels[batch]))
            lr = _LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
            for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
                m += (1 - _MEAN_DECAY) * (grad - m)
                v += (1 - _SQUARE_DECAY) * (grad**2 - v)
                denom = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-6
                param -= lr * (
                    m / (1 - _MEAN_DECAY**step) / denom + _WEIGHT_DECAY * param
                )
        # Training batches were class-balanced, so add the prior log-odds back to the bias.
        network.output_bias += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each non-null text."""
        chunks = _Chunks(texts)
        pooled = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._responses(chunks)]
        )
        return self._verdicts(chunks, self._activations(pooled))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        chunks = _Chunks(texts)
        batch_maxima = [
            (maps.max(axis=0), maps.argmax(axis=0)) for maps in self._responses(chunks)
        ]
        pooled, max_positions = (
            np.concatenate(arrays) for arrays in zip(*batch_maxima)
        )
        activations = self._activations(pooled)
        grad_logits = (self._verdicts(chunks, activations) - labels) / len(labels)
        grad_output = np.repeat(grad_logits / chunks.counts, chunks.counts)
        grad_hidden = grad_output[:, None] * self.output * (1 - activations**2)
        grad_pooled = self.hidden @ grad_hidden.T

        # Max pooling propagates the gradient only to the tokens in each filter's argmax window.
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad in enumerate(grad_filters):
            tokens = chunks.symbols(slice(None), max_positions.T + offset)
            flat_indices = tokens * N_FILTERS + np.arange(N_FILTERS)[:, None]
            np.add.at(grad.reshape(-1), flat_indices.ravel(), grad_pooled.ravel())
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ activations,
            grad_output.sum(keepdims=True),
        )

    def _responses(self, chunks: _Chunks):
        """Yield feature maps of shape (position, chunk, filter), one batch of chunks at a time."""
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            chunk_slice = slice(start, start + _CHUNKS_PER_BATCH)
            tokens = chunks.symbols(chunk_slice, np.arange(CHUNK_BYTES)[:, None])
            feature_maps = self.filters[0].take(tokens[:n_positions], axis=0)
            for offset in range(1, FILTER_BYTES):
                feature_maps += self.filters[offset].take(
                    tokens[offset : offset + n_positions], axis=0
                )
            yield feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        # Use double precision so that a text's score does not depend on its position in the batch.
        return np.tanh(pooled.astype(float) @ self.hidden + self.hidden_bias)

    def _verdicts(self, chunks: _Chunks, activations: np.ndarray) -> np.ndarray:
        logits = chunks.mean_per_text(activations @ self.output) + self.output_bias
        return 0.5 + 0.5 * np.tanh(logits / 2)
