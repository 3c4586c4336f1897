"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a
convolution, max pooling and a hidden layer to produce one logit. A text's logit is the mean of its
chunk logits, so length alone does not bias the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rosterfold.llm.batches import expand_run_lengths, unpack_binary
from rosterfold.llm.training import sigmoid

CHUNK_BYTES = 256
# Larger than the filter width, so every window is fully contained in at least one chunk.
OVERLAP_BYTES = 16
_STRIDE = CHUNK_BYTES - OVERLAP_BYTES
_WIDTH = 6
_DIMENSIONS = 8
_FILTERS = 32
_HIDDEN = 32
_PADDING = 256
# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
# Chunk extraction uses about 12 bytes of memory per input byte, so cap the chunks per slice.
_CHUNKS_PER_SLICE = 1024


def count_chunks(texts: pa.BinaryArray) -> np.ndarray:
    """Return the number of chunks per text. An empty text has one chunk."""
    remaining_bytes = np.maximum(np.diff(unpack_binary(texts)[1]) - CHUNK_BYTES, 0)
    return 1 + (remaining_bytes + _STRIDE - 1) // _STRIDE


def extract_chunks(
    texts: pa.BinaryArray, row_indices: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Extract one chunk for each pair of row index and chunk index.

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """
    data, offsets = unpack_binary(texts)
    text_starts = offsets[row_indices]
    text_ends = offsets[row_indices + 1]
    chunk_starts = np.maximum(
        np.minimum(text_starts + chunk_indices * _STRIDE, text_ends - CHUNK_BYTES),
        text_starts,
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_BYTES)
    byte_values = data.take(positions, mode="clip") if len(data) else 0
    return np.where(positions < text_ends[:, None], byte_values, np.uint16(_PADDING))


class ByteCnn(NamedTuple):
    """Network parameters. Also used to hold their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialize a network with random filters that predicts 0.5 for every text."""
        parameters = (
            rng.normal(0, 0.5, (_PADDING + 1, _DIMENSIONS)),
            rng.normal(
                0, (_WIDTH * _DIMENSIONS) ** -0.5, (_FILTERS, _WIDTH * _DIMENSIONS)
            ),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.zeros(1),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of convolution feature maps with shape ``(chunk, filter, position)``."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            embedded = self.embedding.take(
                chunks[start : start + _CHUNKS_PER_BATCH], axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flat, _WIDTH * _DIMENSIONS, axis=1)[
                :, ::_DIMENSIONS
            ]
            yield self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _combine(
        self, pooled: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text probabilities and per-chunk hidden activations."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = activations @ self.output + self.output_bias
        return (
            sigmoid(np.bincount(row_indices, logits) / np.bincount(row_indices)),
            activations,
        )

    def probabilities(self, texts: pa.BinaryArray) -> np.ndarray:
        """Predict the probability that each text is high quality, using all of its chunks."""
        row_indices, chunk_indices = expand_run_lengths(count_chunks(texts))
        pooled = np.empty((len(row_indices), len(self.filters)), self.filters.dtype)
        for start in range(0, len(row_indices), _CHUNKS_PER_SLICE):
            chunk_slice = slice(start, start + _CHUNKS_PER_SLICE)
            feature_maps = self._responses(
                extract_chunks(
                    texts, row_indices[chunk_slice], chunk_indices[chunk_slice]
                )
            )
            np.concatenate(
                [batch.max(axis=2) for batch in feature_maps], out=pooled[chunk_slice]
            )
        return self._combine(pooled, row_indices)[0]

    def gradients(
        self, chunks: np.ndarray, row_indices: np.ndarray, labels: np.ndarray
    ) -> ByteCnn:
        """Compute mean log-loss gradients, which flow only to windows selected by max pooling."""
        max_indices = np.concatenate(
            [batch.argmax(axis=2) for batch in self._responses(chunks)]
        )
        token_ids = sliding_window_view(chunks, _WIDTH, axis=1)[
            np.arange(len(max_indices))[:, None], max_indices
        ]
        windows = self.embedding.take(token_ids, axis=0).reshape(*max_indices.shape, -1)
        pooled = np.einsum("cfw,fw->cf", windows, self.filters)
        probabilities, activations = self._combine(pooled, row_indices)

        grad_per_text = (
            (probabilities - labels) / len(labels) / np.bincount(row_indices)
        )
        grad_logits = grad_per_text[row_indices].astype(pooled.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Accumulate per token, filter and offset to derive both the embedding and filter gradients.
        taps = self.filters.reshape(-1, _DIMENSIONS)
        flat_indices = token_ids.reshape(len(max_indices), -1).astype(np.intp) * len(
            taps
        ) + np.arange(len(taps))
        shape = len(self.embedding), len(taps)
        grad_per_tap = np.bincount(
            flat_indices.ravel(), grad_pooled.repeat(_WIDTH), np.prod(shape)
        ).reshape(shape)
        return ByteCnn(
            embedding=grad_per_tap @ taps,
            filters=(grad_per_tap.T @ self.embedding).reshape(self.filters.shape),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )
