"""A small convolutional network over hashed words, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).

Each word vector is the sum of two embeddings, looked up by the hashes of the word and its stem. Convolutions of several
widths are followed by max pooling and a logistic output layer, so a few words determine the prediction regardless of
text length. Keeping the top k activations per filter (k-max pooling, Kalchbrenner et al., 2014) lets the network
distinguish sustained abuse from the single ambiguous word that any long text is likely to contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stallwatch.llm.text import DIGIT, LETTER, Words, classify_bytes, concat_bytes
from stallwatch.llm.workers import lengths_to_offsets, offsets_to_run_ids, slices

_STEM_BYTES = 5
_UNKNOWN = -1


@dataclass(frozen=True)
class NetworkSettings:
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks_per_filter: int = 2
    dimensions: int = 8
    max_embeddings: int = 1 << 17
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.1
    seed: int = 0


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit word and stem hashes of each lowercased alphanumeric word, and the per-text offsets."""
    data, offsets = concat_bytes(pc.utf8_lower(texts))
    byte_classes = classify_bytes(data)
    words = Words.find(
        data, offsets, (byte_classes == LETTER) | (byte_classes == DIGIT)
    )
    return (
        np.column_stack([words.hashes(), words.hashes(_STEM_BYTES) >> 32]).astype(
            np.uint32
        ),
        words.offsets,
    )


class ConvNet:
    """CNN text classifier. Only buckets seen in training have an embedding; all others map to a final row of zeros.

    This allows a hash space large enough that benign words rarely collide with predictive ones. Max pooling is very
    sensitive to such collisions.
    """

    def __init__(
        self, buckets: np.ndarray, log_odds: np.ndarray, settings: NetworkSettings
    ):
        """Initialize the weights to detect words with high ``log_odds``, since max pooling gives sparse gradients."""
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.buckets = pd.Index(buckets)
        self.span = max(settings.widths)
        # Narrower filters are zero-padded to the maximum width, and this mask keeps the padding at zero.
        self.in_filter = (np.arange(self.span) < widths[:, None])[:, :, None]

        embeddings = rng.normal(0, 0.02, (len(buckets) + 1, settings.dimensions))
        embeddings[:-1, 0], embeddings[_UNKNOWN] = log_odds, 0
        filters = rng.normal(0, 0.1, (len(widths), self.span, settings.dimensions))
        filters[:, 0, 0] += 0.5
        self.embeddings, self.filters = embeddings.astype(np.float32), (
            filters * self.in_filter
        ).astype(np.float32)
        self.filter_biases = -rng.uniform(0, 0.5, len(widths)).astype(np.float32)
        self.weights = np.ones((settings.peaks_per_filter, len(widths)), np.float32)
        self.weights /= self.weights.size
        self.bias = np.full(1, -2, np.float32)

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray]:
        buckets, offsets = word_buckets(texts)
        _, activations, ranges = self._respond(self.rows_of(buckets), offsets)
        _, top_values = self._pool(activations, ranges)
        return (
            np.where(np.diff(offsets) > 0, self._decide(top_values)[1], 0)
            .astype(float)
            .round(6),
        )

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self.buckets.get_indexer(buckets.ravel())
            .astype(np.int32)
            .reshape(buckets.shape)
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return the gradients of the summed log loss as (row indices, gradient) pairs, keyed by parameter name."""
        rows, activations, ranges = self._respond(
            np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
        )
        top_indices, top_values = self._pool(activations, ranges)
        pooled, probabilities = self._decide(top_values)
        errors = probabilities - labels
        pooled_grads = errors[:, None, None] * self.weights * (pooled > 0)

        windows = rows[top_indices[..., None] + np.arange(self.span)]
        filter_grads = (
            np.einsum(
                "tkf,tkfwd->fwd", pooled_grads, self.embeddings[windows].sum(axis=-2)
            )
            * self.in_filter
        )
        unique_rows, inverse = np.unique(windows, return_inverse=True)
        embedding_grads = np.zeros((len(unique_rows), self.embeddings.shape[1]))
        np.add.at(
            embedding_grads,
            inverse,
            (pooled_grads[..., None, None] * self.filters)[..., None, :],
        )
        return {
            "embeddings": (
                unique_rows[unique_rows != _UNKNOWN],
                embedding_grads[unique_rows != _UNKNOWN],
            ),
            "filters": (..., filter_grads),
            "filter_biases": (..., pooled_grads.sum(axis=(0, 1))),
            "weights": (..., np.tensordot(errors, pooled, 1)),
            "bias": (..., errors.sum(keepdims=True)),
        }

    def _respond(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convolve the texts, padded so no filter spans two. Return the padded rows, activations and text ranges."""
        pad_offsets = self.span * np.arange(len(offsets))
        padded = np.full(
            (len(rows) + pad_offsets[-1] + self.span, 2), _UNKNOWN, np.int32
        )
        padded[np.arange(len(rows)) + pad_offsets[offsets_to_run_ids(offsets)]] = rows
        vectors = self.embeddings.take(padded[:, 0], axis=0) + self.embeddings.take(
            padded[:, 1], axis=0
        )
        n_windows = len(padded) - self.span + 1
        windows = np.hstack(
            [vectors[shift : shift + n_windows] for shift in range(self.span)]
        )
        starts = (offsets + pad_offsets)[:-1]
        ranges = np.column_stack([starts, starts + np.maximum(np.diff(offsets), 1)])
        return padded, self.filters.reshape(len(self.filters), -1) @ windows.T, ranges

    def _pool(
        self, activations: np.ndarray, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return k-max pooling indices and values by (text, rank, filter). Sets selected entries to -inf in place."""
        filters = np.arange(len(activations))
        indices = []
        values = []
        for _ in self.weights:
            max_indices = ranges[:, :1] + [
                activations[:, start:stop].argmax(axis=1)
                for start, stop in ranges.tolist()
            ]
            indices.append(max_indices)
            values.append(activations[filters, max_indices])
            activations[filters, max_indices] = -np.inf
        return np.stack(indices, axis=1), np.stack(values, axis=1)

    def _decide(self, top_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(top_values.astype(float) + self.filter_biases, 0)
        return pooled, 0.5 + 0.5 * np.tanh(
            (np.tensordot(pooled, self.weights) + self.bias) / 2
        )


def train(texts: pa.Array, labels: np.ndarray, settings: NetworkSettings) -> ConvNet:
    """Fit a network with AdaGrad."""
    examples = []
    for chunk in slices(texts):
        buckets, offsets = word_buckets(texts[chunk])
        examples += np.split(buckets, offsets[1:-1])
    network = ConvNet(
        *_build_vocabulary(examples, labels, settings.max_embeddings), settings
    )
    if not examples:
        return network
    for idx, buckets in enumerate(examples):
        examples[idx] = network.rows_of(buckets)

    rng = np.random.default_rng(settings.seed)
    squared_grad_sums: dict[str, np.ndarray] = {}
    for _ in range(
        max(settings.min_steps, settings.epochs * len(examples) // settings.batch_size)
    ):
        batch = rng.integers(len(examples), size=settings.batch_size)
        for name, (rows, gradient) in network.gradients(
            [examples[i] for i in batch], labels[batch]
        ).items():
            parameter = getattr(network, name)
            if name not in squared_grad_sums:
                squared_grad_sums[name] = np.ones_like(parameter)
            squared_grad_sums[name][rows] += gradient**2
            parameter[rows] -= (
                settings.learning_rate
                * gradient
                / np.sqrt(squared_grad_sums[name][rows])
            )
    return network


def _build_vocabulary(
    examples: list[np.ndarray], labels: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent buckets found in 2+ texts, with their log odds ratios for label 1 clipped at zero."""

    def count_doc_freqs(docs: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate([np.empty(0, np.uint32), *map(np.unique, docs)]),
            return_counts=True,
        )

    buckets, doc_freqs = count_doc_freqs(examples)
    positive_buckets, counts = count_doc_freqs(compress(examples, labels))
    positive_freqs = np.bincount(
        np.searchsorted(buckets, positive_buckets), counts, len(buckets)
    )
    top_indices = np.argsort(-doc_freqs, kind="stable")[
        : min(max_size, np.count_nonzero(doc_freqs > 1))
    ]
    buckets = buckets[top_indices]
    doc_freqs = doc_freqs[top_indices]
    positive_freqs = positive_freqs[top_indices]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    # Smooth the log odds ratio with pseudocounts proportional to the class prior.
    odds = (positive_freqs + 1 / (1 - prior)) / (doc_freqs - positive_freqs + 1 / prior)
    return buckets, np.log(odds * (1 - prior) / prior).clip(0)
