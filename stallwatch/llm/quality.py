"""Quality scoring with k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of hashed terms: its words and symbol runs, their shapes, and a count of repeated
phrases. The top singular vectors of the training TF-IDF matrix (Deerwester et al., 1990) project the terms to a
low-dimensional vector, which is compared with every training example.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch.llm.examples import SampleLimit, binary_labels, sample_examples
from stallwatch.llm.text import (
    Words,
    classify_bytes,
    concat_bytes,
    mix64,
    sanitize_text,
)
from stallwatch.llm.workers import offsets_to_run_ids, slices, with_computed_columns

# Term 0 counts repeated phrases, the other terms below _SHAPE_TERMS count word shapes, and words hash to the rest.
_TERMS = 2048
_SHAPE_TERMS = 64
_TEXT_BATCH_SIZE = 128
_POWER_ITERATIONS = 6


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pa.Array) -> tuple[np.ndarray]:
        terms = term_weights(texts)
        scores = np.where(
            terms.any(axis=1), (self.labels.sum() + 1) / (len(self.labels) + 2), 0
        )
        if len(self.labels):
            cosines = _l2_normalize(terms @ self.projection) @ self.examples.T
            kth = max(len(self.labels) - self.neighbours, 0)
            text_ids, neighbour_ids = np.nonzero(
                cosines >= np.partition(cosines, kth, axis=1)[:, kth, None] - 1e-12
            )
            weights = cosines[text_ids, neighbour_ids].clip(0)
            total = np.bincount(text_ids, weights, len(texts))
            np.divide(
                np.bincount(text_ids, weights * self.labels[neighbour_ids], len(texts)),
                total,
                scores,
                where=total > 0,
            )
        return (scores.round(9),)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a latent space to full texts labelled by ``labels.quality``, sampled up to ``limit``, and embed them in it.

    Null labels and labels without a matching document are ignored. The model stores at most ``limit.rows`` vectors.
    """
    texts, example_labels = sample_examples(
        docs, binary_labels(labels, "quality"), limit
    )
    batches = [texts[chunk] for chunk in slices(texts)]
    doc_frequencies = sum(
        (np.count_nonzero(term_weights(batch), axis=0) for batch in batches),
        np.zeros(_TERMS),
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + doc_frequencies))
    gram = np.zeros((_TERMS, _TERMS), np.float32)
    for batch in batches:
        tfidf = _l2_normalize(term_weights(batch) * idf).astype(np.float32)
        gram += tfidf.T @ tfidf
    projection = idf[:, None] * _top_eigenspace_basis(gram, dimensions)
    examples = np.vstack(
        [
            np.empty((0, dimensions)),
            *(latent_vectors(batch, projection) for batch in batches),
        ]
    )
    return QualityModel(projection, examples, example_labels, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``: the cosine-weighted mean label of the examples nearest to the full ``text``.

    The search is exact, comparing batches of texts with all examples, and includes ties with the k-th neighbour.
    Null or blank texts score 0. A text with no similar example falls back to the smoothed fraction of positive
    examples, which is 0.5 for an empty training set. Does not shuffle.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        model.vote,
        "quality_score double",
        max_rows=_TEXT_BATCH_SIZE,
    )


def latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    return _l2_normalize(term_weights(texts) @ projection)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term count, with one row per text."""
    data, offsets = concat_bytes(texts)
    kinds = classify_bytes(data)
    words = Words.find(data, offsets, kinds)
    hashes = words.hashes()
    text_ids = offsets_to_run_ids(words.offsets)

    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    case_flags = 2 * is_upper[words.starts] + is_upper[words.starts + words.lengths - 1]
    shapes = (
        16 * kinds[words.starts] + 4 * case_flags + np.minimum(words.lengths // 3, 3)
    )
    trigrams = (
        mix64(mix64(hashes[:-2] + text_ids[2:].astype(np.uint64)) + hashes[1:-1])
        + hashes[2:]
    )
    within_text = text_ids[:-2] == text_ids[2:]
    repeat_text_ids = text_ids[2:][within_text][
        pd.Index(trigrams[within_text]).duplicated()
    ]

    word_terms = _SHAPE_TERMS + (hashes % (_TERMS - _SHAPE_TERMS)).astype(np.int64)
    flat_indices = np.concatenate(
        [
            repeat_text_ids * _TERMS,
            text_ids * _TERMS + shapes,
            text_ids * _TERMS + word_terms,
        ]
    )
    return np.sqrt(np.bincount(flat_indices, minlength=len(texts) * _TERMS)).reshape(
        len(texts), _TERMS
    )


def _top_eigenspace_basis(gram: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute an orthonormal basis of the dominant eigenspace using subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (len(gram), 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(gram @ basis).Q
    return basis @ np.linalg.eigh(basis.T @ gram @ basis).eigenvectors[:, -dimensions:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
