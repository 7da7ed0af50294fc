"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a random sign
vector. A trigram vector is the element-wise product of its letter vectors, each rotated by its position, and a profile
is the sum of a text's trigram vectors. Random vectors are nearly orthogonal, so the cosine similarity of two profiles
measures their trigram overlap, with a dimensionality that is independent of the alphabet.

Trigrams are weighted by the square root of their count, which keeps one repeated word from dominating a profile.
Weights are rounded up to integers, so sums are exact and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from stallwatch.llm.text import (
    LETTER,
    character_kinds,
    code_points,
    concat_bytes,
    mix64,
    sanitize_text,
)
from stallwatch.llm.workers import (
    Batches,
    as_lists,
    map_batches,
    lengths_to_offsets,
    offsets_to_run_ids,
    slices,
    with_computed_columns,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

# Bits per code point when a trigram is packed into a single integer.
_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and their prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the nearest language and its cosine similarity for each text."""
        profiles = compute_text_profiles(texts, self.prototypes.shape[1])
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        cosines = np.divide(
            profiles @ self.prototypes.T,
            norms,
            np.full(norms.shape, -np.inf),
            where=norms > 0,
        )
        cosines = np.column_stack([np.full(len(texts), -np.inf), cosines])
        labels = pa.array([UNDETERMINED, *self.languages])
        return labels.take(cosines.argmax(axis=1)), cosines.max(axis=1).clip(0, 1)


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype vector per ``lang`` from all trigrams in ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Trigram counts are
    pre-aggregated in each task and shuffled by language and trigram, so a dominant language does not cause skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = map_batches(
        labelled, _count_trigrams, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partials = map_batches(
        totals,
        partial(_bundle_languages, dimensions),
        "lang string, profile array<double>",
    )
    components = (
        partials.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    prototypes = components.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"]
    )
    rows = prototypes.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(
        tuple(row[0] for row in rows),
        np.array([row[1] for row in rows]).reshape(-1, dimensions),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the full ``text``, and ``lang_score``, its cosine similarity (0 to 1).

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty. Ties resolve to
    the language that sorts first. Does not shuffle.
    """
    schema = "lang_pred string, lang_score double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        profiles.predict,
        schema,
        max_size=1 << 18,
        max_rows=_TEXT_BATCH_SIZE,
    )


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one profile row per text. Texts without letters get a zero vector."""
    text_ids, trigrams = _extract_trigrams(texts)
    trigram_ids, vocabulary = pd.factorize(trigrams)
    counts = np.bincount(
        text_ids * len(vocabulary) + trigram_ids, minlength=len(texts) * len(vocabulary)
    )
    return _bundle(
        counts.reshape(len(texts), len(vocabulary)).astype(np.float32),
        vocabulary,
        dimensions,
    )


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a sign vector per code point. Hashing keeps them consistent across tasks without a lookup table."""
    seeds = codes.astype(np.uint64)[:, None] << 32 | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return np.unpackbits(mix64(seeds).view(np.uint8), axis=1).view(np.int8) * 2 - 1


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and packed trigrams, after lowercasing and putting one space around each run of letters."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    codes = code_points(concat_bytes(padded)[0])
    is_letter = character_kinds().take(codes) == LETTER
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = True
    codes = np.where(is_letter, codes, ord(" "))[mask].astype(np.int64)
    text_ids = offsets_to_run_ids(offsets)[mask]
    trigrams = codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:]
    within_text = text_ids[:-2] == text_ids[2:]
    return text_ids[2:][within_text], trigrams[within_text]


def _bundle(counts: np.ndarray, trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Convert a count matrix with one column per trigram into one profile per row."""
    codes = trigrams >> _LETTER_BITS * np.arange(3)[:, None] & (1 << _LETTER_BITS) - 1
    alphabet, letter_ids = np.unique(codes, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    last, middle, first = (np.roll(vectors, shift, axis=1) for shift in range(3))
    weights = np.ceil(np.sqrt(counts))
    profiles = np.zeros((len(counts), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
        trigram_vectors = (
            first[letter_ids[2, chunk]]
            * middle[letter_ids[1, chunk]]
            * last[letter_ids[0, chunk]]
        )
        profiles += weights[:, chunk] @ trigram_vectors.astype(weights.dtype)
    return profiles


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slices(texts):
                trigrams, counts = pc.value_counts(
                    _extract_trigrams(texts[chunk])[1]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )


def _bundle_languages(dimensions: int, batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            [profile] = _bundle(
                rows["count"].to_numpy().astype(float)[None],
                rows["trigram"].to_numpy(),
                dimensions,
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, 1),
                    "profile": as_lists([0, dimensions], profile),
                }
            )
