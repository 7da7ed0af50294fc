"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from stallwatch.llm.text import sanitize_text
from stallwatch.operators.skew import lookup
from stallwatch.scratch import temporary


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and bytes of text to collect to the driver for training."""

    rows: int = 8_000
    size: int = 48 << 20


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring null ids and values other than 0 and 1. Conflicts resolve to 1."""
    raw_labels = labels.select("doc_id", col(column).cast("int").alias("label"))
    valid_labels = raw_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, balanced: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts and their :func:`binary_labels`, up to ``limit``.

    If ``balanced``, each label gets half of the limit. Texts are sampled in hash order, so the result is independent
    of ids and partitioning. Duplicate texts become one example with the majority label. The selection shuffles hashes
    rather than texts.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labelled = lookup(
        texts.select("doc_id", "draw", octet_length("text").alias("size")),
        labels,
        "doc_id",
    )
    deduplicated = labelled.groupBy("draw").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("size").alias("size"),
        F.round(avg("label")).alias("label"),
    )
    with temporary(deduplicated, "examples") as candidates:
        if balanced:
            class_limit = SampleLimit(limit.rows // 2, limit.size // 2)
            selected = _take_within_limit(candidates.filter("label = 0"), class_limit)
            selected = selected.union(
                _take_within_limit(candidates.filter("label = 1"), class_limit)
            )
        else:
            selected = _take_within_limit(candidates, limit)
        sample = (
            texts.join(broadcast(selected), ["doc_id", "draw"])
            .select("draw", "text", "label")
            .distinct()
        )
        sample_table = sample.toArrow().sort_by("draw")
    return sample_table["text"].combine_chunks(), sample_table["label"].to_numpy()


def _take_within_limit(candidates: DataFrame, limit: SampleLimit) -> DataFrame:
    sampled = (
        candidates.filter(col("size") <= limit.size).orderBy("draw").limit(limit.rows)
    )
    sampled = sampled.withColumn(
        "size_so_far", F.sum("size").over(Window.orderBy("draw"))
    )
    return sampled.filter(col("size_so_far") <= limit.size).select(
        "doc_id", "draw", "label"
    )
