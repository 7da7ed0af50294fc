"""Shared vector search utilities: input validation, bounded-size blocks and top-k merging.

Both searches take tables with an integer ``vec_id`` and an ``embedding``, and ignore other columns. A row is excluded
if its ID or vector is null, a component is null or non-finite, or its dimension differs from the most common one among
the candidates. Rows with the same ID are treated as one item, scored by its best-matching vector. Self-matches are
excluded, and ties go to the smaller ID.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from stallwatch.executors import ship_library
from stallwatch.llm.workers import (
    Batches,
    as_lists,
    map_batches,
    positions_in_runs,
    run_offsets,
)

# Conservative bound on the floating-point error in an inner product of unit vectors.
ROUNDING_TOLERANCE = 1e-9

_MAX_BATCH_SCORES = 1 << 20


class Hits(NamedTuple):
    """Scored query-item pairs, stored as three parallel arrays."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, score_type: type | np.dtype = np.float64) -> Hits:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
        )

    def take(self, indexer: np.ndarray) -> Hits:
        return Hits(*(column[indexer] for column in self))

    def best(self, k: int, *others: Hits) -> Hits:
        """Merge with ``others`` and keep the top ``k`` distinct items per query, sorted by query and rank."""
        hits = Hits(*map(np.concatenate, zip(self, *others, strict=True)))
        hits = hits.take(np.lexsort((-hits.scores, hits.items, hits.queries)))
        hits = hits.take(
            np.union1d(run_offsets(hits.queries), run_offsets(hits.items))[:-1]
        )
        hits = hits.take(np.lexsort((-hits.scores, hits.queries)))
        return hits.take(hits.ranks() <= k)

    def ranks(self) -> np.ndarray:
        return 1 + positions_in_runs(run_offsets(self.queries)).astype(np.int32)

    def ranked(self) -> pa.RecordBatch:
        """Return one ranked row per hit. Hits must be sorted by query, then by descending score."""
        columns = [self.queries, self.ranks(), self.items, self.scores]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    def packed(self) -> pa.Table:
        """Return one row per query, with lists of items and scores. Hits must be sorted by query."""
        offsets = run_offsets(self.queries)
        columns = [
            self.queries[offsets[:-1]],
            as_lists(offsets, self.items),
            as_lists(offsets, self.scores),
        ]
        return pa.table(columns, ["query_id", "items", "scores"])


def packed_schema(score_type: str) -> str:
    return f"query_id long, items array<long>, scores array<{score_type}>"


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``norm`` for rows with a non-null ID and a non-empty, finite vector."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    with_norm = vectors.select(
        col("vec_id").cast("long"), "embedding", sqrt(squared_norm).alias("norm")
    )
    return with_norm.filter(
        col("vec_id").isNotNull()
        & (size("embedding") > 0)
        & (col("norm") < float("inf"))
    )


def most_common_shape(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the most common dimension of validated vectors (smallest on ties), its row count and its maximum norm."""
    shapes = vectors.groupBy(size("embedding").alias("length")).agg(
        count("*").alias("rows"), F.max("norm")
    )
    return tuple(shapes.orderBy(desc("rows"), "length").first() or (0, 0, 0.0))


def prune_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Deduplicate rows and drop copies of a vector that cannot appear in any query's top ``k``.

    Identical vectors tie and ties go to the smaller ID, so only the first ``k`` copies are needed, plus one in case of
    a self-match. Tasks apply this limit before the shuffle, so search cost does not grow with the number of further
    duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        items.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def ids_and_matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow rows to an ID array and an int64 or float64 embedding matrix."""
    components = pc.list_flatten(rows["embedding"]).to_numpy()
    matrix = components.astype(np.int64 if components.dtype.kind == "i" else np.float64)
    return rows["vec_id"].to_numpy(), matrix.reshape(
        len(rows), len(matrix) // max(len(rows), 1)
    )


def pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the selected pairs.

    Terms are summed in component order because matrix multiplication may round identical vectors' scores differently.
    """
    products = np.zeros(len(rows), left.dtype)
    for left_components, right_components in zip(
        left.T.copy(), right.T.copy(), strict=True
    ):
        products += left_components[rows] * right_components[columns]
    return products


def scan_block(k: int, queries: pa.Table, items: pa.Table | pa.RecordBatch) -> Hits:
    """Find each query's top ``k`` items by inner product, using brute-force search."""
    (query_ids, query_matrix), (item_ids, item_matrix) = ids_and_matrix(
        queries
    ), ids_and_matrix(items)
    query_matrix = query_matrix.astype(float)
    item_matrix = item_matrix.astype(float)
    margins = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(item_matrix, axis=1).max()
    )
    # Keep enough candidates to leave k after removing self-matches and duplicate IDs.
    cutoff_index = max(len(np.unique(item_ids)) - k - 1, 0)
    batch_hits = []
    batch_size = max(_MAX_BATCH_SCORES // len(item_ids), 1)
    for start in range(0, len(query_ids), batch_size):
        scores = query_matrix[start : start + batch_size] @ item_matrix.T
        min_scores = (
            np.partition(scores, cutoff_index, axis=1)[:, cutoff_index]
            - margins[start : start + batch_size]
        )
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        rows += start
        hits = Hits(
            query_ids[rows],
            item_ids[columns],
            pair_products(query_matrix, item_matrix, rows, columns),
        )
        batch_hits.append(hits.take(hits.queries != hits.items).best(k))
    return Hits.none().best(k, *batch_hits)


def search_in_blocks(
    queries: DataFrame,
    items: DataFrame,
    n_query_shards: Column,
    n_item_shards: Column,
    search: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
) -> DataFrame:
    """Apply ``search`` to all query-item pairs within each ``cell``, one pair of blocks at a time.

    ``n_query_shards`` and ``n_item_shards`` set how many shards a cell's queries and items are hash-partitioned into.
    The hash includes the ID, so a task holds only one shard of each even when duplicate vectors skew a cell.
    """

    def group_by_block(
        rows: DataFrame,
        shard_col: str,
        n_shards: Column,
        other_col: str,
        n_other: Column,
    ) -> DataFrame:
        sharded = rows.withColumn(
            shard_col, pmod(xxhash64("vec_id", "embedding"), n_shards).cast("int")
        )
        replicated = sharded.withColumn(
            other_col, explode(sequence(lit(0), n_other.cast("int") - 1))
        )
        return replicated.groupBy("cell", "query_share", "item_share")

    def search_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if len(query_block) and len(item_block):
            return search(query_block, item_block).packed()
        return Hits.none(np.int64 if score_type == "long" else np.float64).packed()

    ship_library(items.sparkSession)
    query_blocks = group_by_block(
        queries, "query_share", n_query_shards, "item_share", n_item_shards
    )
    item_blocks = group_by_block(
        items, "item_share", n_item_shards, "query_share", n_query_shards
    )
    return query_blocks.cogroup(item_blocks).applyInArrow(
        search_block, packed_schema(score_type)
    )


def ranked_hits(packed_hits: DataFrame, k: int, score_type: str) -> DataFrame:
    """Merge per-block hits into each query's top ``k`` rows of ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    by_query = packed_hits.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, partial(_merge_top_k, k), result_schema(score_type))


def result_schema(score_type: str) -> str:
    return f"query_id long, rank int, vec_id long, score {score_type}"


def _merge_top_k(k: int, batches: Batches) -> Batches:
    """Rank hits in batches sorted by query. Each batch's last query is buffered, as it may continue in the next."""
    pending = []
    for batch in batches:
        queries = np.repeat(
            batch["query_id"].to_numpy(), batch["items"].value_lengths().to_numpy()
        )
        hits = Hits(
            queries,
            batch["items"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )
        hits = hits.best(k, *pending)
        is_last_query = hits.queries == queries[-1]
        pending = [hits.take(is_last_query)]
        yield hits.take(~is_last_query).ranked()
    yield from (hits.ranked() for hits in pending)
