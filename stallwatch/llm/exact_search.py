"""Exact top-k maximum inner product search with Cauchy-Schwarz pruning.

Based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017). Candidates are
scanned in descending norm order, and a query stops once the product of the norms falls below its k-th best score.
Vectors are first rotated onto the candidates' singular vectors, which concentrates each inner product in the leading
components. The full product is computed only if that partial sum plus the product of the residual norms reaches the
k-th best score.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    map_keys,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from stallwatch.llm.vectors import (
    ROUNDING_TOLERANCE,
    Hits,
    most_common_shape,
    prune_duplicate_vectors,
    ids_and_matrix,
    search_in_blocks,
    pair_products,
    ranked_hits,
    result_schema,
    valid_vectors,
)
from stallwatch.llm.workers import Batches, as_lists, map_batches
from stallwatch.scratch import materialize

BLOCK_COMPONENTS = 1 << 19

_LEADING_SHARE = 0.75
_ITEMS_AT_ONCE = 256
_LONGEST_ITEMS = 1024
# Items are bucketed into norm bands, each 20% below the previous one. The last band also holds all smaller norms.
_BANDS, _BAND_RATIO = 32, 0.8


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Replace each component x of ``embedding`` with floor(scale * x), or with null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        return when(
            F.abs(x.cast("double")) < float("inf"), floor(x.cast("double") * scale)
        )

    return vectors.withColumn("embedding", transform("embedding", quantize_component))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    See :mod:`~stallwatch.llm.vectors` for how invalid rows are handled; zero vectors are included. If both tables hold
    integers, scores are exact 64-bit integers and vectors that could overflow them (norms over 3e9) are excluded.
    Otherwise scores are doubles. Both tables can be large: a task holds about ``block_components`` values from each.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    score_type = "long" if is_integral else "double"
    norm_ok = col("norm") <= (3e9 if is_integral else float("inf"))
    items = valid_vectors(items).filter(norm_ok)
    length, item_count, max_norm = most_common_shape(items)
    if not item_count:
        return items.sparkSession.createDataFrame([], result_schema(score_type))
    items, queries = (
        df.filter(norm_ok & (size("embedding") == length))
        for df in (items, valid_vectors(queries))
    )
    items = materialize(prune_duplicate_vectors(items, k), "items")
    if not is_integral:
        queries = queries.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )

    search = partial(search_block, k, *_rotation(items, length))
    queries = materialize(
        _with_score_lower_bounds(queries, items, search, k), "queries"
    )
    band = floor(log(_BAND_RATIO, try_divide("norm", lit(max_norm))))
    items = items.withColumn("cell", least(band, lit(_BANDS - 1)).cast("int"))
    bands = (
        items.groupBy("cell")
        .agg(count("*").alias("rows"), F.max("norm").alias("longest"))
        .collect()
    )

    block_rows = max(block_components // length, 1)
    max_norm_by_band = create_map(
        *(lit(x) for row in bands for x in (row.cell, row.longest))
    )
    blocks_by_band = create_map(
        *(lit(x) for row in bands for x in (row.cell, math.ceil(row.rows / block_rows)))
    )
    probes = queries.withColumn("cell", explode(map_keys(max_norm_by_band)))
    probes = probes.filter(
        col("norm") * max_norm_by_band[col("cell")] * (1 + ROUNDING_TOLERANCE)
        >= col("floor")
    )
    n_query_blocks = lit(max(math.ceil(queries.count() / block_rows), 1))
    packed_hits = search_in_blocks(
        probes, items, n_query_blocks, blocks_by_band[col("cell")], search, score_type
    )
    return ranked_hits(packed_hits, k, score_type)


def search_block(
    k: int, rotation: np.ndarray, leading: int, queries: pa.Table, items: pa.Table
) -> Hits:
    """Return each query's top ``k`` items that score at least ``floor``, a lower bound on its k-th best score."""
    items = items.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    (query_ids, query_matrix), (item_ids, item_matrix) = ids_and_matrix(
        queries
    ), ids_and_matrix(items)
    query_norms = queries["norm"].to_numpy()
    item_norms = items["norm"].to_numpy()
    query_heads, query_tail_norms = _split(query_matrix @ rotation, leading)
    item_heads, item_tail_norms = _split(item_matrix @ rotation, leading)
    lower_bounds = queries["floor"].to_numpy().copy()

    top_hits = Hits.none(query_matrix.dtype)
    for start in range(0, len(item_ids), _ITEMS_AT_ONCE):
        max_scores = query_norms * item_norms[start]
        thresholds = lower_bounds - ROUNDING_TOLERANCE * max_scores
        active = np.flatnonzero(max_scores >= thresholds)
        if not len(active):
            break
        chunk = slice(start, start + _ITEMS_AT_ONCE)
        upper_bounds = query_heads[active] @ item_heads[chunk].T + np.outer(
            query_tail_norms[active], item_tail_norms[chunk]
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        rows, columns = active[rows], columns + start
        hits = Hits(
            rows,
            item_ids[columns],
            pair_products(query_matrix, item_matrix, rows, columns),
        )
        top_hits = top_hits.best(
            k,
            hits.take(
                (hits.scores >= thresholds[rows]) & (hits.items != query_ids[rows])
            ),
        )
        kth_hits = top_hits.take(top_hits.ranks() == k)
        lower_bounds[kth_hits.queries] = np.maximum(
            lower_bounds[kth_hits.queries], kth_hits.scores
        )
    return Hits(query_ids[top_hits.queries], top_hits.items, top_hits.scores).best(k)


def _split(rotated: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    return rotated[:, :leading], np.linalg.norm(rotated[:, leading:], axis=1)


def _rotation(items: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors and how many cover ``_LEADING_SHARE`` of the singular value sum."""
    partial_grams = map_batches(
        items, partial(_gram_rows, length), "row int, products array<double>"
    )
    gram_df = (
        partial_grams.select("row", posexplode("products"))
        .groupBy("row", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    gram = (
        gram_df.toArrow()
        .sort_by([("row", "ascending"), ("pos", "ascending")])["sum"]
        .to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(gram, posinf=0, neginf=0).reshape(length, length)
    )
    cumulative_sums = np.cumsum(np.sqrt(eigenvalues.clip(0))[::-1])
    return eigenvectors[:, ::-1], 1 + int(
        np.searchsorted(cumulative_sums, _LEADING_SHARE * cumulative_sums[-1])
    )


def _gram_rows(length: int, batches: Batches) -> Batches:
    gram = np.zeros((length, length))
    for batch in batches:
        matrix = ids_and_matrix(batch)[1].astype(float)
        gram += matrix.T @ matrix
    rows = np.arange(length + 1, dtype=np.int32)
    yield pa.record_batch(
        {"row": rows[:-1], "products": as_lists(rows * length, gram.ravel())}
    )


def _with_score_lower_bounds(
    queries: DataFrame, items: DataFrame, search: partial, k: int
) -> DataFrame:
    """Add ``floor``, each query's k-th best score among the highest-norm items, which is used to prune norm bands."""
    top_norm_items = (
        items.orderBy(desc("norm"), "vec_id").limit(_LONGEST_ITEMS).toArrow()
    )
    broadcast_items = items.sparkSession.sparkContext.broadcast(top_norm_items)

    def compute_lower_bounds(batches: Batches) -> Batches:
        for batch in batches:
            hits = search(pa.table(batch), broadcast_items.value)
            kth_hits = hits.take(hits.ranks() == k)
            bounds = pa.array(kth_hits.scores.astype(float)).take(
                pc.index_in(batch["vec_id"], pa.array(kth_hits.queries))
            )
            yield batch.set_column(
                batch.num_columns - 1, "floor", bounds.fill_null(-np.inf)
            )

    unbounded = queries.withColumn("floor", lit(-np.inf))
    return map_batches(unbounded, compute_lower_bounds, unbounded.schema)
