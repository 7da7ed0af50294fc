"""Distributed ranks and running totals for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallwatch.functions.exact import MONEY_TOTAL, coalesce_zero
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize

# Slices are hash-partitioned, so each partition needs several to balance the load.
_SLICES_PER_PARTITION = 8
_MAX_SEARCH_STEPS = 14


def with_ranks_and_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    tiebreak_col: str,
    amount_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank rows, globally or per ``within`` group, and compute a running total of a money column in that order.

    Args:
        order_by: ascending sort keys; negate a number to sort it descending.
        tiebreak_col: a column that is unique in each group. It orders the running total, but does not affect the rank.
        amount_col: a money column without nulls.

    Returns:
        ``df`` plus ``rank`` (ties share it and leave gaps), ``running_total``, ``group_rows`` and ``group_total``.

    A plain window would send a whole group to one task. Instead, the rows are range-partitioned into slices, which can
    split both large groups and long runs of ties. Each slice is ranked locally, then offset by the preceding slices.
    The boundaries depend only on the data, so the result is an ordinary lazy plan. Every branch of the plan needs all
    columns, which lets Spark reuse the last shuffle of ``df`` and compute everything upstream of it only once.
    """
    sort_key = struct(
        *(expr.alias(f"key{index}") for index, expr in enumerate(order_by))
    ).alias("_key")
    other_cols = [name for name in df.columns if name not in (*within, tiebreak_col)]
    sliced = _assign_range_slices(
        df.select(struct(*within, sort_key, tiebreak_col, *other_cols).alias("_place"))
    )

    slice_window = Window.partitionBy("_slice", *within)
    ordered_window = slice_window.orderBy("_key", tiebreak_col)
    local_ranks = sliced.select("_slice", "_place.*").withColumns(
        {
            "running_total": F.sum(amount_col)
            .over(_cumulative_frame(ordered_window))
            .cast(MONEY_TOTAL),
            "group_total": F.sum(amount_col)
            .over(_unbounded_frame(ordered_window))
            .cast(MONEY_TOTAL),
            "group_rows": count("*").over(_unbounded_frame(ordered_window)),
            "rank": rank().over(slice_window.orderBy("_key")).cast("bigint"),
        }
    )
    return _apply_slice_offsets(local_ranks, within).select(
        *df.columns, "rank", "running_total", "group_rows", "group_total"
    )


def _assign_range_slices(df: DataFrame) -> DataFrame:
    """Assign each row a ``_slice`` by binary search over boundaries, the ``_place`` values with the lowest hashes."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_steps = min(
        (_SLICES_PER_PARTITION * num_partitions).bit_length() - 1, _MAX_SEARCH_STEPS
    )
    boundaries = df.orderBy(xxhash64("_place"), "_place").limit(2**num_steps - 1)
    boundaries = boundaries.agg(sort_array(collect_list("_place"))).scalar()

    def advance_search(acc: Column, stride: Column) -> Column:
        is_past_boundary = get("_cuts", acc["_slice"] + stride - 1) < acc["_place"]
        return acc.withField(
            "_slice", acc["_slice"] + when(is_past_boundary, stride).otherwise(0)
        )

    strides = lit([2**power for power in reversed(range(num_steps))])
    search = aggregate(
        strides, struct(lit(0).alias("_slice"), "_place"), advance_search
    )
    # Each column is used once, so Spark collapses the two projections and never copies the boundaries into the rows.
    sliced = df.select("_place", boundaries.alias("_cuts")).select(
        search.alias("_found")
    )
    return sliced.select(inline(array("_found")))


def _apply_slice_offsets(local_ranks: DataFrame, within: Sequence[str]) -> DataFrame:
    """Convert per-slice ranks and totals to per-group ranks and totals."""
    # At most two rows per slice: only its first and last groups can extend into an adjacent slice.
    offsets = broadcast(_compute_slice_offsets(local_ranks, within))
    inherited_rank = when(col("rank") == 1, col("_inherited_rank"))
    return lookup(local_ranks, offsets, ["_slice", *within], "left").withColumns(
        {
            "rank": coalesce(
                inherited_rank, col("rank") + coalesce_zero("_rows_before")
            ),
            "running_total": (
                col("running_total") + coalesce_zero("_total_before")
            ).cast(MONEY_TOTAL),
            "group_rows": coalesce("_group_rows", "group_rows"),
            "group_total": coalesce("_group_total", "group_total").cast(MONEY_TOTAL),
        }
    )


def _compute_slice_offsets(local_ranks: DataFrame, within: Sequence[str]) -> DataFrame:
    """For groups that span slices, compute each slice's offsets and the rank of any tie continued from earlier ones."""
    slice_stats = local_ranks.groupBy("_slice", *within).agg(
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        F.max("rank").alias("last_rank"),
        F.max("group_rows").alias("rows"),
        F.max("group_total").alias("total"),
    )
    group_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = slice_stats.withColumns(
        {
            "_rows_before": F.sum("rows").over(_cumulative_frame(group_window))
            - col("rows"),
            "_total_before": F.sum("total").over(_cumulative_frame(group_window))
            - col("total"),
            "_group_rows": F.sum("rows").over(_unbounded_frame(group_window)),
            "_group_total": F.sum("total").over(_unbounded_frame(group_window)),
            "continues_tie": lag("last_key")
            .over(group_window)
            .eqNullSafe(col("first_key")),
        }
    )
    # If all of a group's rows in a slice continue an earlier tie, the slice has no new rank to propagate.
    only_continues_tie = col("continues_tie") & (col("last_rank") == 1)
    last_global_rank = when(~only_continues_tie, col("_rows_before") + col("last_rank"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        offsets.withColumn(
            "_inherited_rank",
            when(col("continues_tie"), F.max(last_global_rank).over(preceding_window)),
        )
        .filter(col("_group_rows") > col("rows"))
        .select(
            "_slice",
            *within,
            "_rows_before",
            "_total_before",
            "_group_rows",
            "_group_total",
            "_inherited_rank",
        )
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_dense_ranks(
    df: DataFrame, rank_cols: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ascending dense ranks, given as ``{rank column: value column}``, for low-cardinality columns.

    Only the distinct values pass through a window (a four-decimal rate has 10,001), and their ranks are joined back.
    The ranks are broadcast if ``within`` is empty; otherwise Spark chooses the join strategy from their runtime size.
    """
    ranked = df = materialize(df, "dense-ranks")
    for rank_col, value_col in rank_cols.items():
        dense_rank = F.dense_rank().over(Window.partitionBy(*within).orderBy(value_col))
        value_ranks = (
            df.select(*within, value_col)
            .distinct()
            .withColumn(rank_col, dense_rank.cast("bigint"))
        )
        ranked = lookup(
            ranked,
            value_ranks if within else broadcast(value_ranks),
            [*within, value_col],
        )
    return ranked


def with_running_sums(
    df: DataFrame,
    within: str,
    block: Column,
    order_by: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Replace the non-null ``amount_cols`` with their running sums per group, including rows tied on ``order_by``.

    ``block``, such as the day of a timestamp, must be non-decreasing in the sort order. Each window partition then
    holds one block of one group, or one row per block of a group, so a skewed group is not sent to a single task.
    """
    with_block = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = with_block.groupBy(within, "_block").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offsets = struct(
        *(
            coalesce_zero(F.sum(name).over(preceding_window)).alias(name)
            for name in amount_cols
        )
    ).alias("_before")
    with_offsets = lookup(
        with_block, block_totals.select(within, "_block", offsets), [within, "_block"]
    )
    block_window = Window.partitionBy(within, "_block").orderBy(*order_by)
    running_sums = {
        name: col("_before")[name] + F.sum(name).over(block_window)
        for name in amount_cols
    }
    return with_offsets.withColumns(running_sums).drop("_block", "_before")
