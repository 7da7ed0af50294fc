"""Change detection for incremental updates, so that only changed rows are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stallwatch.operators.sellers import roll_up_aggregates

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# Versions of an order are compared by event time, then by arrival order.
VERSION_COLUMNS = ("updated_at", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order.

    Using an aggregate reduces frequently updated orders on the map side, before the shuffle.
    """
    value_cols = [
        name for name in updates.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest = updates.groupBy("order_id").agg(
        F.max(struct(*VERSION_COLUMNS, *value_cols)).alias("newest")
    )
    return latest.select("order_id", "newest.*")


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep versions newer than the stored order. If the order is missing or was never updated, any version is kept."""
    stored_versions = stored.filter(col("update_id").isNotNull()).select(
        "order_id", struct(*VERSION_COLUMNS).alias("held")
    )
    joined = versions.join(stored_versions, "order_id", "left")
    return joined.filter(
        col("held").isNull() | (struct(*VERSION_COLUMNS) > col("held"))
    ).drop("held")


def compute_aggregate_deltas(
    before: DataFrame,
    after: DataFrame,
    key_cols: Sequence[str],
    aggregate_cols: Sequence[str],
) -> DataFrame:
    """Compute the net change in each aggregate column per key, as ``after`` minus ``before``."""
    return roll_up_aggregates(
        after.unionByName(
            before.withColumns({name: -col(name) for name in aggregate_cols})
        ),
        key_cols,
        aggregate_cols,
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted keys, with a ``change_type`` and the ``old`` and ``new`` values."""
    return _join_snapshots(before, after, key_cols, "full").filter(
        col("change_type") != UNCHANGED
    )


def row_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Flatten :func:`diff_snapshots` to the key, new values and ``change_type``. Deleted rows have null values."""
    return diff_snapshots(before, after, key_cols).select(
        *key_cols, "new.*", "change_type"
    )


def with_change_type(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of ``after``, each marked as inserted, updated or unchanged."""
    return _join_snapshots(before, after, key_cols, "right").select(
        *key_cols, "new.*", "change_type"
    )


def is_deletion() -> Column:
    return col("change_type") == DELETED


def _join_snapshots(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Join two snapshots and classify each row's change. The join key is a struct, which makes the join null-safe."""
    key_struct = struct(*key_cols).alias("key")
    value_struct = struct(*(name for name in after.columns if name not in key_cols))
    joined = before.select(key_struct, value_struct.alias("old")).join(
        after.select(key_struct, value_struct.alias("new")), "key", how
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old != new, UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined.select("key.*", change_type.alias("change_type"), "old", "new")
