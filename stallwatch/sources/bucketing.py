"""Save raw tables to a catalog database, bucketed by order id to avoid shuffles in downstream queries.

Nearly every query joins and groups order items, orders and reviews by order id. Bucketing incurs that shuffle once. It
also lets refreshes and streams join a batch of any size to these tables without shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwatch.concurrency import run_concurrently
from stallwatch.operators.skew import is_evenly_spread
from stallwatch.sources.schemas import RAW_TABLES


def save_bucketed(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    database: str,
    buckets: int,
) -> None:
    """Copy the raw tables to new tables in an existing database, bucketing those that have an ``order_id`` column.

    Each bucket is processed by a single task, so tables skewed on ``order_id`` are left unbucketed.
    """

    def save_table(name: str) -> None:
        df = raw_tables[name]
        writer = raw_tables[name].write
        if "order_id" in df.columns and is_evenly_spread(df, "order_id"):
            writer = df.repartition(buckets, "order_id").write.bucketBy(
                buckets, "order_id"
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(spark, RAW_TABLES, save_table)


def is_bucketed_by_order(spark: SparkSession, table: str) -> bool:
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isBucket
    ] == ["order_id"]
