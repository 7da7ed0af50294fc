"""Entry points that run each streaming job on all available input in a data folder and return its stored result.

Source tables are read in place. A job writes its tables and checkpoint to ``output_dir``, so later runs with the same
directory process only new files. If ``output_dir`` is omitted, a scratch folder is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stallwatch.jobs.refresh import SCORECARD
from stallwatch.operators.combine import create_empty_df
from stallwatch.plans.marketplace import Marketplace
from stallwatch.scratch import resolve_output_folder
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.schemas import LANDING_FILES, MARKET_ORDERS
from stallwatch.sources.store import Store
from stallwatch.sources.tables import fingerprint, list_table_files, read_table_stream
from stallwatch.streaming import orders, reviews, sellers
from stallwatch.streaming.sinks import run_available_now


def stream_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of CSV exports and return the orders with their source file names."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = partial(orders.ingest_order_files, exports, folder)
    store = run_available_now(job, folder, exports.versions(), basis=data_dir)
    empty_df = create_empty_df(
        spark, StructType([LANDING_FILES["file_name"], *MARKET_ORDERS])
    )
    return store.get(orders.INGESTED_ORDERS, empty_df)


def stream_review_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the review stream and return each order's mean score, review count and latest review time."""
    return _run_streaming_job(
        reviews.keep_review_scores, spark, data_dir, output_dir, ["order_reviews"]
    )[reviews.REVIEW_SCORES]


def stream_seller_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the order stream and return each seller's metrics and tier."""
    static_tables = ["order_items", "order_reviews"]
    return _run_streaming_job(
        sellers.keep_seller_tiers,
        spark,
        data_dir,
        output_dir,
        ["market_orders"],
        static_tables,
    )[SCORECARD]


def stream_weekly_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the order stream and return the late rate and warning flag per week and customer state."""
    store = _run_streaming_job(
        orders.monitor_weekly_lateness,
        spark,
        data_dir,
        output_dir,
        ["market_orders"],
        ["customers"],
    )
    return store[orders.WEEKLY_LATENESS]


def stream_seller_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the order update stream and return each seller's cancellations, net of reversals."""
    store = _run_streaming_job(
        sellers.track_cancellations,
        spark,
        data_dir,
        output_dir,
        ["order_updates"],
        ["order_items"],
    )
    return store[sellers.CANCELLATIONS]


def stream_late_order_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and review streams and return one alert per low review of a late order."""
    store = _run_streaming_job(
        orders.alert_on_complaints,
        spark,
        data_dir,
        output_dir,
        ["market_orders", "order_reviews"],
    )
    return store[orders.ALERTS]


def _run_streaming_job(
    job: Callable[..., DataStreamWriter],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    streaming_tables: Sequence[str],
    static_tables: Sequence[str] = (),
) -> Store:
    """Run ``job`` with its input streams, a ``Marketplace`` if it has ``static_tables``, and its output folder."""
    folder = resolve_output_folder(spark, output_dir)
    inputs = [read_table_stream(spark, data_dir, name) for name in streaming_tables]
    if static_tables:
        inputs.append(Marketplace.open(spark, data_dir))
    input_fingerprint = (
        fingerprint(list_table_files(spark, data_dir, static_tables))
        if static_tables
        else data_dir
    )
    return run_available_now(
        partial(job, *inputs, folder),
        folder,
        list_table_files(spark, data_dir, streaming_tables),
        input_fingerprint,
    )
