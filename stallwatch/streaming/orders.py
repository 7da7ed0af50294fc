"""Streaming jobs for orders: file ingestion, late-delivery monitoring and alerting.

No job sets a watermark, because rows can arrive months late and must not be dropped. Each job returns a
``DataStreamWriter``; the caller sets the trigger and starts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lit,
    make_dt_interval,
    weekday,
)
from pyspark.sql.streaming import DataStreamWriter

from stallwatch.functions.delivery import (
    DELIVERED_AT,
    PROMISED_AT,
    days_between,
    is_late,
)
from stallwatch.functions.exact import rate
from stallwatch.functions.tiers import DEFAULT_THRESHOLDS, Thresholds
from stallwatch.jobs.loading import QUARANTINE
from stallwatch.jobs.lookups import persist_lookups, look_up
from stallwatch.jobs.refresh import accumulate
from stallwatch.operators.combine import union_by_name
from stallwatch.operators.facts import with_customer_state
from stallwatch.operators.skew import lookup
from stallwatch.operators.staging import stage_orders
from stallwatch.plans.marketplace import Marketplace
from stallwatch.scratch import temporary
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.csv_records import (
    validate_records,
    is_loaded,
    get_rejected_records,
    typed_columns,
)
from stallwatch.sources.store import Store
from stallwatch.streaming.sinks import write_stream_to_store

INGESTED_ORDERS = "ingested_orders"
WEEKLY_LATENESS = "weekly_lateness"
ALERTS = "alerts"

COMPLAINT_WINDOW_DAYS = 30

_LATE_ORDER_COLUMNS = ("order_id", PROMISED_AT, "days_late")
_LOW_REVIEW_COLUMNS = ("order_id", "review_answer_timestamp", "review_score")


def ingest_order_files(exports: Exports, folder: str) -> DataStreamWriter:
    """Append valid records from incoming order exports to a table and quarantine the malformed ones."""

    def process_batch(store: Store, files_df: DataFrame) -> None:
        with temporary(
            validate_records(exports.records(files_df)), "records"
        ) as validated_df:
            valid_df = validated_df.filter(is_loaded()).select(
                "file_name", *typed_columns("market_orders")
            )
            store.append(INGESTED_ORDERS, valid_df)
            store.append(QUARANTINE, get_rejected_records(validated_df))

    return write_stream_to_store(
        exports.watch().filter(col("target_table") == "market_orders"),
        folder,
        process_batch,
    )


def monitor_weekly_lateness(
    orders: DataFrame, market: Marketplace, folder: str
) -> DataStreamWriter:
    """Maintain the late rate per delivery week and customer state, flagged using the MEDIUM seller tier thresholds."""
    delivery_date = col(DELIVERED_AT).cast("date")
    thresholds = market.thresholds
    week_start = date_sub(delivery_date, weekday(delivery_date)).alias("week_start")
    late_rate = rate(col("late_orders"), col("delivered_orders"))
    is_flagged = (col("delivered_orders") >= thresholds.min_orders) & (
        late_rate > thresholds.medium_late
    )

    def process_batch(store: Store, deliveries_df: DataFrame) -> None:
        if WEEKLY_LATENESS not in store:
            persist_lookups(store, market, "customers")
        group_keys = ["week_start", "customer_state"]
        counts_df = (
            with_customer_state(
                deliveries_df, look_up(store, deliveries_df)["customers"]
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("delivered_orders"),
                count_if("is_late").alias("late_orders"),
            )
        )
        updated_keys = accumulate(store, "weekly_counts", counts_df, group_keys)
        rates_df = store.read("weekly_counts", updated_keys).withColumns(
            {"late_delivery_rate": late_rate, "flagged": is_flagged}
        )
        store.overwrite(WEEKLY_LATENESS, updated_keys, rates_df)

    return write_stream_to_store(
        stage_orders(orders).select(
            "customer_id", week_start, is_late().alias("is_late")
        ),
        folder,
        process_batch,
    )


def alert_on_complaints(
    orders: DataFrame,
    reviews: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    days: int = COMPLAINT_WINDOW_DAYS,
) -> DataStreamWriter:
    """Append each :func:`find_late_order_complaints` match once, whether the order or the review arrives first.

    Previously seen late orders and low reviews are stored in bucketed tables instead of stream-stream join state. Each
    batch reads only the buckets for its orders, and adaptive query execution can split a skewed order with many
    reviews across tasks.
    """
    late_orders = (
        stage_orders(orders)
        .filter(is_late())
        .withColumn("days_late", days_between(PROMISED_AT, DELIVERED_AT))
    )
    low_reviews = (
        reviews.select(*_LOW_REVIEW_COLUMNS)
        .filter(col("review_score") <= thresholds.low_rating)
        .dropna()
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        order_ids = batch_df.select("order_id").distinct()

        def upsert_new_rows(
            table: str, columns: tuple[str, ...]
        ) -> tuple[DataFrame, DataFrame]:
            incoming_df = batch_df.select(*columns).dropna().distinct()
            existing_df = (
                store.read(table, order_ids) if table in store else incoming_df.limit(0)
            )
            new_df = store.replace(
                f"last_added_{table}",
                lookup(incoming_df, existing_df, columns, "left_anti"),
            )
            store.upsert(table, new_df, columns)
            return existing_df, new_df

        existing_orders, new_orders = upsert_new_rows(
            "late_orders", _LATE_ORDER_COLUMNS
        )
        existing_reviews, new_reviews = upsert_new_rows(
            "low_reviews", _LOW_REVIEW_COLUMNS
        )
        new_review_alerts = find_late_order_complaints(
            existing_orders.union(new_orders), new_reviews, days
        )
        store.append(
            ALERTS,
            new_review_alerts.union(
                find_late_order_complaints(new_orders, existing_reviews, days)
            ),
        )

    return write_stream_to_store(
        union_by_name([late_orders.select(*_LATE_ORDER_COLUMNS), low_reviews]),
        folder,
        process_batch,
    )


def find_late_order_complaints(
    late_orders: DataFrame, low_reviews: DataFrame, days: int = COMPLAINT_WINDOW_DAYS
) -> DataFrame:
    """Return low reviews of late orders submitted within ``days`` days after the promised delivery time."""
    promised_at = col(PROMISED_AT)
    in_window = col("review_answer_timestamp").between(
        promised_at, promised_at + make_dt_interval(lit(days))
    )
    return (
        lookup(low_reviews, late_orders, "order_id")
        .filter(in_window)
        .select(*_LOW_REVIEW_COLUMNS, "days_late")
    )
