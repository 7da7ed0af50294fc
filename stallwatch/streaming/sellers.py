"""Streaming jobs that maintain per-seller metrics.

Joins run inside each micro-batch instead of as stream-static joins. On its first batch, a job pre-aggregates and
buckets the static tables of ``market``, so later batches read only the buckets for their orders and adaptive query
execution can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from stallwatch.functions.delivery import CANCELED, has_status
from stallwatch.functions.exact import money_sum
from stallwatch.jobs.lookups import persist_lookups, look_up
from stallwatch.jobs.order_updates import apply_updates
from stallwatch.jobs.refresh import SCORECARD, SELLER_TOTALS, accumulate
from stallwatch.operators.changes import VERSION_COLUMNS, compute_aggregate_deltas
from stallwatch.plans.marketplace import Marketplace
from stallwatch.sources.store import Store
from stallwatch.streaming.sinks import write_stream_to_store

CANCELLATIONS = "seller_cancellations"


def keep_seller_tiers(
    orders: DataFrame, market: Marketplace, folder: str
) -> DataStreamWriter:
    """Maintain seller metrics and tiers, assuming each order arrives once. ``market`` supplies items and reviews."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        if SCORECARD not in store:
            persist_lookups(store, market, "subtotals", "stg_reviews")
        batch_market = Marketplace(
            {"market_orders": batch_df}, market.thresholds, **look_up(store, batch_df)
        )
        updated_keys = accumulate(
            store, SELLER_TOTALS, batch_market.seller_tallies, ["seller_id"]
        )
        updated_market = market.using(
            seller_tallies=store.read(SELLER_TOTALS, updated_keys)
        )
        store.overwrite(SCORECARD, updated_keys, updated_market.tiered_sellers)

    return write_stream_to_store(orders, folder, process_batch)


def track_cancellations(
    updates: DataFrame, market: Marketplace, folder: str
) -> DataStreamWriter:
    """Maintain updated orders, canceled orders and canceled value per seller, using each order's latest version.

    A newer version retracts the previous version's contribution, so reversed cancellations are no longer counted.
    """
    metrics = {
        "updated_orders": count("*"),
        "canceled_orders": count_if(has_status(CANCELED)),
        "canceled_value": money_sum(when(has_status(CANCELED), col("seller_revenue"))),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        if CANCELLATIONS not in store:
            persist_lookups(store, market, "subtotals")
        versions = apply_updates(store, batch_df)
        subtotals = look_up(store, versions.after)["subtotals"]
        before_df, after_df = (
            subtotals.join(df, "order_id").groupBy("seller_id").agg(*agg_exprs)
            for df in versions
        )
        accumulate(
            store,
            CANCELLATIONS,
            compute_aggregate_deltas(before_df, after_df, ["seller_id"], list(metrics)),
            ["seller_id"],
        )

    return write_stream_to_store(
        updates.select("order_id", *VERSION_COLUMNS, "order_status"),
        folder,
        process_batch,
    )
