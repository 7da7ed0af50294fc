"""Seller-level aggregation of orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from stallwatch.functions.delivery import CANCELED, has_status
from stallwatch.functions.exact import rate
from stallwatch.functions.performance import TOTAL_COLUMNS, Performance
from stallwatch.functions.tiers import Thresholds, tier_from_metrics
from stallwatch.operators.combine import union_by_name

SELLER_AGGREGATE_COLUMNS = ("all_orders", "cancelled_orders", *TOTAL_COLUMNS)


def aggregate_sellers(
    seller_orders: DataFrame,
    deliveries: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :data:`SELLER_AGGREGATE_COLUMNS` per seller and any ``by`` columns, which are null where absent.

    Volume and cancellations come from ``seller_orders``: one row per order, of any status, that a seller has a line in.
    Performance covers only the ``deliveries`` in which it is the primary seller. Deliveries without a seller are
    grouped under a null ``seller_id``.
    """
    unioned = union_by_name(
        [
            seller_orders.withColumn("is_part", lit(True)),
            deliveries.withColumn("is_part", lit(False)),
        ]
    )
    return unioned.groupBy("seller_id", *by).agg(
        count_if("is_part").alias("all_orders"),
        count_if(col("is_part") & has_status(CANCELED)).alias("cancelled_orders"),
        *Performance.of_orders(thresholds, where=~col("is_part")).tallies(),
    )


def aggregate_facts_by_seller(
    facts: DataFrame, thresholds: Thresholds, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute performance aggregates per seller and any ``by`` columns.

    Facts without a seller form their own group. Map-side aggregation reduces even a heavily skewed seller to one row
    per map task and combination of ``by``, so downstream stages process few rows per seller.
    """
    return facts.groupBy("seller_id", *by).agg(
        *Performance.of_orders(thresholds).tallies()
    )


def roll_up_aggregates(
    aggregates: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum aggregate columns to a coarser grain, preserving their data types."""
    dtypes = dict(aggregates.dtypes)
    return aggregates.groupBy(*by).agg(
        *(F.sum(name).cast(dtypes[name]).alias(name) for name in columns)
    )


def filter_with_seller(facts: DataFrame) -> DataFrame:
    """Keep rows that have a seller, which excludes orders without lines."""
    return facts.filter(col("seller_id").isNotNull())


def compute_seller_metrics(seller_aggregates: DataFrame) -> DataFrame:
    """Compute each seller's volume, cancellation, lateness, review and revenue metrics, rounded for reporting."""
    performance = Performance.of_row()
    return seller_aggregates.select(
        "seller_id",
        "all_orders",
        "delivered_orders",
        rate(col("cancelled_orders"), col("all_orders")).alias("cancellation_rate"),
        *performance.columns(
            "late_delivery_count",
            "late_delivery_rate",
            "avg_review_score",
            "low_rating_pct",
        ),
        "total_revenue",
    )


def with_rates(aggregates: DataFrame) -> DataFrame:
    """Add the late rate and mean review score, computed from each row's aggregates."""
    return aggregates.select(
        "*", *Performance.of_row().columns("late_delivery_rate", "avg_review_score")
    )


def with_risk_tier(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    return metrics.withColumn("risk_tier", tier_from_metrics(thresholds))


def with_overall_tier(aggregates: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the seller's overall ``risk_tier`` to aggregates that break down all its facts by month, category, etc.

    This avoids scoring the sellers in a second pass and joining them back. A window partition holds one row per
    combination of grouping values, regardless of the seller's order count.
    """
    overall = Performance.summed(over=Window.partitionBy("seller_id"))
    return aggregates.withColumn(
        "risk_tier", when(col("seller_id").isNotNull(), overall.tier(thresholds))
    )
