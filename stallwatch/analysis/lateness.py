"""Late delivery analysis: root causes, impact on review scores and sensitivity to the definition of late."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile, when

from stallwatch.functions.delivery import (
    DELIVERED_AT,
    HANDED_OVER_AT,
    PROMISED_AT,
    days_between,
    days_late,
    is_late,
)
from stallwatch.functions.exact import DAYS, money_sum, coalesce_zero
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import HIGH, Thresholds, revenue_at_risk
from stallwatch.operators.attribution import attribute_orders, compute_seller_subtotals
from stallwatch.operators.combine import build_summary_rows
from stallwatch.operators.sellers import (
    filter_with_seller,
    aggregate_facts_by_seller,
    with_overall_tier,
)

# Lateness is defined by calendar date (the current rule) or by timestamp, which also flags delivery on the promised day.
LATE_RULES = ("date", "timestamp")

DELIVERY_PERCENTILES = (50, 90, 99)


def compare_late_rules(deliveries: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute each seller's late orders, late rate and tier under both :data:`LATE_RULES` in a single aggregation."""
    by_date = Performance.of_orders(thresholds)
    by_timestamp = replace(
        by_date, late_delivery_count=count_if(col(DELIVERED_AT) > col(PROMISED_AT))
    )

    def build_agg_exprs(rule: str, performance: Performance) -> list[Column]:
        return [
            performance.late_delivery_count.alias(f"{rule}_late_orders"),
            performance.late_delivery_rate.alias(f"{rule}_late_rate"),
            when(col("seller_id").isNotNull(), performance.tier(thresholds)).alias(
                f"{rule}_tier"
            ),
        ]

    return deliveries.groupBy("seller_id").agg(
        *build_agg_exprs("date", by_date),
        *build_agg_exprs("timestamp", by_timestamp),
        *by_date.columns("total_revenue"),
    )


def late_rule_impact(rule_comparison: DataFrame) -> DataFrame:
    """Summarize late orders, HIGH sellers and value at risk per rule from the output of :func:`compare_late_rules`."""

    def summarize_rule(rule: str) -> dict[str, object]:
        is_high = col(f"{rule}_tier") == HIGH
        return {
            "late_rule": rule,
            "late_orders": coalesce_zero(F.sum(f"{rule}_late_orders")),
            "high_risk_sellers": count_if(is_high),
            "value_at_risk": money_sum(when(is_high, col("total_revenue"))),
        }

    return build_summary_rows(rule_comparison, map(summarize_rule, LATE_RULES))


def late_rule_tier_changes(rule_comparison: DataFrame) -> DataFrame:
    """Filter the output of :func:`compare_late_rules` to sellers whose tier differs between the rules."""
    return rule_comparison.filter(col("date_tier") != col("timestamp_tier")).select(
        "seller_id",
        "date_late_rate",
        "date_tier",
        "timestamp_late_rate",
        "timestamp_tier",
        (col("timestamp_late_orders") - col("date_late_orders")).alias(
            "wrongly_late_orders"
        ),
        "total_revenue",
    )


def review_by_days_late(outcomes: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate order counts and review scores by days late, where 0 means on time or early."""
    performance = Performance.of_orders(thresholds)
    return (
        outcomes.filter(col("delivery_days_vs_estimate").isNotNull())
        .groupBy(days_late().alias("days_late"))
        .agg(
            performance.delivered_orders.alias("order_count"),
            *performance.columns(
                "reviewed_orders", "avg_review_score", "low_rating_pct"
            ),
        )
    )


def late_delivery_responsibility(
    staged_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Count each seller's late orders by whether carrier handover missed the seller's earliest shipping deadline."""
    attributed = attribute_orders(
        compute_seller_subtotals(
            order_items, F.min("shipping_limit_date").alias("deadline")
        )
    )
    is_late_handover = days_between("deadline", HANDED_OVER_AT) > 0
    return (
        staged_orders.filter(is_late())
        .join(attributed, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("late_orders"),
            count_if(is_late_handover).alias("late_handovers"),
            count_if(~is_late_handover).alias("carrier_delays"),
            count_if(is_late_handover.isNull()).alias("unknown_cause"),
        )
    )


def lane_performance(
    facts: DataFrame, sellers: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute performance, median delivery time and value at risk per lane (seller state to customer state).

    Delivery times are whole days, so the exact median needs only a count per duration, regardless of lane volume.
    """
    seller_aggs = aggregate_facts_by_seller(
        filter_with_seller(facts),
        thresholds,
        by=["customer_state", "delivery_days_total"],
    )
    median_days = percentile("delivery_days_total", 0.5, col("delivered_orders"))
    return (
        with_overall_tier(seller_aggs, thresholds)
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            *Performance.summed().columns(
                "delivered_orders",
                "late_delivery_rate",
                "avg_review_score",
                "total_revenue",
            ),
            median_days.cast(DAYS).alias("median_delivery_days"),
            money_sum(revenue_at_risk()).alias("value_at_risk"),
        )
    )


def delivery_percentiles(
    facts: DataFrame,
    thresholds: Thresholds,
    percentiles: Sequence[int] = DELIVERY_PERCENTILES,
) -> DataFrame:
    """Compute nearest-rank percentiles of delivery time per purchase month and tier.

    Uses a histogram of whole days, which is exact and smaller than a quantile sketch.
    """
    days = col("delivery_days_total").cast("int").alias("days")
    group_cols = ["order_year_month", "risk_tier"]
    histogram = (
        with_overall_tier(
            aggregate_facts_by_seller(
                filter_with_seller(facts), thresholds, by=["order_year_month", days]
            ),
            thresholds,
        )
        .filter(col("days").isNotNull())
        .groupBy(*group_cols, "days")
        .agg(F.sum("delivered_orders").alias("orders"))
    )
    window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "covered": F.sum("orders").over(window.orderBy("days")),
            "order_count": F.sum("orders").over(window),
        }
    )

    def compute_percentile(pct: int) -> Column:
        return F.min(
            when(col("covered") * 100 >= col("order_count") * pct, col("days"))
        ).alias(f"p{pct}_days")

    return cumulative_counts.groupBy(*group_cols, "order_count").agg(
        *map(compute_percentile, percentiles)
    )
