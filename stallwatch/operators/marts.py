"""The four marts: seller risk, revenue concentration, category exposure and the correlation sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallwatch.functions.exact import WHOLE_MONEY, money_sum, percent
from stallwatch.functions.tiers import Thresholds, revenue_at_risk, tier_rank
from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.ranking import with_ranks_and_running_total
from stallwatch.operators.sellers import (
    filter_with_seller,
    aggregate_facts_by_seller,
    with_overall_tier,
)


def seller_risk(tiered_sellers: DataFrame) -> DataFrame:
    """Build the scorecard with each seller's revenue share, revenue at risk and risk rank.

    Sellers are ranked by tier, then by lowest score (unreviewed last), highest late rate and highest revenue.
    """
    score = col("avg_review_score")
    sort_keys = [
        tier_rank(col("risk_tier")),
        score.isNull(),
        score,
        -col("late_delivery_rate"),
        -col("total_revenue"),
    ]
    return with_ranks_and_running_total(
        tiered_sellers, sort_keys, "seller_id", "total_revenue"
    ).select(
        *tiered_sellers.columns,
        percent(col("total_revenue"), col("group_total")).alias("revenue_share_pct"),
        revenue_at_risk().alias("revenue_at_risk"),
        col("rank").alias("risk_rank"),
    )


def build_revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Build the Pareto curve: cumulative share of revenue against cumulative share of sellers, by descending revenue.

    Sellers with equal revenue share a rank, so the seller curve ends below 100 when the last ones tie.
    """
    revenues = metrics.select("seller_id", "total_revenue")
    return with_ranks_and_running_total(
        revenues, [-col("total_revenue")], "seller_id", "total_revenue"
    ).select(
        *revenues.columns,
        col("rank").alias("revenue_rank"),
        percent(col("running_total"), col("group_total")).alias(
            "cumulative_revenue_pct"
        ),
        percent(col("rank"), col("group_rows")).alias("cumulative_seller_pct"),
    )


def seller_categories(facts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate facts per seller and ``category_en``, and add the seller's overall tier."""
    category_aggregates = aggregate_facts_by_seller(
        filter_with_seller(facts), thresholds, by=[col(CATEGORY).alias("category_en")]
    )
    return with_overall_tier(category_aggregates, thresholds)


def aggregate_by_category_and_tier(seller_category_aggregates: DataFrame) -> DataFrame:
    """Count sellers and sum exact revenue per category and tier. Expects one input row per seller and category."""
    return seller_category_aggregates.groupBy("category_en", "risk_tier").agg(
        count("*").alias("seller_count"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def category_risk(tier_totals: DataFrame) -> DataFrame:
    """Compute each tier's share of its category's revenue. Totals and shares come from the unrounded sums."""
    unrounded = tier_totals.withColumn(
        "category_total", F.sum("total_revenue").over(Window.partitionBy("category_en"))
    )
    return unrounded.select(
        "category_en",
        "risk_tier",
        "seller_count",
        col("total_revenue").cast(WHOLE_MONEY).alias("total_revenue"),
        col("category_total").cast(WHOLE_MONEY).alias("category_total_revenue"),
        percent(col("total_revenue"), col("category_total")).alias(
            "pct_of_category_revenue"
        ),
    )


def has_enough_history(thresholds: Thresholds) -> Column:
    """Check whether a metrics row has a review score and enough delivered orders to be included in statistics."""
    return (col("delivered_orders") >= thresholds.min_orders) & col(
        "avg_review_score"
    ).isNotNull()


def build_seller_correlation(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Select the late rate and review score of every seller with enough history."""
    return metrics.filter(has_enough_history(thresholds)).select(
        "seller_id", "late_delivery_rate", "avg_review_score"
    )
