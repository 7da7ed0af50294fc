"""Seller performance trends over time.

Per-seller windows run on daily or monthly aggregates, so partition size is bounded by the date range rather than the
number of orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
)

from stallwatch.functions.delivery import DELIVERED_AT
from stallwatch.functions.exact import RATE, SCORE, percent
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import HIGH, MEDIUM, Thresholds, tier_from_metrics
from stallwatch.operators.sellers import (
    filter_with_seller,
    aggregate_facts_by_seller,
    with_overall_tier,
)

MONTH = "order_year_month"
TRAILING_DAYS = 90
SUSTAINED_MONTHS = 3
MAX_REVIEW_SCORE = 5


def seller_months(facts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate facts by seller and purchase month. Facts without a month are grouped under null."""
    return aggregate_facts_by_seller(filter_with_seller(facts), thresholds, by=[MONTH])


def rolling_performance(
    deliveries: DataFrame, thresholds: Thresholds, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the metrics and tier over a trailing window of ``days`` days for each seller and delivery date."""
    daily = aggregate_facts_by_seller(
        filter_with_seller(deliveries),
        thresholds,
        by=[col(DELIVERED_AT).cast("date").alias("delivery_date")],
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - days, 0)
    )
    metrics = Performance.summed(over=window).columns(
        "delivered_orders", "late_delivery_rate", "avg_review_score"
    )
    return daily.select("seller_id", "delivery_date", *metrics).withColumn(
        "window_tier", tier_from_metrics(thresholds)
    )


def escalations(
    monthly: DataFrame, thresholds: Thresholds, min_months: int = SUSTAINED_MONTHS
) -> DataFrame:
    """Return each MEDIUM seller's longest streak of at least ``min_months`` months above the late rate threshold.

    Ties go to the most recent streak. A month without orders ends a streak.
    """
    all_time = Performance.summed(over=Window.partitionBy("seller_id"))
    in_breach = (
        col("late_delivery_count") > col("delivered_orders") * thresholds.medium_late
    )
    breach_months = (
        with_overall_tier(monthly, thresholds)
        .withColumn("total_revenue", all_time.total_revenue)
        .filter((col("risk_tier") == MEDIUM) & col(MONTH).isNotNull() & in_breach)
    )
    # Gaps and islands: subtracting the row number from each month gives consecutive months the same key.
    streak_key = add_months(
        MONTH, -row_number().over(Window.partitionBy("seller_id").orderBy(MONTH))
    )
    streaks = (
        breach_months.withColumn("anchor", streak_key)
        .groupBy("seller_id", "anchor")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("delivered_orders").alias("delivered_orders"),
            F.sum("late_delivery_count").alias("late_orders"),
            F.max("total_revenue").alias("total_revenue"),
        )
        .filter(col("months") >= min_months)
    )
    row_num = row_number().over(
        Window.partitionBy("seller_id").orderBy(desc("months"), desc("first_month"))
    )
    return (
        streaks.withColumn("place", row_num)
        .filter(col("place") == 1)
        .drop("anchor", "place")
    )


def cumulative_tiers(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the tier over all orders to date, and the previous tier, for each seller and active month."""
    window = Window.partitionBy("seller_id").orderBy(MONTH)
    cumulative = Performance.summed(over=window)
    monthly_tiers = monthly.filter(col(MONTH).isNotNull()).select(
        "seller_id",
        MONTH,
        cumulative.tier(thresholds).alias("risk_tier"),
        *cumulative.columns("delivered_orders"),
    )
    return monthly_tiers.withColumn("previous_tier", lag("risk_tier").over(window))


def tier_periods(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build an SCD Type 2 history of each seller's cumulative tier. The current row has a null ``valid_to``."""
    changes = cumulative_tiers(monthly, thresholds).filter(
        ~col("risk_tier").eqNullSafe(col("previous_tier"))
    )
    return changes.select(
        "seller_id",
        col(MONTH).alias("valid_from"),
        lead(MONTH)
        .over(Window.partitionBy("seller_id").orderBy(MONTH))
        .alias("valid_to"),
        "risk_tier",
        "previous_tier",
        "delivered_orders",
    )


def tier_transitions(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count tier transitions between a seller's successive active months, with percentages per previous tier."""
    transitions = cumulative_tiers(monthly, thresholds).filter(
        col("previous_tier").isNotNull()
    )
    counts = transitions.groupBy("previous_tier", "risk_tier").agg(
        count("*").alias("seller_months")
    )
    previous_tier_total = F.sum("seller_months").over(
        Window.partitionBy("previous_tier")
    )
    return counts.withColumn(
        "pct_of_previous_tier", percent(col("seller_months"), previous_tier_total)
    )


def recovery_targets(seller_totals: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Calculate how many more on-time and five-star orders each HIGH or MEDIUM seller needs to reach LOW.

    Tiers use rounded metrics, so a threshold is met once the exact value is within half a unit of the last decimal.
    """
    late_limit = thresholds.medium_late + Decimal("0.5").scaleb(-RATE.scale)
    score_limit = thresholds.medium_score - Decimal("0.5").scaleb(-SCORE.scale)
    current = Performance.of_row()
    on_time = (
        floor(current.late_delivery_count / late_limit) + 1 - current.delivered_orders
    )
    five_star = ceil(
        (current.reviewed_orders * score_limit - current.score_total)
        / (MAX_REVIEW_SCORE - score_limit)
    )
    return seller_totals.select(
        "seller_id",
        current.tier(thresholds).alias("risk_tier"),
        *current.columns("delivered_orders", "late_delivery_rate", "avg_review_score"),
        greatest(on_time, lit(0)).cast("bigint").alias("on_time_orders_needed"),
        greatest(five_star, lit(0)).cast("bigint").alias("five_star_orders_needed"),
    ).filter(col("risk_tier").isin(HIGH, MEDIUM))
