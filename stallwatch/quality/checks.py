"""Data quality metrics for validating the model's relations.

Most are lists of aggregate expressions, so all metrics for a relation can be computed in a single pass.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    trim,
    try_divide,
)

from stallwatch.functions.delivery import DELIVERED, has_status
from stallwatch.functions.exact import MONEY_TOTAL, RATE, WHOLE_MONEY
from stallwatch.functions.statistics import quartiles
from stallwatch.operators.combine import concat_columns
from stallwatch.operators.staging import UNKNOWN_CATEGORY

# Maximum allowed deviation from 100 for the sum of a category's rounded shares.
SHARE_TOLERANCE = Decimal("0.01")


def row_count(alias: str = "row_count") -> Column:
    return count("*").alias(alias)


def grain(key: str, distinct_alias: str) -> list[Column]:
    """Return the row count and distinct key count, which match if the relation has one row per key."""
    return [row_count(), count_distinct(key).alias(distinct_alias)]


def duplicates(key: str) -> Column:
    return (count("*") - count_distinct(key)).alias("duplicates")


def rounded_total_revenue(alias: str) -> Column:
    """Return total revenue rounded to whole currency units, for reconciling a mart with its source."""
    return F.sum("total_revenue").cast(WHOLE_MONEY).alias(alias)


def summarize_review_dedup(
    staged_reviews: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Compare staged and raw review counts. Expect one staged row per order, plus one if any order ID is null."""
    return concat_columns(
        staged_reviews.agg(row_count("staged_rows")),
        raw_reviews.agg(
            count_distinct("order_id").alias("distinct_orders"), row_count("raw_rows")
        ),
    )


def delivered_gap(staged_orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count the orders marked delivered that staging drops because the delivery timestamp is null."""
    counts = concat_columns(
        staged_orders.agg(row_count("staged_rows")),
        raw_orders.filter(has_status(DELIVERED)).agg(row_count("delivered_rows")),
    )
    return counts.withColumn("gap", col("delivered_rows") - col("staged_rows"))


def line_value_range() -> list[Column]:
    return [
        F.min("total_item_revenue").alias("min_revenue"),
        F.max("total_item_revenue").alias("max_revenue"),
    ]


def unknown_products() -> Column:
    return count_if(col("product_category_en") == UNKNOWN_CATEGORY).alias(
        "unknown_products"
    )


def is_delivered_on_promised_day() -> Column:
    """Match orders delivered on the estimated date, which a timestamp comparison would incorrectly flag as late."""
    return col("delivery_days_vs_estimate") == 0


def score_statistics() -> list[Column]:
    score = col("avg_review_score")
    mean = try_divide(F.sum(score.cast(MONEY_TOTAL)).cast("double"), count(score))
    return [
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        mean.alias("avg_score"),
    ]


def median_late_rate() -> Column:
    return (
        quartiles("late_delivery_rate", RATE)[1]
        .cast("double")
        .alias("median_late_rate")
    )


def missing_tiers() -> Column:
    return count_if(col("risk_tier").isNull()).alias("null_tiers")


def total_revenue_share() -> Column:
    """Sum the rounded revenue shares. With many small sellers, rounding error can put the total far from 100."""
    return F.sum("revenue_share_pct").cast(MONEY_TOTAL).alias("total_share")


def pareto_endpoints() -> list[Column]:
    return [
        F.max("cumulative_revenue_pct").alias("max_revenue_pct"),
        F.max("cumulative_seller_pct").alias("max_seller_pct"),
    ]


def pareto_null_count() -> Column:
    has_nulls = (
        isnull("total_revenue")
        | isnull("cumulative_revenue_pct")
        | isnull("cumulative_seller_pct")
    )
    return count_if(has_nulls).alias("null_rows")


def empty_categories() -> Column:
    category = col("category_en")
    return count_if(category.isNull() | (trim(category) == "")).alias("empty_rows")


def count_unbalanced_categories(category_risk: DataFrame) -> DataFrame:
    """Count categories whose tier shares do not sum to 100 within ``SHARE_TOLERANCE``."""
    totals = category_risk.groupBy("category_en").agg(
        F.sum("pct_of_category_revenue").alias("share")
    )
    return totals.agg(
        count_if(F.abs(col("share") - 100) > SHARE_TOLERANCE).alias(
            "invalid_categories"
        )
    )
