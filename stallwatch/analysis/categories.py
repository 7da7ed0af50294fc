"""Seller-level analyses broken down by product category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, struct, when

from stallwatch.functions.exact import money_sum, percent
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import Thresholds, tier_from_metrics
from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.marts import has_enough_history
from stallwatch.operators.ranking import with_ranks_and_running_total
from stallwatch.operators.sellers import (
    aggregate_facts_by_seller,
    with_overall_tier,
    with_rates,
)
from stallwatch.operators.skew import lookup
from stallwatch.reports.distribution import (
    PARETO_TARGETS_PCT,
    correlation_ranks,
    spearman_correlation,
)


def seller_category_scorecard(
    seller_categories: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each seller's metrics and tier per category, along with its overall tier. The input is read twice."""
    totals = seller_categories.groupBy("category_en").agg(
        money_sum("total_revenue").alias("category_total")
    )
    return lookup(with_rates(seller_categories), totals, "category_en").select(
        "category_en",
        "seller_id",
        "delivered_orders",
        "late_delivery_rate",
        "avg_review_score",
        "total_revenue",
        tier_from_metrics(thresholds).alias("category_tier"),
        "risk_tier",
        percent(col("total_revenue"), col("category_total")).alias(
            "pct_of_category_revenue"
        ),
    )


def category_correlation(
    seller_categories: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute the Spearman correlation of late rate and review score per category for sellers with enough history."""
    eligible_sellers = with_rates(seller_categories).filter(
        has_enough_history(thresholds)
    )
    sample = eligible_sellers.select(
        "category_en", "late_delivery_rate", "avg_review_score"
    )
    return spearman_correlation(
        correlation_ranks(sample, within=["category_en"]), within=["category_en"]
    )


def category_concentration(
    seller_categories: DataFrame, targets_pct: Sequence[int] = PARETO_TARGETS_PCT
) -> DataFrame:
    """For each category with positive revenue, return the top seller and the fewest sellers to reach each target share."""
    revenue = col("total_revenue")
    category_total = col("group_total")
    revenues = seller_categories.select(
        "category_en", "seller_id", "risk_tier", "total_revenue"
    )
    ranked = with_ranks_and_running_total(
        revenues, [-revenue], "seller_id", "total_revenue", within=["category_en"]
    )

    def count_sellers_to_reach(pct: int) -> Column:
        prior_total_below_target = (
            col("running_total") - revenue
        ) * 100 < category_total * pct
        return count_if(prior_total_below_target).alias(f"sellers_to_{pct}")

    # When the category total is positive, only the top seller's running total equals its own revenue.
    top_seller = F.max(
        when(col("running_total") == revenue, struct("seller_id", "risk_tier"))
    )
    return (
        ranked.filter(category_total > 0)
        .groupBy("category_en")
        .agg(
            count("*").alias("sellers"),
            F.max(category_total).alias("total_revenue"),
            *map(count_sellers_to_reach, targets_pct),
            top_seller["seller_id"].alias("top_seller_id"),
            top_seller["risk_tier"].alias("top_seller_tier"),
            percent(F.max(revenue), F.max(category_total)).alias("top_seller_pct"),
        )
    )


def slicer_totals(facts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate order metrics for every combination of month, category and tier, including all subtotals.

    Cubing the facts directly would expand every order into eight rows and require a distinct seller count. Instead,
    month and category are cubed over per-seller aggregates. Each seller then has one row per group, so the row count
    is the distinct seller count. Each seller also has exactly one tier, so the tier rollup is additive.
    """
    seller_aggs = aggregate_facts_by_seller(
        facts, thresholds, by=["order_year_month", col(CATEGORY).alias("category_en")]
    )
    seller_cols = ["seller_id", "risk_tier"]
    month = "order_year_month"
    category = "category_en"
    performance = Performance.summed()
    per_seller = (
        with_overall_tier(seller_aggs, thresholds)
        .groupingSets(
            [
                seller_cols,
                [*seller_cols, month],
                [*seller_cols, category],
                [*seller_cols, month, category],
            ],
            *seller_cols,
            month,
            category,
        )
        .agg(
            _grouping_flag(month, "all_months"),
            _grouping_flag(category, "all_categories"),
            *performance.tallies(),
        )
    )
    group_cols = ["all_months", "all_categories", month, category]
    agg_exprs = [
        performance.delivered_orders.alias("order_count"),
        count("seller_id").alias("sellers"),
        performance.total_revenue.alias("gmv"),
        *performance.columns("avg_review_score", "on_time_pct"),
    ]
    totals = per_seller.groupingSets(
        [group_cols, [*group_cols, "risk_tier"]], *group_cols, "risk_tier"
    ).agg(_grouping_flag("risk_tier", "all_tiers"), *agg_exprs)
    key_cols = [
        "all_months",
        "all_categories",
        "all_tiers",
        month,
        category,
        "risk_tier",
    ]
    return totals.select(
        *key_cols, *(name for name in totals.columns if name not in key_cols)
    )


def _grouping_flag(dimension: str, flag_name: str) -> Column:
    return (grouping(dimension) == 1).alias(flag_name)
