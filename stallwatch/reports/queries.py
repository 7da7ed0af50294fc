"""Entry points for the report tables, each computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.sellers import aggregate_sellers
from stallwatch.plans.marketplace import Marketplace
from stallwatch.reports import deep_dive, distribution, health


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform KPIs: GMV, average review score, on-time rate, HIGH-risk sellers and value at risk."""
    return platform_kpis_for_period(spark, data_dir, period=None)


def platform_kpis_for_period(
    spark: SparkSession,
    data_dir: str,
    period: health.Period | None = health.DEFAULT_PERIOD,
) -> DataFrame:
    """Return the platform KPIs for a range of purchase months. Risk KPIs are cumulative and ignore the range."""
    market = Marketplace.open(spark, data_dir)
    if period:
        market, monthly_metrics = market.split_by("order_year_month")
        return health.platform_kpis(monthly_metrics, market.tiered_sellers, period)
    seller_metrics = aggregate_sellers(
        market.order_parts, market.deliveries, market.thresholds
    )
    return health.compute_all_time_kpis(seller_metrics, market.thresholds)


def value_by_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and average revenue per seller for each risk tier."""
    return health.value_by_risk_tier(Marketplace.open(spark, data_dir).tiered_sellers)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller count per risk tier, largest first."""
    return health.tier_distribution(Marketplace.open(spark, data_dir).tiered_sellers)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension for slicers, covering full months from the first delivered purchase to the last."""
    return health.calendar_dimension(Marketplace.open(spark, data_dir).stg_orders)


def monthly_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order count and GMV per purchase month, filling missing months with zeros."""
    return health.monthly_value_trend(Marketplace.open(spark, data_dir).deliveries)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers with sufficient history per half-star review score bin."""
    return distribution.review_score_distribution(
        Marketplace.open(spark, data_dir).mart_seller_correlation
    )


def review_by_late_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seller review scores by late-rate band."""
    return distribution.review_by_late_band(
        Marketplace.open(spark, data_dir).mart_seller_correlation
    )


def late_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers with sufficient history per late-rate band."""
    return review_by_late_band(spark, data_dir).select("late_band", "sellers")


def pareto_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of top sellers needed to reach 50% and 80% of total revenue."""
    return distribution.pareto_cutoffs(
        Marketplace.scored(spark, data_dir).mart_revenue_concentration
    )


def top_pareto_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue of the top 20% of sellers by risk tier."""
    market = Marketplace.scored(spark, data_dir)
    return distribution.compute_top_pareto_tier_mix(
        market.mart_revenue_concentration, market.tiered_sellers
    )


def correlation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with sufficient history, with dense ranks for review score and late rate."""
    return distribution.correlation_ranks(
        Marketplace.open(spark, data_dir).mart_seller_correlation
    )


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between late rate and review score, which motivates the tiering rule."""
    return distribution.spearman_correlation(correlation_ranks(spark, data_dir))


def risk_scatter(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return late rate vs. review score scatter points, overall and per category, or only for ``category``."""
    market, by_category = Marketplace.open(spark, data_dir).split_by(CATEGORY)
    return deep_dive.risk_scatter(
        market.tiered_sellers, by_category.filter("delivered_orders > 0"), category
    )


def high_risk_sellers(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return the sellers to review for delisting, overall and per category, or only for ``category``."""
    market, by_category = Marketplace.open(spark, data_dir).split_by(CATEGORY)
    return deep_dive.high_risk_sellers(
        market.mart_seller_risk, by_category.filter("delivered_orders > 0"), category
    )


def category_tier_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a matrix of revenue share by category and risk tier."""
    return deep_dive.category_tier_heatmap(
        Marketplace.open(spark, data_dir).mart_category_risk
    )


def top_exposed_categories(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the categories most exposed to HIGH-risk sellers, by revenue share and by absolute revenue."""
    return deep_dive.get_top_exposed_categories(
        Marketplace.open(spark, data_dir).mart_category_risk, top_n
    )


def top_sellers_by_value(
    spark: SparkSession, data_dir: str, top_n: int = 2
) -> DataFrame:
    """Return the top sellers by revenue, with their risk tiers."""
    return deep_dive.get_top_sellers_by_value(
        Marketplace.open(spark, data_dir).tiered_sellers, top_n
    )


def dual_failure_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HIGH-risk sellers that fail both the delivery and review thresholds."""
    market = Marketplace.scored(spark, data_dir)
    return deep_dive.filter_dual_failure_sellers(
        market.mart_seller_risk, market.thresholds
    )


def late_but_well_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers with good review scores despite a high late rate."""
    return deep_dive.filter_late_but_well_reviewed(
        Marketplace.open(spark, data_dir).mart_seller_correlation
    )
