"""Entry points for the analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwatch.analysis import (
    calibration,
    categories,
    customers,
    exposure,
    lateness,
    timeline,
    trends,
)
from stallwatch.operators.facts import with_customer_state
from stallwatch.plans.marketplace import Marketplace


def threshold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review score and late rate quartiles of rated sellers, used to calibrate the tier thresholds."""
    market = Marketplace.open(spark, data_dir)
    return calibration.threshold_percentiles(
        market.delivering_sellers, market.thresholds
    )


def recalibrate_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose tier thresholds that flag only clear outliers among current sellers, alongside the existing values."""
    market = Marketplace.scored(spark, data_dir)
    return calibration.propose_thresholds(market.int_seller_metrics, market.thresholds)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier sizes and value at risk over a grid of stricter and looser thresholds."""
    market = Marketplace.open(spark, data_dir)
    return calibration.threshold_sensitivity(
        market.int_seller_metrics, market.thresholds
    )


def tier_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = calibration.BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest how well tiers as of ``cutoff`` predict the lateness and review scores of subsequent orders."""
    return calibration.tier_backtest(Marketplace.open(spark, data_dir), cutoff)


def late_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much defining lateness by timestamp instead of date would inflate late orders and value at risk."""
    market = Marketplace.open(spark, data_dir)
    return lateness.late_rule_impact(
        lateness.compare_late_rules(market.deliveries, market.thresholds)
    )


def late_rule_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers that would move to a higher risk tier if lateness were defined by timestamp."""
    market = Marketplace.open(spark, data_dir)
    return lateness.late_rule_tier_changes(
        lateness.compare_late_rules(market.deliveries, market.thresholds)
    )


def review_by_days_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order review scores by number of days late."""
    market = Marketplace.open(spark, data_dir)
    return lateness.review_by_days_late(market.outcomes, market.thresholds)


def late_delivery_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each seller's late order count into seller-caused and carrier-caused delays."""
    market = Marketplace.open(spark, data_dir)
    return lateness.late_delivery_responsibility(
        market.stg_orders, market.stg_order_items
    )


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rate, delivery time, review score and value at risk for each state-to-state lane."""
    market = Marketplace.open(spark, data_dir)
    deliveries_with_state = with_customer_state(market.deliveries, market.customers)
    return lateness.lane_performance(
        deliveries_with_state, market.stg_sellers, market.thresholds
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 delivery days per purchase month and tier."""
    market = Marketplace.open(spark, data_dir)
    return lateness.delivery_percentiles(market.deliveries, market.thresholds)


def seller_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each seller per category to reveal poor performance masked by its overall tier."""
    market = Marketplace.open(spark, data_dir).sharing("seller_categories")
    return categories.seller_category_scorecard(
        market.seller_categories, market.thresholds
    )


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between late rate and review score per category."""
    market = Marketplace.open(spark, data_dir)
    return categories.category_correlation(market.seller_categories, market.thresholds)


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's seller revenue concentration and the tier of its top seller."""
    market = Marketplace.open(spark, data_dir).sharing("seller_categories")
    return categories.category_concentration(market.seller_categories)


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute order metrics for every combination of the month, category and tier slicers."""
    market = Marketplace.open(spark, data_dir)
    return categories.slicer_totals(market.categorised_deliveries, market.thresholds)


def rolling_seller_performance(
    spark: SparkSession, data_dir: str, days: int = trends.TRAILING_DAYS
) -> DataFrame:
    """Compute each seller's daily rolling metrics and tier, which show a decline well before the all-time tier does."""
    market = Marketplace.open(spark, data_dir)
    return trends.rolling_performance(market.deliveries, market.thresholds, days)


def medium_seller_escalation(
    spark: SparkSession, data_dir: str, months: int = trends.SUSTAINED_MONTHS
) -> DataFrame:
    """Return MEDIUM sellers whose sustained lateness qualifies them for review as HIGH."""
    market = Marketplace.open(spark, data_dir)
    return trends.escalations(
        trends.seller_months(market.deliveries, market.thresholds),
        market.thresholds,
        months,
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month seller tier transitions to measure tier stability."""
    market = Marketplace.open(spark, data_dir)
    return trends.tier_transitions(
        trends.seller_months(market.deliveries, market.thresholds), market.thresholds
    )


def seller_recovery_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many good orders each flagged seller needs to reach LOW, to identify viable coaching candidates."""
    market = Marketplace.open(spark, data_dir)
    return trends.recovery_targets(market.seller_tallies, market.thresholds)


def repeat_purchase_by_tier(
    spark: SparkSession, data_dir: str, days: int = customers.RETURN_DAYS
) -> DataFrame:
    """Compute new customers' repeat purchase rate by the seller tier and lateness of their first delivery."""
    market = Marketplace.open(spark, data_dir)
    purchases = customers.tiered_purchases(market.deliveries, market.thresholds)
    return customers.repeat_purchases(purchases, market.raw["market_orders"], days)


def approx_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per tier."""
    market = Marketplace.open(spark, data_dir)
    return customers.customer_exposure(
        customers.tiered_purchases(market.deliveries, market.thresholds)
    )


def attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue each seller gains and loses when shared orders are fully attributed to the primary seller."""
    market = Marketplace.open(spark, data_dir)
    return exposure.attribution_gap(market.subtotals, market.stg_orders)


def delisting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the products and revenue each category would lose if all HIGH sellers were delisted."""
    market = Marketplace.open(spark, data_dir)
    return exposure.delisting_impact(
        market.stg_order_items,
        market.stg_orders,
        market.stg_products,
        market.tiered_sellers,
    )


def linked_seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers linked by shared products so they can be reviewed together."""
    market = Marketplace.open(spark, data_dir)
    return exposure.linked_seller_groups(market.stg_order_items, market.tiered_sellers)


def tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its seller's tier as of purchase time, showing spend with already flagged sellers."""
    market = Marketplace.open(spark, data_dir)
    return timeline.tier_at_purchase(
        market.attributed_orders, market.raw["order_reviews"], market.thresholds
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of open and overdue orders per tier, including orders excluded from the late rate."""
    market = Marketplace.open(spark, data_dir)
    return timeline.open_order_backlog(market.attributed_orders, market.tiered_sellers)


def category_onboarding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report HIGH sellers by onboarding category, and how many a check on exiting the WATCH tier would detect."""
    market = Marketplace.open(spark, data_dir)
    return timeline.onboarding_risk(market.categorised_deliveries, market.thresholds)
