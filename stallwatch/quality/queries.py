"""Data quality entry points: raw table audits, per-layer validations and individual checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch.operators.combine import concat_columns, union_by_name
from stallwatch.plans.marketplace import INTERMEDIATE, STAGING, Marketplace
from stallwatch.quality import checks, validation
from stallwatch.sources.tables import read_tables


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging row counts, deduplicated and dropped rows, the item revenue range and unknown categories."""
    return validation.validate_staging(Marketplace.open(spark, data_dir))


def validate_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the facts have one row per order and treat delivery on the estimated date as on time."""
    return validation.validate_order_facts(Marketplace.open(spark, data_dir))


def validate_seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seller count, the range and mean of review scores, and the median late delivery rate."""
    return validation.validate_seller_metrics(Marketplace.open(spark, data_dir))


def validate_seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scorecard has one row per seller, no null tiers and the same total revenue as its source."""
    return validation.validate_seller_risk(Marketplace.scored(spark, data_dir))


def validate_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the Pareto table has one row per seller, complete curves and the same total revenue as its source."""
    return validation.validate_revenue_concentration(
        Marketplace.scored(spark, data_dir)
    )


def validate_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the category mart's coverage, blank categories and share totals, and reconcile revenue with the facts."""
    return validation.validate_category_risk(
        Marketplace.open(spark, data_dir).sharing("mart_category_risk")
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging and intermediate relation."""
    market = Marketplace.open(spark, data_dir)
    return union_by_name(
        market.relation(name).agg(lit(name).alias("relation"), checks.row_count())
        for name in STAGING + INTERMEDIATE
    )


def check_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged review row count with the raw table's distinct order count and row count."""
    market = Marketplace.open(spark, data_dir)
    return checks.summarize_review_dedup(
        market.stg_reviews, market.raw["order_reviews"]
    )


def check_delivered_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders marked delivered that are dropped because the delivery timestamp is null."""
    market = Marketplace.open(spark, data_dir)
    return checks.delivered_gap(market.stg_orders, market.raw["market_orders"])


def check_item_revenue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum order item revenue."""
    return Marketplace.open(spark, data_dir).stg_order_items.agg(
        *checks.line_value_range()
    )


def check_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products whose category defaulted to 'Unknown'."""
    return Marketplace.open(spark, data_dir).stg_products.agg(checks.unknown_products())


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by key in the order facts and the two seller marts."""
    market = Marketplace.scored(spark, data_dir)
    primary_keys = {
        "int_order_facts": "order_id",
        "mart_seller_risk": "seller_id",
        "mart_revenue_concentration": "seller_id",
    }
    metrics = union_by_name(
        market.relation(name).agg(
            lit(name).alias("relation"),
            *checks.grain(key, "unique_keys"),
            checks.duplicates(key),
        )
        for name, key in primary_keys.items()
    )
    return _with_check_type("grain", metrics)


def check_same_day_not_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders delivered on the estimated date, grouped by ``is_late``. None should be flagged late."""
    same_day_orders = Marketplace.open(spark, data_dir).int_order_facts.filter(
        checks.is_delivered_on_promised_day()
    )
    return same_day_orders.groupBy("is_late").agg(checks.row_count("order_count"))


def check_review_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean seller review score."""
    return Marketplace.open(spark, data_dir).int_seller_metrics.agg(
        *checks.score_statistics()
    )


def check_median_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median late delivery rate across all sellers, regardless of order volume."""
    return Marketplace.open(spark, data_dir).int_seller_metrics.agg(
        checks.median_late_rate()
    )


def check_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mart's total revenue with that of its source relation."""
    market = Marketplace.scored(spark, data_dir)
    sources = {
        "mart_seller_risk": market.int_seller_metrics,
        "mart_revenue_concentration": market.int_seller_metrics,
        "mart_category_risk": market.deliveries,
    }
    reconciliation = union_by_name(
        concat_columns(
            market.relation(mart_name).agg(
                lit(mart_name).alias("relation"),
                checks.rounded_total_revenue("mart_revenue"),
            ),
            source.agg(checks.rounded_total_revenue("source_revenue")),
        )
        for mart_name, source in sources.items()
    )
    return _with_check_type("revenue_reconciliation", reconciliation)


def check_missing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers in the scorecard with a null risk tier."""
    return _with_check_type(
        "missing_tiers",
        Marketplace.scored(spark, data_dir).mart_seller_risk.agg(
            checks.missing_tiers()
        ),
    )


def check_revenue_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rounded revenue shares of all sellers."""
    return _with_check_type(
        "revenue_share",
        Marketplace.scored(spark, data_dir).mart_seller_risk.agg(
            checks.total_revenue_share()
        ),
    )


def check_pareto_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum cumulative revenue and seller percentages in the Pareto table."""
    mart = Marketplace.scored(spark, data_dir).mart_revenue_concentration
    return _with_check_type("pareto_completion", mart.agg(*checks.pareto_endpoints()))


def check_pareto_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the Pareto table with a null revenue or cumulative percentage."""
    mart = Marketplace.scored(spark, data_dir).mart_revenue_concentration
    return _with_check_type("null_check", mart.agg(checks.pareto_null_count()))


def check_empty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the category mart with a null or blank category."""
    mart = Marketplace.open(spark, data_dir).mart_category_risk
    return _with_check_type("empty_categories", mart.agg(checks.empty_categories()))


def check_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categories whose tier shares do not sum to 100."""
    mart = Marketplace.open(spark, data_dir).mart_category_risk
    return _with_check_type(
        "revenue_integrity", checks.count_unbalanced_categories(mart)
    )


def check_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct categories in the category mart."""
    mart = Marketplace.open(spark, data_dir).mart_category_risk
    return _with_check_type(
        "grain", mart.agg(*checks.grain("category_en", "categories"))
    )


def _with_check_type(check_type: str, result: DataFrame) -> DataFrame:
    return result.select(lit(check_type).alias("check_type"), "*")
