"""Entry points for the relations of the layered model and their intermediate transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stallwatch.functions import tiers
from stallwatch.functions.exact import money_sum, percent
from stallwatch.functions.performance import Performance
from stallwatch.operators import attribution, facts, marts, sellers
from stallwatch.operators.combine import union_by_name
from stallwatch.plans.marketplace import RELATIONS, Marketplace
from stallwatch.scratch import materialize
from stallwatch.sources.schemas import RAW_TABLES
from stallwatch.sources.tables import read_tables

# Summarizes all orders, delivered or not, by status and by the primary seller's risk tier.
ORDERS_BY_STATUS_AND_TIER_SQL = """
WITH subtotals AS (
    SELECT order_id, seller_id, sum(total_item_revenue) AS value FROM stg_order_items GROUP BY ALL
), attributed AS (
    SELECT order_id, min(struct(-value, seller_id)).seller_id AS seller_id, sum(value) AS value
    FROM subtotals
    GROUP BY order_id
), payments AS (
    SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL
)
SELECT
    order_status,
    risk_tier,
    count(*) AS order_count,
    count(is_fact) AS fact_orders,
    count(DISTINCT customers.customer_id) AS listed_customers,
    CAST(coalesce(sum(value), 0) AS DECIMAL(18, 2)) AS order_value,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(18, 2)) AS paid
FROM market_orders
LEFT JOIN attributed USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN (SELECT order_id, true AS is_fact FROM int_order_facts) USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN mart_seller_risk USING (seller_id)
GROUP BY order_status, risk_tier
"""


def source_raw_tables(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the row count and column names of each of the eight raw tables, read with its fixed schema."""
    raw_tables = read_tables(spark, data_dir, file_format)
    return union_by_name(
        raw_tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(raw_tables[name].columns)).alias("column_names"),
        )
        for name in RAW_TABLES
    )


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and review count for each reviewed order."""
    return Marketplace.open(spark, data_dir).stg_reviews


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders that have a delivery timestamp, with their purchase month."""
    return Marketplace.open(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with its revenue (price plus freight)."""
    return Marketplace.open(spark, data_dir).stg_order_items


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its category name, translated to English where available."""
    return Marketplace.open(spark, data_dir).stg_products


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension with each seller's location."""
    return Marketplace.open(spark, data_dir).stg_sellers


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery duration, days ahead of the estimate and late flag for each delivered order."""
    metrics = facts.with_delivery_metrics(Marketplace.open(spark, data_dir).stg_orders)
    return metrics.select(
        "order_id", "delivery_days_total", "delivery_days_vs_estimate", "is_late"
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue across all sellers for each order with items."""
    return attribution.compute_order_revenue(
        Marketplace.open(spark, data_dir).stg_order_items
    )


def primary_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary seller and that seller's subtotal for each order with items."""
    attributed = attribution.attribute_orders(
        Marketplace.open(spark, data_dir).subtotals
    )
    return attributed.select("order_id", "seller_id", "seller_revenue")


def order_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order, seller and category."""
    return Marketplace.open(spark, data_dir).category_subtotals


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending revenue within each order and seller."""
    return attribution.rank_categories(
        Marketplace.open(spark, data_dir).category_subtotals
    )


def primary_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary seller and category for each order with items."""
    attributed = attribution.attribute_orders(
        Marketplace.open(spark, data_dir).categorised_subtotals
    )
    return attributed.select("order_id", "seller_id", attribution.CATEGORY)


def int_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order with seller, month, revenue, score, timing, category and customer state."""
    return Marketplace.open(spark, data_dir).int_order_facts


def seller_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and canceled orders in which each seller has an item."""
    return Marketplace.open(spark, data_dir).seller_tallies.select(
        "seller_id", "all_orders", "cancelled_orders"
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery, review and revenue metrics per primary seller. Deliveries without items have a null seller."""
    market = Marketplace.open(spark, data_dir)
    metric_names = (
        "delivered_orders",
        "late_delivery_count",
        "avg_review_score",
        "low_rating_pct",
        "total_revenue",
    )
    aggregates = sellers.aggregate_facts_by_seller(market.deliveries, market.thresholds)
    return aggregates.select("seller_id", *Performance.of_row().columns(*metric_names))


def int_seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, cancellation, delivery, review and revenue metrics for sellers with items in an existing order."""
    return Marketplace.open(spark, data_dir).int_seller_metrics


def seller_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller metrics with the derived risk tier."""
    return Marketplace.open(spark, data_dir).tiered_sellers


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's risk tier and revenue at risk. Only HIGH-tier revenue counts as at risk."""
    tiered_sellers = Marketplace.open(spark, data_dir).tiered_sellers
    return tiered_sellers.select(
        "seller_id", "risk_tier", tiers.revenue_at_risk().alias("revenue_at_risk")
    )


def seller_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's percentage of total revenue."""
    metrics = Marketplace.open(spark, data_dir).int_seller_metrics
    revenues = materialize(metrics.select("seller_id", "total_revenue"), "revenues")
    grand_total = revenues.agg(money_sum("total_revenue")).scalar()
    return revenues.select(
        "seller_id",
        percent(col("total_revenue"), grand_total).alias("revenue_share_pct"),
    )


def mart_seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller scorecard: metrics, risk tier, revenue share, revenue at risk and risk rank."""
    return Marketplace.scored(spark, data_dir).mart_seller_risk


def seller_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's risk rank, which sets its priority for review."""
    return mart_seller_risk(spark, data_dir).select("seller_id", "risk_rank")


def mart_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto curve of revenue across all sellers."""
    return Marketplace.scored(spark, data_dir).mart_revenue_concentration


def seller_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's revenue rank and cumulative seller percentage (the Pareto curve's seller axis)."""
    return mart_revenue_concentration(spark, data_dir).select(
        "seller_id", "revenue_rank", "cumulative_seller_pct"
    )


def cumulative_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue percentage per seller, by descending revenue (the Pareto curve's revenue axis)."""
    return mart_revenue_concentration(spark, data_dir).select(
        "seller_id", "cumulative_revenue_pct"
    )


def seller_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per seller and category, with the seller's risk tier."""
    seller_categories = Marketplace.open(spark, data_dir).seller_categories
    return seller_categories.select(
        "category_en", "risk_tier", "seller_id", "total_revenue"
    )


def category_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller count and revenue, exact to the cent, per category and risk tier."""
    return marts.aggregate_by_category_and_tier(
        Marketplace.open(spark, data_dir).seller_categories
    )


def mart_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk tier's share of revenue within each category."""
    return Marketplace.open(spark, data_dir).mart_category_risk


def mart_seller_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late delivery rate and review score of sellers with enough history for statistical analysis."""
    return Marketplace.open(spark, data_dir).mart_seller_correlation


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eleven relations as temporary views and return each view's row count and column names."""
    Marketplace.open(spark, data_dir).register_views()
    summary_sql = "SELECT :view AS relation, count(*) AS row_count, :columns AS column_names FROM IDENTIFIER(:view)"
    return union_by_name(
        spark.sql(
            summary_sql, {"view": name, "columns": ",".join(spark.table(name).columns)}
        )
        for name in RELATIONS
    )


def sql_over_raw_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = ORDERS_BY_STATUS_AND_TIER_SQL,
    thresholds: tiers.Thresholds = tiers.DEFAULT_THRESHOLDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a SQL statement against the eight raw tables and eleven relations. Defaults to a summary of all orders."""
    Marketplace.open(spark, data_dir, thresholds, file_format).register_views(
        [*RAW_TABLES, *RELATIONS]
    )
    return spark.sql(statement)
