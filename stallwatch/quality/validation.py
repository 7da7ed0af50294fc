"""Per-layer validations, each returning one row of data quality metrics computed on the built relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from stallwatch.operators.combine import concat_columns
from stallwatch.plans.marketplace import Marketplace
from stallwatch.quality import checks


def validate_staging(market: Marketplace) -> DataFrame:
    review_counts = checks.summarize_review_dedup(
        market.stg_reviews, market.raw["order_reviews"]
    )
    order_counts = checks.delivered_gap(market.stg_orders, market.raw["market_orders"])
    metrics = concat_columns(
        review_counts.toDF("review_rows", "reviewed_orders", "raw_review_rows"),
        order_counts.toDF("order_rows", "delivered_rows", "delivered_gap"),
        market.stg_order_items.agg(
            checks.row_count("item_rows"), *checks.line_value_range()
        ),
        market.stg_products.agg(
            checks.row_count("product_rows"), checks.unknown_products()
        ),
        market.stg_sellers.agg(checks.row_count("seller_rows")),
    )
    row_count_columns = [
        "review_rows",
        "order_rows",
        "item_rows",
        "product_rows",
        "seller_rows",
    ]
    reconciliation_columns = [
        "raw_review_rows",
        "reviewed_orders",
        "delivered_rows",
        "delivered_gap",
    ]
    return metrics.select(
        *row_count_columns,
        *reconciliation_columns,
        "min_revenue",
        "max_revenue",
        "unknown_products",
    )


def validate_order_facts(market: Marketplace) -> DataFrame:
    return market.int_order_facts.agg(
        *checks.grain("order_id", "unique_orders"),
        checks.duplicates("order_id"),
        count_if(checks.is_delivered_on_promised_day() & ~col("is_late")).alias(
            "same_day_on_time"
        ),
        count_if(checks.is_delivered_on_promised_day() & col("is_late")).alias(
            "same_day_late"
        ),
    )


def validate_seller_metrics(market: Marketplace) -> DataFrame:
    return market.int_seller_metrics.agg(
        checks.row_count(), *checks.score_statistics(), checks.median_late_rate()
    )


def validate_seller_risk(market: Marketplace) -> DataFrame:
    mart_metrics = market.mart_seller_risk.agg(
        *checks.grain("seller_id", "unique_sellers"),
        checks.missing_tiers(),
        checks.rounded_total_revenue("mart_revenue"),
        checks.total_revenue_share(),
    )
    metrics = concat_columns(
        mart_metrics,
        market.int_seller_metrics.agg(checks.rounded_total_revenue("source_revenue")),
    )
    return metrics.select(
        "row_count",
        "unique_sellers",
        "null_tiers",
        "mart_revenue",
        "source_revenue",
        "total_share",
    )


def validate_revenue_concentration(market: Marketplace) -> DataFrame:
    mart_metrics = market.mart_revenue_concentration.agg(
        *checks.grain("seller_id", "unique_sellers"),
        *checks.pareto_endpoints(),
        checks.pareto_null_count(),
        checks.rounded_total_revenue("mart_revenue"),
    )
    return concat_columns(
        mart_metrics,
        market.int_seller_metrics.agg(checks.rounded_total_revenue("source_revenue")),
    )


def validate_category_risk(market: Marketplace) -> DataFrame:
    mart = market.mart_category_risk
    return concat_columns(
        mart.agg(*checks.grain("category_en", "categories"), checks.empty_categories()),
        checks.count_unbalanced_categories(mart),
        mart.agg(checks.rounded_total_revenue("mart_revenue")),
        market.stored_facts_or("deliveries").agg(
            checks.rounded_total_revenue("source_revenue")
        ),
    )
