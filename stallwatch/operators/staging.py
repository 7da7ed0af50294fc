"""Staging layer: clean each raw table and bring it to the grain required by downstream joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from stallwatch.functions import delivery
from stallwatch.functions.exact import MONEY, mean_stars, coalesce_zero
from stallwatch.sources import schemas

UNKNOWN_CATEGORY = "Unknown"


def stage_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with a delivery timestamp and add the first day of the purchase month."""
    output_columns = [
        name for name in schemas.MARKET_ORDERS.names if name != "order_status"
    ]
    return orders.filter(delivery.is_delivered()).select(
        *output_columns, delivery.purchase_month().alias("order_year_month")
    )


def line_value() -> Column:
    """Return an order item's revenue: price plus freight, treating nulls as 0."""
    return (coalesce_zero("price") + coalesce_zero("freight_value")).cast(MONEY)


def stage_order_items(items: DataFrame) -> DataFrame:
    """Add revenue to each order item. Duplicate rows are preserved."""
    return items.select(
        *schemas.ORDER_ITEMS.names, line_value().alias("total_item_revenue")
    )


def stage_reviews(reviews: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate reviews to one mean score per order to avoid double-counting orders with multiple reviews."""
    return reviews.groupBy("order_id").agg(
        mean_stars(col("review_score")).alias("avg_review_score"),
        count("*").alias("review_count"),
        *extra_aggregates,
    )


def stage_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate each product's category to English, falling back to the original name and then to 'Unknown'."""
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(UNKNOWN_CATEGORY)
    )
    translated = products.join(translations, "product_category_name", "left")
    return translated.select("product_id", category.alias("product_category_en"))


def stage_sellers(sellers: DataFrame) -> DataFrame:
    """Select the seller dimension columns defined in the schema."""
    return sellers.select(*schemas.SELLERS.names)
