"""Attribution of multi-line orders to a single seller and category.

Each order is attributed in full to its primary seller: the one with the highest line revenue, with ties broken by the
lowest id. The primary seller and category are selected by taking the minimum of a struct. Unlike a window, this allows
map-side aggregation, so a very large order is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from stallwatch.functions.exact import MONEY

CATEGORY = "product_category_en"


def compute_order_revenue(lines: DataFrame) -> DataFrame:
    """Sum line revenue per order."""
    return lines.groupBy("order_id").agg(
        F.sum("total_item_revenue").cast(MONEY).alias("total_revenue")
    )


def compute_seller_subtotals(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum line revenue per order and seller."""
    seller_revenue = F.sum("total_item_revenue").cast(MONEY).alias("seller_revenue")
    return lines.groupBy("order_id", "seller_id").agg(seller_revenue, *extra_aggregates)


def categorise_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category to each line. A missing or unmatched product gives null, distinct from 'Unknown'."""
    return lines.join(products, "product_id", "left")


def category_subtotals(categorised_lines: DataFrame) -> DataFrame:
    """Sum line revenue per order, seller and category."""
    category_revenue = F.sum("total_item_revenue").cast(MONEY).alias("category_revenue")
    return categorised_lines.groupBy("order_id", "seller_id", CATEGORY).agg(
        category_revenue
    )


def rank_categories(subtotals: DataFrame) -> DataFrame:
    """Rank the categories of each order and seller from 1. A window partition has at most one row per category."""
    revenue_window = Window.partitionBy("order_id", "seller_id").orderBy(
        *_category_sort_order()
    )
    return subtotals.withColumn(
        "category_rn", row_number().over(revenue_window).cast("bigint")
    )


def compute_seller_subtotals_with_category(subtotals: DataFrame) -> DataFrame:
    """Roll category subtotals up to :func:`compute_seller_subtotals` rows, adding each row's top revenue category."""
    return subtotals.groupBy("order_id", "seller_id").agg(
        F.sum("category_revenue").cast(MONEY).alias("seller_revenue"),
        F.min(struct(*_category_sort_order()))[CATEGORY].alias(CATEGORY),
    )


def attribute_orders(subtotals: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the primary seller's ``subtotals`` row for each order, plus ``total_revenue`` across all its sellers."""
    passthrough_cols = [
        name
        for name in subtotals.columns
        if name not in ("order_id", "seller_id", "seller_revenue")
    ]
    primary_seller = F.min(
        struct(
            (-col("seller_revenue")).alias("negated_revenue"),
            "seller_id",
            *passthrough_cols,
        )
    )
    return subtotals.groupBy("order_id").agg(
        primary_seller["seller_id"].alias("seller_id"),
        (-primary_seller["negated_revenue"]).alias("seller_revenue"),
        *(primary_seller[name].alias(name) for name in passthrough_cols),
        F.sum("seller_revenue").cast(MONEY).alias("total_revenue"),
        *extra_aggregates,
    )


def _category_sort_order() -> list[Column]:
    """Return the sort keys: revenue descending, then category name with nulls last."""
    return [-col("category_revenue"), col(CATEGORY).isNull(), col(CATEGORY)]
