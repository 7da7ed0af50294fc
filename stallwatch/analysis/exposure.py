"""Impact analysis for tier-based actions: revenue attribution, product catalog coverage and linked sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, when

from stallwatch.functions.exact import money_sum
from stallwatch.functions.tiers import is_high_risk, revenue_at_risk
from stallwatch.operators.attribution import CATEGORY, attribute_orders
from stallwatch.operators.components import connected_components
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize


def attribution_gap(subtotals: DataFrame, delivered_orders: DataFrame) -> DataFrame:
    """Compare each seller's own revenue from delivered orders with its revenue under primary-seller attribution."""
    orders = attribute_orders(subtotals, count("*").alias("order_sellers")).select(
        "order_id",
        col("seller_id").alias("primary_seller"),
        "total_revenue",
        "order_sellers",
    )
    is_primary = col("seller_id") == col("primary_seller")
    subtotal = col("seller_revenue")
    order_total = col("total_revenue")
    return (
        lookup(
            subtotals,
            orders.join(delivered_orders, "order_id", "left_semi"),
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_if(col("order_sellers") > 1).alias("shared_orders"),
            count_if(is_primary).alias("primary_orders"),
            money_sum(subtotal).alias("own_revenue"),
            money_sum(when(is_primary, order_total - subtotal)).alias("gained_revenue"),
            money_sum(when(~is_primary, subtotal)).alias("ceded_revenue"),
            money_sum(when(is_primary, order_total)).alias("attributed_revenue"),
        )
    )


def delisting_impact(
    order_items: DataFrame,
    staged_orders: DataFrame,
    products: DataFrame,
    tiered_sellers: DataFrame,
) -> DataFrame:
    """Summarize HIGH sellers' delivered products and revenue per category, in total and for products exclusive to them."""
    offers = (
        order_items.filter(col("product_id").isNotNull())
        .join(staged_orders, "order_id", "left_semi")
        .groupBy("product_id", "seller_id")
        .agg(money_sum("total_item_revenue").alias("value"))
    )
    high_risk_sellers = tiered_sellers.filter(is_high_risk()).select(
        "seller_id", "risk_tier"
    )
    offers = materialize(
        lookup(offers, high_risk_sellers, "seller_id", "left"), "offers"
    )

    is_exclusive = col("exclusive")
    exposed_products = (
        offers.groupBy("product_id")
        .agg(
            count("risk_tier").alias("exposed_offers"),
            (count("risk_tier") == count("*")).alias("exclusive"),
        )
        .filter(col("exposed_offers") > 0)
        .join(products, "product_id", "left")
    )
    return (
        lookup(offers.filter(is_high_risk()), exposed_products, "product_id")
        .groupBy(col(CATEGORY).alias("category_en"))
        .agg(
            count_distinct("seller_id").alias("high_risk_sellers"),
            count_distinct("product_id").alias("exposed_products"),
            money_sum("value").alias("exposed_value"),
            count_distinct(when(is_exclusive, col("product_id"))).alias(
                "exclusive_products"
            ),
            money_sum(when(is_exclusive, col("value"))).alias("exclusive_value"),
        )
    )


def linked_seller_groups(
    order_items: DataFrame, tiered_sellers: DataFrame
) -> DataFrame:
    """Return each seller with its connected component in the shared-product graph and that component's risk metrics.

    Each seller of a product is linked only to that product's lowest seller ID. This yields the same components as
    linking all pairs, with just one edge per offer.
    """
    offers = materialize(
        order_items.select("product_id", "seller_id").distinct(), "offers"
    )
    valid_offers = offers.filter(col("product_id").isNotNull())
    shared_products = (
        valid_offers.groupBy("product_id")
        .agg(F.min("seller_id").alias("hub"), count("*").alias("sellers"))
        .filter(col("sellers") > 1)
    )
    edges = lookup(valid_offers, shared_products, "product_id").select(
        "seller_id", "hub"
    )
    components = connected_components(edges).toDF("seller_id", "group_id")

    members = (
        offers.select("seller_id")
        .distinct()
        .join(components, "seller_id", "left")
        .join(
            tiered_sellers.select("seller_id", "risk_tier", "total_revenue"),
            "seller_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "seller_id"))
    )
    members = materialize(members, "group-members")
    totals = members.groupBy("group_id").agg(
        count("*").alias("group_sellers"),
        count_if(is_high_risk()).alias("group_high_sellers"),
        money_sum(revenue_at_risk()).alias("group_value_at_risk"),
    )
    return lookup(members, totals, "group_id").select(
        "seller_id",
        "group_id",
        "group_sellers",
        "risk_tier",
        "group_high_sellers",
        "group_value_at_risk",
    )
