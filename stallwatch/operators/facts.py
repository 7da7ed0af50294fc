"""The order fact table, with one row per delivered order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions.delivery import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    days_between,
    is_late,
)
from stallwatch.functions.exact import DAYS

FACT_COLUMNS = (
    "order_id",
    "seller_id",
    "order_year_month",
    "total_revenue",
    "avg_review_score",
    "delivery_days_total",
    "delivery_days_vs_estimate",
    "is_late",
    "product_category_en",
    "customer_state",
)


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the days from purchase to delivery, the days from delivery to the promised date, and the late flag."""
    return orders.withColumns(
        {
            "delivery_days_total": days_between(PURCHASED_AT, DELIVERED_AT).cast(DAYS),
            "delivery_days_vs_estimate": days_between(DELIVERED_AT, PROMISED_AT).cast(
                DAYS
            ),
            "is_late": is_late(),
        }
    )


def with_outcomes(orders: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Add each order's delivery metrics and, if it was reviewed, its review score."""
    return with_delivery_metrics(orders).join(staged_reviews, "order_id", "left")


def with_attribution(orders: DataFrame, attributed_orders: DataFrame) -> DataFrame:
    """Add each order's primary seller and revenue. Orders without lines are kept, with nulls."""
    return orders.join(attributed_orders, "order_id", "left")


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's state. This is the only join not keyed on ``order_id``, so apply it last."""
    return orders.join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )


def order_facts(categorised_deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    return with_customer_state(categorised_deliveries, customers).select(*FACT_COLUMNS)
