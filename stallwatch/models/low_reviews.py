"""Model the effect of delivery performance on the probability of a low review score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from stallwatch.functions.delivery import days_late
from stallwatch.functions.tiers import Thresholds
from stallwatch.models.logistic import LogisticModel
from stallwatch.scratch import materialize


def score_low_reviews(
    facts: DataFrame, thresholds: Thresholds
) -> tuple[DataFrame, LogisticModel]:
    """Train on reviewed orders, then predict low-review probability for all orders with revenue and delivery timings.

    The late flag and the length of the delay are separate features because the first day matters most to customers.
    """
    features = {
        "is_late": col("is_late"),
        "days_late": days_late(),
        "delivery_days_total": col("delivery_days_total"),
        "log_revenue": log1p("total_revenue"),
    }
    orders = facts.dropna(
        subset=["total_revenue", "delivery_days_total", "delivery_days_vs_estimate"]
    ).select(
        "order_id",
        (col("avg_review_score") <= thresholds.low_rating).alias("is_low"),
        *(column.cast("double").alias(name) for name, column in features.items()),
    )
    orders = materialize(orders, "low-review-inputs")
    model = LogisticModel.fit(orders, "is_low", list(features))
    return (
        orders.select(
            "order_id", "is_low", model.probability().alias("low_review_probability")
        ),
        model,
    )
