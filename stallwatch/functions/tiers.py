"""Seller risk tier classification."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when

HIGH = "HIGH"
MEDIUM = "MEDIUM"
WATCH = "WATCH"
LOW = "LOW"

# Highest priority first: a seller too new to rate needs attention before one known to be low risk.
TIERS = (HIGH, MEDIUM, WATCH, LOW)


@dataclass(frozen=True)
class Thresholds:
    """Business thresholds that define the risk tiers. Scores are stars out of five; late rates are fractions.

    Attributes:
        min_orders: minimum delivered orders required for a rating; sellers with fewer are WATCH.
        high_score: a score below this is HIGH regardless of the late rate.
        high_late: a late rate above this is HIGH if the score is also below ``dual_score``.
        dual_score: see ``high_late``.
        medium_late: a late rate above this is MEDIUM.
        medium_score: a score below this is MEDIUM.
        low_rating: an order scoring this or less counts as low-rated.
    """

    min_orders: int = 10
    high_score: Decimal = Decimal("3.0")
    high_late: Decimal = Decimal("0.30")
    dual_score: Decimal = Decimal("3.5")
    medium_late: Decimal = Decimal("0.10")
    medium_score: Decimal = Decimal("3.8")
    low_rating: int = 2


DEFAULT_THRESHOLDS = Thresholds()


def breaches_both_thresholds(
    late_rate: Column, score: Column, thresholds: Thresholds | Column
) -> Column:
    """Return whether the late rate is above ``high_late`` and the score is below ``dual_score``."""
    return (late_rate > thresholds.high_late) & (score < thresholds.dual_score)


def risk_tier(
    delivered_orders: Column,
    late_rate: Column,
    score: Column,
    thresholds: Thresholds | Column,
) -> Column:
    """Return the risk tier for the given rounded metrics. A null score never breaches a threshold.

    ``thresholds`` may also be a struct column with the fields of :class:`Thresholds`, to vary them per row.
    """
    return (
        when(delivered_orders < thresholds.min_orders, WATCH)
        .when(
            (score < thresholds.high_score)
            | breaches_both_thresholds(late_rate, score, thresholds),
            HIGH,
        )
        .when(
            (late_rate > thresholds.medium_late) | (score < thresholds.medium_score),
            MEDIUM,
        )
        .otherwise(LOW)
    )


def tier_from_metrics(thresholds: Thresholds | Column) -> Column:
    """Derive the risk tier from a row's seller metric columns."""
    return risk_tier(
        col("delivered_orders"),
        col("late_delivery_rate"),
        col("avg_review_score"),
        thresholds,
    )


def tier_rank(tier: Column) -> Column:
    """Return the tier's 1-based position in :data:`TIERS`."""
    return array_position(lit(list(TIERS)), tier)


def is_high_risk() -> Column:
    return col("risk_tier") == HIGH


def revenue_at_risk() -> Column:
    """Return the row's revenue if its tier is HIGH, otherwise null."""
    return when(is_high_risk(), col("total_revenue"))
