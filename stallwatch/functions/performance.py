"""Delivery and review performance metrics for any set of orders.

Performance is stored as additive totals: counts and exact sums. Totals of disjoint sets can be partially aggregated
before a shuffle, rolled up from months to sellers, summed over a window or updated incrementally. Rates and means are
derived only at the end, so rounding errors do not accumulate.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stallwatch.functions.exact import (
    MONEY_TOTAL,
    RATE,
    mean_score,
    money_sum,
    coalesce_zero,
    percent,
    rate,
)
from stallwatch.functions.tiers import Thresholds, risk_tier

_DECIMAL_TOTAL_COLUMNS = ("score_total", "total_revenue")


@dataclass(frozen=True, eq=False)
class Performance:
    """Column expressions for the additive totals and derived metrics of a set of delivered orders."""

    delivered_orders: Column
    late_delivery_count: Column
    on_time_orders: Column
    reviewed_orders: Column
    low_rated_orders: Column
    score_total: Column
    total_revenue: Column

    @classmethod
    def of_orders(
        cls,
        thresholds: Thresholds,
        where: Column | None = None,
        score_column: str = "avg_review_score",
    ) -> Performance:
        """Build aggregate expressions over order facts, optionally filtered by ``where``."""

        def apply_filter(value: Column) -> Column:
            return value if where is None else when(where, value)

        is_late = apply_filter(col("is_late"))
        score = apply_filter(col(score_column))
        return cls(
            delivered_orders=count(apply_filter(lit(1))),
            late_delivery_count=count_if(is_late),
            on_time_orders=count_if(~is_late),
            reviewed_orders=count(score),
            low_rated_orders=count_if(score <= thresholds.low_rating),
            # Spark adds only ten digits of precision to a sum, so widen first to avoid overflow on billions of orders.
            score_total=money_sum(score.cast("decimal(8,2)")),
            total_revenue=money_sum(apply_filter(col("total_revenue"))),
        )

    @classmethod
    def of_row(cls) -> Performance:
        """Read the totals from a row's existing columns."""
        return cls(*map(col, TOTAL_COLUMNS))

    @classmethod
    def summed(cls, over: WindowSpec | None = None) -> Performance:
        """Sum the totals across rows, as aggregates or over a window."""

        def sum_column(name: str) -> Column:
            total = F.sum(name) if over is None else F.sum(name).over(over)
            return coalesce_zero(total).cast(
                MONEY_TOTAL if name in _DECIMAL_TOTAL_COLUMNS else "bigint"
            )

        return cls(*map(sum_column, TOTAL_COLUMNS))

    @property
    def late_delivery_rate(self) -> Column:
        """Fraction of orders delivered late, or 0 if there are no orders. A null ``is_late`` counts as not late."""
        return coalesce_zero(
            rate(self.late_delivery_count, self.delivered_orders)
        ).cast(RATE)

    @property
    def on_time_pct(self) -> Column:
        """Percentage of orders delivered on time, excluding those with a null ``is_late``."""
        return percent(
            self.on_time_orders, self.on_time_orders + self.late_delivery_count
        )

    @property
    def avg_review_score(self) -> Column:
        """Mean review score, weighting each reviewed order equally regardless of its review count."""
        return mean_score(self.score_total, self.reviewed_orders)

    @property
    def low_rating_pct(self) -> Column:
        """Low-rated orders as a fraction (0 to 1) of all delivered orders, including unreviewed ones."""
        return rate(self.low_rated_orders, self.delivered_orders)

    def tier(self, thresholds: Thresholds) -> Column:
        return risk_tier(
            self.delivered_orders,
            self.late_delivery_rate,
            self.avg_review_score,
            thresholds,
        )

    def columns(self, *names: str) -> list[Column]:
        """Return the requested totals and metrics, each aliased to its name."""
        return [getattr(self, name).alias(name) for name in names]

    def tallies(self) -> list[Column]:
        return self.columns(*TOTAL_COLUMNS)


TOTAL_COLUMNS = tuple(field.name for field in fields(Performance))
