"""Tier threshold calibration: quartiles, proposed thresholds, sensitivity analysis and backtesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from stallwatch.functions.delivery import DELIVERED_AT, PURCHASED_AT, start_of_day
from stallwatch.functions.exact import RATE, SCORE, mean_stars, money_sum, coalesce_zero
from stallwatch.functions.performance import Performance
from stallwatch.functions.statistics import quartiles
from stallwatch.functions.tiers import (
    HIGH,
    LOW,
    MEDIUM,
    WATCH,
    Thresholds,
    revenue_at_risk,
    tier_from_metrics,
)
from stallwatch.operators.combine import union_by_name, build_summary_rows
from stallwatch.operators.sellers import filter_with_seller
from stallwatch.operators.staging import stage_reviews
from stallwatch.plans.marketplace import Marketplace

SCORE_LIMITS = ("high_score", "dual_score", "medium_score")
LATE_LIMITS = ("high_late", "medium_late")

# Distance of each proposed threshold, in IQRs, below Q1 (scores) or above Q3 (late rates). 1.5 and 3 are Tukey's fences.
IQR_MULTIPLIERS = {
    "high_score": Decimal("3.0"),
    "dual_score": Decimal("1.5"),
    "medium_score": Decimal("0.5"),
    "high_late": Decimal("3.0"),
    "medium_late": Decimal("0.5"),
}
# Lower bounds on the IQR, so small deviations are not flagged as outliers when most sellers have similar metrics.
MIN_SCORE_SPREAD = Decimal("0.10")
MIN_LATE_SPREAD = Decimal("0.02")

SENSITIVITY_GRID = {
    "min_orders": (5, 10, 20),
    "high_score": (Decimal("2.8"), Decimal("3.0"), Decimal("3.2")),
    "high_late": (Decimal("0.25"), Decimal("0.30"), Decimal("0.35")),
    "medium_late": (Decimal("0.05"), Decimal("0.10"), Decimal("0.15")),
}

BACKTEST_CUTOFF = date(2018, 3, 1)


def threshold_percentiles(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute review score and late rate quartiles for sellers with enough orders to be rated."""
    metric_specs = {
        "review": ("avg_review_score", SCORE),
        "late": ("late_delivery_rate", RATE),
    }
    return _filter_rated_sellers(metrics, thresholds).agg(
        *(
            quartile.cast(decimal_type).alias(f"p{percentile}_{label}")
            for label, (column, decimal_type) in metric_specs.items()
            for percentile, quartile in zip(
                (25, 50, 75), quartiles(column, decimal_type), strict=True
            )
        )
    )


def propose_thresholds(metrics: DataFrame, current: Thresholds) -> DataFrame:
    """Return one row per threshold with its current and proposed values and the number of sellers breaching each.

    Proposals use :data:`IQR_MULTIPLIERS`: unlike the mean and standard deviation, quartiles are robust to the outliers
    the thresholds should detect. A threshold is unchanged if there are no rated sellers. ``metrics`` is read twice.
    """
    rated_sellers = _filter_rated_sellers(metrics, current)
    metric_quartiles = rated_sellers.agg(
        array(*quartiles("avg_review_score", SCORE)).alias("avg_review_score"),
        array(*quartiles("late_delivery_rate", RATE)).alias("late_delivery_rate"),
    ).first()

    def build_proposal(threshold_name: str) -> dict[str, object]:
        metric = (
            "avg_review_score"
            if threshold_name in SCORE_LIMITS
            else "late_delivery_rate"
        )
        q1, _, q3 = metric_quartiles[metric]
        current_value = getattr(current, threshold_name)
        proposed_value = (
            current_value if q1 is None else _compute_iqr_fence(threshold_name, q1, q3)
        )
        return {
            "threshold": threshold_name,
            "metric": metric,
            "lower_quartile": lit(q1).cast(RATE),
            "upper_quartile": lit(q3).cast(RATE),
            "current_value": lit(current_value).cast(RATE),
            "proposed_value": lit(proposed_value).cast(RATE),
            "rated_sellers": count(metric),
            "breaching_current": count_if(_breaches(threshold_name, current_value)),
            "breaching_proposed": count_if(_breaches(threshold_name, proposed_value)),
        }

    return build_summary_rows(rated_sellers, map(build_proposal, IQR_MULTIPLIERS))


def apply_threshold_proposals(proposals: DataFrame, current: Thresholds) -> Thresholds:
    """Return a copy of ``current`` updated with the given rows from :func:`propose_thresholds`."""
    return replace(
        current, **dict(proposals.select("threshold", "proposed_value").collect())
    )


def threshold_sensitivity(
    metrics: DataFrame,
    baseline: Thresholds,
    grid: Mapping[str, Sequence[int | Decimal]] = SENSITIVITY_GRID,
) -> DataFrame:
    """Compute tier sizes and value at risk for every combination of the ``grid`` thresholds (two decimal places).

    Sellers that breach the same candidate thresholds share a tier in every scenario. They are pre-aggregated into
    equivalence classes, so the scenarios run on a few hundred rows regardless of the number of sellers.
    """
    candidates = {
        name: sorted({getattr(baseline, name), *grid.get(name, ())})
        for name in ("min_orders", *SCORE_LIMITS, *LATE_LIMITS)
    }
    breach_flags = array(
        *(
            _breaches(name, value)
            for name, values in candidates.items()
            for value in values
        )
    )
    seller_classes = metrics.groupBy(breach_flags.alias("sides")).agg(
        *(
            F.min(metric).alias(metric)
            for metric in ("delivered_orders", "late_delivery_rate", "avg_review_score")
        ),
        count("*").alias("sellers"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    # Add a placeholder row with zero sellers so every scenario appears in the result even when the input is empty.
    scenarios = union_by_name(
        [seller_classes, metrics.sparkSession.range(1, numPartitions=1).toDF("sellers")]
    )
    for threshold_name, value in asdict(baseline).items():
        grid_values = lit(list(grid.get(threshold_name, [value])))
        scenarios = scenarios.withColumn(threshold_name, explode(grid_values))
    tiered_scenarios = scenarios.withColumns(
        {
            "risk_tier": tier_from_metrics(struct(*asdict(baseline))),
            "baseline_tier": tier_from_metrics(baseline),
        }
    )

    def count_sellers_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("sellers"))))

    tier = col("risk_tier")
    grid_cols = [
        col(name).cast("int" if name == "min_orders" else SCORE).alias(name)
        for name in grid
    ]
    return tiered_scenarios.groupBy(*grid_cols).agg(
        *(
            count_sellers_if(tier == name).alias(f"{name.lower()}_sellers")
            for name in (HIGH, MEDIUM, LOW, WATCH)
        ),
        money_sum(revenue_at_risk()).alias("value_at_risk"),
        count_sellers_if(tier != col("baseline_tier")).alias("changed_sellers"),
    )


def tier_backtest(market: Marketplace, cutoff: date = BACKTEST_CUTOFF) -> DataFrame:
    """Compute metrics for orders placed on or after ``cutoff``, grouped by the seller's tier as of that date.

    Tiers are point-in-time correct: they use only deliveries and reviews from before the cutoff.
    """
    cutoff_ts = start_of_day(cutoff)
    known_score = mean_stars(
        when(col("review_answer_timestamp") < cutoff_ts, col("review_score"))
    )
    reviews = stage_reviews(
        market.raw["order_reviews"], known_score.alias("known_score")
    )
    pre_cutoff = Performance.of_orders(
        market.thresholds,
        where=col(DELIVERED_AT) < cutoff_ts,
        score_column="known_score",
    )
    post_cutoff = Performance.of_orders(
        market.thresholds, where=col(PURCHASED_AT) >= cutoff_ts
    )
    by_seller = (
        filter_with_seller(market.using(stg_reviews=reviews).deliveries)
        .groupBy("seller_id")
        .agg(
            pre_cutoff.tier(market.thresholds).alias("past_tier"),
            *post_cutoff.tallies(),
        )
    )
    pooled = Performance.summed()
    return (
        by_seller.filter(col("delivered_orders") > 0)
        .groupBy("past_tier")
        .agg(
            count("*").alias("sellers"),
            pooled.delivered_orders.alias("later_orders"),
            *pooled.columns(
                "late_delivery_rate",
                "avg_review_score",
                "low_rating_pct",
                "total_revenue",
            ),
        )
    )


def _filter_rated_sellers(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    return metrics.filter(col("delivered_orders") >= thresholds.min_orders)


def _breaches(threshold_name: str, value: int | Decimal) -> Column:
    if threshold_name in LATE_LIMITS:
        return col("late_delivery_rate") > value
    return (
        col(
            "avg_review_score" if threshold_name in SCORE_LIMITS else "delivered_orders"
        )
        < value
    )


def _compute_iqr_fence(threshold_name: str, q1: Decimal, q3: Decimal) -> Decimal:
    """Compute the IQR fence for a threshold, clamped to the valid range of its metric."""
    iqr = q3 - q1
    if threshold_name in SCORE_LIMITS:
        return round(
            max(
                Decimal(1),
                q1 - IQR_MULTIPLIERS[threshold_name] * max(iqr, MIN_SCORE_SPREAD),
            ),
            SCORE.scale,
        )
    return round(
        min(
            Decimal(1), q3 + IQR_MULTIPLIERS[threshold_name] * max(iqr, MIN_LATE_SPREAD)
        ),
        RATE.scale,
    )
