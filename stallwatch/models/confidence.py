"""Bootstrap each seller's risk tier probabilities, treating its orders as a random sample of its performance.

Resampling individual orders would cost O(orders * resamples) per seller. Orders with the same lateness and score are
interchangeable, however, and there are only about 800 such combinations. Each resample is therefore one multinomial
draw over the seller's histogram of combinations, regardless of its order count.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from stallwatch.executors import ship_library
from stallwatch.functions.exact import RATE, SCORE, coalesce_zero
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import WATCH, Thresholds
from stallwatch.operators.sellers import filter_with_seller, aggregate_facts_by_seller

# Enough resamples to keep the standard error of each probability below 0.008.
RESAMPLES = 4_000

_PROBABILITY_COLUMNS = ("high_probability", "medium_probability", "low_probability")


def tier_confidence(
    deliveries: DataFrame, thresholds: Thresholds, n_resamples: int = RESAMPLES
) -> DataFrame:
    """Return each rated seller's tier and the fraction of bootstrap resamples classified as HIGH, MEDIUM and LOW."""
    late = coalesce_zero(col("is_late").cast("int")).alias("late")
    score = coalesce_zero(
        (col("avg_review_score") * 10**SCORE.scale).cast("int")
    ).alias("score")
    overall = Performance.summed()
    sellers = (
        aggregate_facts_by_seller(
            filter_with_seller(deliveries), thresholds, by=[late, score]
        )
        .groupBy("seller_id")
        .agg(
            overall.tier(thresholds).alias("risk_tier"),
            *overall.columns("delivered_orders"),
            sort_array(collect_list(array("late", "score", "delivered_orders"))).alias(
                "kinds"
            ),
        )
    )

    @arrow_udf("array<double>")
    def bootstrap_tiers(histograms: pa.Array, seeds: pa.Array) -> pa.Array:
        probabilities = [
            tier_probabilities(np.array(histogram), thresholds, n_resamples, seed)
            for histogram, seed in zip(
                histograms.to_pylist(), seeds.to_pylist(), strict=True
            )
        ]
        return pa.array(probabilities, pa.list_(pa.float64()))

    ship_library(deliveries.sparkSession)
    rated = sellers.filter(col("risk_tier") != WATCH)
    scored = rated.withColumn(
        "chances",
        bootstrap_tiers("kinds", shiftrightunsigned(xxhash64("seller_id"), 1)),
    )
    return scored.select(
        *sellers.columns[:-1],
        *(col("chances")[i].alias(name) for i, name in enumerate(_PROBABILITY_COLUMNS)),
    )


def tier_probabilities(
    histogram: np.ndarray, thresholds: Thresholds, n_resamples: int, seed: int
) -> list[float]:
    """Estimate the HIGH, MEDIUM and LOW tier probabilities for one seller.

    Each ``histogram`` row holds a late flag (0 or 1), a review score in hundredths (0 if missing) and an order count.
    """
    late, score, counts = histogram.T
    samples = np.random.default_rng(seed).multinomial(
        counts.sum(), counts / counts.sum(), n_resamples
    )
    n_reviewed = samples @ (score > 0)
    late_rates = _divide_half_up(samples @ late * 10**RATE.scale, counts.sum())
    avg_scores = _divide_half_up(samples @ score, np.maximum(n_reviewed, 1))

    def late_above(threshold: Decimal) -> np.ndarray:
        return late_rates > float(threshold * 10**RATE.scale)

    def score_below(threshold: Decimal) -> np.ndarray:
        return (n_reviewed > 0) & (avg_scores < float(threshold * 10**SCORE.scale))

    high = score_below(thresholds.high_score) | (
        late_above(thresholds.high_late) & score_below(thresholds.dual_score)
    )
    medium = ~high & (
        late_above(thresholds.medium_late) | score_below(thresholds.medium_score)
    )
    return [high.mean(), medium.mean(), (~high & ~medium).mean()]


def _divide_half_up(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return (2 * dividend + divisor) // (2 * divisor)
