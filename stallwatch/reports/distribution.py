"""Datasets for the seller distribution page: review scores, late rates, revenue and score/late rate correlation."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, when
from pyspark.sql.types import DecimalType

from stallwatch.functions.exact import MONEY_TOTAL, mean_score, money_sum, percent
from stallwatch.functions.statistics import pearson
from stallwatch.operators.combine import build_summary_rows
from stallwatch.operators.ranking import with_dense_ranks

SCORE_BIN_WIDTH = Decimal("0.5")
LATE_BAND_EDGES_PCT = (5, 10, 20, 30)
PARETO_TARGETS_PCT = (50, 80)
TOP_SELLERS_PCT = 20

RANK_COLUMNS = {
    "rank_review_score": "avg_review_score",
    "rank_late_delivery": "late_delivery_rate",
}


def review_score_distribution(
    sample: DataFrame, bin_width: Decimal = SCORE_BIN_WIDTH
) -> DataFrame:
    """Count sellers per review score bin, labelling each bin by its lower edge."""
    scale = max(1, -bin_width.as_tuple().exponent)
    lower_edge = (floor(col("avg_review_score") / bin_width) * bin_width).cast(
        DecimalType(scale + 1, scale)
    )
    return sample.groupBy(lower_edge.alias("score_bin")).agg(
        count("*").alias("sellers")
    )


def review_by_late_band(
    sample: DataFrame, edges_pct: Sequence[int] = LATE_BAND_EDGES_PCT
) -> DataFrame:
    """Return the seller count and mean review score per late rate band. Upper edges are inclusive."""
    score_total = F.sum(col("avg_review_score").cast(MONEY_TOTAL))
    return sample.groupBy(_late_band(edges_pct).alias("late_band")).agg(
        count("*").alias("sellers"),
        mean_score(score_total, count("*")).alias("avg_review_score"),
    )


def _late_band(edges_pct: Sequence[int]) -> Column:
    late_pct = col("late_delivery_rate") * 100
    bands = [
        when(late_pct <= upper, f"{lower}-{upper}%")
        for lower, upper in pairwise([0, *edges_pct])
    ]
    return coalesce(*bands, lit(f">{edges_pct[-1]}%"))


def pareto_cutoffs(
    concentration: DataFrame, targets_pct: Sequence[int] = PARETO_TARGETS_PCT
) -> DataFrame:
    """Return the minimum number of top sellers needed to reach each revenue share. Empty if there is no revenue."""
    cumulative_pct = col("cumulative_revenue_pct")

    def build_cutoff_row(target_pct: int) -> dict[str, object]:
        seller_count = when(
            count(cumulative_pct) > 0, count_if(cumulative_pct < target_pct) + 1
        )
        return {
            "target_pct": target_pct,
            "sellers": seller_count,
            "seller_pct": percent(seller_count, count("*")),
        }

    return build_summary_rows(concentration, map(build_cutoff_row, targets_pct)).filter(
        col("sellers").isNotNull()
    )


def compute_top_pareto_tier_mix(
    concentration: DataFrame, tiered_sellers: DataFrame, top_pct: int = TOP_SELLERS_PCT
) -> DataFrame:
    """Return the seller count and revenue per tier for the top ``top_pct`` percent of sellers by revenue."""
    top_sellers = concentration.filter(col("cumulative_seller_pct") <= top_pct)
    return (
        tiered_sellers.join(top_sellers, "seller_id", "left_semi")
        .groupBy("risk_tier")
        .agg(
            count("*").alias("sellers"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )


def correlation_ranks(sample: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add dense ranks for review score and late rate, optionally partitioned by the ``within`` columns."""
    return with_dense_ranks(sample, RANK_COLUMNS, within)


def spearman_correlation(ranks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute Spearman correlation from dense ranks. With ties, this differs from the standard average-rank method."""
    return ranks.groupBy(*within).agg(
        count("*").alias("sellers"), pearson(*RANK_COLUMNS).alias("spearman_r")
    )
