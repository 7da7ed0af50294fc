"""Datasets for the risk deep dive page, including the sellers and categories that require action."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
)

from stallwatch.functions.exact import PERCENT, coalesce_zero
from stallwatch.functions.tiers import (
    TIERS,
    WATCH,
    Thresholds,
    breaches_both_thresholds,
    is_high_risk,
)
from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.combine import union_by_name
from stallwatch.operators.staging import UNKNOWN_CATEGORY


def risk_scatter(
    tiered_sellers: DataFrame, facts: DataFrame, category: str | None = None
) -> DataFrame:
    """Return late rate, review score and revenue of non-WATCH sellers, for one or all category filter options."""
    rated_sellers = tiered_sellers.filter(col("risk_tier") != WATCH)
    points = rated_sellers.select(
        "seller_id",
        "risk_tier",
        "late_delivery_rate",
        "avg_review_score",
        "total_revenue",
    )
    return _expand_by_category_filter(points, facts, category)


def high_risk_sellers(
    scorecard: DataFrame, facts: DataFrame, category: str | None = None
) -> DataFrame:
    """Return the scorecard rows of HIGH-tier sellers, for one or all category filter options."""
    return _expand_by_category_filter(scorecard.filter(is_high_risk()), facts, category)


def _expand_by_category_filter(
    sellers: DataFrame, facts: DataFrame, category: str | None
) -> DataFrame:
    """Expand each seller to one row per category in its facts, plus a null ``category_en`` row for "no filter"."""
    seller_categories = (
        facts.select(col(CATEGORY).alias("category_en"), "seller_id")
        .dropna()
        .distinct()
    )
    expanded = union_by_name(
        [seller_categories.join(sellers, "seller_id"), sellers]
    ).select("category_en", *sellers.columns)
    return (
        expanded
        if category is None
        else expanded.filter(col("category_en") == category)
    )


def category_tier_heatmap(category_risk: DataFrame) -> DataFrame:
    """Pivot revenue shares to one row per category and one column per tier, filling nulls with 0."""
    pivoted = (
        category_risk.groupBy("category_en")
        .pivot("risk_tier", list(TIERS))
        .max("pct_of_category_revenue")
    )
    return pivoted.select(
        "category_en",
        *(
            coalesce_zero(tier).cast(PERCENT).alias(f"{tier.lower()}_pct")
            for tier in TIERS
        ),
    )


def get_top_exposed_categories(category_risk: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top categories by HIGH-tier share and, separately, by HIGH-tier revenue, excluding 'Unknown'."""
    high_risk = category_risk.filter(
        is_high_risk() & (col("category_en") != UNKNOWN_CATEGORY)
    )
    measures = create_map(
        lit("share"), "pct_of_category_revenue", lit("value"), "total_revenue"
    )
    candidates = high_risk.select("*", explode(measures).alias("ranked_by", "measure"))
    # Spark also applies the top-N limit before the shuffle, so no window partition receives every category.
    rank = row_number().over(
        Window.partitionBy("ranked_by").orderBy(
            desc_nulls_last("measure"), "category_en"
        )
    )
    return candidates.select(
        "ranked_by",
        rank.alias("place"),
        "category_en",
        "total_revenue",
        "pct_of_category_revenue",
    ).filter(col("place") <= top_n)


def get_top_sellers_by_value(tiered_sellers: DataFrame, top_n: int = 2) -> DataFrame:
    sorted_sellers = tiered_sellers.orderBy(desc("total_revenue"), "seller_id")
    return sorted_sellers.select("seller_id", "total_revenue", "risk_tier").limit(top_n)


def filter_dual_failure_sellers(
    scorecard: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the top delisting candidates: HIGH-tier sellers breaching both the late rate and score thresholds."""
    return scorecard.filter(
        is_high_risk()
        & breaches_both_thresholds(
            col("late_delivery_rate"), col("avg_review_score"), thresholds
        )
    )


def filter_late_but_well_reviewed(
    sample: DataFrame,
    late_rate_threshold: Decimal = Decimal("0.20"),
    score_threshold: Decimal = Decimal("4.0"),
) -> DataFrame:
    """Return sellers with high review scores despite a high late rate, whose delays do not warrant intervention."""
    return sample.filter(
        (col("late_delivery_rate") > late_rate_threshold)
        & (col("avg_review_score") > score_threshold)
    )
