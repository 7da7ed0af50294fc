from __future__ import annotations

import math
import random
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from stallwatch import Thresholds
from stallwatch.functions.exact import (
    RATE,
    SCORE,
    mean_stars,
    percent,
    safe_divide,
    rate,
)
from stallwatch.functions.performance import Performance
from stallwatch.functions.statistics import pearson, quartiles
from tests.support import assert_same_rows


def round_half_up(value: Fraction, scale: int) -> D:
    return D(math.floor(value * 10**scale + Fraction(1, 2))).scaleb(-scale)


def test_division_rounds_half_up_at_any_magnitude(spark):
    rng = random.Random(1)
    pairs = [(23, 160), (57, 800), (1, 3), (0, 5), (7, 7)]
    for _ in range(500):
        # Add a rounding tie at scale 4 and its two nearest neighbours, with denominators up to 10**15.
        multiplier, tie_numerator = (
            rng.randrange(1, 5 * 10 ** rng.randrange(11)),
            2 * rng.randrange(10_000) + 1,
        )
        pairs += [
            (tie_numerator * multiplier + offset, 20_000 * multiplier)
            for offset in (-1, 0, 1)
        ]
    n, d = col("n"), col("d")
    assert_same_rows(
        spark.createDataFrame(pairs, "n long, d long").select(
            n, d, safe_divide(n, d, RATE), percent(n, d)
        ),
        [
            (
                a,
                b,
                round_half_up(Fraction(a, b), 4),
                round_half_up(Fraction(100 * a, b), 2),
            )
            for a, b in pairs
        ],
    )


def test_rate_rounds_half_up_for_small_and_large_counts(spark):
    pairs = [
        (count, total)
        for total in (*range(1, 40), 160, 800)
        for count in range(total + 1)
    ]
    pairs += [(19_999 * 10**9 + offset, 20_000 * 10**9) for offset in (-1, 0, 1)]
    assert_same_rows(
        spark.createDataFrame(pairs, "n long, d long").withColumn(
            "rate", rate(col("n"), col("d"))
        ),
        [(a, b, round_half_up(Fraction(a, b), 4)) for a, b in pairs],
    )


def test_division_by_zero_returns_null(spark):
    zero = col("id")
    assert_same_rows(
        spark.range(1).select(safe_divide(lit(1), zero, RATE), rate(zero, zero)),
        [(None, None)],
    )


def test_mean_stars_rounds_half_up_and_ignores_nulls(spark):
    scores = {"tie": [4] * 7 + [5], "thirds": [1, 2, 2, None], "unscored": [None]}
    reviews_df = spark.createDataFrame(
        [(key, s) for key, values in scores.items() for s in values], "id string, s int"
    )
    means_df = reviews_df.groupBy("id").agg(mean_stars(col("s")))
    assert_same_rows(
        means_df, [("tie", D("4.13")), ("thirds", D("1.67")), ("unscored", None)]
    )


def test_mean_just_below_tier_threshold_is_not_double_rounded(spark):
    orders_df = spark.range(20_001).selectExpr(
        "if(id < 10000, 3.00, 2.99) AS avg_review_score"
    )
    assert orders_df.agg(Performance.of_orders(Thresholds()).avg_review_score).first()[
        0
    ] == D("2.99")


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (["1", "2", "4", "5"], ["1.75", "3", "4.25"]),
        (["4.01", "4.02"], ["4.0125", "4.015", "4.0175"]),
    ],
)
def test_quartiles_interpolate_exactly(spark, scores, expected):
    scores_df = spark.createDataFrame(
        [(D(score),) for score in scores] + [(None,)], "score decimal(3,2)"
    )
    assert_same_rows(scores_df.agg(*quartiles("score", SCORE)), [map(D, expected)])


@pytest.mark.parametrize("points", [[], [(1, 2)], [(1, 2), (1, 3)]])
def test_correlation_without_variance_is_null(spark, points):
    assert (
        spark.createDataFrame(points, "x long, y long")
        .agg(pearson("x", "y"))
        .first()[0]
        is None
    )
