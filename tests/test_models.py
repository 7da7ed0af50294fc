"""Test the models against NumPy reference implementations or by their accuracy on held-out orders."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest

from stallwatch import Marketplace, Release, Thresholds, crosscheck
from stallwatch.models import (
    bootstrap,
    confidence,
    outlook,
    queries,
    segments,
    seller_effects,
)
from stallwatch.models.logistic import LogisticModel
from stallwatch.registry import discover_queries
from stallwatch.scratch import materialize
from stallwatch.sources.schemas import RAW_TABLES
from tests.shops import write_tables
from tests.support import assert_same_rows, run_sql, read_sql_rows

SELLERS_SCHEMA = (
    "seller_id string, risk_tier string, delivered_orders long, avg_review_score decimal(3,2), "
    "late_delivery_rate decimal(5,4), cancellation_rate decimal(5,4), total_revenue decimal(18,2)"
)
RANKS_SCHEMA = "rank_review_score long, rank_late_delivery long"


def relation(data_dir: str, name: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, crosscheck.statement(name))
    pdf = pd.DataFrame(rows, columns=[column for column, _ in columns])
    return pdf.astype(
        {column: float for column, dtype in columns if dtype.startswith("decimal")}
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (differences > 0).mean() + (differences == 0).mean() / 2


def reference_ridge_scores(facts: pd.DataFrame) -> pd.Series:
    facts = facts.dropna(subset=["seller_id", "avg_review_score"])
    sellers = pd.get_dummies(facts.seller_id)
    covariates = pd.get_dummies(
        facts[["product_category_en", "customer_state"]], dummy_na=True
    )
    design = np.hstack([sellers, covariates]).astype(float)
    mean = facts.avg_review_score.mean()
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (facts.avg_review_score - mean))
    return pd.Series(mean + effects[: sellers.shape[1]], sellers.columns)


@pytest.mark.parametrize("name", discover_queries("models"))
def test_models_run_on_empty_tables(spark, empty_dir, name):
    assert discover_queries("models")[name](spark, empty_dir).collect() in (
        [],
        [(0, None, None, None)],
    )


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_low_review_model_matches_maximum_likelihood_fit(
    spark, request, tmp_path, shop
):
    data_dir = request.getfixturevalue(shop)
    facts = relation(data_dir, "int_order_facts").set_index("order_id")
    facts = facts.dropna(
        subset=["total_revenue", "delivery_days_total", "delivery_days_vs_estimate"]
    )
    delay = (-facts.delivery_days_vs_estimate).clip(lower=0)
    log_revenue = np.log1p(facts.total_revenue)
    features = np.column_stack(
        [np.ones(len(facts)), delay > 0, delay, facts.delivery_days_total, log_revenue]
    )
    has_review = facts.avg_review_score.notna()
    x = features[has_review]
    y = facts.avg_review_score[has_review] <= 2
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))

    scored = (
        queries.low_review_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    assert sorted(scored.index) == sorted(facts.index)
    scored = scored.loc[facts.index]
    assert list(scored.is_low) == [
        None if np.isnan(score) else score <= 2 for score in facts.avg_review_score
    ]
    np.testing.assert_allclose(
        scored.low_review_probability, 1 / (1 + np.exp(-features @ weights)), atol=1e-8
    )
    coefficients_df = Release(spark, tmp_path, "model")["coefficients"]
    np.testing.assert_allclose(
        coefficients_df.toPandas().coefficient, weights, atol=1e-8
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(None, 1.0, 0.0)],
        [(True, 1.0, 0.0)],
        [(False, 1.0, 0.0), (False, 2.0, 0.0)],
        [(False, 1.0, 0.0), (True, 1.0, 0.0)],
        [(False, 1.0, 1.0), (False, 2.0, 2.0), (True, 3.0, 3.0), (True, 400.0, 400.0)],
    ],
    ids=[
        "no labels",
        "one row",
        "one outcome",
        "constant inputs",
        "separable and collinear",
    ],
)
def test_degenerate_fits_return_valid_probabilities(spark, rows):
    train_df = materialize(
        spark.createDataFrame(rows, "outcome boolean, a double, b double").coalesce(1),
        "cases",
    )
    model = LogisticModel.fit(train_df, "outcome", ["a", "b"])
    assert all(
        0 <= row[0] <= 1 for row in train_df.select(model.probability()).collect()
    )


def test_late_delivery_model_outperforms_seller_late_rate_baseline(
    spark, sample_dir, tmp_path
):
    cutoff = datetime(2018, 5, 1)
    orders = relation(sample_dir, "int_order_facts").merge(
        relation(sample_dir, "stg_orders"), on="order_id"
    )
    orders = (
        orders.dropna(subset=["is_late"])
        .astype({"is_late": bool})
        .set_index("order_id")
    )
    training = orders[
        (orders.order_purchase_timestamp < cutoff)
        & (orders.order_delivered_customer_date < cutoff)
    ]
    holdout = orders[orders.order_purchase_timestamp >= cutoff]
    baseline = holdout.seller_id.map(
        training.groupby("seller_id").is_late.mean()
    ).fillna(training.is_late.mean())

    scored = (
        queries.predict_late_delivery(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    assert scored.is_late.to_dict() == holdout.is_late.to_dict()
    assert scored.late_probability.between(0, 1).all()
    aucs = {
        "model": area_under_roc(scored.is_late, scored.late_probability),
        "baseline": area_under_roc(holdout.is_late, baseline),
    }
    assert aucs["model"] > aucs["baseline"] > 0.5
    assert_same_rows(
        Release(spark, tmp_path, "model")["quality"].select(
            "predictor", "area_under_roc"
        ),
        aucs.items(),
    )


def test_late_delivery_model_has_no_leakage_from_after_cutoff(
    spark, awkward_dir, tmp_path
):
    def delay_delivery(row: tuple) -> tuple:
        *fields, delivered_at, promised_at = row
        is_after_cutoff = delivered_at and delivered_at >= datetime(2018, 5, 1)
        return (
            (*fields[:4], None, None, delivered_at + timedelta(days=40), promised_at)
            if is_after_cutoff
            else row
        )

    tables = {name: read_sql_rows(awkward_dir, name)[::-1] for name in RAW_TABLES}
    tables |= {
        "market_orders": list(map(delay_delivery, tables["market_orders"])),
        "order_reviews": [],
    }
    original, perturbed = (
        queries.predict_late_delivery(spark, data_dir).drop("is_late").collect()
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert len(original) > 100
    assert all(0 < row.late_probability < 1 for row in original)
    assert sorted(original) == sorted(perturbed)


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_adjusted_scores_minimise_ridge_loss(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    facts = relation(data_dir, "int_order_facts")
    unadjusted = facts.groupby("seller_id").avg_review_score.agg(["count", "mean"])
    expected = [
        (seller, *unadjusted.loc[seller], score)
        for seller, score in reference_ridge_scores(facts).items()
    ]
    assert_same_rows(queries.adjusted_seller_scores(spark, data_dir), expected)


@pytest.fixture(scope="module")
def facts_with_many_levels() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    levels = {"seller_id": 60, "product_category_en": 1_200, "customer_state": 30}
    facts = pd.DataFrame(
        {
            name: rng.choice([None, *map(str, range(count))], 4_000)
            for name, count in levels.items()
        }
    )
    return facts.assign(
        avg_review_score=rng.integers(1, 6, len(facts)).astype(float)
    ).dropna(subset="seller_id")


def test_adjusted_scores_handle_high_cardinality_categories(
    spark, facts_with_many_levels
):
    assert facts_with_many_levels.product_category_en.nunique() > 1_000
    scores = seller_effects.compute_adjusted_scores(
        spark.createDataFrame(facts_with_many_levels)
    )
    assert_same_rows(
        scores.select("seller_id", "adjusted_score"),
        reference_ridge_scores(facts_with_many_levels).items(),
    )


def test_adjusted_scores_raise_on_non_convergence(spark, facts_with_many_levels):
    with pytest.raises(ArithmeticError, match="2 steps"):
        seller_effects.compute_adjusted_scores(
            spark.createDataFrame(facts_with_many_levels), max_steps=2
        )


def test_tier_probabilities_match_binomial_distribution():
    # Ten on-time orders, half one-star and half five-star: HIGH with six or more one-star draws, LOW with up to three.
    pmf = [math.comb(10, k) / 2**10 for k in range(11)]
    actual = confidence.tier_probabilities(
        np.array([[0, 100, 5], [0, 500, 5]]), Thresholds(), 100_000, seed=1
    )
    assert actual == pytest.approx(
        [sum(pmf[6:]), sum(pmf[4:6]), sum(pmf[:4])], abs=0.005
    )

    # One late one-star order and nine unreviewed orders: HIGH if and only if the late order is sampled.
    actual = confidence.tier_probabilities(
        np.array([[1, 100, 1], [0, 0, 9]]), Thresholds(), 100_000, seed=1
    )
    assert actual == pytest.approx([1 - 0.9**10, 0, 0.9**10], abs=0.005)


def test_tier_confidence_matches_order_level_bootstrap(spark, awkward_dir):
    actual = queries.tier_confidence(spark, awkward_dir).collect()
    rated = relation(awkward_dir, "mart_seller_risk").query("risk_tier != 'WATCH'")
    assert_same_rows(
        [row[:3] for row in actual],
        rated[["seller_id", "risk_tier", "delivered_orders"]].to_numpy(),
    )

    facts = relation(awkward_dir, "int_order_facts")
    rng = np.random.default_rng(2)
    for row in actual:
        seller_orders = facts[facts.seller_id == row.seller_id]
        sample_idx = rng.integers(len(seller_orders), size=(4_000, len(seller_orders)))
        late_rate = (
            (seller_orders.is_late.to_numpy() == 1)[sample_idx].mean(axis=1).round(4)
        )
        score = (
            pd.DataFrame(seller_orders.avg_review_score.to_numpy()[sample_idx]).mean(
                axis=1
            )
            + 1e-9
        ).round(2)
        high_risk = score < np.where(late_rate > 0.3, 3.5, 3.0)
        at_risk = (score < 3.8) | (late_rate > 0.1)
        assert row[3:] == pytest.approx(
            (high_risk.mean(), (at_risk & ~high_risk).mean(), (~at_risk).mean()),
            abs=0.05,
        )

    repartitioned_df = Marketplace.open(spark, awkward_dir).deliveries.repartition(5)
    assert_same_rows(confidence.tier_confidence(repartitioned_df, Thresholds()), actual)


@pytest.mark.parametrize(
    ("late_of_ten", "expected"),
    [
        ([], None),
        ([3, 3, 3], 0.3),
        ([0, 0, 10], 1 / 3),
        ([1, 3], (2 + 15 * 0.2) / (2 + 15)),
    ],
    ids=["nobody rated", "all alike", "all or nothing", "blended"],
)
def test_estimated_rates_for_watch_seller_with_two_of_two_orders_late(
    spark, late_of_ten, expected
):
    counts_df = spark.createDataFrame(
        [
            ("new", 2, 2, 2),
            *(("rated", 10, late_count, late_count) for late_count in late_of_ten),
        ],
        "seller_id string, delivered_orders long, late_delivery_count long, low_rated_orders long",
    )
    assert_same_rows(
        outlook.estimate_watch_seller_rates(counts_df, Thresholds()),
        [("new", 2, expected, expected)],
    )


def test_segments_are_a_stable_local_optimum(spark, sample_dir):
    actual = (
        queries.seller_segments(spark, sample_dir).toPandas().set_index("seller_id")
    )
    assert sorted(actual.index) == sorted(
        relation(sample_dir, "mart_seller_correlation").seller_id
    )
    sellers = (
        relation(sample_dir, "mart_seller_risk")
        .set_index("seller_id")
        .loc[actual.index]
    )
    features = sellers[["avg_review_score", "late_delivery_rate", "cancellation_rate"]]
    features = features.assign(size=np.log1p(sellers.total_revenue))
    features = (features - features.mean()) / features.std(ddof=0)

    centroids = features.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.avg_review_score.is_monotonic_increasing
    assert (distances.argmin(axis=1) == actual.segment).all()
    np.testing.assert_allclose(actual.distance, distances.min(axis=1))
    assert (actual.distance**2).sum() < 0.7 * (features**2).sum().sum()

    repartitioned_df = Marketplace.open(spark, sample_dir).tiered_sellers.repartition(5)
    rerun_df = segments.segment_sellers(repartitioned_df, Thresholds())
    assert_same_rows(rerun_df.select("seller_id", "segment"), actual.segment.items())


@pytest.mark.parametrize("distinct_points", [1, 2, 4, 5])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    scores = [1] * 200 + list(range(1, distinct_points + 1))
    rows = [
        (f"s{n}", "LOW", 10, D(score), D("0.1"), D(0), D(7))
        for n, score in enumerate(scores)
    ]
    actual = segments.segment_sellers(
        spark.createDataFrame(rows, SELLERS_SCHEMA), Thresholds()
    ).collect()
    assert len(actual) == len(rows)
    assert {row.segment for row in actual} == set(range(min(4, distinct_points)))


@pytest.mark.parametrize("sellers", [10, 300])
def test_bootstrap_interval_matches_numpy_resampling(spark, sellers):
    rng = np.random.default_rng(sellers)
    x = rng.integers(1, 8, sellers)
    y = 12 - x // 2 + rng.integers(0, 4, sellers)
    sample_idx = rng.integers(0, sellers, (20_000, sellers))
    dx, dy = (
        values[sample_idx] - values[sample_idx].mean(axis=1, keepdims=True)
        for values in (x, y)
    )
    denominator = np.sqrt((dx**2).sum(axis=1) * (dy**2).sum(axis=1))
    low, high = np.percentile(
        (dx * dy).sum(axis=1)[denominator > 0] / denominator[denominator > 0],
        [2.5, 97.5],
    )

    ranks_df = spark.createDataFrame(
        list(zip(x.tolist(), y.tolist(), strict=True)), RANKS_SCHEMA
    )
    actual = bootstrap.correlation_interval(ranks_df).first()
    assert actual[:2] == (sellers, pytest.approx(np.corrcoef(x, y)[0, 1]))
    assert actual[2:] == pytest.approx((low, high), abs=0.06 * (high - low))
    assert (
        bootstrap.correlation_interval(ranks_df.repartition(3)).first()[2:]
        == actual[2:]
    )


def test_bootstrap_interval_is_null_for_undefined_correlation(spark):
    constant_score_df = spark.createDataFrame([(1, 1), (1, 2)], RANKS_SCHEMA)
    assert bootstrap.correlation_interval(constant_score_df).first() == (
        2,
        None,
        None,
        None,
    )
