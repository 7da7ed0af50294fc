"""Tests for report, analysis and validation behaviour not covered by the reference SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col, lit

from stallwatch import Marketplace, Thresholds, crosscheck
from stallwatch.analysis import calibration, customers
from stallwatch.analysis import queries as analysis
from stallwatch.quality import validation
from stallwatch.reports import distribution
from stallwatch.reports import queries as reports
from stallwatch.reports.health import Period
from tests.shops import line, order, write_tables
from tests.support import assert_same_rows, run_sql, read_sql_rows

METRICS_SCHEMA = "delivered_orders long, avg_review_score decimal(3,2), late_delivery_rate decimal(5,4), total_revenue long"


def make_metrics_df(spark, scores: list[str], late_rates: list[str]):
    return spark.createDataFrame(
        [(10, D(s), D(r), 1) for s, r in zip(scores, late_rates, strict=True)],
        METRICS_SCHEMA,
    )


def test_correlation_uses_dense_ranks(spark):
    metrics_df = make_metrics_df(
        spark,
        ["4.5", "4.2", "4.8", "4.2", "4.4", "3.0"],
        ["0", "0", "0", "0.1", "0.2", "0.4"],
    )
    result = distribution.spearman_correlation(
        distribution.correlation_ranks(metrics_df)
    ).first()
    assert result == (6, pytest.approx(-0.644503, abs=1e-6))


def test_score_bins_include_lower_bound_and_late_bands_include_upper_bound(spark):
    metrics_df = make_metrics_df(
        spark, ["3.49", "3.50", "5.00"], ["0.05", "0.0501", "0.3001"]
    )
    assert_same_rows(
        distribution.review_score_distribution(metrics_df),
        [(3, 1), (D("3.5"), 1), (5, 1)],
    )
    assert_same_rows(
        distribution.review_score_distribution(metrics_df, D("0.25")),
        [(D("3.25"), 1), (D("3.5"), 1), (5, 1)],
    )
    assert_same_rows(
        distribution.review_by_late_band(metrics_df).select("late_band"),
        [("0-5%",), ("5-10%",), (">30%",)],
    )


def test_empty_period_does_not_affect_risk_kpis(spark, sample_dir):
    kpis_df = reports.platform_kpis_for_period(
        spark, sample_dir, Period(date(2030, 1, 1), date(2030, 2, 1))
    )
    assert_same_rows(
        kpis_df, [(0, None, None, *read_sql_rows(sample_dir, "platform_kpis")[0][3:])]
    )


def test_tier_distribution_is_sorted_by_seller_count_descending(spark, sample_dir):
    seller_counts = [
        row.sellers for row in reports.tier_distribution(spark, sample_dir).collect()
    ]
    assert seller_counts == sorted(seller_counts, reverse=True)


def test_proposed_thresholds_are_robust_to_outliers(spark):
    expected = Thresholds(
        high_score=D("2.8"),
        dual_score=D("3.4"),
        medium_score=D("3.8"),
        high_late=D("0.34"),
        medium_late=D("0.14"),
    )
    for min_score, max_late_rate, expected_breaches in [
        ("3.9", "0.12", 0),
        ("1.0", "0.90", 1),
    ]:
        metrics_df = make_metrics_df(
            spark,
            ["4.8", "4.4", "4.2", "4.0", min_score],
            ["0", "0.02", "0.05", "0.10", max_late_rate],
        )
        proposals_df = calibration.propose_thresholds(metrics_df, Thresholds())
        assert (
            calibration.apply_threshold_proposals(proposals_df, Thresholds())
            == expected
        )
        assert {row.breaching_proposed for row in proposals_df.collect()} == {
            expected_breaches
        }


def test_proposed_thresholds_flag_no_sellers_when_variance_is_low(spark):
    metrics_df = make_metrics_df(spark, ["4.5"] * 9 + ["4.49"], ["0"] * 9 + ["0.005"])
    assert {
        row.breaching_proposed
        for row in calibration.propose_thresholds(metrics_df, Thresholds()).collect()
    } == {0}


def test_recalibrated_thresholds_are_ordered_and_flag_a_minority_of_sellers(
    spark, sample_dir, empty_dir
):
    proposals_df = analysis.recalibrate_tier_thresholds(spark, sample_dir)
    thresholds = calibration.apply_threshold_proposals(proposals_df, Thresholds())
    assert thresholds.high_score < thresholds.dual_score < thresholds.medium_score
    assert thresholds.medium_late < thresholds.high_late
    assert all(
        row.breaching_proposed < row.rated_sellers / 4 for row in proposals_df.collect()
    )
    assert (
        calibration.apply_threshold_proposals(
            analysis.recalibrate_tier_thresholds(spark, empty_dir), Thresholds()
        )
        == Thresholds()
    )


def test_threshold_sensitivity_accepts_custom_grid(spark):
    metrics_df = make_metrics_df(spark, ["3.6", "3.9", "4.1"], ["0", "0", "0"])
    sensitivity_df = calibration.threshold_sensitivity(
        metrics_df, Thresholds(), {"medium_score": [D("3.5"), D("4.0")]}
    )
    assert_same_rows(
        sensitivity_df, [(D("3.5"), 0, 0, 3, 0, 0, 1), (4, 0, 2, 1, 0, 0, 1)]
    )


def test_escalation_splits_streaks_on_inactive_months_and_reports_latest_qualifying_streak(
    spark, tmp_path
):
    order_months = {
        f"{month}{suffix}": month
        for month in ("01", "02", "03", "05", "06", "07", "09")
        for suffix in "ab"
    }
    data_dir = write_tables(
        tmp_path,
        market_orders=[
            order(order_id, f"{month}-01", f"{month}-09", f"{month}-08")
            for order_id, month in order_months.items()
        ],
        order_items=[line(order_id, "A") for order_id in order_months],
    )
    expected_streak = ("A", date(2018, 5, 1), date(2018, 7, 1), 3, 6, 6, 140)
    assert_same_rows(
        analysis.medium_seller_escalation(spark, data_dir), [expected_streak]
    )
    assert analysis.medium_seller_escalation(spark, data_dir, months=4).isEmpty()


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_customer_counts_are_within_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    customers_by_tier_month = defaultdict(list)
    purchases_sql = f"SELECT risk_tier, order_year_month, customer_id FROM ({crosscheck.statement('timed_facts')})"
    for tier, month, customer_id in run_sql(data_dir, purchases_sql)[1]:
        if month:
            customers_by_tier_month[tier, month].append(customer_id)

    expected, cumulative_ids = [], defaultdict(set)
    for (tier, month), ids in sorted(customers_by_tier_month.items()):
        cumulative_ids[tier] |= set(ids) - {None}
        approx_counts = (
            pytest.approx(len(group), rel=0.03)
            for group in (set(ids) - {None}, cumulative_ids[tier])
        )
        expected.append((tier, month, len(ids), *approx_counts))
    assert (
        sorted(analysis.approx_customer_exposure(spark, data_dir).collect()) == expected
    )


def test_customer_count_is_zero_when_all_customer_ids_are_null(spark):
    purchases_df = spark.sql(
        "SELECT 'LOW' AS risk_tier, TIMESTAMP_NTZ '2018-01-05' AS order_purchase_timestamp, string(NULL) AS customer_id"
    )
    assert_same_rows(
        customers.customer_exposure(purchases_df), [("LOW", date(2018, 1, 1), 1, 0, 0)]
    )


def test_validations_detect_injected_defects(spark, tiny_dir):
    valid_market = (
        Marketplace.open(spark, tiny_dir)
        .sharing("int_seller_metrics")
        .sharing("int_order_facts")
    )
    facts_df = valid_market.int_order_facts
    scorecard_df = valid_market.mart_seller_risk
    corrupted_market = valid_market.using(
        int_order_facts=facts_df.union(facts_df).withColumn(
            "is_late", col("delivery_days_vs_estimate") <= 0
        ),
        mart_seller_risk=scorecard_df.union(scorecard_df).withColumn(
            "risk_tier", lit(None)
        ),
        mart_revenue_concentration=valid_market.mart_revenue_concentration.filter(
            "revenue_rank = 1"
        ),
        mart_category_risk=valid_market.mart_category_risk.withColumn(
            "pct_of_category_revenue", lit(7)
        ),
    )

    result = validation.validate_order_facts(corrupted_market).first()
    assert result.duplicates == result.unique_orders
    assert result.same_day_late > result.same_day_on_time == 0
    result = validation.validate_seller_risk(corrupted_market).first()
    assert result.null_tiers == result.row_count == 2 * result.unique_sellers
    assert result.mart_revenue > result.source_revenue
    result = validation.validate_revenue_concentration(corrupted_market).first()
    assert result.max_revenue_pct < 100
    assert result.mart_revenue < result.source_revenue
    result = validation.validate_category_risk(corrupted_market).first()
    assert result.invalid_categories >= result.categories > 0
    assert result.mart_revenue < result.source_revenue
