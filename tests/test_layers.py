"""Tests for the data model's business rules, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from stallwatch import Marketplace, Thresholds
from stallwatch.operators import attribution, marts, sellers
from stallwatch.plans.marketplace import RELATIONS
from tests.shops import line, order, review, write_tables
from tests.support import assert_same_rows

METRICS_SCHEMA = "seller_id string, delivered_orders long, avg_review_score decimal(3,2), late_delivery_rate decimal(5,4)"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Marketplace:
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        market_orders=[
            order("o1", "01-05 23:30", "01-10 18:00", "01-10", customer="c1"),
            order("o2", "01-31 10:00", "02-12 09:00", "02-10", customer="c2"),
            order("o3", "02-01 08:00", "02-04 12:00", None, customer="unlisted"),
            order("o4", "02-02 08:00", None, "02-20", status="canceled", customer="c1"),
            order("o5", "02-03 08:00", None, "02-20", customer="c1"),
            order("o6", "03-01 08:00", "03-03 08:00", "03-10", customer="c2"),
        ],
        order_items=[
            line("o1", "A", 25, 5, "p1"),
            line("o1", "A", 25, 5, "p1"),
            line("o1", "A", 45, 5, "p2"),
            line("o1", "B", 100, None, "p2"),
            line("o2", "B", 40, 10, "p3"),
            line("o2", "C", 50, 0, "p1"),
            line("o3", "B", 80, 10, "unlisted"),
            line("o4", "A", 20, 0, "p1"),
            line("o5", "D", 10, 0, "p1"),
        ],
        order_reviews=[
            review(*args)
            for args in [
                ("o1", 5),
                ("o1", 4),
                ("o1", 4),
                ("o2", 1),
                ("o2", 3),
                ("o6", 5),
            ]
        ],
        products=[("p1", "livros"), ("p2", "jogos"), ("p3", None)],
        product_category_translation=[("livros", "books")],
        customers=[("c1", "AA"), ("c2", "BB")],
        sellers=[(seller_id, None, None, None) for seller_id in "ABCDE"],
    )
    return Marketplace.open(spark, data_dir)


def test_order_facts_attribute_entire_order_to_primary_seller(shop):
    january, february, march = (date(2018, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        shop.int_order_facts,
        [
            ("o1", "A", january, 210, D("4.33"), 5, 0, False, "books", "AA"),
            ("o2", "B", january, 100, 2, 12, -2, True, "Unknown", "BB"),
            ("o3", "B", february, 90, None, 3, None, None, None, None),
            ("o6", None, march, None, 5, 2, 7, False, None, "BB"),
        ],
    )


def test_seller_metrics_count_all_orders_but_score_only_primary_deliveries(shop):
    assert_same_rows(
        shop.int_seller_metrics,
        [
            ("A", 2, 1, D("0.5"), 0, 0, D("4.33"), 0, 210),
            ("B", 3, 2, 0, 1, D("0.5"), 2, D("0.5"), 190),
            ("C", 1, 0, 0, 0, 0, None, None, 0),
            ("D", 1, 0, 0, 0, 0, None, None, 0),
        ],
    )


def test_scorecard_ranks_unreviewed_sellers_last_and_ties_equally(shop):
    assert_same_rows(
        shop.mart_seller_risk.select(
            "seller_id",
            "risk_tier",
            "revenue_share_pct",
            "revenue_at_risk",
            "risk_rank",
        ),
        [
            ("A", "WATCH", D("52.5"), None, 2),
            ("B", "WATCH", D("47.5"), None, 1),
            ("C", "WATCH", 0, None, 3),
            ("D", "WATCH", 0, None, 3),
        ],
    )


def test_cumulative_seller_pct_ends_below_100_when_last_sellers_tie(shop):
    assert_same_rows(
        shop.mart_revenue_concentration,
        [
            ("A", 210, 1, D("52.5"), 25),
            ("B", 190, 2, 100, 50),
            ("C", 0, 3, 100, 75),
            ("D", 0, 3, 100, 75),
        ],
    )


def test_null_category_is_distinct_from_unknown(shop):
    assert_same_rows(
        shop.mart_category_risk,
        [
            ("books", "WATCH", 1, 210, 210, 100),
            ("Unknown", "WATCH", 1, 100, 100, 100),
            (None, "WATCH", 1, 90, 90, 100),
        ],
    )


def test_thresholds_propagate_to_marts(shop):
    lenient_market = Marketplace(shop.raw, Thresholds(min_orders=2))
    assert shop.mart_seller_correlation.isEmpty()
    assert_same_rows(lenient_market.mart_seller_correlation, [("B", D("0.5"), 2)])
    assert_same_rows(
        lenient_market.mart_seller_risk.select("seller_id", "revenue_at_risk").dropna(),
        [("B", 190)],
    )


def test_register_views_creates_queryable_views_and_is_idempotent(spark, shop):
    for _ in range(2):
        shop.register_views()
        late_orders_df = spark.sql(
            "SELECT order_id, risk_tier FROM int_order_facts JOIN mart_seller_risk USING (seller_id) WHERE is_late"
        )
        assert_same_rows(late_orders_df, [("o2", "WATCH")])
    assert all(spark.catalog.tableExists(name) for name in RELATIONS)


def test_overriding_unknown_relation_raises(shop):
    with pytest.raises(ValueError, match="mart_sellers"):
        shop.using(mart_sellers=shop.stg_sellers)


def test_tier_thresholds_are_exclusive(spark):
    cases = [
        (9, "1.00", "0.9000", "WATCH"),
        (10, "2.99", "0.0000", "HIGH"),
        (10, "3.00", "0.3000", "MEDIUM"),
        (10, "3.49", "0.3001", "HIGH"),
        (10, "3.50", "0.3001", "MEDIUM"),
        (10, "3.79", "0.0000", "MEDIUM"),
        (10, "3.80", "0.1000", "LOW"),
        (10, "3.80", "0.1001", "MEDIUM"),
        (10, None, "0.9000", "MEDIUM"),
        (10, None, "0.0000", "LOW"),
    ]
    expected = [
        (str(n), orders, score and D(score), D(late_rate), tier)
        for n, (orders, score, late_rate, tier) in enumerate(cases)
    ]
    metrics_df = spark.createDataFrame([row[:-1] for row in expected], METRICS_SCHEMA)
    assert_same_rows(sellers.with_risk_tier(metrics_df, Thresholds()), expected)


def test_watch_tier_ranks_before_low_tier(spark):
    rows = [
        ("low", 10, D(4), D(0)),
        ("watch", 1, D(5), D(0)),
        ("medium", 10, D(5), D(1)),
        ("high", 10, D(1), D(0)),
    ]
    metrics_df = spark.createDataFrame(rows, METRICS_SCHEMA).selectExpr(
        "*", "1.00 AS total_revenue"
    )
    ranked_df = marts.seller_risk(sellers.with_risk_tier(metrics_df, Thresholds()))
    assert_same_rows(
        ranked_df.select("seller_id", "risk_rank"),
        [("high", 1), ("medium", 2), ("watch", 3), ("low", 4)],
    )


def test_categories_rank_by_total_value_then_name_with_nulls_last(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_items=[
            *(
                line("sums", "A", price, product=product)
                for price, product in [(30, "x1"), (30, "x2"), (50, "y")]
            ),
            *(line("ties", "A", 10, product=product) for product in ("y", None, "x1")),
        ],
        products=[("x1", "x"), ("x2", "x"), ("y", "y")],
    )
    market = Marketplace.open(spark, data_dir)
    assert_same_rows(
        attribution.rank_categories(market.category_subtotals).select(
            "order_id", "product_category_en", "category_rn"
        ),
        [
            ("sums", "x", 1),
            ("sums", "y", 2),
            ("ties", "x", 1),
            ("ties", "y", 2),
            ("ties", None, 3),
        ],
    )
    assert_same_rows(
        market.categorised_subtotals, [("sums", "A", 110, "x"), ("ties", "A", 30, "x")]
    )


def test_tied_revenues_share_a_rank_but_accumulate_per_row(spark):
    revenues = [("B", D(40)), ("A", D(40)), ("C", D(20))]
    metrics_df = spark.createDataFrame(
        revenues, "seller_id string, total_revenue decimal(18,2)"
    )
    concentration_df = marts.build_revenue_concentration(metrics_df)
    assert_same_rows(
        concentration_df,
        [
            ("A", 40, 1, 40, D("33.33")),
            ("B", 40, 1, 80, D("33.33")),
            ("C", 20, 3, 100, 100),
        ],
    )


def test_category_totals_use_unrounded_sums(spark):
    totals_df = spark.createDataFrame(
        [("x", "HIGH", 1, D("1.40")), ("x", "LOW", 1, D("1.40"))],
        "category_en string, risk_tier string, seller_count long, total_revenue decimal(18,2)",
    )
    assert_same_rows(
        marts.category_risk(totals_df),
        [("x", "HIGH", 1, 1, 3, 50), ("x", "LOW", 1, 1, 3, 50)],
    )


def test_revenue_shares_are_null_when_total_revenue_is_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, market_orders=[order("o")], order_items=[line("o", "A", 0)]
    )
    market = Marketplace.open(spark, data_dir)
    assert market.mart_seller_risk.first().revenue_share_pct is None
    assert market.mart_revenue_concentration.first().cumulative_revenue_pct is None
    assert market.mart_category_risk.first().pct_of_category_revenue is None


def test_supports_numeric_ids(shop):
    id_casts = {
        "order_id": "CAST(right(order_id, 1) AS bigint)",
        "seller_id": "CAST(ascii(seller_id) AS bigint)",
    }
    numeric_id_tables = {
        name: table.selectExpr(
            *(f"{id_casts.get(column, column)} AS {column}" for column in table.columns)
        )
        for name, table in shop.raw.items()
    }
    ranks_df = Marketplace(numeric_id_tables).mart_seller_risk.select(
        "seller_id", "risk_rank"
    )
    assert_same_rows(ranks_df, [(65, 2), (66, 1), (67, 3), (68, 3)])
