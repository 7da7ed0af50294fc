"""Boundary tests for the analysis and audit queries, using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from stallwatch.registry import get_all_queries
from tests.shops import at, line, to_money, order, review, write_tables
from tests.support import assert_same_rows

JANUARY = date(2018, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that combines datasets by table and runs the named query on the result."""

    def run_query(
        query_name: str, *datasets: dict[str, list[tuple]], **extra_tables: list[tuple]
    ):
        tables = {}
        for dataset in (*datasets, extra_tables):
            for table, rows in dataset.items():
                tables.setdefault(table, []).extend(rows)
        return get_all_queries()[query_name](
            spark, write_tables(tmp_path / query_name, **tables)
        )

    return run_query


def make_orders(
    seller_id: str,
    count: int,
    score=None,
    answered_at=None,
    product=None,
    price=10,
    tag="",
    **order_kwargs,
) -> dict:
    """Build input table rows for `count` single-item orders that differ only in order ID."""
    order_ids = [f"{seller_id}{tag}{i:02}" for i in range(count)]
    return {
        "market_orders": [order(order_id, **order_kwargs) for order_id in order_ids],
        "order_items": [
            line(order_id, seller_id, price, product=product) for order_id in order_ids
        ],
        "order_reviews": [
            review(order_id, score, answered_at) for order_id in order_ids if score
        ],
    }


def test_attribution_gap(run):
    result_df = run(
        "attribution_gap",
        market_orders=[
            order("tied"),
            order("own"),
            order("canceled", status="canceled"),
        ],
        order_items=[line("tied", "A", 4, 1)] * 2
        + [line("tied", "B"), line("own", "B", 3), line("canceled", "C")],
    )
    assert_same_rows(
        result_df, [("A", 1, 1, 1, 10, 10, 0, 20), ("B", 2, 1, 1, 13, 0, 10, 3)]
    )


def test_product_is_exclusive_unless_delivered_by_another_seller(run):
    result_df = run(
        "delisting_impact",
        make_orders("bad", 6, 1, product="shared"),
        make_orders("bad", 4, 1, product="own", tag="x"),
        make_orders("bad", 1, 1, tag="y"),
        make_orders("other", 1, product="shared"),
        make_orders("other", 1, product="own", tag="x", status="canceled"),
        products=[("shared", "toys"), ("own", "toys")],
    )
    assert_same_rows(result_df, [("toys", 1, 2, 100, 1, 40)])


def test_backtest_history_excludes_reviews_and_deliveries_at_cutoff(run):
    holdout_kwargs = {
        "tag": "later",
        "bought": "03-01",
        "delivered": "03-09",
        "promised": "03-08",
    }
    result_df = run(
        "tier_backtest",
        make_orders("before", 10, 1, "02-28 23:59:59"),
        make_orders("at", 10, 1, "03-01"),
        make_orders("new", 10, 1, "02-01", delivered="03-01"),
        *(
            make_orders(seller_id, 1, score, **holdout_kwargs)
            for seller_id, score in (("before", 2), ("at", 3), ("new", None))
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("HIGH", 1, 1, 1, 2, 1, 10),
            ("LOW", 1, 1, 1, 3, 0, 10),
            ("WATCH", 1, 1, 1, None, 0, 10),
        ],
    )


def test_repeat_purchase_window_includes_day_90_and_excludes_same_timestamp(run):
    repeat_purchases = {"day 90": "04-01 23:59", "day 91": "04-02", "at once": "01-01"}
    result_df = run(
        "repeat_purchase_by_tier",
        *(
            make_orders("A", 1, tag=customer, customer=customer)
            for customer in repeat_purchases
        ),
        market_orders=[
            order(name, purchased_at, status="canceled", customer=name)
            for name, purchased_at in repeat_purchases.items()
        ],
    )
    assert_same_rows(result_df, [(JANUARY, "WATCH", False, 3, 1, D("0.3333"))])


def test_rolling_window_looks_back_89_days_but_not_90(run):
    result_df = run(
        "rolling_seller_performance",
        make_orders("A", 9, 1, delivered="01-01"),
        make_orders("A", 1, 5, tag="89", delivered="03-31 23:59"),
        make_orders("A", 1, tag="90", delivered="04-01", promised="04-01"),
    )
    assert_same_rows(
        result_df,
        [
            ("A", JANUARY, 9, 0, 1, "WATCH"),
            ("A", date(2018, 3, 31), 10, D("0.1"), D("1.4"), "HIGH"),
            ("A", date(2018, 4, 1), 2, D("0.5"), 5, "WATCH"),
        ],
    )


def test_delivery_lanes_interpolate_median_and_keep_null_states(run):
    result_df = run(
        "delivery_lane_performance",
        make_orders("bad", 10, 1, customer="c", delivered="01-03"),
        make_orders("good", 10, 5, customer="c", delivered="01-12"),
        make_orders("unlisted", 1, bought=None),
        sellers=[("bad", None, None, "AA"), ("good", None, None, "AA")],
        customers=[("c", "BB")],
    )
    assert_same_rows(
        result_df,
        [
            ("AA", "BB", 20, D("0.5"), 3, 200, D("6.5"), 100),
            (None, None, 1, 0, None, 10, None, 0),
        ],
    )


def test_carrier_handover_on_deadline_date_is_on_time(run):
    def make_late_order(order_id: str, shipped_at: str | None) -> tuple:
        row = order(order_id, delivered="01-11")
        return *row[:5], at(shipped_at), *row[6:]

    def make_item(
        order_id: str, shipping_deadline: str, seller_id: str = "A", price: int = 10
    ) -> tuple:
        return (
            order_id,
            1,
            None,
            seller_id,
            at(shipping_deadline),
            to_money(price),
            None,
        )

    result_df = run(
        "late_delivery_responsibility",
        market_orders=[
            make_late_order("same day", "01-03 23:59"),
            make_late_order("next day", "01-04"),
            make_late_order("unknown", None),
        ],
        order_items=[
            make_item(order_id, "01-03")
            for order_id in ("same day", "next day", "unknown")
        ]
        + [make_item("next day", "01-09"), make_item("same day", "01-02", "B", 1)],
    )
    assert_same_rows(result_df, [("A", 3, 1, 1, 1)])


def test_delivery_on_promised_date_is_late_only_under_timestamp_rule(run):
    datasets = make_orders("A", 6, 3, delivered="01-10"), make_orders(
        "A", 4, 3, tag="x", delivered="01-10 00:00:01"
    )
    assert_same_rows(
        run("late_rule_impact", *datasets),
        [("date", 0, 0, 0), ("timestamp", 4, 1, 100)],
    )
    assert_same_rows(
        run("late_rule_tier_changes", *datasets),
        [("A", 0, "MEDIUM", D("0.4"), "HIGH", 4, 100)],
    )


def test_slicer_totals_distinguish_null_values_from_subtotals(run):
    result_df = run(
        "slicer_totals",
        make_orders("A", 2, 4, product="p"),
        market_orders=[order("no lines", delivered="01-11")],
        products=[("p", "toys")],
    )
    metrics_with_items = (2, 1, 20, 4, 100)
    metrics_without_items = (1, 0, 0, None, 0)
    groups = [
        (True, True, None, None, 3, 1, 20, 4, D("66.67")),
        (False, True, "toys", None, *metrics_with_items),
        (True, False, None, "WATCH", *metrics_with_items),
        (False, False, "toys", "WATCH", *metrics_with_items),
        *(
            (*flags, None, None, *metrics_without_items)
            for flags in ((False, True), (True, False), (False, False))
        ),
    ]
    assert_same_rows(
        result_df,
        [
            (not month, *row[:2], month, *row[2:])
            for row in groups
            for month in (JANUARY, None)
        ],
    )


def test_concentration_thresholds_are_inclusive_at_50_and_80_percent(run):
    revenue_by_seller = {"A": 50, "B": 30, "C": 20, "D": 0}
    result_df = run(
        "category_concentration",
        *(
            make_orders(seller_id, 1, product="p", price=revenue)
            for seller_id, revenue in revenue_by_seller.items()
        ),
        make_orders("E", 1, price=0),
        products=[("p", "toys")],
    )
    assert_same_rows(result_df, [("toys", 4, 100, 1, 2, "A", "WATCH", 50)])


def test_transitions_skip_months_without_orders(run):
    result_df = run(
        "tier_transitions",
        make_orders("A", 9, 5),
        make_orders("A", 1, 5, tag="april", bought="04-01"),
        make_orders("B", 1),
        make_orders("B", 1, tag="february", bought="02-01"),
    )
    assert_same_rows(result_df, [("WATCH", "LOW", 1, 50), ("WATCH", "WATCH", 1, 50)])


def test_recovery_targets_count_orders_needed_to_meet_thresholds_exactly(run):
    result_df = run(
        "seller_recovery_targets",
        make_orders("A", 9, 3),
        make_orders("A", 3, 3, tag="late", delivered="01-11"),
    )
    # 3 late orders out of 30 is 10%; 12 three-star and 8 five-star orders average 3.8.
    assert_same_rows(result_df, [("A", "MEDIUM", 12, D("0.25"), 3, 18, 8)])


def test_tier_at_purchase_uses_only_strictly_earlier_events(run):
    purchase_times = ["01-05", "01-05 00:00:01", "02-01", "02-01 00:00:01"]
    result_df = run(
        "tier_at_purchase",
        make_orders("A", 10, bought=None, promised="01-04"),
        *(
            make_orders("A", 1, tag=ts, bought=ts, status="canceled")
            for ts in purchase_times
        ),
        order_reviews=[
            review("A00", 5, "01-02"),
            *[review("A00", 1, "02-01")] * 2,
            review("A01", 5),
        ],
    )
    expected = [
        (0, 0, None, "WATCH"),
        (10, 1, 5, "MEDIUM"),
        (10, 1, 5, "MEDIUM"),
        (10, 1, D("2.33"), "HIGH"),
    ]
    assert_same_rows(
        result_df,
        [
            (f"A{ts}00", "A", 10, *metrics)
            for ts, metrics in zip(purchase_times, expected)
        ],
    )


def test_order_is_open_until_day_before_delivery_and_overdue_from_promised_date(run):
    result_df = run(
        "open_order_backlog",
        make_orders("arrives", 1, price=1, promised="01-02", delivered="01-03"),
        make_orders(
            "lost",
            1,
            price=20,
            bought="01-02",
            promised="01-01",
            delivered=None,
            status=None,
        ),
        make_orders(
            "unpromised", 1, price=300, bought="01-03", promised=None, delivered="01-09"
        ),
        make_orders("backwards", 1, bought="01-04", delivered="01-01"),
        make_orders("canceled", 1, bought="01-09", status="canceled"),
        make_orders("undated", 1, delivered=None),
    )
    daily_metrics = [(1, 1, 0, 0), (2, 21, 2, 21), (2, 320, 1, 20), (2, 320, 1, 20)]
    assert_same_rows(
        result_df,
        [
            (date(2018, 1, day), "WATCH", *metrics)
            for day, metrics in enumerate(daily_metrics, 1)
        ],
    )


def test_onboarding_check_uses_first_ten_deliveries(run):
    result_df = run(
        "category_onboarding_risk",
        make_orders("caught", 10, 1, product="p"),
        make_orders("caught", 2, 1, tag="later", delivered="01-06"),
        make_orders("missed", 10, 3, product="p"),
        make_orders("missed", 1, 1, tag="later"),
        make_orders("unchecked", 9, 1),
        products=[("p", "toys")],
    )
    assert_same_rows(
        result_df, [("toys", 2, 2, 1, 2, 1, 230, 20), (None, 1, 0, 0, 0, 0, 0, 0)]
    )
