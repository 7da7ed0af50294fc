"""Tests for batch job correctness, incremental writes, failure recovery and idempotency."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from stallwatch import Marketplace, Release, Store, Thresholds, crosscheck
from stallwatch.analysis.trends import seller_months
from stallwatch.jobs import (
    loading,
    order_updates,
    queries,
    refresh,
    scoring,
    snapshot,
    tier_history,
)
from stallwatch.reports.health import DEFAULT_PERIOD
from stallwatch.sources.schemas import KEYED_TABLES, ORDER_UPDATES, RAW_TABLES
from stallwatch.sources.tables import read_tables
from tests.shops import add_files, line, order, review, update, write_tables
from tests.support import (
    Interruption,
    assert_same_rows,
    interrupt,
    load_with_python,
    run_sql,
    read_sql_rows,
    drop_invalid_keys,
)

LAYERS = ("loaded", "audit", "raw", "staging", "intermediate", "marts")


def is_numeric(dtype: str) -> bool:
    return dtype.startswith(("int", "bigint", "decimal", "double"))


def write_dataset_variant(
    data_dir: str, output_dir: Path, **overrides: list[tuple]
) -> str:
    return write_tables(
        output_dir,
        **{name: read_sql_rows(data_dir, name) for name in RAW_TABLES} | overrides,
    )


@pytest.fixture(scope="module")
def updated_dir(awkward_dir, tmp_path_factory) -> str:
    """Write a copy of the edge-case dataset with all order updates applied and return its path."""
    merged_rows = [
        row[:-1] for row in read_sql_rows(awkward_dir, "merge_order_updates")
    ]
    return write_dataset_variant(
        awkward_dir, tmp_path_factory.mktemp("updated"), market_orders=merged_rows
    )


def test_scoring_resumes_after_interruption_and_matches_reference_load(
    spark, sample_dir, tmp_path, monkeypatch
):
    tables = {name: [] for name in RAW_TABLES}
    for _, table, csv_text in read_sql_rows(sample_dir, "landing_files"):
        tables[table] += load_with_python(table, csv_text)[0]
    loaded_dir = write_tables(tmp_path / "loaded", **tables)
    tables |= {name: drop_invalid_keys(tables[name]) for name in KEYED_TABLES}
    tables["order_items"] = [
        row
        for row in tables["order_items"]
        if row[0] is not None and row[3] is not None
    ]
    valid_dir = write_tables(tmp_path / "kept", **tables)
    output_dir = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr("stallwatch.operators.marts.seller_risk", interrupt)
        queries.csv_to_seller_risk(spark, sample_dir, str(output_dir))
    assert [Release(spark, output_dir, name).version for name in LAYERS] == [
        1,
        1,
        1,
        1,
        1,
        0,
    ]

    assert_same_rows(
        queries.csv_to_seller_risk(spark, sample_dir, str(output_dir)),
        read_sql_rows(valid_dir, "mart_seller_risk"),
    )
    layers = {name: Release(spark, output_dir, name) for name in LAYERS}
    assert [layer.version for layer in layers.values()] == [1] * 6
    for name, table in layers["audit"].items():
        assert_same_rows(table, read_sql_rows(loaded_dir, f"audit_{name}"))
    output_tables = {
        name: table for layer in LAYERS[3:] for name, table in layers[layer].items()
    }
    assert len(output_tables) == 11 + 6
    for name, table in output_tables.items():
        assert_same_rows(table, read_sql_rows(valid_dir, name))

    control_totals_df = queries.csv_to_report_tables(
        spark, sample_dir, str(output_dir), DEFAULT_PERIOD
    )
    expected = []
    for name in Release(spark, output_dir, "reports"):
        columns, rows = run_sql(valid_dir, crosscheck.statement(name))
        for index, (column, dtype) in enumerate(columns):
            values = [
                float(row[index])
                for row in rows
                if is_numeric(dtype) and row[index] is not None
            ]
            column_stats = (
                len(rows),
                len(rows) - len(values),
                sum(values) if values else None,
            )
            expected += [(name, column, *column_stats)] * is_numeric(dtype)
    assert_same_rows(control_totals_df, expected)
    assert len({row[0] for row in expected}) == 18


def test_scoring_rebuilds_layers_affected_by_new_file_or_threshold(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "market_orders.csv").write_text("order_id,order_status\no1,canceled\n")
    assert scoring.score_exports(
        spark, str(input_dir), output_dir
    ).mart_seller_risk.isEmpty()

    (input_dir / "order_items.csv").write_text("order_id,seller_id\no1,A\n")
    scorecard_df = scoring.score_exports(
        spark, str(input_dir), output_dir
    ).mart_seller_risk
    assert_same_rows(scorecard_df.select("seller_id", "cancellation_rate"), [("A", 1)])

    scorecard_df = scoring.score_exports(
        spark, str(input_dir), output_dir, Thresholds(min_orders=0)
    ).mart_seller_risk
    assert scorecard_df.first().risk_tier == "LOW"
    assert [Release(spark, output_dir, name).version for name in LAYERS] == [
        2,
        2,
        2,
        2,
        3,
        3,
    ]


def test_enforce_rules_deduplicates_keyed_tables_and_quarantines_invalid_keys(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        customers=[
            ("copied", None),
            ("copied", None),
            ("torn", "AA"),
            ("torn", "AA"),
            ("torn", None),
            (None, "AA"),
        ],
        order_items=[line("o", "A"), line("o", "A"), line(None, "A"), line("o", None)],
    )
    release = Release(spark, tmp_path, "out")
    loading.enforce_rules(read_tables(spark, data_dir), release)
    release.publish()
    assert_same_rows(release["customers"], [("copied", None)])
    assert_same_rows(release["order_items"], [line("o", "A")] * 2)
    assert_same_rows(
        release[loading.QUARANTINE].groupBy("target_table", "reject_reason").count(),
        [
            ("customers", "conflicting key", 3),
            ("customers", "null key", 1),
            ("order_items", "null key", 2),
        ],
    )


def test_snapshot_is_replaced_atomically(
    spark, tiny_dir, awkward_dir, tmp_path, monkeypatch
):
    def assert_snapshot_matches(data_dir: str) -> None:
        for name in snapshot.SNAPSHOT_DATASETS:
            assert_same_rows(
                Release(spark, tmp_path, "snapshot")[name],
                read_sql_rows(data_dir, name),
            )

    queries.export_report_snapshot(spark, tiny_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr("stallwatch.operators.marts.category_risk", interrupt)
        queries.export_report_snapshot(spark, awkward_dir, str(tmp_path))
    assert_snapshot_matches(tiny_dir)

    queries.export_report_snapshot(spark, awkward_dir, str(tmp_path))
    assert_snapshot_matches(awkward_dir)
    assert (
        tmp_path / "snapshot/int_order_facts.parquet/order_year_month=2018-03-01"
    ).is_dir()


def test_reports_from_snapshot_match_reports_from_raw_tables(
    spark, awkward_dir, tmp_path
):
    queries.refresh_report_tables(spark, awkward_dir, str(tmp_path))
    snapshot.refresh_reports(
        Release(spark, tmp_path, "snapshot"), Release(spark, tmp_path, "reports")
    )
    reports = Release(spark, tmp_path, "reports")
    assert (len(reports), reports.version) == (13, 2)
    for name, table in reports.items():
        assert_same_rows(table, read_sql_rows(awkward_dir, name))


@pytest.mark.parametrize("seed", [1, 2])
def test_apply_updates_handles_out_of_order_and_duplicate_updates(
    spark, tmp_path, seed
):
    updates = [
        update(1, "12-02", order("kept", status="shipped")),
        update(2, "12-01", order("kept", status="older but received later")),
        update(3, "12-01", order("tied", status="canceled")),
        update(4, "12-01", order("tied", status=None, delivered=None)),
        update(5, "12-01", order("new")),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        market_orders=[order("kept"), order("tied"), order("untouched")],
    )
    store = Store(spark, tmp_path / "out")
    order_updates.initialize_orders(
        store, read_tables(spark, data_dir)["market_orders"]
    )
    shuffled_updates = random.Random(seed).sample(updates * 2, 10)
    for start in range(0, 10, 3):
        order_updates.apply_updates(
            store,
            spark.createDataFrame(shuffled_updates[start : start + 3], ORDER_UPDATES),
        )

    expected = [(*updates[n][2:], updates[n][0]) for n in (0, 3, 4)] + [
        (*order("untouched"), None)
    ]
    assert_same_rows(order_updates.current_orders(store), expected)
    _, changed_df = order_updates.apply_updates(
        store, spark.createDataFrame(updates, ORDER_UPDATES)
    )
    assert changed_df.isEmpty()


def test_merge_resumes_after_last_published_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_apply = order_updates.apply_updates
    side_effects = iter([original_apply, interrupt, original_apply, original_apply])
    monkeypatch.setattr(
        order_updates, "apply_updates", lambda *args: next(side_effects)(*args)
    )
    with pytest.raises(Interruption):
        queries.merge_order_updates(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = queries.merge_order_updates(spark, awkward_dir, str(tmp_path))
        assert_same_rows(merged_df, read_sql_rows(awkward_dir, "merge_order_updates"))
    assert next(side_effects, None) is None


def test_merge_applies_new_backlog_with_same_id_range_and_preserves_updates_when_orders_are_added(
    spark, tmp_path
):
    def run_merge(update_ids: list[int], *orders: tuple):
        updates = [
            update(n, "12-01", order(f"o{n}", status="canceled")) for n in update_ids
        ]
        data_dir = write_tables(
            tmp_path / "in", market_orders=list(orders), order_updates=updates
        )
        return queries.merge_order_updates(
            spark, data_dir, str(tmp_path / "out")
        ).select("order_id", "last_update_id")

    run_merge([1, 2, 4], order("o3"))
    store = Store(spark, tmp_path / "out")
    backlog = [update(n, "12-01", order(f"o{n}", status="canceled")) for n in (1, 3, 4)]
    order_updates.merge_in_batches(store, spark.createDataFrame(backlog, ORDER_UPDATES))
    assert {
        row.order_status for row in order_updates.current_orders(store).collect()
    } == {"canceled"}
    assert_same_rows(
        run_merge([], order("o3"), order("o9")),
        [("o1", 1), ("o2", 2), ("o3", 3), ("o4", 4), ("o9", None)],
    )


def test_incremental_facts_refresh_matches_full_rebuild(
    spark, awkward_dir, updated_dir, tmp_path, monkeypatch
):
    early_reviews = [
        row
        for row in read_sql_rows(awkward_dir, "order_reviews")
        if row[3] and row[3] < datetime(2018, 8, 1)
    ]
    baseline = read_sql_rows(
        write_dataset_variant(
            awkward_dir, tmp_path / "early", order_reviews=early_reviews
        ),
        "int_order_facts",
    )
    baseline_by_id = {row[0]: row for row in baseline}
    expected = [
        (
            *row,
            (
                "inserted"
                if row[0] not in baseline_by_id
                else "unchanged" if baseline_by_id[row[0]] == row else "updated"
            ),
        )
        for row in read_sql_rows(updated_dir, "int_order_facts")
    ]
    deleted_ids = baseline_by_id.keys() - {row[0] for row in expected}
    assert deleted_ids and {row[-1] for row in expected} == {
        "inserted",
        "updated",
        "unchanged",
    }

    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(refresh, "row_changes", interrupt)
        queries.refresh_order_facts(spark, awkward_dir, output_dir)
    assert_same_rows(
        Store(spark, output_dir)[refresh.FACTS].drop("change_type"), baseline
    )
    assert_same_rows(
        queries.refresh_order_facts(spark, awkward_dir, output_dir), expected
    )

    version = Store(spark, output_dir).version
    monkeypatch.setattr(refresh, "look_up", interrupt)
    assert_same_rows(
        queries.refresh_order_facts(spark, awkward_dir, output_dir), expected
    )
    assert Store(spark, output_dir).version == version


def test_change_type_is_relative_to_baseline_across_refreshes(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "in",
        market_orders=[order("reverted"), order("reviewed"), order("withdrawn")],
        order_reviews=[review("reviewed", 4, "02-01"), review("reviewed", 4, "09-01")],
        order_updates=[
            update(1, "12-01", order("new")),
            update(2, "12-01", order("reverted", delivered="01-20")),
            update(3, "12-01", order("withdrawn", delivered=None)),
        ],
    )
    queries.refresh_order_facts(spark, data_dir, output_dir)
    updated_orders = [
        order("new", delivered="01-20"),
        order("reverted"),
        order("withdrawn"),
    ]
    add_files(
        data_dir,
        order_updates=[
            update(4 + n, "12-02", row) for n, row in enumerate(updated_orders)
        ],
        order_reviews=[review("reviewed", 1)],
    )
    assert_same_rows(
        queries.refresh_order_facts(spark, data_dir, output_dir).select(
            "order_id", "avg_review_score", "change_type"
        ),
        [
            ("new", None, "inserted"),
            ("reverted", None, "unchanged"),
            ("withdrawn", None, "unchanged"),
        ]
        + [("reviewed", 3, "updated")],
    )


def test_incremental_scorecard_refresh_matches_full_rebuild(
    spark, awkward_dir, updated_dir, tmp_path, monkeypatch
):
    previous_tiers = {
        row[0]: row[9] for row in read_sql_rows(awkward_dir, "mart_seller_risk")
    }
    expected = [
        (*row, previous_tiers.get(row[0]))
        for row in read_sql_rows(updated_dir, "mart_seller_risk")
    ]
    tier_changes = [
        (row[0], row[-1], row[9], row[8]) for row in expected if row[9] != row[-1]
    ]
    assert tier_changes

    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(refresh, "accumulate", interrupt)
        queries.refresh_seller_risk(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            queries.refresh_seller_risk(spark, awkward_dir, str(tmp_path)), expected
        )
        assert_same_rows(Store(spark, tmp_path)[refresh.TIER_CHANGES], tier_changes)


def test_refresh_handles_seller_losing_all_deliveries_and_inserts_new_seller(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "in",
        market_orders=[order("withdrawn")],
        order_items=[line("withdrawn", "A"), line("added", "B")],
        order_reviews=[review("withdrawn", 1), review("added", 5)],
        order_updates=[
            update(1, "12-01", order("withdrawn", delivered=None)),
            update(2, "12-01", order("added")),
        ],
    )
    assert_same_rows(
        queries.refresh_seller_risk(spark, data_dir, output_dir),
        [
            ("A", 1, 0, 0, 0, 0, None, None, 0, "WATCH", 0, None, 2, "WATCH"),
            ("B", 1, 1, 0, 0, 0, 5, 0, 10, "WATCH", 100, None, 1, None),
        ],
    )
    add_files(data_dir, order_updates=[update(3, "12-02", order("withdrawn"))])
    assert_same_rows(
        queries.refresh_seller_risk(spark, data_dir, output_dir),
        queries.refresh_seller_risk(spark, data_dir),
    )


@pytest.mark.parametrize(
    "job", [queries.refresh_order_facts, queries.refresh_seller_risk]
)
def test_refresh_handles_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_input_produces_empty_tables_with_control_totals(
    spark, empty_dir, tmp_path
):
    assert queries.csv_to_seller_risk(spark, empty_dir, str(tmp_path)).collect() == []
    control_totals = queries.csv_to_report_tables(
        spark, empty_dir, str(tmp_path)
    ).collect()
    assert len({row.table_name for row in control_totals}) == 18
    assert ("mart_seller_risk", "risk_rank", 0, 0, None) in control_totals


def test_tier_history_closes_periods_and_applies_restated_months(spark, tmp_path):
    thresholds = Thresholds(min_orders=1)
    january = date(2018, 1, 1)
    april = date(2018, 4, 1)
    data_dir = write_tables(
        tmp_path / "in",
        market_orders=[
            order("jan", "01-02"),
            order("feb", "02-02"),
            order("apr", "04-02"),
        ],
        order_items=[line(order_id, "A") for order_id in ("jan", "feb", "apr")],
        order_reviews=[review("jan", 5), review("feb", 4), review("apr", 1)],
    )
    monthly_df = seller_months(Marketplace.open(spark, data_dir).deliveries, thresholds)
    is_april = col("order_year_month") == april

    def run_merge(batch_df, start=april, end=None):
        tier_history.merge_months(
            Store(spark, tmp_path / "out"), batch_df, thresholds, start, end
        )
        return Store(spark, tmp_path / "out")[tier_history.HISTORY]

    low_tier_history = [("A", january, None, "LOW", None, 1)]
    assert_same_rows(run_merge(monthly_df, None, april), low_tier_history)
    escalated_history = [
        ("A", january, april, "LOW", None, 1),
        ("A", april, None, "MEDIUM", "LOW", 3),
    ]
    for _ in range(2):
        assert_same_rows(run_merge(monthly_df.filter(is_april)), escalated_history)
    assert_same_rows(
        run_merge(
            monthly_df.filter(is_april).withColumn("score_total", lit(Decimal(5)))
        ),
        low_tier_history,
    )


def test_tier_history_removes_seller_whose_only_order_is_canceled(spark, tmp_path):
    def build_history(status: str, **options):
        orders = [
            order("a", "01-02"),
            order("b", "01-02", status=status),
            order("c", "03-02", status=status),
        ]
        order_items = [line(order_id, order_id.upper()) for order_id in "abc"]
        data_dir = write_tables(
            tmp_path / "in", market_orders=orders, order_items=order_items
        )
        return queries.seller_tier_history(
            spark, data_dir, str(tmp_path / "out"), **options
        )

    initial_files = set(build_history("delivered").inputFiles())
    assert set(build_history("delivered").inputFiles()) == initial_files
    assert_same_rows(
        build_history("canceled", since=date(2018, 3, 15)).select("seller_id"),
        ["A", "B"],
    )
    assert_same_rows(
        build_history("canceled"), [("A", date(2018, 1, 1), None, "WATCH", None, 1)]
    )
