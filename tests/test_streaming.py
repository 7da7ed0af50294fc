"""Tests for the streaming jobs, restarting from the checkpoint for each new micro-batch."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from stallwatch import Marketplace, Store, Thresholds
from stallwatch.jobs.loading import QUARANTINE
from stallwatch.jobs.refresh import SCORECARD
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.schemas import INPUT_TABLES
from stallwatch.sources.tables import BATCH_BYTES_SETTING
from stallwatch.streaming import orders, queries, reviews, sellers
from tests.shops import add_files, at, line, order, review, update, write_tables
from tests.support import (
    Interruption,
    assert_same_rows,
    load_with_python,
    read_sql_rows,
)


class InputTableStream:
    """A Parquet-backed streaming source for one input table that tests can append rows to."""

    def __init__(self, spark, base_dir, table_name: str):
        self.spark = spark
        self.folder = base_dir / table_name
        self.schema = INPUT_TABLES[table_name]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def add(self, *rows: tuple) -> None:
        self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write.parquet(
            str(self.folder), "append"
        )


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job with a failure injected just before or after a batch is published."""

    def run_with_failure(writer, after_publishing: bool) -> None:
        original_publish = Store.publish

        def failing_publish(store, **metadata):
            if after_publishing:
                original_publish(store, **metadata)
            raise Interruption

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interruption"
        ):
            patch.setattr(Store, "publish", failing_publish)
            run_available_now(writer)

    return run_with_failure


@pytest.mark.parametrize("after_publishing", [False, True])
def test_review_scores_recover_after_crash(
    spark, tmp_path, output, crash, after_publishing
):
    source = InputTableStream(spark, tmp_path, "order_reviews")
    writer = reviews.keep_review_scores(source.stream, output)
    source.add(review("a", 5, "06-01"), review(None, 1), review("quiet", None))
    run_available_now(writer)
    source.add(review("a", 4, "01-01"), review("a", 4, "01-01"))
    crash(writer, after_publishing)
    source.add(review(None, 2), review("a", None))
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[reviews.REVIEW_SCORES],
        [
            ("a", D("4.33"), 4, at("06-01")),
            (None, D("1.5"), 2, None),
            ("quiet", None, 1, None),
        ],
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_seller_tiers_update_per_batch_and_recover_after_crash(
    spark, tmp_path, output, crash, after_publishing
):
    static_dir = write_tables(
        tmp_path / "in",
        order_items=[line("good", "A"), line("bad", "A"), line("good", "B", 1)],
        order_reviews=[review("good", 4), review("bad", 1)],
    )
    source = InputTableStream(spark, tmp_path, "market_orders")
    writer = sellers.keep_seller_tiers(
        source.stream,
        Marketplace.open(spark, static_dir, Thresholds(min_orders=1)),
        output,
    )

    def read_tiers():
        return Store(spark, output)[SCORECARD].select(
            "seller_id", "all_orders", "total_revenue", "risk_tier"
        )

    source.add(order("good"))
    run_available_now(writer)
    assert_same_rows(read_tiers(), [("A", 1, 11, "LOW"), ("B", 1, 0, "WATCH")])
    source.add(order("bad", bought=None))
    crash(writer, after_publishing)
    run_available_now(writer)
    assert_same_rows(read_tiers(), [("A", 2, 21, "HIGH"), ("B", 1, 0, "WATCH")])


def test_cancellations_apply_reversals_and_ignore_stale_updates(
    spark, tmp_path, output, crash
):
    static_dir = write_tables(
        tmp_path / "in", order_items=[line("o", "A", 10, 2)] * 2 + [line("o", "B", 1)]
    )
    source = InputTableStream(spark, tmp_path, "order_updates")
    writer = sellers.track_cancellations(
        source.stream, Marketplace.open(spark, static_dir), output
    )

    source.add(update(1, "12-02", order("o", status="canceled")))
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[sellers.CANCELLATIONS], [("A", 1, 1, 24), ("B", 1, 1, 1)]
    )
    source.add(update(2, "12-03", order("o", status=None)))
    crash(writer, after_publishing=False)
    source.add(
        update(3, "12-01", order("o", status="canceled")),
        update(1, "12-02", order("o", status="canceled")),
    )
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[sellers.CANCELLATIONS], [("A", 1, 0, 0), ("B", 1, 0, 0)]
    )


def test_late_arriving_order_updates_past_week(spark, tmp_path, output):
    customers_df = spark.createDataFrame([("c", "AA")], INPUT_TABLES["customers"])
    source = InputTableStream(spark, tmp_path, "market_orders")
    writer = orders.monitor_weekly_lateness(
        source.stream, Marketplace({"customers": customers_df}), output
    )
    on_time = [order(f"o{i}", delivered="01-07 23:59", customer="c") for i in range(8)]
    source.add(
        *on_time,
        order("late", promised="01-04", customer="c"),
        order("summer", delivered="07-02", promised=None),
    )
    run_available_now(writer)
    assert not any(
        row.flagged for row in Store(spark, output)[orders.WEEKLY_LATENESS].collect()
    )

    source.add(order("straggler", promised="01-04", customer="c"))
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[orders.WEEKLY_LATENESS],
        [
            (date(2018, 1, 1), "AA", 10, 2, D("0.2"), True),
            (date(2018, 7, 2), None, 1, 0, 0, False),
        ],
    )


def test_complaint_alerts_once_regardless_of_arrival_order(spark, tmp_path, output):
    order_source = InputTableStream(spark, tmp_path, "market_orders")
    review_source = InputTableStream(spark, tmp_path, "order_reviews")
    writer = orders.alert_on_complaints(
        order_source.stream, review_source.stream, output
    )
    order_source.add(
        order("order first", delivered="01-12"),
        order("on time", delivered="01-10 23:00"),
    )
    review_source.add(review("review first", 1, "01-10"), review("on time", 1, "01-11"))
    run_available_now(writer)
    assert Store(spark, output)[orders.ALERTS].isEmpty()

    order_source.add(order("review first", delivered="01-15"))
    review_source.add(
        review("review first", 1, "01-10"),
        review("order first", 2, "02-09"),
        review("order first", 2, "02-09 00:00:01"),
        review("order first", 1, "01-09 23:59:59"),
        review("order first", 3, "01-13"),
    )
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[orders.ALERTS],
        [("review first", at("01-10"), 1, 5), ("order first", at("02-09"), 2, 2)],
    )


def test_new_order_files_are_ingested_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    writer = orders.ingest_order_files(Exports(spark, str(landing_dir)), output)
    # The malformed date is synthetic test data.
    (landing_dir / "market_orders_1.csv").write_text(
        "order_id,order_approved_at\na,\na,\nb,soon\n"
    )
    run_available_now(writer)
    (landing_dir / "market_orders_2.csv").write_text("order_status,order_id\nshipped,c")
    (landing_dir / "sellers.csv").write_text("seller_id\ns")
    run_available_now(writer)
    assert_same_rows(
        Store(spark, output)[orders.INGESTED_ORDERS].select("file_name", "order_id"),
        [
            ("market_orders_1.csv", "a"),
            ("market_orders_1.csv", "a"),
            ("market_orders_2.csv", "c"),
        ],
    )
    assert_same_rows(
        Store(spark, output)[QUARANTINE],
        [
            (
                "market_orders_1.csv",
                "market_orders",
                3,
                "unreadable order_approved_at",
                "b,soon",
            )
        ],
    )


def test_directory_without_order_files_returns_empty_table(spark, tmp_path, output):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert queries.stream_order_files(spark, str(landing_dir), output).collect() == []
    (landing_dir / "sellers.csv").write_text("seller_id\ns")
    assert queries.stream_order_files(spark, str(landing_dir), output).collect() == []


def test_rerun_ingests_newly_archived_exports(spark, sample_dir, tmp_path, output):
    files = read_sql_rows(sample_dir, "landing_files")
    input_dir = write_tables(tmp_path / "in")
    assert queries.stream_order_files(spark, input_dir, output).collect() == []
    for new_files in (files[::2], files[1::2]):
        add_files(input_dir, landing_files=new_files)
        ingested_df = queries.stream_order_files(spark, input_dir, output)
    order_files = [
        (name, text) for name, table, text in files if table == "market_orders"
    ]
    expected = [
        (name, *row)
        for name, text in order_files
        for row in load_with_python("market_orders", text)[0]
    ]
    assert_same_rows(ingested_df, expected)


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (queries.stream_review_scores, ["order_reviews"]),
        (queries.stream_seller_tiers, ["market_orders"]),
        (queries.stream_weekly_lateness, ["market_orders"]),
        (queries.stream_seller_cancellations, ["order_updates"]),
        (queries.stream_late_order_complaints, ["market_orders", "order_reviews"]),
    ],
)
def test_rerun_reads_only_new_files(
    spark, awkward_dir, tmp_path, output, configure, query, streamed
):
    tables = {name: read_sql_rows(awkward_dir, name) for name in INPUT_TABLES}
    input_dir = write_tables(
        tmp_path / "in", **tables | {name: tables[name][::3] for name in streamed}
    )
    query(spark, input_dir, output)
    for start in (1, 2):
        add_files(input_dir, **{name: tables[name][start::3] for name in streamed})
    configure({BATCH_BYTES_SETTING: 1})
    assert_same_rows(
        query(spark, input_dir, output), read_sql_rows(awkward_dir, query.__name__)
    )
    assert Store(spark, output).notes["last_batch"] == 2
    assert "generation" not in Store(spark, output).notes


def test_stream_reprocesses_all_input_when_processed_file_is_overwritten(
    spark, tmp_path, output
):
    queries.stream_review_scores(
        spark, write_tables(tmp_path / "in", order_reviews=[review("a", 5)]), output
    )
    input_dir = write_tables(
        tmp_path / "in", order_reviews=[review("a", 5), review("a", 1), review("b", 3)]
    )
    assert_same_rows(
        queries.stream_review_scores(spark, input_dir, output),
        [("a", 3, 2, None), ("b", 3, 1, None)],
    )


def test_stream_reprocesses_all_input_when_static_table_changes(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path / "in",
        order_updates=[update(1, "12-01", order("o", status="canceled"))],
    )
    assert queries.stream_seller_cancellations(spark, input_dir, output).collect() == []
    add_files(input_dir, order_items=[line("o", "A")])
    assert_same_rows(
        queries.stream_seller_cancellations(spark, input_dir, output), [("A", 1, 1, 10)]
    )
