from __future__ import annotations

import pytest

from stallwatch import Release, Store, cli
from stallwatch.registry import get_all_queries
from stallwatch.streaming.orders import INGESTED_ORDERS
from tests.support import assert_same_rows, read_sql_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_run_writes_full_result_regardless_of_row_limit(spark, tiny_dir, tmp_path):
    cli.main(["run", "stg_orders", tiny_dir, "--rows", "1", "--output", str(tmp_path)])
    assert_same_rows(
        Release(spark, tmp_path, "stg_orders")["stg_orders"],
        read_sql_rows(tiny_dir, "stg_orders"),
    )


def test_run_passes_output_dir_to_job(spark, tiny_dir, tmp_path):
    cli.main(["run", "load_category_lookup", tiny_dir, "--output", str(tmp_path)])
    assert list(Release(spark, tmp_path, "lookup")) == [
        "load_report",
        "product_category_translation",
        "quarantine",
    ]


def test_sql_applies_threshold_overrides(tiny_dir, capsys):
    cli.main(
        [
            "sql",
            tiny_dir,
            "SELECT collect_set(risk_tier) FROM mart_seller_risk",
            "--threshold",
            "min_orders=9999",
        ]
    )
    assert "[WATCH]" in capsys.readouterr().out


def test_sql_can_query_raw_tables(tiny_dir, capsys):
    cli.main(
        [
            "sql",
            tiny_dir,
            "SELECT concat('keys: ', count(DISTINCT order_id)) FROM order_payments",
        ]
    )
    assert (
        f"keys: {len({row[0] for row in read_sql_rows(tiny_dir, 'order_payments')} - {None})}"
        in capsys.readouterr().out
    )


def test_run_applies_filters_and_rejects_unsupported_ones(tiny_dir, capsys):
    cli.main(
        ["run", "platform_kpis_for_period", tiny_dir, "--period", "1999-01:1999-12"]
    )
    assert "|0.00|NULL" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no category"):
        cli.main(["run", "stg_orders", tiny_dir, "--category", "toys"])


def test_report_loads_csv_and_publishes_to_stable_paths_readable_by_compare(
    spark, tmp_path, capsys
):
    # The review score of 10 is a synthetic out-of-range value.
    exports = {
        "market_orders": "order_id,order_status,order_purchase_timestamp,order_delivered_customer_date\n"
        "o1,delivered,2018-01-05 10:00:00,2018-01-09 10:00:00\no2,delivered,2018-02-05 10:00:00,2018-02-09 10:00:00",
        "order_items": "order_id,seller_id,product_id,price\no1,A,p1,10\no2,B,p2,25",
        "order_reviews": "order_id,review_score\no1,1\no1,10\no2,2",
        "products": "product_id,product_category_name\np1,toys\np2,books",
    }
    (tmp_path / "in").mkdir()
    for table, csv_text in exports.items():
        (tmp_path / "in" / f"{table}.csv").write_text(csv_text)
    options = [
        "--period",
        "2018-02:2018-03",
        "--category",
        "toys",
        "--threshold",
        "min_orders=1",
    ]
    cli.main(["report", f"{tmp_path}/in", f"{tmp_path}/out", *options])

    def read_output(table: str, *columns: str) -> list[tuple]:
        return (
            spark.read.parquet(f"{tmp_path}/out/{table}.parquet")
            .select(*columns)
            .collect()
        )

    assert len(list(tmp_path.glob("out/reports/*.parquet"))) == 18
    assert read_output("reports/platform_kpis_for_period", "gmv", "value_at_risk") == [
        (25, 35)
    ]
    assert read_output(
        "reports/high_risk_sellers", "category_en", "seller_id", "avg_review_score"
    ) == [("toys", "A", 1)]
    assert read_output("raw/quarantine", "target_table", "reject_reason") == [
        ("order_reviews", "score out of range")
    ]
    assert (
        get_all_queries()["platform_kpis"](spark, f"{tmp_path}/out/raw").first().gmv
        == 35
    )

    cli.main(
        [
            "compare",
            f"{tmp_path}/out/reports",
            f"{tmp_path}/out/reports",
            f"{tmp_path}/out",
        ]
    )
    assert capsys.readouterr().out.count("|mart_seller_risk ") == 12
    assert read_output("differences/mart_seller_risk", "seller_id") == []


def test_ingest_stops_after_processing_available_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "market_orders.csv").write_text("order_id\no1\n")
    cli.main(["ingest", str(tmp_path / "in"), str(tmp_path / "out")])
    assert Store(spark, tmp_path / "out")[INGESTED_ORDERS].count() == 1


@pytest.mark.parametrize(
    "setting", ["high_score", "high_score=low", "height=3", "min_orders=1.5"]
)
def test_invalid_threshold_prints_expected_format(capsys, setting):
    with pytest.raises(SystemExit):
        cli.main(["score", "in", "out", "--threshold", setting])
    assert "NAME=NUMBER" in capsys.readouterr().err
