from __future__ import annotations

import random
from datetime import date

import pytest

from stallwatch import Release, Store
from stallwatch.sources.store import BUCKETS_SETTING
from tests.support import assert_same_rows, measure_shuffle_bytes


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id string, value int"
    ).coalesce(1)


def test_tables_become_visible_atomically_on_publish(spark, tmp_path, rows):
    writer = Store(spark, tmp_path)
    writer.replace("a", rows(("x", 1)))
    writer.append("b", rows(("y", 2)))
    assert list(writer) == ["a", "b"]
    assert list(Store(spark, tmp_path)) == []

    writer.publish(reason="first")
    reader = Store(spark, tmp_path)
    assert (list(reader), reader.version, reader.notes) == (
        ["a", "b"],
        1,
        {"reason": "first"},
    )


def test_reader_has_snapshot_isolation(spark, tmp_path, rows):
    writer = Store(spark, tmp_path)
    writer.replace("a", rows(("x", 1)))
    writer.publish()
    reader = Store(spark, tmp_path)
    writer.replace("a", rows(("x", 2)))
    writer.publish()
    assert_same_rows(reader["a"], [("x", 1)])
    assert_same_rows(Store(spark, tmp_path)["a"], [("x", 2)])


def test_stale_writer_cannot_publish(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    first.publish(writer="first")
    with pytest.raises(FileExistsError):
        second.publish(writer="second")
    assert Store(spark, tmp_path).notes == {"writer": "first"}


def test_overwrite_by_key_matches_dict_semantics(spark, tmp_path, rows, configure):
    rng, expected = random.Random(1), {}
    for step in range(6):
        # A table keeps its original bucket count even if the setting changes.
        configure({BUCKETS_SETTING: 3 + step})
        batch = {
            key: rng.choice([-1, None, 1, 2])
            for key in rng.sample([None, "", "a", "b", "c"], 3)
        }
        store = Store(spark, tmp_path)
        batch_df = rows(*batch.items())
        store.overwrite(
            "t", batch_df.select("id"), batch_df.filter("value IS DISTINCT FROM -1")
        )
        store.publish()
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert_same_rows(Store(spark, tmp_path)["t"], expected.items())


def test_keyed_read_and_upsert_touch_only_matching_buckets(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    store.replace(
        "t", rows((None, 1), *((str(n), 1) for n in range(500))), bucket_by="id"
    )
    keys_df = rows((None, 0), ("7", 0), ("7", 0), ("missing", 0)).select("id")
    locations = set(store.locations("t"))
    before_df = store.read("t", keys_df)
    store.upsert("t", rows(("7", 2)), ["id"])
    assert_same_rows(store.read("t", keys_df), [(None, 1), ("7", 2)])
    assert_same_rows(before_df, [(None, 1), ("7", 1)])
    assert len(before_df.inputFiles()) <= 3
    assert store.unused_locations() == list(locations - set(store.locations("t")))
    assert (len(locations), len(store.unused_locations())) == (16, 1)


def test_keys_spanning_all_buckets_avoid_full_table_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    store = Store(spark, tmp_path)
    df = spark.range(40_000).selectExpr("md5(string(id)) AS id", "id AS value")
    full_bytes = measure_shuffle_bytes(
        spark, lambda: store.replace("t", df, bucket_by="id")
    )
    updates = df.filter("value < 800").selectExpr("id", "-value AS value")
    assert (
        measure_shuffle_bytes(spark, lambda: store.upsert("t", updates, ["id"]))
        < full_bytes / 5
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: assert_same_rows(store.read("t", updates.select("id")), updates),
        )
        < full_bytes / 5
    )
    assert_same_rows(store["t"], df.filter("value >= 800").union(updates))


def test_reads_and_writes_are_exact_when_bloom_filter_is_saturated(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("stallwatch.operators.sieve._WORDS", 1)
    unchanged = [(str(n), 1) for n in range(40, 200)] * 2
    updates = [(None, 2), *((str(n), 2) for n in range(40))]
    store = Store(spark, tmp_path)
    store.replace(
        "t", rows(*unchanged, *((key, 1) for key, _ in updates)), bucket_by="id"
    )
    store.upsert("t", rows(*updates), ["id"])
    assert store.candidates("t", rows(*updates).select("id")).count() > len(updates)
    assert_same_rows(store.read("t", rows(*updates).select("id")), updates)
    assert_same_rows(store["t"], unchanged + updates)


def test_repeated_upserts_keep_bucket_file_count_bounded(
    spark, tmp_path, rows, configure
):
    configure({BUCKETS_SETTING: 1})
    for n in range(7):
        store = Store(spark, tmp_path)
        store.upsert("t", rows((str(n), n)), ["id"])
        store.publish()
        assert len(store["t"].inputFiles()) <= 4
    assert_same_rows(store["t"], [(str(n), n) for n in range(7)])


def test_branch_shares_files_and_is_isolated_from_source_changes(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    store.replace("t", rows(("x", 1)), bucket_by="id")
    store.branch("ids", "t", ["id"])
    assert store.locations("ids") == store.locations("t")
    store.overwrite("t", rows(("x", 1), ("y", 2)).select("id"), rows(("y", 2)))
    store.publish()
    assert_same_rows(Store(spark, tmp_path)["ids"], [("x",)])
    assert store.unused_locations() == []


def test_publish_replaces_entire_release_at_same_path(spark, tmp_path, rows):
    release = Release(spark, tmp_path, "figures")
    release.write_all({"a": rows(("x", 1)), "b": rows(("y", 1))})
    release.publish()
    release.write("a", rows(("x", 2)))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/figures/a.parquet"), [("x", 1)])

    release.publish(reason="second")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/figures/a.parquet"), [("x", 2)])
    reader = Release.at(spark, release.path)
    assert (list(reader), reader.version, reader.notes) == (
        ["a"],
        2,
        {"reason": "second"},
    )
    assert len(list(tmp_path.glob("_replaced/*/*.parquet"))) == 2


def test_partitioned_table_preserves_column_order_and_null_partition(spark, tmp_path):
    input_df = spark.createDataFrame(
        [(date(2018, 1, 1), 1), (None, 2)], "month date, n int"
    )
    written_df = Release(spark, tmp_path, "figures").write("t", input_df, ["month"])
    assert written_df.dtypes == input_df.dtypes
    assert_same_rows(written_df, input_df)


def test_unmanaged_files_are_preserved(spark, tmp_path, rows):
    unmanaged_file = tmp_path / "t" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    store = Store(spark, tmp_path)
    store.replace("t", rows(("x", 1)))
    old_locations = store.locations("t")
    store.replace("t", rows(("x", 2)))
    store.publish()
    assert store.unused_locations() == old_locations
    with pytest.raises(FileExistsError):
        Release(spark, tmp_path, "t").publish()
    assert unmanaged_file.read_text() == "keep"
