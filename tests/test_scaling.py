"""Test the optimizations that keep jobs fast at scale: scan pruning, minimal shuffles, and skew handling."""

from __future__ import annotations

import re
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, when

from stallwatch import Marketplace, Store
from stallwatch.functions.delivery import PROMISED_AT
from stallwatch.jobs import refresh
from stallwatch.operators import attribution, facts
from stallwatch.operators.skew import is_evenly_spread, lookup
from stallwatch.registry import get_all_queries
from stallwatch.scratch import materialize, get_scratch_root, temporary
from stallwatch.sources.bucketing import is_bucketed_by_order, save_bucketed
from stallwatch.sources.schemas import ORDER_UPDATES
from stallwatch.sources.store import BUCKETS_SETTING
from stallwatch.sources.tables import read_tables
from stallwatch.streaming.orders import find_late_order_complaints
from tests.shops import line, order, review, update, write_tables
from tests.support import assert_same_rows, get_executed_plan, read_sql_rows


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that small tables get the same query plans as large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )


def make_skewed_df(spark, key: str):
    """Build a DataFrame of 60,000 rows, a third of which share one hot key."""
    key_col = when(col("id") < 20_000, 0).otherwise(col("id")).cast("string").alias(key)
    return spark.range(60_000, numPartitions=12).select(
        key_col, sha1(col("id").cast("string")).alias("payload")
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and f"{table}.parquet" in node
    ]


def test_seller_metrics_use_partial_aggregation_and_column_pruning(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(Marketplace.open(spark, sample_dir).int_seller_metrics)
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {
        "seller_id",
        "order_id",
    }
    assert len(find_file_scans(plan, "order_reviews")) == 1
    assert "review_comment_message" not in plan
    assert "product_id" not in plan


def test_registering_views_triggers_no_spark_jobs(spark, sample_dir):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = set(get_job_ids())
    Marketplace.open(spark, sample_dir).register_views()
    assert set(get_job_ids()) <= before


@pytest.mark.parametrize("name", ["mart_seller_risk", "mart_revenue_concentration"])
def test_ranking_computes_seller_metrics_once(spark, sample_dir, as_if_large, name):
    market = Marketplace.open(spark, sample_dir)
    for df in (market.int_seller_metrics, market.relation(name)):
        df.collect()
    metrics_plan, ranking_plan = (
        get_executed_plan(df)
        for df in (market.int_seller_metrics, market.relation(name))
    )
    assert len(
        set(re.findall(r"FileScan \S+ \S+", ranking_plan))
    ) <= metrics_plan.count("FileScan")
    assert "_cuts" not in ranking_plan


def test_order_facts_push_down_filter_into_single_scan(spark, sample_dir, as_if_large):
    plan = get_executed_plan(Marketplace.open(spark, sample_dir).int_order_facts)
    assert plan.count("FileScan") == 6
    assert (
        "EqualTo(order_status,delivered)" in find_file_scans(plan, "market_orders")[0]
    )
    assert "SinglePartition" not in plan


def test_reviews_scan_is_pruned_when_only_revenue_is_selected(
    spark, sample_dir, as_if_large
):
    revenue_df = Marketplace.open(spark, sample_dir).int_seller_metrics.select(
        "seller_id", "total_revenue"
    )
    assert find_file_scans(get_executed_plan(revenue_df), "order_reviews") == []


def test_incremental_refresh_scans_only_affected_buckets(
    spark, sample_dir, tmp_path, configure, monkeypatch
):
    configure({BUCKETS_SETTING: 32})
    market = Marketplace.open(spark, sample_dir)
    store = Store(spark, tmp_path)
    refresh.initialize_scorecard(store, market)
    batch_orders = (
        market.deliveries.filter("total_revenue > 0")
        .orderBy("order_id")
        .limit(5)
        .collect()
    )
    cancellations = [
        update(n, "12-01", order(row.order_id, status="canceled"))
        for n, row in enumerate(batch_orders)
    ]

    scanned_parts = defaultdict(set)
    original_scan = Store._scan

    def spy_scan(self: Store, name: str, parts):
        scanned_parts[name].update(parts)
        return original_scan(self, name, parts)

    monkeypatch.setattr(Store, "_scan", spy_scan)
    refresh.refresh_scorecard(
        store, spark.createDataFrame(cancellations, ORDER_UPDATES), market.thresholds
    )
    assert all(
        0 < len(scanned_parts[name]) <= 5
        for name in ("current_orders", "subtotals", "stg_reviews")
    )
    before, after = (
        df.agg(F.sum("total_revenue")).first()[0]
        for df in (market.deliveries, store["scorecard"])
    )
    assert after == before - sum(row.total_revenue for row in batch_orders)


def test_bucketed_tables_avoid_shuffle_on_order_id(
    spark, awkward_dir, tmp_path, as_if_large
):
    spark.sql(f"CREATE DATABASE bucketed_shop LOCATION '{tmp_path}'")
    save_bucketed(spark, read_tables(spark, awkward_dir), "bucketed_shop", buckets=3)
    metrics = Marketplace.from_catalog(spark, "bucketed_shop").int_seller_metrics
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(metrics)
    ) == ["seller_id"]
    assert_same_rows(metrics, read_sql_rows(awkward_dir, "int_seller_metrics"))


def test_table_with_skewed_order_id_is_not_bucketed(spark, empty_dir, tmp_path):
    spark.sql(f"CREATE DATABASE lopsided_shop LOCATION '{tmp_path}'")
    raw_tables = {
        **read_tables(spark, empty_dir),
        "order_items": make_skewed_df(spark, "order_id"),
    }
    save_bucketed(spark, raw_tables, "lopsided_shop", buckets=3)
    assert is_bucketed_by_order(spark, "lopsided_shop.market_orders")
    assert not is_bucketed_by_order(spark, "lopsided_shop.order_items")


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, as_if_large):
    df = make_skewed_df(spark, "key")
    result = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(result.collect()) == 40_001
    assert "skew=true" in get_executed_plan(result)


def test_hot_product_key_triggers_skew_join(spark, as_if_large):
    order_items = make_skewed_df(spark, "product_id").withColumnRenamed(
        "payload", "order_id"
    )
    products = spark.range(60_000).selectExpr(
        "string(id) AS product_id", "'x' AS product_category_en"
    )
    result = attribution.categorise_lines(order_items, products).repartition("order_id")
    result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_hot_customer_key_triggers_skew_join(spark, as_if_large):
    customers = spark.range(60_000).selectExpr(
        "string(id) AS customer_id", "'AA' AS customer_state"
    )
    result = facts.with_customer_state(make_skewed_df(spark, "customer_id"), customers)
    result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_hot_order_key_in_reviews_triggers_skew_join(spark, as_if_large):
    timestamp = lit("2018-01-10").cast("timestamp_ntz")
    reviews = make_skewed_df(spark, "order_id").toDF("order_id", "review_score")
    reviews = reviews.withColumn("review_answer_timestamp", timestamp)
    orders = (
        reviews.select("order_id")
        .distinct()
        .withColumns({PROMISED_AT: timestamp, "days_late": lit(1)})
    )
    result = find_late_order_complaints(orders, reviews)
    assert len(result.collect()) == 60_000
    assert "skew=true" in get_executed_plan(result)


def test_detects_key_skew(spark):
    df = make_skewed_df(spark, "key")
    assert not is_evenly_spread(df, "key")
    assert is_evenly_spread(df, "payload")
    assert is_evenly_spread(df.limit(0), "key")


def test_large_order_is_not_shuffled_to_single_task(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path,
        market_orders=[order("giant"), order("small")],
        order_items=[line("giant", f"s{n // 10}", price=n % 7) for n in range(15_000)]
        + [line("small", "s1")],
        order_reviews=[review("giant", 1 + n % 5) for n in range(15_000)],
    )
    market = Marketplace.open(spark, data_dir)
    for name in ("int_order_facts", "int_seller_metrics"):
        plan = get_executed_plan(market.relation(name))
        assert "Window" not in plan
        assert "REPARTITION_BY_COL" not in plan
        assert_same_rows(market.relation(name), read_sql_rows(data_dir, name))


@pytest.mark.parametrize("name", ["int_order_facts", "mart_seller_risk"])
def test_results_match_without_broadcast_joins(spark, awkward_dir, as_if_large, name):
    market = Marketplace.open(spark, awkward_dir)
    assert_same_rows(market.relation(name), read_sql_rows(awkward_dir, name))
    assert_same_rows(
        market.sharing_attribution().relation(name), read_sql_rows(awkward_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["mart_seller_risk", "mart_revenue_concentration", "category_concentration"]
)
def test_rankings_are_correct_across_many_partitions(
    spark, sample_dir, configure, name
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 23,
        }
    )
    assert_same_rows(
        get_all_queries()[name](spark, sample_dir), read_sql_rows(sample_dir, name)
    )


def test_materialize_writes_to_scratch_root(spark):
    [file] = materialize(spark.range(3, numPartitions=1), "x").inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(3, numPartitions=1), "x") as df:
        [file] = df.inputFiles()
        assert df.count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
