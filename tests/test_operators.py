"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from stallwatch.operators.changes import row_changes
from stallwatch.operators.combine import concat_columns, build_summary_rows
from stallwatch.operators.components import connected_components
from stallwatch.operators.ranking import (
    with_dense_ranks,
    with_running_sums,
    with_ranks_and_running_total,
)
from stallwatch.operators.skew import lookup
from tests.support import assert_same_rows


@pytest.mark.parametrize("slices", [1, 7, 40])
@pytest.mark.parametrize("within", [[], ["team"]])
def test_ranks_and_running_total_are_independent_of_partitioning(
    spark, configure, slices, within
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": slices,
        }
    )
    rng = random.Random(slices)
    teams = ["big"] * 6 + [None, None, *"abcdefgh"]
    rows = [
        (
            f"{n:03}",
            rng.choice(teams),
            D(rng.choice([0, 0, 50, 50, rng.randrange(100)])),
        )
        for n in range(400)
    ]

    expected = []
    for row in rows:
        name, team, value = row
        group = [
            (other_name, amount)
            for other_name, other_team, amount in rows
            if not within or other_team == team
        ]
        rank = 1 + sum(amount > value for _, amount in group)
        running_total = sum(
            amount
            for other_name, amount in group
            if (-amount, other_name) <= (-value, name)
        )
        expected.append(
            (*row, rank, running_total, len(group), sum(amount for _, amount in group))
        )

    df = spark.createDataFrame(rows, "name string, team string, value decimal(18,2)")
    assert_same_rows(
        with_ranks_and_running_total(df, [-col("value")], "name", "value", within),
        expected,
    )


def test_running_sums_accumulate_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["big", "big", "small", None]),
            rng.randrange(60),
            rng.randint(-5, 5),
        )
        for _ in range(300)
    ]
    expected = [
        (team, time, sum(n for key, ts, n in rows if key == team and ts <= time))
        for team, time, _ in rows
    ]
    df = spark.createDataFrame(rows, "team string, time int, amount int")
    assert_same_rows(
        with_running_sums(df, "team", floor(col("time") / 7), ["time"], ["amount"]),
        expected,
    )


def test_dense_ranks_have_no_gaps_and_preserve_null_group(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 9), (None, 9), (None, 7)], "team string, value int"
    )
    assert_same_rows(
        with_dense_ranks(df, {"rank": "value"}, within=["team"]),
        [("a", 5, 1), ("a", 5, 1), ("a", 9, 2), (None, 7, 1), (None, 9, 2)],
    )


def make_shuffled_chain(length: int) -> list[tuple[int, int]]:
    nodes = random.Random(1).sample(range(length), length)
    return list(zip(nodes, nodes[1:], strict=False))


GRAPHS = {
    "nothing": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ascending chain": [(n, n + 1) for n in range(200)],
    "shuffled chain": make_shuffled_chain(200),
    "hub with the highest id": [(999, n) for n in range(100)],
    "sparse": [tuple(random.Random(n).sample(range(400), 2)) for n in range(220)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(spark, shape):
    groups: list[set[int]] = []
    for edge in GRAPHS[shape]:
        overlapping = [group for group in groups if group.intersection(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(GRAPHS[shape], "a int, b int")),
        expected,
    )


def test_lookup_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, value int")
    assert_same_rows(
        lookup(df, lookup_df, "key", "left"), [(None, 1), ("", 2), ("x", None)]
    )


def test_row_changes_use_null_safe_comparison(spark):
    before = spark.createDataFrame(
        [("same", None), ("set", None), ("cleared", 1), ("gone", None)],
        "id string, v int",
    )
    after = spark.createDataFrame(
        [("same", None), ("set", 1), ("cleared", None), ("new", None)],
        "id string, v int",
    )
    assert_same_rows(
        row_changes(before, after, ["id"]),
        [
            ("set", 1, "updated"),
            ("cleared", None, "updated"),
            ("new", None, "inserted"),
            ("gone", None, "deleted"),
        ],
    )


def test_summaries_return_rows_for_empty_input(spark):
    empty_df = spark.range(0)
    assert_same_rows(
        build_summary_rows(empty_df, [{"n": n, "rows": count("*")} for n in (1, 2)]),
        [(1, 0), (2, 0)],
    )
    max_df = empty_df.agg(F.max("id").alias("largest"))
    count_df = empty_df.agg(count("*").alias("rows"))
    assert_same_rows(concat_columns(max_df, count_df), [(None, 0)])
