"""Tests for exact and approximate maximum inner product search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stallwatch.llm import exact_search
from stallwatch.llm.approximate_search import (
    IndexSettings,
    Probe,
    VectorIndex,
    build_index,
)
from stallwatch.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    nearest_centroids,
)
from stallwatch.llm.exact_search import quantize, top_inner_products
from stallwatch.llm.vectors import prune_duplicate_vectors, packed_schema, ranked_hits
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.5, 0.5]),
    (2, [2.0, 0.0]),
    (4, [-1.0, 0.0]),
    (3, [-1.0, 0.0]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [None, 9.0]),
    (8, [math.nan, 9.0]),
    (9, [math.inf, 9.0]),
    (10, []),
    (11, [9.0, 9.0, 9.0]),
    (None, [9.0, 9.0]),
]


def table(spark, rows, element_type: str = "double"):
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    vectors = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors.withColumns(
        {name: lit("clash") for name in ("norm", "cell", "cells", "floor", "score")}
    )


def reference_search(matrix: np.ndarray, step: int, k: int) -> list[tuple]:
    hits = []
    for query in range(0, len(matrix), step):
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [
            item
            for item in np.argsort(-scores, kind="stable").tolist()
            if item != query
        ][:k]
        hits += [
            (query, rank, item, scores[item].item())
            for rank, item in enumerate(top_k, 1)
        ]
    return hits


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return clustered vectors with widely varying norms, one third of which are identical."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=3_000)] + rng.normal(
        0, 0.6, (3_000, 16)
    )
    vectors *= rng.lognormal(0, 0.4, (3_000, 1))
    vectors[::3] = 2 * vectors[0]
    return vectors


@pytest.fixture(scope="module")
def index(spark, matrix):
    return build_index(
        table(spark, matrix), IndexSettings(list_size=30, block_components=17 * 100)
    )


def test_exact_search_matches_brute_force_across_blocks(spark, matrix):
    vectors = table(spark, matrix)
    hits = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, block_components=16 * 200
    )
    assert_same_rows(hits, reference_search(matrix, 10, 5))


def test_integer_scores_are_exact_and_ties_break_by_smallest_id(spark):
    matrix = np.random.default_rng(2).uniform(-1, 1, (2_000, 4))
    vectors = quantize(table(spark, matrix), 2)
    hits = top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, 30, block_components=4 * 600
    )
    assert_same_rows(hits, reference_search(np.floor(2 * matrix).astype(int), 7, 30))


def test_integer_scores_beyond_double_precision(spark):
    vectors = table(
        spark,
        [(0, [10**9, 1]), (1, [10**9, 2]), (2, [10**9, 3]), (3, [10**18, 0])],
        "long",
    )
    hits = top_inner_products(vectors.filter("vec_id = 0"), vectors, 5)
    assert_same_rows(hits, [(0, 1, 2, 10**18 + 3), (0, 2, 1, 10**18 + 2)])


def test_score_bounds_prune_most_inner_products(matrix, monkeypatch):
    items = matrix[1::3]
    pair_counts = []
    pair_products = exact_search.pair_products

    def count_and_score(left, right, rows, columns):
        pair_counts.append(len(rows))
        return pair_products(left, right, rows, columns)

    monkeypatch.setattr(exact_search, "pair_products", count_and_score)
    monkeypatch.setattr(exact_search, "_ITEMS_AT_ONCE", 16)
    rows = pa.table(
        {
            "vec_id": range(len(items)),
            "embedding": list(items),
            "norm": np.linalg.norm(items, axis=1),
        }
    )
    queries = rows[:50].append_column("floor", pa.array([-math.inf] * 50))
    exact_search.search_block(3, np.linalg.svd(items).Vh.T, 11, queries, rows)
    assert sum(pair_counts) < 0.1 * 50 * len(items)
    assert len(pair_counts) < len(items) / 16


def test_excess_duplicate_vectors_are_pruned_before_shuffle(spark):
    duplicates = [(n, [1.0, 2.0]) for n in range(100)]
    pruned_df = prune_duplicate_vectors(
        table(spark, [*duplicates, *duplicates, (100, [2.0, 1.0])]), 3
    )
    assert (
        "Partial"
        in pruned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("WindowGroupLimit")[2]
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [0, 1, 2, 3, 100]


def test_query_hits_are_merged_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    blocks = [
        (query, [item, 9], [query * item, -1])
        for item in range(5)
        for query in range(20)
    ]
    hits = ranked_hits(spark.createDataFrame(blocks, packed_schema("long")), 2, "long")
    expected = [
        (query, rank, 5 - rank, query * (5 - rank))
        for query in range(1, 20)
        for rank in (1, 2)
    ]
    assert_same_rows(hits, [(0, 1, 0, 0), (0, 2, 1, 0), *expected])


def test_clusters_are_balanced_on_skewed_data():
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(0, 0.1, (3_000, 8)), rng.normal(5, 3, (1_000, 8))]
    ).astype(np.float32)
    nearest, _ = nearest_centroids(points, balanced_centroids(points, 40), 1)
    assert np.bincount(nearest.ravel()).max() < 1.5 * len(points) / 40


def test_graph_search_has_high_recall_and_reaches_all_centroids():
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(1_000, 12))
    points = rng.normal(size=(200, 12))
    centroids[:100] += 50
    graph = CentroidGraph.build(centroids)
    assert (
        graph.search(points, 5)[0] == nearest_centroids(points, centroids, 5)[0]
    ).mean() > 0.95
    assert sorted(graph.search(points[:1], 1_000)[0][0]) == list(range(1_000))


def test_all_vectors_are_indexed_and_boundary_vectors_are_replicated(index, matrix):
    replicas = [len(set(row.cells)) for row in index.vectors.collect()]
    assert (len(replicas), min(replicas)) == (len(matrix), 1)
    assert 1 < max(replicas) <= IndexSettings().replicas


def test_approximate_search_meets_recall_target_probing_a_subset_of_lists(
    spark, index, matrix
):
    queries = table(spark, matrix).filter("vec_id % 4 = 0")
    probe, _ = index.tune(queries, 10)
    assert probe.lists < len(index.router.graph.centroids) / 2
    hits = index.search(queries, 10, probe).collect()
    expected = {(query, item) for query, _, item, _ in reference_search(matrix, 4, 10)}
    assert len(hits) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in hits} & expected) >= 0.9 * len(
        expected
    )
    assert [row.score for row in hits] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in hits]
    )


def test_search_falls_back_to_full_scan_when_probed_lists_are_too_short(
    spark, index, matrix
):
    hits = index.search(
        table(spark, matrix).filter("vec_id % 1000 = 0"), 2_000, Probe(1, 1.0)
    )
    assert_same_rows(hits, reference_search(matrix, 1_000, 2_000))


def test_reloaded_index_returns_same_results(spark, index, matrix, tmp_path):
    loaded = VectorIndex.load(spark, index.save(str(tmp_path)))
    queries = table(spark, matrix).filter("vec_id % 100 = 0")
    probe = Probe(4, 1.2)
    assert loaded.router.settings == index.router.settings
    assert_same_rows(loaded.search(queries, 3, probe), index.search(queries, 3, probe))


def test_vectors_added_to_index_are_searchable(spark, tmp_path):
    empty = VectorIndex.load(spark, build_index(table(spark, [])).save(str(tmp_path)))
    extended = empty.extended(table(spark, EDGE_CASE_ROWS[:3])).extended(
        table(spark, EDGE_CASE_ROWS[3:])
    )
    assert_same_rows(
        extended.search(table(spark, EDGE_CASE_ROWS[:1]), 9),
        [(1, 1, 2, 2), (1, 2, 3, -1), (1, 3, 4, -1)],
    )


def test_handles_edge_case_rows(spark):
    vectors = table(spark, EDGE_CASE_ROWS, "float")
    queries = vectors.filter("vec_id = 1 OR vec_id > 5")
    expected_exact = [(1, 1, 2, 2), (1, 2, 5, 0), (1, 3, 3, -1), (1, 4, 4, -1)]
    assert_same_rows(top_inner_products(queries, vectors, 9), expected_exact)
    assert_same_rows(
        top_inner_products(quantize(queries, 1), quantize(vectors, 1), 9),
        expected_exact,
    )
    assert_same_rows(
        build_index(vectors).search(queries, 9),
        [(1, 1, 2, 2), (1, 2, 3, -1), (1, 3, 4, -1)],
    )


@pytest.mark.parametrize(("queries", "items"), [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_hits_without_queries_or_candidates(spark, queries, items):
    queries = table(spark, EDGE_CASE_ROWS[:queries])
    items = table(spark, EDGE_CASE_ROWS[:items])
    assert top_inner_products(queries, items, 3).collect() == []
    assert build_index(items).search(queries, 3).collect() == []
