from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from stallwatch.llm import mixing
from stallwatch.llm.mixing import Recipe, mix_sources, repeat_copies
from tests.support import assert_same_rows, get_executed_plan

RECIPE = Recipe(weights=(3, 1, 2), budget=1.5)
SIZES_SCHEMA = "doc_id long, source string, words long"


def reference_targets(
    sizes: dict[str | None, int], recipe: Recipe
) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: recipe.weights[n % len(recipe.weights)]
        for n, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = recipe.budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * w / uncapped_weight
            for source, w in weights.items()
            if source not in capped
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > recipe.max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: recipe.max_epochs * sizes[source] for source in over_cap}


def group_rows_by_source(mixed_df) -> dict[str | None, list]:
    rows = defaultdict(list)
    for row in mixed_df.collect():
        rows[row.source].append(row)
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [
        "B",
        "a",
        "a",
        "a",
        "",
        "ｚ",
        "ｚ",
        "\U0001f600",
        None,
        None,
        None,
    ]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1))) for n in range(6_000)
    ]
    return spark.createDataFrame([*rows, (6_000, "wordless", 0)], SIZES_SCHEMA)


@pytest.mark.parametrize("budget", [0.2, 1.5, 3.0])
def test_sources_meet_targets_within_half_a_document(corpus, budget):
    recipe = replace(RECIPE, budget=budget)
    grouped = group_rows_by_source(mix_sources(corpus, recipe, col("words")))
    targets = reference_targets(
        {source: sum(row.words for row in rows) for source, rows in grouped.items()},
        recipe,
    )
    for source, rows in grouped.items():
        assert rows[0].source_size == sum(row.words for row in rows)
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.words for row in rows) / 2
        )
        assert all(
            row.copies - row.target // row.source_size in (0, 1)
            for row in rows
            if row.words
        )
        assert max(row.copies for row in rows) <= 2


def test_mix_depends_on_seed_but_not_partitioning(corpus, monkeypatch):
    def get_copy_counts(df, recipe=RECIPE):
        return sorted(
            mix_sources(df, recipe, col("words")).select("doc_id", "copies").collect()
        )

    expected = get_copy_counts(corpus)
    assert get_copy_counts(corpus, replace(RECIPE, seed=1)) != expected
    # With a single range, each source is ranked in one plain sort.
    monkeypatch.setattr(mixing, "_RANK_RANGES", 1)
    assert get_copy_counts(corpus.repartition(5)) == expected


def test_fixed_size_sample_matches_inclusion_probabilities(spark):
    docs = spark.createDataFrame(
        [(n, "a", (1, 3)[n % 2]) for n in range(8_000)], SIZES_SCHEMA
    )
    recipe = Recipe({"a": 1}, budget=0.5, length_bias=1, fixed_size="documents")
    short, long = (
        mix_sources(docs, recipe, col("words"))
        .groupBy("words")
        .sum("copies")
        .orderBy("words")
        .collect()
    )
    assert short[1] + long[1] == 0.2 * 4_000 + 0.6 * 4_000
    assert short[1] / 4_000 == pytest.approx(0.2, abs=0.02)


def test_document_with_inclusion_probability_one_is_always_sampled(spark):
    docs = spark.createDataFrame(
        [(0, "a", 100), *((n, "a", 1) for n in range(1, 101))], SIZES_SCHEMA
    )
    rows = sorted(mix_sources(docs, Recipe([1], budget=0.75), col("words")).collect())
    assert (rows[0].copies, sum(row.taken for row in rows)) == (1, 150)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", "one\ttwo\u00a0too "),
        (1, "a", "one\ttwo\u00a0too "),
        (None, None, "w " * 50_000),
    ]
    rows += [(2, "a", None), (3, "a", " "), (4, "unlisted", "word")]
    extra_columns = {
        "target": lit("clash"),
        "size": lit(-1),
        "weight": lit(7),
        "rank": lit(8),
    }
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).withColumns(extra_columns)
    mixed_df = mix_sources(docs, Recipe({"a": 1, None: 1}, budget=5))
    expected = [
        (1, 2, 2),
        (1, 2, 2),
        (None, 50_000, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 0),
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "size", "copies", "weight", "rank"),
        [(*row, 7, 8) for row in expected],
    )
    assert_same_rows(
        repeat_copies(mixed_df).select("doc_id", "copy"),
        [(1, 1), (1, 2)] * 2 + [(None, 1), (None, 2)],
    )
    assert "EvalPython" not in get_executed_plan(mixed_df)
    assert mix_sources(docs.limit(0), RECIPE).collect() == []
