from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallwatch.llm import near_duplicates, shingles
from stallwatch.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from stallwatch.llm.shingles import min_token_for_frequency, shingle_sets
from stallwatch.llm.signatures import Similarity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, words
from tests.support import assert_same_rows


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)}
        if tokens
        else set()
    )


def reference_groups(texts: list[str | None], similarity: Similarity) -> list[tuple]:
    sets = [reference_shingles(text, similarity.width) for text in texts]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            groups[i] != groups[j]
            and sets[i]
            and len(sets[i] & sets[j]) >= similarity.ratio * len(sets[i] | sets[j])
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(sets[n]), group) for n, group in enumerate(groups)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAéÉ \n\x0b\x1c\u00a0", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), width)]
    reference = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@pytest.mark.parametrize("combination", [1, 2, 3])
@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
def test_sets_at_threshold_share_a_signature_within_size_bounds(threshold, combination):
    rng = np.random.default_rng(1)
    similarity = Similarity(threshold=threshold, combination=combination)
    for union_size in [*range(1, 150), 1_000, 5_000]:
        frequencies = rng.choice([2, 40, 900], union_size, p=[0.05, 0.5, 0.45])
        tokens = min_token_for_frequency(frequencies) | rng.integers(
            0, 1 << 55, union_size
        )
        # Worst case: the sets differ in their rarest tokens, so those tokens fill the prefixes.
        tokens.sort()
        diff_size = int(union_size * (1 - similarity.ratio))
        side = np.append(
            rng.random(diff_size) < rng.random(), np.full(union_size - diff_size, -1)
        )
        sets = [tokens[side != other] for other in (0, 1)]
        signatures = [
            similarity.signatures(token_set, len(token_set)) for token_set in sets
        ]
        eligible = [
            set(hashes[max_sizes >= len(other)])
            for (hashes, max_sizes), other in zip(signatures, sets[::-1])
        ]
        assert eligible[0] & eligible[1], union_size
        assert len(signatures[0][0]) <= 12 * union_size / threshold**combination


def test_single_shared_token_is_a_signature_only_if_rare():
    def has_shared_signature(frequency: int) -> bool:
        sets = [
            min_token_for_frequency(frequency)
            + np.append(0, np.arange(start, start + 99))
            for start in (1, 1_000)
        ]
        return bool(
            set.intersection(
                *(set(Similarity().signatures(tokens, 100)[0]) for tokens in sets)
            )
        )

    assert has_shared_signature(2)
    assert not has_shared_signature(500)


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(frequent_from=3, combination=3),
        Similarity(width=1, threshold=0.6, frequent_from=4),
    ],
    ids=["default", "triples", "single words"],
)
def test_groups_match_all_pairs_reference(spark, similarity):
    rng = random.Random(2)
    passage = words(rng, 40)
    docs = [
        words(rng, length) + passage * rng.randrange(2)
        for length in (1, 3, 5, 8, 12, 30, 60, 120) * 4
    ]
    for _ in range(400):
        docs.append(apply_random_edits(rng, rng.choice(docs), rng.randrange(4)))
    texts = [
        rng.choice([str.upper, str.lower])(rng.choice([" ", "\n\t"]).join(doc))
        for doc in docs
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    assert_same_rows(
        near_duplicate_groups(make_docs_df(spark, texts), similarity),
        reference_groups(texts, similarity),
    )


def test_cross_group_pass_finds_edges_missed_by_pivots(spark, monkeypatch):
    rng = random.Random(3)
    original = words(rng, 60)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(60)]
    pairs_with_pivots = near_duplicates._pairs_with_pivots
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_pivots",
        lambda postings: pairs_with_pivots(postings).limit(5),
    )
    monkeypatch.setattr(near_duplicates, "_HOLDERS_PER_SHARE", 7)
    monkeypatch.setattr(shingles, "_HOT_FROM", 2)
    monkeypatch.setattr(shingles, "_MAX_HOT_SHINGLES", 30)
    assert_same_rows(
        near_duplicate_groups(make_docs_df(spark, texts)),
        reference_groups(texts, Similarity()),
    )


def test_jaccard_join_returns_each_edge_between_distinct_sets_once(spark, monkeypatch):
    rng = random.Random(5)
    originals = [words(rng, length) for length in (3, 30, 60, 120)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    sets = [reference_shingles(text, 5) for text in texts]
    classes = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    overlaps = [
        (i, j, len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in combinations(sorted({*classes}), 2)
    ]
    expected = [
        (i, j, overlap, overlap / union)
        for i, j, overlap, union in overlaps
        if 4 * overlap >= 3 * union > 0
    ]

    monkeypatch.setattr(near_duplicates, "_HOLDERS_PER_SHARE", 7)
    members_df, edges_df = jaccard_join(
        make_docs_df(spark, texts).withColumn("class_id", lit("clash"))
    )
    assert len(expected) > 500
    assert_same_rows(edges_df, expected)
    assert_same_rows(
        members_df, [(n, len(sets[n]), class_id) for n, class_id in enumerate(classes)]
    )


def test_jaccard_join_assigns_distinct_class_ids_despite_null_or_duplicate_doc_ids(
    spark,
):
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c d"), (5, None)]
    members_df, edges_df = jaccard_join(
        spark.createDataFrame(rows, "doc_id long, text string"), Similarity(width=1)
    )
    class_id_by_size = {row.n_shingles: row.class_id for row in members_df.collect()}
    assert len(set(class_id_by_size.values())) == 3
    assert_same_rows(
        edges_df, [(*sorted([class_id_by_size[3], class_id_by_size[4]]), 3, 0.75)]
    )


def test_hot_shingle_is_distributed_across_all_buckets(spark):
    docs = make_docs_df(
        spark, [f"all rights are hereby reserved {n}" for n in range(2_000)]
    ).toDF("node", "text")
    hot_shingles = spark.sparkContext.broadcast(shingles._hot_shingles(docs, 5))
    [buckets] = shingles._partition_shingles(
        5, 11, hot_shingles, docs.toArrow().combine_chunks().to_batches()
    )
    assert hot_shingles.value.tolist() == [2_000]
    assert max(map(len, buckets["hashes"])) < 1.2 * 4_000 / 11


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 75),
        make_text("b", 100),
        make_text("b", 74),
        make_text("c", 100_000),
        make_text("c", 74_999),
    ]
    actual = sorted(near_duplicate_groups(make_docs_df(spark, texts)).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5]


def test_large_group_is_merged_without_enumerating_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    verify_pairs = near_duplicates._verified
    pair_counts = []
    original = words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(2_000)] + [
        " ".join(original)
    ] * 2_000

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    assert near_duplicate_groups(make_docs_df(spark, texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (2, "C D"),
        (None, "a b"),
        (None, "e"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    extra_columns = {
        name: lit(name)
        for name in ("node", "row", "group", "is_ambiguous", "n_shingles")
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        extra_columns
    )
    expected = [
        (5, 1, 5),
        (5, 1, 5),
        (5, 1, 2),
        (2, 1, 2),
        (None, 1, 5),
        (None, 1, None),
        (8, 0, 8),
        (8, 0, 8),
    ]
    assert_same_rows(near_duplicate_groups(docs), [*expected, (9, 0, 9)])
    deduplicated_rows = [(5, "a b"), (2, "C D"), (None, "e"), (8, None), (9, "")]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, *extra_columns) for row in deduplicated_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_join(make_docs_df(spark, []))] == [[], []]
