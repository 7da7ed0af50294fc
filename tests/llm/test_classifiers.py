"""Tests for the toxicity CNN, the k-NN quality classifier and their training data sampling."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stallwatch.llm.convnet import ConvNet, NetworkSettings, train, word_buckets
from stallwatch.llm.examples import SampleLimit, binary_labels, sample_examples
from stallwatch.llm.quality import (
    QualityModel,
    latent_vectors,
    fit_quality_model,
    score_quality,
)
from stallwatch.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    column,
    insulting,
    make_docs_df,
    prose,
    words,
)
from tests.support import assert_same_rows


def make_labels_df(spark, label_col: str, labels):
    return spark.createDataFrame(
        list(enumerate(labels)), f"doc_id long, {label_col} int"
    )


def generate_spam(rng: random.Random) -> str:
    """Generate synthetic spam text."""
    tokens = words(rng, 40)
    return rng.choice(
        [" ".join([tokens[0]] * 40), "!! ".join(tokens).upper(), " | ".join(tokens)]
    )


@pytest.fixture(scope="module")
def network(spark):
    rng, labels = random.Random(1), [1, 0, 0, 0] * 75
    docs = make_docs_df(
        spark,
        [insulting(rng, 40) if label else prose(rng, 40) for label in labels]
        + EDGE_CASE_TEXTS,
    )
    return fit_toxicity_model(
        docs, make_labels_df(spark, "toxic", [*labels, 0, 1, None, 0, 0, 0, 0, 1])
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng, labels = random.Random(2), [0, 1, 1] * 60
    docs = make_docs_df(
        spark,
        [prose(rng, 40) if label else generate_spam(rng) for label in labels]
        + EDGE_CASE_TEXTS,
    )
    return fit_quality_model(
        docs, make_labels_df(spark, "quality", [*labels, 0, 1, None, 0, 0, 0, 0, 1])
    )


def test_sampling_deduplicates_texts_and_handles_conflicting_or_invalid_labels(spark):
    docs = spark.createDataFrame(
        [
            (1, "copy", 0),
            (2, "copy", 0),
            (3, "copy", 0),
            (4, "torn", 0),
            (4, "torn", 0),
            (5, "unsure", 0),
        ]
        + [(None, "no id", 0), (6, None, 0)],
        "doc_id long, text string, label int",
    )
    label_rows = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (5, 7),
        (None, 1),
        (6, 0),
        (99, 1),
    ]
    labels = binary_labels(
        spark.createDataFrame(label_rows, "doc_id long, toxic int"), "toxic"
    )
    texts, sampled_labels = sample_examples(docs, labels, SampleLimit())
    assert sorted(zip(texts.to_pylist(), sampled_labels)) == [
        ("", 0),
        ("copy", 0),
        ("torn", 1),
    ]


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs = make_docs_df(spark, [f"text {n:05}" for n in range(200)])
    labels = binary_labels(make_labels_df(spark, "toxic", [1] * 8 + [0] * 192), "toxic")
    size_limited_texts, _ = sample_examples(
        docs, labels, SampleLimit(rows=50, size=105)
    )
    assert len(size_limited_texts) == 10
    assert (
        sample_examples(docs.repartition(3), labels, SampleLimit(rows=10))[0]
        == size_limited_texts
    )
    assert (
        sorted(sample_examples(docs, labels, SampleLimit(rows=20), balanced=True)[1])
        == [0] * 10 + [1] * 8
    )


def test_gradients_match_finite_differences():
    texts = pa.array(["one two three four", "two five", "three"])
    labels = np.array([1.0, 0.0, 1.0])
    buckets, offsets = word_buckets(texts)
    unique_buckets = np.unique(buckets)
    network = ConvNet(
        unique_buckets,
        np.random.default_rng(0).random(len(unique_buckets)),
        NetworkSettings(filters_per_width=2),
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts)[0])).sum()

    for name, (rows, gradient) in network.gradients(
        np.split(network.rows_of(buckets), offsets[1:-1]), labels
    ).items():
        parameter = getattr(network, name)
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        initial_loss = compute_loss()
        parameter[rows] += step
        assert compute_loss() - initial_loss == pytest.approx(
            1e-3 * np.linalg.norm(gradient), rel=0.05
        ), name
        parameter[rows] -= step


def test_classifies_unseen_toxic_and_clean_texts(spark, network):
    rng, labels = random.Random(3), [True, False] * 50
    docs = make_docs_df(
        spark, [insulting(rng, 60) if label else prose(rng, 60) for label in labels]
    )
    assert [
        score >= 0.5 for score in column(score_toxicity(docs, network), "toxicity")
    ] == labels


def test_detects_toxicity_at_end_of_long_text_without_leaking_across_documents(
    spark, network
):
    long_text = prose(random.Random(4), 100_000)
    docs = make_docs_df(
        spark,
        [
            "kalo",
            "“GRUBWIT” snarkle!",
            "kalo",
            long_text,
            f"{long_text} grubwit snarkle",
        ],
    ).coalesce(1)
    scores = column(score_toxicity(docs, network), "toxicity")
    assert [score >= 0.5 for score in scores] == [False, True, False, False, True]
    assert scores[0] == scores[2]


def test_distinguishes_single_ambiguous_word_from_repeated_toxic_words():
    rng = random.Random(7)

    def generate_texts(toxic_counts: list[int]) -> pa.Array:
        segments_per_text = (
            [f"{prose(rng, 10)} {rng.choice(TOXIC_WORDS)}" for _ in range(count)]
            for count in toxic_counts
        )
        return pa.array(
            [
                " ".join([*segments, prose(rng, 40 - 10 * len(segments))])
                for segments in segments_per_text
            ]
        )

    toxic_counts = [0, 1, 2, 3] * 100
    network = train(
        generate_texts(toxic_counts),
        (np.array(toxic_counts) > 1).astype(float),
        NetworkSettings(),
    )
    [scores] = network.probabilities(generate_texts(toxic_counts))
    assert ((scores >= 0.5) == (np.array(toxic_counts) > 1)).mean() > 0.95


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.2),
        "jumpy": (0.7, 0.9),
        "sure": (0.0, 1.0),
        None: (0.6, 0.8),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1) * 3
    ] + [("rare", 0.3, 1)]
    scored_df = spark.createDataFrame(
        [(n, lang, score, "clash") for n, (lang, score, _) in enumerate(rows)],
        "doc_id long, lang string, toxicity double, threshold string",
    )
    thresholds = calibrate_thresholds(
        scored_df,
        make_labels_df(spark, "toxic", [row[2] for row in rows]),
        min_examples=3,
    )
    assert_same_rows(
        thresholds, [("shy", 0.2), ("jumpy", 0.71), ("sure", 0.5), (None, 0.61)]
    )
    assert column(flag_toxic(scored_df, thresholds), "is_toxic") == [
        False,
        True,
    ] * 12 + [False]


def test_classifies_unseen_spam_and_prose(spark, quality_model):
    rng, labels = random.Random(5), [True, False] * 50
    docs = make_docs_df(
        spark, [prose(rng, 50) if label else generate_spam(rng) for label in labels]
    )
    assert [
        score >= 0.5
        for score in column(score_quality(docs, quality_model), "quality_score")
    ] == labels


def test_knn_scores_match_brute_force_search(spark, quality_model):
    rng = random.Random(6)
    random_labels = np.array([rng.randrange(2) for _ in quality_model.labels], float)
    model = QualityModel(
        quality_model.projection, quality_model.examples, random_labels, neighbours=5
    )
    texts = [f"{prose(rng, 20)} {generate_spam(rng)}" for _ in range(300)]
    expected = []
    for vector in latent_vectors(pa.array(texts), model.projection):
        neighbours = sorted(zip(model.examples @ vector, random_labels))[-5:]
        expected.append(
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
        )
    assert column(
        score_quality(make_docs_df(spark, texts), model), "quality_score"
    ) == pytest.approx(expected)


def test_knn_vote_includes_all_tied_neighbours(quality_model):
    texts = pa.array(["kalo mitan"])
    duplicate_vectors = np.repeat(
        latent_vectors(texts, quality_model.projection), 4, axis=0
    )
    assert (
        QualityModel(
            quality_model.projection, duplicate_vectors, np.array([1.0, 0, 0, 0]), 1
        ).vote(texts)[0]
        == 0.25
    )


@pytest.mark.parametrize(
    ("score", "model", "name"),
    [
        (score_toxicity, "network", "toxicity"),
        (score_quality, "quality_model", "quality_score"),
    ],
)
def test_scores_edge_case_and_duplicate_rows(spark, request, score, model, name):
    model = request.getfixturevalue(model)
    docs = make_docs_df(spark, EDGE_CASE_TEXTS).withColumns(
        {name: lit("clash"), "label": lit(1)}
    )
    scored_df = score(docs.union(docs), model)
    scores = column(scored_df, name)
    assert scored_df.columns == docs.columns
    assert scores[::2] == scores[1::2]
    assert scores[:6] == [0] * 6
    assert all(0 <= value <= 1 for value in scores)
    assert score(docs.limit(0), model).collect() == []


def test_empty_training_set_yields_non_toxic_and_neutral_quality_scores(spark):
    docs = make_docs_df(spark, ["kalo grubwit"])
    assert (
        score_toxicity(
            docs, fit_toxicity_model(docs, make_labels_df(spark, "toxic", []))
        )
        .first()
        .toxicity
        < 0.5
    )
    assert (
        score_quality(
            docs,
            fit_quality_model(docs.limit(0), make_labels_df(spark, "quality", [1])),
        ).first()[2]
        == 0.5
    )
