from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from stallwatch.llm.tables import read_table
from stallwatch.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, insulting, prose
from tests.support import assert_same_rows, measure_shuffle_bytes

CLEAN = range(120)
TOXIC = range(120, 180)
NEAR_COPY = 200
UNLABELLED_LANGUAGE = 201
ODD = range(300, 307)
EXTRA_COLUMNS = ("doc", "lang_score", "toxicity", "threshold", "node", "size", "copies")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    langs = list(SYLLABLES)
    rows = [
        (n, (prose if n in CLEAN else insulting)(rng, 60, langs[n % 3]), langs[n % 3])
        for n in (*CLEAN, *TOXIC)
    ]
    rows += [
        rows[1],
        (NEAR_COPY, f"{rows[0][1]} kalo", "aa"),
        (UNLABELLED_LANGUAGE, prose(rng, 2_000, "cc"), None),
    ]
    rows += [(n, text, None) for n, text in zip(ODD, EDGE_CASE_TEXTS, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("source", when(col("doc_id") % 2 == 0, "even"))
    docs.withColumns({name: lit(name) for name in EXTRA_COLUMNS}).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC) if n % 5]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> dict[str, list]:
    docs = read_table(spark, corpus_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_each_filter_removes_only_expected_documents(outputs):
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert ids_by_stage["language_id"] == sorted(
        [*CLEAN, 1, *TOXIC, NEAR_COPY, UNLABELLED_LANGUAGE]
    )
    assert ids_by_stage["toxicity"] == sorted(
        [*CLEAN, 1, NEAR_COPY, UNLABELLED_LANGUAGE]
    )
    assert ids_by_stage["near_duplicates"] == [*CLEAN, UNLABELLED_LANGUAGE]
    assert [
        row.lang
        for row in outputs["near_duplicates"]
        if row.doc_id == UNLABELLED_LANGUAGE
    ] == ["cc"]


def test_bpe_stage_tokenizes_mixing_output(outputs, library_tokenizer):
    before, after = (
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("near_duplicates", "mixing")
    )
    assert after == pytest.approx(1.5 * before, abs=1_100)
    expected = [
        (row.doc_id, library_tokenizer.encode(row.text).ids, True)
        for row in outputs["mixing"]
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.is_lossless) for row in outputs["bpe"]],
        expected,
    )


def test_extra_columns_pass_through_every_stage(outputs):
    assert {
        tuple(row[name] for name in EXTRA_COLUMNS)
        for rows in outputs.values()
        for row in rows
    } == {EXTRA_COLUMNS}


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus_dir, outputs):
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), outputs["bpe"])


def test_toxicity_stage_does_not_shuffle_corpus_when_labels_exceed_broadcast_threshold(
    spark, corpus_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(2)
    rows = [(n, prose(rng, 400, "aa"), "aa") for n in range(1_000, 2_000)]
    unlabelled_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = (
        read_table(spark, corpus_dir, "documents")
        .select(*unlabelled_df.columns)
        .union(unlabelled_df)
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: materialize(
            corpus_pipeline.drop_toxic(spark, docs, corpus_dir), "stage"
        ),
    )
    assert 0 < shuffle_bytes < sum(len(text) for _, text, _ in rows) / 10


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert (
        stage(
            spark, read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 0),
        ("toxicity", 2),
        ("near_duplicates", 1),
        ("mixing", 0),
        ("bpe", 2),
    ],
)
def test_handles_all_null_rows(spark, corpus_dir, name, kept):
    schema = read_table(spark, corpus_dir, "documents").schema
    nulls_df = spark.createDataFrame([(None,) * len(schema)] * 2, schema)
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, nulls_df, corpus_dir).collect())
        == kept
    )
