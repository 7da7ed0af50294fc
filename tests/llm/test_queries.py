"""Validate queries on the sample corpus against reference SQL, the tokenizers library, or held-out labels."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from stallwatch import crosscheck
from stallwatch.llm import queries
from stallwatch.llm.tables import read_table
from tests.support import assert_same_rows


def read_sample_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query", [queries.exact_neighbours, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        assert_same_rows(
            query(spark, sample_dir),
            conn.sql(crosscheck.statement(query.__name__)).fetchall(),
        )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(read_sample_table(sample_dir, "documents"))
    )
    assert scored["held_out"].mean() == pytest.approx(0.25, abs=0.05)
    assert scored.query("held_out").eval("lang == lang_pred").mean() > 0.98


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample_dir, tmp_path, query, label
):
    scored = query(spark, sample_dir).toPandas()
    held_out = scored.merge(read_sample_table(sample_dir, "labels")).query("held_out")
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() > 0.85

    flipped_label = when(queries.in_fold(0, 5), 1 - col(label)).otherwise(col(label))
    read_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": lit("x"), "source": lit("x")}
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)).select("doc_id", "score"),
        zip(scored["doc_id"], scored["score"]),
    )


def test_token_digests_match_tokenizers_library(spark, tiny_dir, library_tokenizer):
    expected = []
    for doc in read_sample_table(tiny_dir, "documents").itertuples():
        ids = library_tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(queries.token_digests(spark, tiny_dir), expected)


def test_approximate_neighbours_meet_recall_target(spark, sample_dir):
    vectors = read_sample_table(sample_dir, "embeddings")
    matrix = pd.DataFrame(
        np.stack(vectors["embedding"]).astype(float), vectors["vec_id"]
    )
    query_vectors = matrix[matrix.index % 20 == 0].iterrows()
    expected = {
        (query, item)
        for query, vec in query_vectors
        for item in (matrix.drop(query) @ vec).nlargest(20).index
    }
    actual = (
        queries.approximate_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.9 * len(expected)


def test_source_mix_is_150_percent_of_corpus_size(spark, sample_dir):
    mixed = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .merge(read_sample_table(sample_dir, "documents"))
    )
    assert mixed["size"].tolist() == [
        len(text.encode().split()) for text in mixed["text"]
    ]
    assert mixed["taken"].sum() == pytest.approx(1.5 * mixed["size"].sum(), rel=0.01)
