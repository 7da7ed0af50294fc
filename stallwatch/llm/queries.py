"""Queries that run each operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from stallwatch.llm import bpe
from stallwatch.llm.approximate_search import build_index
from stallwatch.llm.exact_search import quantize, top_inner_products
from stallwatch.llm.language import identify_language, fit_language_profiles
from stallwatch.llm.mixing import Recipe, mix_sources, word_count
from stallwatch.llm.near_duplicates import near_duplicate_groups
from stallwatch.llm.quality import fit_quality_model, score_quality
from stallwatch.llm.tables import read_table
from stallwatch.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from stallwatch.scratch import materialize

TRAINING_MIX = Recipe(weights=(3, 1, 2), budget=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        *_prediction_columns(held_out, col("quality_score"), QUALITY_THRESHOLD),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on 80% of the labels.

    ``predicted`` uses a global threshold, while ``is_toxic`` uses the per-language ``threshold``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id", "lang", "toxicity"
    )
    scores = materialize(scores, "toxicity")
    flagged = flag_toxic(scores, calibrate_thresholds(scores, labels))
    return flagged.select(
        "doc_id",
        *_prediction_columns(held_out, col("toxicity"), DEFAULT_THRESHOLD),
        "threshold",
        "is_toxic",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix of 150% of the corpus, cycling source weights 3, 1, 2."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = mix_sources(materialize(sizes, "words"), TRAINING_MIX, col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.load()
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index for the approximate top 20 neighbours, by inner product, of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours, by inner product, of every 50th embedding after quantizing to multiples of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def _prediction_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
