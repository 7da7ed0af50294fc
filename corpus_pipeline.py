"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is checkpointed to
Parquet, so executor loss never recomputes an earlier stage. Every stage except the last preserves its input columns,
including any extra ones, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size, struct

from stallwatch.llm import bpe
from stallwatch.llm.language import identify_language, fit_language_profiles
from stallwatch.llm.mixing import mix_sources, repeat_copies
from stallwatch.llm.near_duplicates import drop_near_duplicates
from stallwatch.llm.queries import TRAINING_MIX
from stallwatch.llm.tables import read_table
from stallwatch.llm.text import sanitize_text
from stallwatch.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from stallwatch.scratch import IterationCheckpointer

# Unrelated profiles have a cosine similarity of 0 +/- 0.022, so text scoring below this matches no fitted language.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language matches ``lang``, filling a null ``lang`` with the prediction.

    Drops text that is null, has no letters, matches no language, or scores higher for a language other than its label
    (e.g. mislabelled or mixed-language text). If ``lang`` is always null, no profile is fitted and all rows are dropped.
    """
    predictions = identify_language(
        _nest_input_row(docs, "text"), fit_language_profiles(docs)
    )
    lang = coalesce("doc.lang", "lang_pred")
    matched_docs = predictions.filter(
        (col("lang_score") >= MIN_LANGUAGE_SCORE) & (col("lang_pred") == lang)
    )
    return matched_docs.select(col("doc").withField("lang", lang).alias("doc")).select(
        "doc.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Text that is null or has no words is kept."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_toxicity_model(docs, labels)
    # Score before joining to the labels: selecting the labelled texts first would shuffle the whole corpus.
    thresholds = calibrate_thresholds(score_toxicity(docs, model), labels)
    flagged = flag_toxic(
        score_toxicity(_nest_input_row(docs, "lang", "text"), model), thresholds
    )
    return flagged.filter(~col("is_toxic")).select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix, dropping those with no words."""
    return repeat_copies(
        mix_sources(_nest_input_row(docs, "doc_id", "source", "text"), TRAINING_MIX)
    ).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` (empty if null) with ``token_ids``, ``n_tokens`` and the round-trip check ``is_lossless``."""
    encoded = bpe.round_trip(docs, bpe.Tokenizer.load())
    token_stats = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == sanitize_text(),
    }
    return encoded.withColumns(token_stats).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's checkpoint is released once the next one has been written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("stage")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def _nest_input_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and nest the full row in a ``doc`` struct so output columns cannot overwrite it."""
    return docs.select(*required_cols, struct("*").alias("doc"))
