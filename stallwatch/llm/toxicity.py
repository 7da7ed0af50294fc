"""Toxicity scoring with a convolutional network and per-language decision thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from stallwatch.llm.convnet import ConvNet, NetworkSettings, train
from stallwatch.llm.examples import SampleLimit, binary_labels, sample_examples
from stallwatch.llm.text import sanitize_text
from stallwatch.llm.workers import with_computed_columns
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    settings: NetworkSettings = NetworkSettings(),
) -> ConvNet:
    """Train the network to predict ``labels.toxic`` from full texts, sampling up to half of ``limit`` per class.

    Null labels and labels with no matching document are ignored. With no training examples, no text scores as toxic.
    """
    return train(
        *sample_examples(docs, binary_labels(labels, "toxic"), limit, balanced=True),
        settings,
    )


def score_toxicity(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the full ``text``. Nulls and texts with no words score 0."""
    return with_computed_columns(
        docs,
        sanitize_text(),
        network.probabilities,
        "toxicity double",
        max_size=1 << 17,
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Find the ``threshold`` per ``lang``, in steps of 0.01, that minimizes errors over all its labelled documents.

    Model confidence varies by language, so a global threshold would be too lenient where confidence is low. Ties go to
    the threshold closest to the default, then to the lower one. A null language forms its own group, and languages with
    fewer than ``min_examples`` in either class are omitted. The search uses only a score histogram per language.
    """
    labelled = lookup(
        scored.select("doc_id", "lang", "toxicity"),
        binary_labels(labels, "toxic"),
        "doc_id",
    )
    histogram = labelled.groupBy(
        "lang", floor(col("toxicity") * _THRESHOLD_STEPS).alias("bin")
    ).agg(
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    )
    lang_window = Window.partitionBy("lang")
    minority_count = least(
        F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
    )
    eligible = histogram.withColumn("examples", minority_count).filter(
        col("examples") >= min_examples
    )
    candidates = eligible.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    misclassified = when(col("bin") >= col("step"), col("clean")).otherwise(
        col("toxic")
    )
    errors = candidates.groupBy("lang", "step").agg(
        F.sum(misclassified).alias("errors")
    )
    sort_key = struct(
        "errors", F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "step"
    )
    thresholds = errors.groupBy("lang").agg(
        (min_by("step", sort_key) / _THRESHOLD_STEPS).alias("threshold")
    )
    return materialize(thresholds, "thresholds")


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and set ``is_toxic`` for scores at or above it."""
    joined = lookup(scored.drop("threshold"), broadcast(thresholds), "lang", "left")
    with_threshold = joined.withColumn(
        "threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD))
    )
    return with_threshold.withColumn("is_toxic", col("toxicity") >= col("threshold"))
