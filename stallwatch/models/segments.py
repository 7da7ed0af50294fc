"""Seller clustering, independent of the tier rule so that segments can be compared with tiers."""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    row_number,
    sqrt,
    stddev_pop,
    when,
)

from stallwatch.functions.tiers import Thresholds
from stallwatch.operators.marts import has_enough_history
from stallwatch.scratch import materialize

NUM_SEGMENTS = 4

_SEED = 7
_SELLERS_PER_TASK = 50_000
_MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def segment_sellers(
    tiered_sellers: DataFrame, thresholds: Thresholds, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the sellers with enough history by lateness, score, cancellations and size, using k-means.

    Segments are numbered by ascending mean score. ``distance`` is a seller's distance from its segment's centroid, in
    standard deviations; a large value indicates an outlier.
    """
    feature_exprs = {
        "score": col("avg_review_score"),
        "lateness": col("late_delivery_rate"),
        "cancellations": col("cancellation_rate"),
        "size": log1p("total_revenue"),
    }
    feature_cols = list(feature_exprs)
    features = tiered_sellers.filter(has_enough_history(thresholds)).select(
        "seller_id",
        "risk_tier",
        *(expr.cast("double").alias(name) for name, expr in feature_exprs.items()),
    )
    clustered = _assign_clusters(
        materialize(features, "seller-points"), feature_cols, num_segments
    )

    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in feature_cols)
    )
    segments = centroids.withColumn(
        "segment", row_number().over(Window.orderBy(*centroids.columns[1:])) - 1
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in feature_cols)
    )
    return clustered.join(broadcast(segments), "cluster").select(
        "seller_id", "risk_tier", "segment", distance.alias("distance")
    )


def _assign_clusters(
    features: DataFrame, feature_cols: list[str], num_segments: int
) -> DataFrame:
    """Standardise the feature columns and add each row's k-means ``cluster``."""
    seller_count, means, stddevs = features.agg(
        count("*"),
        array(*map(avg, feature_cols)),
        array(*map(_stable_stddev, feature_cols)),
    ).first()
    if not seller_count:
        return features.withColumn("cluster", lit(0))
    standardised = features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(feature_cols, means, stddevs, strict=True)
        }
    )
    # Initialisation samples rows by position, so reproducible segments need deterministic partitioning and ordering.
    num_partitions = math.ceil(seller_count / _SELLERS_PER_TASK)
    training_df = standardised.repartition(
        num_partitions, "seller_id"
    ).sortWithinPartitions("seller_id")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    k_means = KMeans(
        k=num_segments,
        seed=_SEED,
        initSteps=num_segments,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    )
    model = k_means.fit(assembler.transform(training_df))
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("the segments were still moving after %d steps", _MAX_ITERATIONS)
    return model.transform(assembler.transform(standardised))


def _stable_stddev(axis: str) -> Column:
    """Return the population standard deviation, forced to 0 for a constant column to avoid floating-point noise."""
    return when(F.min(axis) < F.max(axis), stddev_pop(axis)).otherwise(0.0)
