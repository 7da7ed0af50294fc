"""Streaming aggregation of review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stallwatch.operators.staging import stage_reviews
from stallwatch.streaming.sinks import write_stream_to_store

REVIEW_SCORES = "review_scores"


def keep_review_scores(reviews: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain each order's mean review score, upserting the orders affected by each micro-batch.

    Runs the batch aggregation as a stateful streaming aggregation. The state holds an exact sum and two counts per
    order and never expires, since a review can arrive at any time. The number of state partitions is fixed by
    ``spark.sql.shuffle.partitions`` when the job first starts.
    """
    scores_df = stage_reviews(
        reviews, F.max("review_answer_timestamp").alias("last_answered_at")
    )
    return write_stream_to_store(
        scores_df,
        folder,
        lambda store, batch_df: store.upsert(REVIEW_SCORES, batch_df, ["order_id"]),
    )
