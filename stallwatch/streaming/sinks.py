"""Streaming sinks. Each job's checkpoint is stored alongside its tables to keep them in sync."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from stallwatch.scratch import temporary
from stallwatch.sources.store import Store

log = logging.getLogger(__name__)

_SOURCE_FILES = "source_files"


def write_stream_to_store(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], object],
) -> DataStreamWriter:
    """Apply each micro-batch to the store in ``folder`` exactly once.

    The batch ID is committed atomically with the batch's writes. If the job stops after that commit but before Spark
    marks the batch complete, Spark replays the batch and the stored ID prevents it from being applied twice.

    ``process_batch`` receives a materialized batch, so it can read it repeatedly and Spark plans joins by actual size.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        # Materialize replayed batches too, since stateful operators only commit their state when evaluated.
        with temporary(batch_df, "batch", reader=spark) as materialized_df:
            if batch_id > store.notes.get("last_batch", -1):
                process_batch(store, materialized_df)
                store.publish(last_batch=batch_id)

    checkpoint_dir = (
        f"{folder}/_checkpoint/{Store(spark, folder).notes.get('generation', 0)}"
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )


def run_available_now(
    job: Callable[[], DataStreamWriter],
    folder: str,
    source_files: DataFrame,
    basis: str,
) -> Store:
    """Run a streaming job until it has processed all currently available data, and return its store.

    Spark tracks source files by path and would skip a rewritten file. The job therefore does a full refresh if any of
    the ``source_files`` has a new version, or if ``basis``, which identifies its other inputs, has changed.
    """
    store = Store(source_files.sparkSession, folder)
    if _SOURCE_FILES in store:
        tracked_files = source_files.join(
            store[_SOURCE_FILES].toDF("path", "known_version"), "path"
        )
        if (
            store.notes["basis"] != basis
            or not tracked_files.filter(
                col("version") != col("known_version")
            ).isEmpty()
        ):
            log.info("the input behind %s was replaced; starting over", folder)
            store.forget(*store)
            store.notes = {"generation": store.version}
    store.replace(_SOURCE_FILES, source_files)
    store.publish(basis=basis)
    job().trigger(availableNow=True).start().awaitTermination()
    return Store(store.spark, folder)
