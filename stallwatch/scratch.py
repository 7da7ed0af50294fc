"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result that feeds several branches of a plan is written once and read back. This avoids recomputing it per branch,
survives executor loss, and gives the optimizer accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stallwatch.folders import TemporaryFolder, Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_scratch_root(spark), label)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output folder, or a new scratch folder if none was given."""
    return chosen or create_scratch_folder(spark, "output").path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The result stays readable until the application ends."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so that long-running jobs do not accumulate them.

    The result is read with the ``reader`` session, which defaults to the session of ``rows``.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder, partition_by, reader)
    finally:
        folder.discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


class IterationCheckpointer:
    """Checkpoints each iteration's state, then deletes the previous checkpoint, which the new state may derive from."""

    def __init__(self, label: str):
        self._label = label
        self._current: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, create_scratch_folder(
            rows.sparkSession, self._label
        )
        checkpointed_df = _write_and_read(rows, self._current)
        if previous:
            previous.discard()
        return checkpointed_df


def _write_and_read(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    path = folder.path_of("rows")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
