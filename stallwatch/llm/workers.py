"""Utilities for running NumPy and Arrow code on bounded-size slices in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from stallwatch.executors import ship_library

SLICE_SIZE = 1 << 20
SLICE_ROWS = 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def slices(
    values: pa.Array, max_size: int = SLICE_SIZE, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows and ``max_size`` bytes (for text) or elements (for lists).

    An oversized value gets its own slice. Structs are measured by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the workers."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], tuple],
    output_ddl: str,
    max_size: int = SLICE_SIZE,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to each slice of ``input_col``.

    ``func`` must return one array per output column. Only ``input_col`` is sent to Python. The function is broadcast,
    so if it is a bound method of a model, the model is sent to each worker only once.
    """
    _prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slices(values, max_size, max_rows):
                yield pa.StructArray.from_arrays(
                    broadcast_func.value(values[chunk]), schema.names
                )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result.
    computed = df.withColumn(schema.names[0], compute.asNondeterministic()(input_col))
    return computed.withColumns(
        {name: col(schema.names[0])[name] for name in schema.names}
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and lower the Arrow batch size unless the user has configured it.

    Each batch is buffered several times off-heap, so the 64 MB default costs hundreds of MB per task.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
