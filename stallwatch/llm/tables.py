"""Read the input tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
