"""Helpers for building small result tables without cross joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, first, inline, lit, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
        )
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Column names must be unique across the inputs."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def build_summary_rows(
    source: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build one result row per spec, a mapping from column names to aggregates or constants.

    The source is read once, and every row is returned even if the source is empty.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return source.agg(array(*structs).alias("rows")).select(inline("rows"))
