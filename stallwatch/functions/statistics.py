"""Statistical aggregates whose intermediate state stays small regardless of row count."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    hll_sketch_agg,
    percentile,
    signum,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def pearson(x: str, y: str) -> Column:
    """Aggregate function: return the Pearson correlation, or null if a column is constant (where ``corr`` raises)."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def quartiles(column: str, decimal_type: DecimalType) -> list[Column]:
    """Aggregate function: return the three interpolated quartiles of a decimal column, exact and unrounded.

    Spark keeps one counter per distinct value, so this suits rounded scores (401 values) and rates (10,001).
    Scaling the values to integers makes quartile interpolation exact in floating point.
    """
    scaled_value = (col(column) * 10**decimal_type.scale).cast("bigint")
    scaled_quartiles = percentile(scaled_value, [0.25, 0.5, 0.75]).cast(
        "array<decimal(18,2)>"
    )
    return [
        scaled_quartiles[index] * Decimal(1).scaleb(-decimal_type.scale)
        for index in range(3)
    ]


def distinct_sketch(key: str) -> Column:
    """Aggregate function: return a mergeable HyperLogLog sketch of the non-null keys.

    Keys are hashed first to support any data type and to count empty strings, which the sketch would otherwise skip.
    """
    return hll_sketch_agg(when(col(key).isNotNull(), xxhash64(key)), SKETCH_PRECISION)
