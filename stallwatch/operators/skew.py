"""Detection and mitigation of data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_BUCKETS = 16_384

# How far the largest bucket may exceed the mean: a fixed row count that any task can handle, plus a margin for random
# variation, which grows with the square root of the mean. For a trillion rows the total is about 400,000.
_SKEW_TOLERANCE_ROWS = 10_000
_SKEW_TOLERANCE_STDDEVS = 50


def is_evenly_spread(df: DataFrame, key_col: str) -> bool:
    """Check whether every value of ``key_col`` has few enough rows to be processed by one task.

    A hot key raises its hash bucket's count above the others by its own row count. Counting a fixed number of buckets
    therefore checks all keys with a single-column scan and minimal shuffle.
    """
    bucket_counts = df.groupBy(pmod(xxhash64(key_col), lit(_HASH_BUCKETS))).count()
    [(max_count, mean)] = bucket_counts.agg(
        F.max("count"), F.sum("count") / _HASH_BUCKETS
    ).collect()
    return (
        not max_count
        or max_count - mean
        <= _SKEW_TOLERANCE_ROWS + _SKEW_TOLERANCE_STDDEVS * math.sqrt(mean)
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with null-safe equality, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if the join shuffles both sides itself and nothing downstream
    relies on its partitioning. A plain join next to an aggregate on the same key fails both conditions. A null-safe
    join hashes on its own derived expressions, so it always meets them. A side that turns out small is still broadcast.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
