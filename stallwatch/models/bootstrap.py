"""Bootstrap confidence interval for the rank correlation between lateness and review score."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from stallwatch.operators.combine import concat_columns
from stallwatch.reports.distribution import RANK_COLUMNS, spearman_correlation
from stallwatch.scratch import materialize

RESAMPLES = 4_000
CONFIDENCE = 0.95

_SEED = 7
_BLOCKS = 32
_DRAWS_IN_MEMORY = 4_000_000
_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlation_interval(
    ranks: DataFrame, n_resamples: int = RESAMPLES, confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute the Spearman correlation and its percentile bootstrap interval.

    ``ranks`` is the output of :func:`~stallwatch.reports.distribution.correlation_ranks`.

    A resample is fully described by its count of each distinct rank pair, and rounding limits these to about four
    million pairs. The pairs are hash-partitioned into blocks. Each resample's draws are allocated first across blocks,
    then across the pairs within each block's task. This is exact sampling with replacement, at a cost bounded by the
    number of distinct pairs rather than the number of sellers.
    """
    pairs = ranks.groupBy(*RANK_COLUMNS).count().toDF("x", "y", "sellers")
    pairs = materialize(
        pairs.withColumn("block", pmod(xxhash64("x", "y"), lit(_BLOCKS))), "rank-pairs"
    )
    block_sizes = dict(pairs.groupBy("block").agg(F.sum("sellers")).collect())

    resample = _block_resampler(
        np.array([block_sizes.get(block, 0) for block in range(_BLOCKS)]), n_resamples
    )
    schema = ", ".join(["resample bigint", *(f"{name} double" for name in _SUMS)])
    block_sums = pairs.groupBy("block").applyInPandas(resample, schema)
    sums = block_sums.groupBy("resample").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )

    tail = (1 - confidence) / 2
    bounds = percentile(_correlation_of_sums(), [tail, 1 - tail])
    return concat_columns(
        spearman_correlation(ranks),
        sums.agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high")),
    )


def _block_resampler(
    block_sizes: np.ndarray, n_resamples: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a grouped-map function that computes one block's partial :data:`_SUMS` for every resample."""

    def resample(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values(["x", "y"])
        block = int(pairs["block"].iloc[0])
        n_sellers = block_sizes.sum()
        # A shared seed gives every task the same allocation across blocks; each selects its own block's column.
        draws = np.random.default_rng(_SEED).multinomial(
            n_sellers, block_sizes / n_sellers, n_resamples
        )[:, block]

        x = pairs["x"].to_numpy(float)
        y = pairs["y"].to_numpy(float)
        terms = np.column_stack([np.ones_like(x), x, y, x * x, y * y, x * y])
        probabilities = pairs["sellers"].to_numpy() / block_sizes[block]
        rng = np.random.default_rng([_SEED, 1, block])
        batches = np.array_split(
            draws, 1 + n_resamples * len(pairs) // _DRAWS_IN_MEMORY
        )
        sums = np.vstack(
            [rng.multinomial(batch, probabilities) @ terms for batch in batches]
        )
        return pd.DataFrame(sums, columns=list(_SUMS)).assign(
            resample=np.arange(n_resamples)
        )

    return resample


def _correlation_of_sums() -> Column:
    """Compute a resample's correlation from its sums.

    The result is null if either rank has zero variance, which excludes the resample from the percentiles.
    """
    n, x, y, xx, yy, xy = map(col, _SUMS)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    r = try_divide(n * xy - x * y, sqrt(scaled_var_x * scaled_var_y))
    return when(
        (scaled_var_x > 0) & (scaled_var_y > 0), greatest(lit(-1.0), least(r, lit(1.0)))
    )
