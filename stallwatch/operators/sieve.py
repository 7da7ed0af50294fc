"""Prefiltering a large table by key with a Bloom filter, to avoid shuffling non-matching rows.

A key set too large to broadcast still fits in a Bloom filter of bounded size, which rules out rows on the map side. As
the filter fills up, more false positives reach the exact join, but there are never false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words; only nonzero words are broadcast. Five million keys give about 2% false positives.
_WORDS = 1 << 20


class PrefilterResult(NamedTuple):
    """A disjoint split of a table: ``candidates`` includes every row that matches a key, and ``others`` is the rest."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> PrefilterResult:
    """Split ``df`` by whether each row may match a row of ``keys`` on all key columns. Matching is null-safe."""
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_idx = pmod(key_hash, lit(_WORDS))
    mask = lit(0)
    for shift in (40, 46, 52):
        bit_idx = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bloom_filter = broadcast(
        keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return PrefilterResult(
        df.join(bloom_filter, might_match, "left_semi"),
        df.join(bloom_filter, might_match, "left_anti"),
    )
