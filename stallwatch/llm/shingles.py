"""Build word shingle sets and find the shingles shared between documents.

Shingles are 64-bit hashes. Nearly all occur only once in a corpus, and identifying those is the only step of a
similarity join that shuffles every shingle. They are packed into one array per task and bucket, at about nine bytes
each; one row per shingle would take several times the space and time.

A shingle that occurs in a large fraction of documents would skew its bucket. These hot shingles are counted up front
and salted across all buckets. Frequencies are only used to order tokens, so their counts can be approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from stallwatch.llm.text import Words, concat_bytes, mix64, sanitize_text
from stallwatch.llm.workers import (
    Batches,
    as_lists,
    map_batches,
    lengths_to_offsets,
    run_offsets,
    slices,
    with_computed_columns,
)

# A token is a shingle hash with its top bits replaced by the log frequency, so tokens sort rarest first.
_HASH_BITS = 55
_STEPS_PER_DOUBLING = 6

_SHINGLES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64
_TEXT_BYTES_PER_SLICE = 6 << 20
_HOT_FROM = 1_000
_MAX_HOT_SHINGLES = 1 << 19

_PACKED_SCHEMA = "bucket int, node_steps array<long>, hashes array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingles. Words are split on ASCII whitespace and only A-Z is lowercased.

    A text with fewer than ``width`` words produces one shingle of all its words. A text without words produces none.
    """
    for chunk in slices(texts):
        data, offsets = concat_bytes(pc.ascii_lower(texts[chunk]))
        words = Words.find(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        hashes = words.hashes()
        ngram_hashes = [hashes]
        for shift in range(1, width):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + hashes[shift:])
        for start, stop in pairwise(words.offsets):
            length = max(min(width, stop - start), 1)
            sorted_shingles = np.sort(
                ngram_hashes[length - 1][start : stop - length + 1]
            )
            yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


def with_set_summaries(docs: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` and ``set_digest``, a 128-bit hash of the shingle set."""
    return with_computed_columns(
        docs,
        sanitize_text(),
        partial(_summarize, width),
        "n_shingles long, set_digest binary",
    )


def shared_tokens(
    nodes: DataFrame, wanted: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Add to each (``node``, ``size``) row of ``wanted`` the sorted ``tokens`` of shingles shared with other ``nodes``.

    Nodes with no shared shingles are dropped. Tasks deduplicate texts by keeping the lowest node, so ``wanted`` must
    identify each set by its lowest node. The bucket count scales with ``total_shingles`` so each bucket fits in memory.
    """
    buckets = _next_prime(max(_MIN_BUCKETS, total_shingles // _SHINGLES_PER_BUCKET))
    texts = nodes.select("node", sanitize_text().alias("text"))
    hot = nodes.sparkSession.sparkContext.broadcast(_hot_shingles(texts, width))
    by_shingle = map_batches(
        texts, partial(_partition_shingles, width, buckets, hot), _PACKED_SCHEMA
    )
    by_node = by_shingle.groupBy("bucket").applyInArrow(
        lambda packed: _partition_shared_tokens(packed, buckets, hot), _PACKED_SCHEMA
    )
    wanted = wanted.withColumn("bucket", pmod("node", lit(buckets)).cast("int"))
    cogrouped = by_node.groupBy("bucket").cogroup(wanted.groupBy("bucket"))
    return cogrouped.applyInArrow(
        _gather_tokens, "node long, size int, tokens array<long>"
    )


def min_token_for_frequency(frequency: np.ndarray | int) -> np.ndarray:
    """Return the smallest possible token for a shingle with the given document frequency."""
    return (_STEPS_PER_DOUBLING * np.log2(frequency)).astype(np.int64) << _HASH_BITS


def _summarize(width: int, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    sets = list(shingle_sets(texts, width))
    return pa.array(map(len, sets), pa.int64()), pa.array(
        map(xxhash.xxh3_128_digest, sets), pa.binary()
    )


def _distinct_sets(
    width: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of nodes and shingle hashes for each chunk, deduplicating texts within the chunk."""
    for batch in batches:
        for chunk in slices(batch["text"], _TEXT_BYTES_PER_SLICE, len(batch)):
            distinct = (
                pa.table(batch[chunk])
                .group_by("text", use_threads=False)
                .aggregate([("node", "min")])
            )
            sets = list(shingle_sets(distinct["text"].combine_chunks(), width))
            yield np.repeat(
                distinct["node_min"].to_numpy(), list(map(len, sets))
            ), np.concatenate(sets).view(np.int64)


def _hot_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Return approximate counts of the most frequent shingles, counting only the chunks in which they repeat."""

    def count_repeats(batches: Batches) -> Batches:
        for _, hashes in _distinct_sets(width, batches):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"hash": unique_hashes[counts > 1], "repeats": counts[counts > 1]}
            )

    partial_counts = map_batches(texts, count_repeats, "hash long, repeats long")
    hot = (
        partial_counts.groupBy("hash")
        .agg(F.sum("repeats").alias("repeats"))
        .where(col("repeats") >= _HOT_FROM)
    )
    top_shingles = (
        hot.orderBy(desc("repeats"), "hash").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    return pd.Series(
        top_shingles["repeats"].to_numpy(), top_shingles["hash"].to_numpy()
    )


def _partition_shingles(
    width: int, buckets: int, hot: Broadcast[pd.Series], batches: Batches
) -> Batches:
    for nodes, hashes in _distinct_sets(width, batches):
        salts = nodes * (hot.value.index.get_indexer(hashes) >= 0)
        yield _pack((hashes + salts) % buckets, nodes, hashes)


def _partition_shared_tokens(
    packed: pa.Table, buckets: int, hot: Broadcast[pd.Series]
) -> pa.Table:
    nodes, hashes = _unpack(packed)
    order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[order]))
    frequencies = np.empty(len(hashes), np.int64)
    frequencies[order] = np.repeat(counts, counts)
    hot_indices = hot.value.index.get_indexer(hashes)
    frequencies[hot_indices >= 0] = hot.value.to_numpy()[hot_indices[hot_indices >= 0]]
    shared_indices = np.flatnonzero(frequencies > 1)
    tokens = (
        min_token_for_frequency(frequencies[shared_indices])
        | hashes[shared_indices] & (1 << _HASH_BITS) - 1
    )
    return pa.table(
        _pack(nodes[shared_indices] % buckets, nodes[shared_indices], tokens)
    )


def _gather_tokens(packed: pa.Table, wanted: pa.Table) -> pa.Table:
    nodes, tokens = _unpack(packed)
    order = np.lexsort((tokens, nodes))
    offsets = run_offsets(nodes[order])
    node_indices = pc.index_in(wanted["node"], pa.array(nodes[order[offsets[:-1]]]))
    node_tokens = pc.take(as_lists(offsets, tokens[order]), node_indices)
    return (
        wanted.select(["node", "size"]).append_column("tokens", node_tokens).drop_null()
    )


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime bucket count spreads evenly spaced ids across all buckets."""
    return next(
        n
        for n in count(minimum)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def _pack(buckets: np.ndarray, nodes: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Pack nodes and hashes into one row per bucket. Nodes are delta-encoded so they compress well in the shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, nodes = buckets[order], nodes[order]
    offsets = run_offsets(buckets)
    deltas = np.diff(nodes, prepend=0)
    deltas[offsets[:-1]] = nodes[offsets[:-1]]
    columns = [
        buckets[offsets[:-1]].astype(np.int32),
        as_lists(offsets, deltas),
        as_lists(offsets, hashes[order]),
    ]
    return pa.record_batch(columns, ["bucket", "node_steps", "hashes"])


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(packed["node_steps"]).to_numpy()
    prefix_sums = lengths_to_offsets(pc.list_flatten(packed["node_steps"]).to_numpy())
    nodes = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return nodes, pc.list_flatten(packed["hashes"]).to_numpy()
