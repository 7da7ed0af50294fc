"""Prefix-filter signatures for set similarity joins: single rare tokens and combinations of frequent tokens.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Any two similar sets share a signature.
Tokens are sorted by ascending frequency. If a matching set can miss at most ``slack`` of them, the first ``slack + 1``
must include a shared token. This filter is only selective for rare tokens, so frequent tokens are partitioned into
classes and indexed as k-combinations within each class. Two sets can then share up to k - 1 tokens per class without
sharing a signature, so the prefix is extended by that amount.

Larger sets use more classes, which keeps the number of combinations linear in the set size. A pair is matched using
the class count of its smaller set.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from stallwatch.llm.shingles import min_token_for_frequency
from stallwatch.llm.text import mix64
from stallwatch.llm.workers import (
    Batches,
    lengths_to_offsets,
    positions_in_runs,
    run_offsets,
    slices,
)

POSTINGS_SCHEMA = "signature long, node long, size int, reach int"


@dataclass(frozen=True)
class Similarity:
    """Text similarity and indexing settings. Only ``width`` and ``threshold`` affect results.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two texts to match.
        frequent_from: Minimum document frequency for a shingle to be indexed in combinations.
        combination: Number of tokens per combination.
    """

    width: int = 5
    threshold: float = 0.75
    frequent_from: int = 16
    combination: int = 2

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.frequent_from, self.combination) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings at least 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def postings(self, batches: Batches) -> Batches:
        """Convert rows of ``node``, ``size`` and shared ``tokens`` to ``POSTINGS_SCHEMA`` rows."""
        for batch in batches:
            for chunk in slices(batch["tokens"]):
                nodes, sizes, tokens = (
                    column.to_numpy(zero_copy_only=False) for column in batch[chunk]
                )
                signatures, reaches = zip(
                    *map(self.signatures, tokens, sizes.tolist()), strict=True
                )
                counts = list(map(len, signatures))
                columns = {
                    "signature": np.concatenate(signatures),
                    "node": np.repeat(nodes, counts),
                }
                yield pa.record_batch(
                    columns
                    | {
                        "size": np.repeat(sizes, counts),
                        "reach": np.concatenate(reaches),
                    }
                )

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ``size`` shingles, and the reach of each.

        ``tokens`` is the sorted subset that also occurs in other sets. A signature's reach is the size of the largest
        matching set for which it can be the first shared signature.
        """
        levels = range(self._level(math.ceil(self.ratio * size)), self._level(size) + 1)
        per_level = [self._at_level(tokens, size, level) for level in levels]
        signatures, misses = map(np.concatenate, zip(*per_level, strict=True))
        reaches = (size - misses) * (
            self.ratio.numerator + self.ratio.denominator
        ) // self.ratio.numerator - size
        return signatures.view(np.int64), reaches.clip(
            max=np.iinfo(np.int32).max
        ).astype(np.int32)

    def _level(self, size: int) -> int:
        """Return the partitioning level for a set size.

        Level n has 2 ** (n - 1) classes, which extend the prefix by at most half the required overlap.
        """
        if self.combination == 1:
            return 0
        return int(self.threshold * size / (2 * (self.combination - 1))).bit_length()

    def _at_level(
        self, tokens: np.ndarray, size: int, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a level's signatures and, for each, how many tokens a set must miss if it shares no earlier one."""
        n_rare = (
            np.searchsorted(tokens, min_token_for_frequency(self.frequent_from))
            if level
            else len(tokens)
        )
        hashes = mix64(tokens.view(np.uint64) ^ np.uint64(level))
        classes = hashes[n_rare:] % (1 << max(level - 1, 0))
        by_class = np.argsort(classes, kind="stable")
        rank_in_class = positions_in_runs(run_offsets(classes[by_class]))
        by_class += n_rare

        ends_signature = np.ones(len(tokens), bool)
        ends_signature[by_class] = rank_in_class >= self.combination - 1
        misses = size - len(tokens) + np.cumsum(ends_signature) - ends_signature
        min_match_size = max(
            math.ceil(self.ratio * size),
            bisect_left(range(size), level, key=self._level),
        )
        in_prefix = misses <= size - math.ceil(
            (size + min_match_size) * self.ratio / (1 + self.ratio)
        )

        # Build combinations backwards from their last token, extending each with every earlier token in its class.
        ends = starts = np.flatnonzero(in_prefix[by_class])
        combined = hashes[by_class[ends]]
        for _ in range(self.combination - 1):
            fanout = rank_in_class[starts]
            starts = (
                np.repeat(starts, fanout)
                - 1
                - positions_in_runs(lengths_to_offsets(fanout))
            )
            ends = np.repeat(ends, fanout)
            combined = mix64(np.repeat(combined, fanout)) + hashes[by_class[starts]]
        singletons = np.flatnonzero(in_prefix[:n_rare])
        return (
            np.concatenate([hashes[singletons], combined]),
            misses[np.concatenate([singletons, by_class[ends]])],
        )
