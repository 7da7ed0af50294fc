"""Incrementally maintain token totals by source, language and tokenizer without recounting the corpus.

Totals are additive, so each change is a signed delta: an insert adds a document's count, a delete subtracts it, and an
update does both, which also handles a change of source or language. Input documents must have ``tokenizer`` and
``n_tokens`` columns, from :func:`stallwatch.llm.bpe.count_tokens` or any other token counter.

A null source, language or tokenizer forms its own group, a null count is treated as zero tokens, and rows are not
deduplicated. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, grouping, lit

from stallwatch.sources.store import Store

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "tokens")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


def inserted(token_counts: DataFrame) -> DataFrame:
    return _to_signed_deltas(token_counts, 1)


def deleted(token_counts: DataFrame) -> DataFrame:
    return _to_signed_deltas(token_counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    return deleted(before).union(inserted(after))


class TokenLedger:
    """Token totals and committed batch IDs, persisted in a directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` by source, language and tokenizer, omitting groups that net to zero."""
        return self._totals_in(Store(self._spark, self._path))

    def rollups(self) -> DataFrame:
        """Return :meth:`totals` plus per-tokenizer sums by source, by language and overall, labelled by ``level``."""
        levels = array(*map(lit, ("source_and_lang", "source", "lang", "all")))
        groupings = [
            KEYS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        level = levels[2 * grouping("source") + grouping("lang")].alias("level")
        return (
            self.totals()
            .groupingSets(groupings, *KEYS)
            .agg(level, *(F.sum(name).alias(name) for name in MEASURES))
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply signed deltas to the totals unless the batch is already committed. Return whether it was applied.

        The totals and batch ID are published atomically, so a commit is safe to retry after a crash and can serve as
        an exactly-once ``foreachBatch`` sink. Batches may arrive in any order. Deltas are aggregated map-side, and
        only the totals are rewritten.
        """
        store = Store(self._spark, self._path)
        batch = lit(str(batch_id)).alias("batch_id")
        if (
            "batches" in store
            and not store["batches"].filter(col("batch_id") == batch).isEmpty()
        ):
            return False
        combined = self._totals_in(store).unionByName(deltas.select(*KEYS, *MEASURES))
        totals = combined.groupBy(*KEYS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        batches = self._spark.range(1).select(batch)
        store.replace(
            "totals", totals.filter((col("documents") != 0) | (col("tokens") != 0))
        )
        store.replace(
            "batches",
            (
                batches.union(store["batches"]) if "batches" in store else batches
            ).coalesce(1),
        )
        store.publish()
        return True

    def _totals_in(self, store: Store) -> DataFrame:
        return (
            store["totals"]
            if "totals" in store
            else self._spark.createDataFrame([], _TOTALS_SCHEMA)
        )


def _to_signed_deltas(token_counts: DataFrame, sign: int) -> DataFrame:
    return token_counts.select(
        *(col(key).cast("string") for key in KEYS),
        lit(sign).cast("long").alias("documents"),
        (sign * coalesce(col("n_tokens").cast("long"), lit(0))).alias("tokens"),
    )
