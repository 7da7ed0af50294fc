"""Synthetic test corpora in three artificial languages."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tan", "su", "re", "no", "ki"],
    "bb": ["sch", "ück", "ern", "bau", "zw", "öl", "ig", "ft"],
    "cc": ["да", "ни", "ко", "ст", "ра", "ве", "ль", "по"],
}
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grubwit", "snarkle", "dunderpate"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34",
    "\0",
    "\U0001f600 \u00a0é",
    "x" * 30_000,
]


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang)).capitalize() + "."


def insulting(rng: random.Random, count: int, lang: str = "aa") -> str:
    tokens = words(rng, count, lang) + rng.choices(TOXIC_WORDS, k=2)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
