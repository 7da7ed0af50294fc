from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stallwatch import Store
from stallwatch.llm.bpe import count_tokens
from stallwatch.llm.token_counts import TokenLedger, deleted, inserted, revised
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df
from tests.support import Interruption, assert_same_rows, interrupt

SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counted(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_totals_match_full_recount_with_out_of_order_and_replayed_batches(
    ledger, counted
):
    rng = random.Random(1)

    def generate_rows(count: int) -> list[tuple]:
        choices = (["a", "", None], ["en", None], ["v1", "v2"], [0, 5, 70, None])
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    initial_rows = generate_rows(60)
    replacements = generate_rows(10)
    batches = {
        "load": inserted(counted(*initial_rows)),
        "takedown": deleted(counted(*initial_rows[:30])),
        "recount": revised(counted(*initial_rows[30:40]), counted(*replacements)),
    }
    committed = [
        ledger.commit(batches[name], name)
        for name in ("takedown", "load", "takedown", "recount", "load")
    ]
    assert committed == [True, True, False, True, False]

    expected = defaultdict(list)
    for *key, n_tokens in initial_rows[40:] + replacements:
        expected[tuple(key)].append(n_tokens or 0)
    assert_same_rows(
        ledger.totals(),
        [(*key, len(counts), sum(counts)) for key, counts in expected.items()],
    )


def test_interrupted_commit_can_be_retried(ledger, counted, monkeypatch):
    batch = inserted(counted(("a", "en", "v1", 5)))
    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(Store, "publish", interrupt)
        ledger.commit(batch, 0)
    assert ledger.totals().collect() == []
    assert ledger.commit(batch, 0)
    assert ledger.totals().collect() == [("a", "en", "v1", 1, 5)]


def test_rollups_distinguish_null_keys_from_subtotals_and_keep_tokenizers_separate(
    ledger, counted
):
    ledger.commit(
        inserted(
            counted(("a", "en", "v1", 5), (None, "en", "v1", 2), ("a", "en", "v2", 9))
        ),
        0,
    )
    assert_same_rows(
        ledger.rollups().filter("tokenizer = 'v1'").drop("tokenizer"),
        [
            ("a", "en", "source_and_lang", 1, 5),
            (None, "en", "source_and_lang", 1, 2),
            ("a", None, "source", 1, 5),
            (None, None, "source", 1, 2),
            (None, "en", "lang", 2, 7),
            (None, None, "all", 2, 7),
        ],
    )


def test_handles_edge_case_texts_empty_batches_and_column_name_collisions(
    spark, ledger, tokenizer, library_tokenizer
):
    extra_columns = {
        "source": lit("a"),
        "lang": lit("en"),
        "tokens": lit("clash"),
        "documents": lit(9),
    }
    docs = count_tokens(
        make_docs_df(spark, EDGE_CASE_TEXTS).withColumns(extra_columns), tokenizer
    )
    ledger.commit(inserted(docs.limit(0)), "nothing")
    assert ledger.rollups().collect() == []
    ledger.commit(inserted(docs), "odd")
    n_tokens = sum(
        len(library_tokenizer.encode(text or "").ids) for text in EDGE_CASE_TEXTS
    )
    assert ledger.totals().collect() == [
        ("a", "en", tokenizer.name, len(EDGE_CASE_TEXTS), n_tokens)
    ]
    ledger.commit(deleted(docs), "gone")
    assert ledger.totals().collect() == []


def test_ledger_works_as_streaming_sink(spark, ledger, counted, tmp_path):
    for n_tokens in (3, 4):
        counted(("a", "en", "v1", n_tokens)).write.parquet(
            str(tmp_path / "in"), "append"
        )
        writer = inserted(
            spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        ).writeStream
        writer = writer.foreachBatch(ledger.commit).option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert ledger.totals().collect() == [("a", "en", "v1", 2, 7)]
