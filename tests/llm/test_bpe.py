from __future__ import annotations

import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallwatch.llm import bpe
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_docs_df, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "the",
    "É",
    "à",
    "'s",
    "'LL",
    "'",
]
FRAGMENTS += [
    "12",
    "²",
    "!",
    "...",
    "\0",
    "漢字",
    "\u0301",
    "\U0001f600",
    "<|endoftext|>",
    "<|endof",
]


def encode_with_library(library_tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_token_ids_match_tokenizers_library(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library_tokenizer, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_tokenization_matches_library_across_unicode_range(
    tokenizer, library_tokenizer
):
    code_points = [
        code for code in range(0, sys.maxunicode + 1, 37) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{chr(code)}'s 1{chr(code)}'t" for code in code_points]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library_tokenizer, texts
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            "aehté",
            min_size=bpe.SHORT_WORD_BYTES // 2,
            max_size=2 * bpe.SHORT_WORD_BYTES,
        ),
        max_size=4,
    )
)
def test_encodes_words_above_and_below_length_threshold(
    tokenizer, library_tokenizer, words
):
    assert tokenizer.encode(
        pa.array(words, pa.string())
    ).to_pylist() == encode_with_library(library_tokenizer, words)


@pytest.mark.parametrize("short_word_bytes", [0, 100], ids=["heap", "scanning"])
def test_merges_by_lowest_rank_then_leftmost_position(monkeypatch, short_word_bytes):
    monkeypatch.setattr(bpe, "SHORT_WORD_BYTES", short_word_bytes)
    vocab = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa"]
    tiny_tokenizer = bpe.Tokenizer(
        "tiny", vocab, [(b"b", b"c"), (b"a", b"b"), (b"a", b"a")], {}
    )
    assert tiny_tokenizer.encode(pa.array(["abc", "aaa"])).to_pylist() == [
        [ord("a"), 256],
        [258, ord("a")],
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(
    spark, tokenizer, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", prose(random.Random(1), 300_000, "bb")]
    expected_texts = [text or "" for text in texts]
    docs = make_docs_df(spark, texts).withColumns(
        {"token_ids": lit("clash"), "decoded": lit(1), "other": lit(2)}
    )
    expected_ids = encode_with_library(library_tokenizer, expected_texts)
    for result in (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        bpe.round_trip(docs, tokenizer),
    ):
        assert result.columns == docs.columns
        assert [row[2:4] for row in sorted(result.collect())] == list(
            zip(expected_ids, expected_texts)
        )
    assert column(bpe.count_tokens(docs, tokenizer), "n_tokens") == list(
        map(len, expected_ids)
    )


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(2)
    sequences = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(8)
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id long, token_ids array<int>",
    )
    expected = library_tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert column(bpe.decode(df, tokenizer), "decoded") == [*expected, "", "a"]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.round_trip(make_docs_df(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
