"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, size

from stallwatch.llm.chat import ChatFormat, ChatTemplate, format_chats, read_chats
from stallwatch.llm.chat_digests import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [*ChatTemplate().markers, "<|endoftext|>"]

tricky_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "[", "s>", "a", " ", "\n", "é"]),
    max_size=6,
).map("".join)
tricky_turn = st.tuples(
    st.sampled_from(["system", "user", "assistant"]) | tricky_text, tricky_text
)


@pytest.fixture(scope="module")
def chat_format(tokenizer) -> ChatFormat:
    return ChatFormat(tokenizer)


def test_inserts_markers_between_separately_encoded_texts(
    chat_format, library_tokenizer
):
    ids, masks = chat_format.assemble([[("user", "Hel"), ("assistant", "lo there")]])
    prompt_ids, response_ids = (
        library_tokenizer.encode(text).ids for text in ("Hel", "lo there")
    )
    bos, inst_start, inst_end, reply_start, eos = map(
        chat_format.reserved.get, ["<s>", "[INST]", "[/INST]", "[REPLY]", "</s>"]
    )
    assert ids.to_pylist() == [
        [bos, inst_start, *prompt_ids, inst_end, reply_start, *response_ids, eos]
    ]
    assert masks.to_pylist() == [
        [False] * (4 + len(prompt_ids)) + [True] * len(response_ids) + [False]
    ]


def test_loss_mask_can_include_closing_marker(tokenizer):
    _, masks = ChatFormat(tokenizer, ChatTemplate(learn_closing=True)).assemble(
        [[("assistant", "a"), ("user", "")]]
    )
    assert masks.to_pylist() == [[False, False, True, True, False, False]]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(tricky_turn, min_size=1, max_size=4), min_size=1, max_size=3))
def test_conversations_round_trip_through_tokens(chat_format, conversations):
    assembled = pa.StructArray.from_arrays(
        chat_format.assemble(conversations), ["ids", "mask"]
    )
    _, decoded_turns, target_texts = (
        array.to_pylist() for array in chat_format.read(assembled)
    )
    assert [
        [(turn["role"], turn["text"]) for turn in turns] for turns in decoded_turns
    ] == conversations
    assert target_texts == [
        "".join(text for role, text in turns if role == "assistant")
        for turns in conversations
    ]


@settings(deadline=None, database=None)
@given(tricky_text)
def test_escaped_text_contains_no_control_tokens(chat_format, text):
    assert not [token for token in CONTROL_TOKENS if token in chat_format.escape(text)]


def test_orders_edge_case_rows_deterministically(spark, chat_format):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, -5, None, None), (None, 0, "assistant", "</s>")]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"block": lit("clash"), "input_ids": lit(0)}
    )
    decoded_df = read_chats(format_chats(turns_df, chat_format), chat_format)
    assert decoded_df.orderBy("conv_id", asc_nulls_last("first_turn")).select(
        "conv_id", "formatted"
    ).collect() == [
        (None, r"<s>[REPLY]<\/s></s>"),
        (1, "<s>[ROLE][/ROLE][END]"),
        (1, "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]"),
        (1, "<s>[INST]last[/INST]"),
    ]


@pytest.mark.parametrize(
    "repeats", [1, 500], ids=["distinct numbers", "repeated numbers"]
)
def test_splits_oversized_conversation_without_data_loss(spark, chat_format, repeats):
    rows = sorted(
        (7, n // repeats, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(3_000)
    )
    rows.append((7, 3_000, "assistant", "long é " * 50_000))
    sequences = format_chats(
        spark.createDataFrame(rows[::-1], SCHEMA), chat_format, max_turns=50
    )
    assert read_chats(sequences, chat_format).agg(F.max(size("turns"))).first()[0] == 50

    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    target_text = "".join(text for *_, role, text in rows if role == "assistant")
    [actual] = chat_digests(sequences, chat_format).collect()
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, target_text)]
    assert actual[:5] == (7, len(rows), digests[0], len(target_text), digests[1])


def test_empty_input_returns_no_rows(spark, chat_format):
    assert (
        chat_digests(
            format_chats(spark.createDataFrame([], SCHEMA), chat_format), chat_format
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "changes",
    [{"begin": "^"}, {"begin": "a\\b"}, {"other_role": ("[INST]", "::", "..")}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(**changes)
