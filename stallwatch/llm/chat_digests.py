"""Digests of formatted conversations, used to verify that formatting is lossless."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, length, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.llm.chat import ChatFormat, read_chats
from stallwatch.llm.workers import SLICE_ROWS, Batches, map_batches

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def chat_digests(sequences: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute one digest row per ``conv_id`` by decoding the output of :func:`~stallwatch.llm.chat.format_chats`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` hashes the
    unescaped text selected by the loss mask. Sequences are decoded before the shuffle. Hashing is order-dependent, so
    each conversation is then streamed through a single task without being buffered in full.
    """
    decoded_df = read_chats(sequences, chat_format).select(
        "conv_id",
        "first_turn",
        "part",
        "turns",
        "loss_text",
        length("formatted").alias("formatted_chars"),
        size("input_ids").alias("n_tokens"),
    )
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part"
    )
    schema = StructType(
        [decoded_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest(group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, SLICE_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return map_batches(sorted_df, compute_digests, schema)


def _digest(sequences: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for sequence in sequences:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in sequence["turns"]
            ).encode()
        )
        loss_hash.update(sequence["loss_text"].encode())
        sequence |= {
            "n_turns": len(sequence["turns"]),
            "loss_chars": len(sequence["loss_text"]),
        }
        counts = {name: count + sequence[name] for name, count in counts.items()}
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
