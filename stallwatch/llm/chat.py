"""Encode conversations as token sequences with a loss mask, and decode them back.

Sequences are assembled from tokens, never from one concatenated string. Each text is encoded separately and template
markers are inserted as reserved ids outside the vocabulary, so no token spans two turns and no text can inject a
marker. Control strings inside texts are also escaped to keep the decoded form unambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.llm.bpe import Tokenizer
from stallwatch.llm.text import sanitize_text
from stallwatch.llm.workers import (
    SLICE_SIZE,
    Batches,
    as_lists,
    map_batches,
    lengths_to_offsets,
    with_computed_columns,
)

MAX_TURNS = 64

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that define a chat format. Each must have at least two characters and no backslash.

    Attributes:
        begin: beginning-of-sequence marker.
        roles: opening and closing markers for each role.
        other_role: markers for unlisted roles: before the role name, between the name and the text, and after the text.
        learned_role: role whose texts are included in the loss.
        learn_closing: whether the loss also includes that role's closing marker, which teaches a model to stop.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("markers need two characters or more, and no backslash")
        openings = [opening for opening, *_ in (*self.roles.values(), self.other_role)]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def markers(self) -> list[str]:
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return list(dict.fromkeys([self.begin, *role_markers, *self.other_role]))


class ChatFormat:
    """A chat template bound to a tokenizer. ``reserved`` maps markers to ids that start after the vocabulary."""

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()):
        self.tokenizer = tokenizer
        self.template = template
        self.reserved = {
            marker: len(tokenizer) + i for i, marker in enumerate(template.markers)
        }
        control_pattern = "|".join(
            map(re.escape, [*self.reserved, *tokenizer.specials])
        )
        self._to_escape = re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        r"""Insert a backslash after each backslash and after the first character of each control string: ``<\/s>``."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def assemble(
        self, sequences: Sequence[Sequence[Turn]]
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and loss mask for each sequence of turns."""
        layouts = [list(self._segments(turns)) for turns in sequences]
        segments, in_loss = zip(
            *(segment for layout in layouts for segment in layout), strict=True
        )
        is_text = np.array([isinstance(segment, str) for segment in segments])
        texts = pa.array(
            [self.escape(segment) for segment in segments if isinstance(segment, str)],
            pa.string(),
        )
        encoded = self.tokenizer.encode(texts)

        lengths = np.ones(len(segments), np.int64)
        lengths[is_text] = encoded.value_lengths()
        starts = lengths_to_offsets(lengths)
        in_text = np.repeat(is_text, lengths)
        ids = np.empty(starts[-1], np.int32)
        ids[in_text], ids[~in_text] = encoded.values, [
            segment for segment in segments if isinstance(segment, int)
        ]

        # Build the mask as a prefix sum: +1 where a segment included in the loss starts and -1 where it ends.
        deltas = np.bincount(starts[:-1], in_loss, len(ids) + 1) - np.bincount(
            starts[1:], in_loss, len(ids) + 1
        )
        offsets = starts[lengths_to_offsets([len(layout) for layout in layouts])]
        return as_lists(offsets, ids), as_lists(offsets, np.cumsum(deltas[:-1]) > 0)

    def read(self, sequences: pa.StructArray) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Decode each sequence's ids and loss mask into its formatted text, turns and loss text."""
        ids, masks = (
            column.to_numpy(zero_copy_only=False) for column in sequences.flatten()
        )
        formatted, turns, loss_texts = zip(
            *map(self._read_one, ids, masks), strict=True
        )
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return (
            pa.array(formatted),
            pa.array(turns, pa.list_(turn_type)),
            pa.array(loss_texts),
        )

    def _segments(self, turns: Sequence[Turn]) -> Iterator[tuple[int | str, bool]]:
        """Yield a sequence's marker ids and texts, each with a flag for whether it is included in the loss."""
        template = self.template
        yield self.reserved[template.begin], False
        for role, text in turns:
            if role not in template.roles:
                yield from (
                    (self.reserved[template.other_role[0]], False),
                    (role, False),
                )
            opening, closing = template.roles.get(role, template.other_role[1:])
            yield self.reserved[opening], False
            yield text, role == template.learned_role
            yield self.reserved[
                closing
            ], role == template.learned_role and template.learn_closing

    def _read_one(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[str, list[Turn], str]:
        is_marker = ids >= len(self.tokenizer)
        offsets = np.append(np.flatnonzero(is_marker), len(ids))
        spans = [
            *(ids[start + 1 : stop] for start, stop in pairwise(offsets)),
            ids[mask & ~is_marker],
        ]
        *texts, loss_text = self.tokenizer.decode(
            pa.array(spans, pa.list_(pa.int32()))
        ).to_pylist()
        markers = self.template.markers
        segments = [
            (markers[ids[i] - len(self.tokenizer)], text)
            for i, text in zip(offsets[:-1], texts, strict=True)
        ]

        roles = {opening: role for role, (opening, _) in self.template.roles.items()}
        turns, remaining = [], iter(segments[1:])
        for opening, text in remaining:
            role, text = (
                (roles[opening], text)
                if opening in roles
                else (self.unescape(text), next(remaining)[1])
            )
            turns.append((role, self.unescape(text)))
            next(remaining)
        return (
            "".join(marker + text for marker, text in segments),
            turns,
            self.unescape(loss_text),
        )


def format_chats(
    turns: DataFrame, chat_format: ChatFormat, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids`` and a ``loss_mask``.

    Each conversation is split into one sequence per ``max_turns`` turn numbers, so very long conversations are spread
    across tasks without truncation. Sort by ``first_turn`` (nulls last) and ``part`` to restore sequence order;
    ``part`` exceeds 0 only when duplicate turn numbers overflow a sequence.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept, a null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """
    broadcast_format = turns.sparkSession.sparkContext.broadcast(chat_format)
    turn = col("turn").cast("long")
    turns_df = turns.select(
        "conv_id",
        floor(turn / max_turns).alias("block"),
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = turns_df.repartition("conv_id", "block").sortWithinPartitions(
        *turns_df.columns
    )
    result_fields = StructType.fromDDL(
        "first_turn long, part int, input_ids array<int>, loss_mask array<boolean>"
    )
    schema = StructType([turns_df.schema["conv_id"], *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def assemble(batches: Batches) -> Batches:
        for group in _batch_sequences(_iter_sequences(batches, max_turns)):
            *keys, sequences = zip(*group, strict=True)
            yield pa.record_batch(
                [*keys, *broadcast_format.value.assemble(sequences)], arrow_schema
            )

    return map_batches(sorted_df, assemble, schema)


def read_chats(sequences: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the ids and loss masks produced by :func:`format_chats` into three additional columns.

    ``formatted`` is the decoded sequence with markers and escapes, ``turns`` holds the original roles and texts, and
    ``loss_text`` is the concatenated, unescaped text selected by the loss mask.
    """
    output_schema = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    return with_computed_columns(
        sequences, struct("input_ids", "loss_mask"), chat_format.read, output_schema
    )


def _iter_sequences(
    batches: Batches, max_turns: int
) -> Iterator[tuple[object, int | None, int, list[Turn]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (conv_id, _), block in groupby(rows, itemgetter(0, 1)):
        for part, chunk in enumerate(batched(block, max_turns)):
            yield conv_id, chunk[0][2], part, [(role, text) for *_, role, text in chunk]


def _batch_sequences(sequences: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for sequence in sequences:
        batch.append(sequence)
        size += sum(1 + len(role) + len(text) for role, text in sequence[-1])
        if size >= SLICE_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
