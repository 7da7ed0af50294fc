"""Byte-level BPE encoding and decoding using the vocabulary from a ``tokenizer.json`` file.

Each word starts as single-byte tokens. One contiguous array stores the tokens and another stores the merge rank of each
adjacent pair. Each iteration merges the lowest-ranked pair and recomputes the two neighbouring ranks. Words with the
same token count are stacked into a matrix to vectorize this step. The scan is quadratic in word length, so long words,
which are rare, use an equivalent heap-based algorithm.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from stallwatch.llm.text import (
    SPACE,
    SYMBOL,
    classify_bytes,
    split_bytes,
    concat_bytes,
    sanitize_text,
)
from stallwatch.llm.workers import as_lists, lengths_to_offsets, with_computed_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 128

# Contraction suffixes split off during pre-tokenization, and bytes that vocabulary files store without remapping.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = np.iinfo(np.uint32).max
_SLICE_BYTES = 2 << 20


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Pre-tokenize texts and return the word offsets. BPE merges never cross a word boundary.

    A word is a contraction; a run of letters, digits or symbols with an optional leading space; or a run of remaining
    whitespace, whose last character becomes a separate word if more text follows.
    """
    byte_classes = classify_bytes(data, accents=SYMBOL)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1 : len(data)]
    )
    is_word_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 2).any():
        last_spaces -= is_continuation
    is_word_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[: len(data)])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_word_boundary[matches + 1], is_word_boundary[matches + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_boundary)


class Merges:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, table: np.ndarray):
        self._pairs = pd.Index(table[:, 0] << 32 | table[:, 1])
        self._results = table[:, 2].astype(np.int32)

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's ids until no rule applies. Ties in rank go to the leftmost pair."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(ids), -1, np.int32)
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._by_heap(ids[offsets[word] : offsets[word + 1]].tolist())
            merged[starts[word] : starts[word] + len(tokens)] = tokens

        pending = []
        for width in range(
            lengths.max(initial=0, where=lengths <= SHORT_WORD_BYTES), 0, -1
        ):
            word_starts = starts[lengths == width]
            parts = ids[word_starts[:, None] + np.arange(width)]
            # Boundary i precedes part i. The first and last boundaries are sentinels and never merge.
            ranks = np.full((len(parts), width + 1), _NO_MERGE, np.uint32)
            ranks[:, 1:-1] = self._ranks(parts[:, :-1], parts[:, 1:])
            word_starts, parts, ranks = map(
                np.concatenate, zip((word_starts, parts, ranks), *pending, strict=True)
            )
            best_boundaries = ranks.argmin(axis=1)
            done = np.flatnonzero(best_boundaries == 0)
            active = np.flatnonzero(best_boundaries)
            merged[word_starts[done, None] + np.arange(width)] = parts[done]
            pending = [
                (
                    word_starts[active],
                    *self._delete(
                        parts[active], ranks[active], best_boundaries[active]
                    ),
                )
            ]
        return merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]

    def _delete(
        self, parts: np.ndarray, ranks: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given boundary in each row and recompute the ranks on both sides of it."""
        rows = np.arange(len(parts))
        last = parts.shape[1] - 1
        merged_ids = self._results[ranks[rows, boundaries]]
        is_before = np.arange(last + 1) < boundaries[:, None]
        parts = np.where(is_before[:, :-1], parts[:, :-1], parts[:, 1:])
        ranks = np.where(is_before, ranks[:, :-1], ranks[:, 1:])
        parts[rows, boundaries - 1] = merged_ids
        ranks[rows, boundaries - 1] = self._ranks(
            parts[rows, boundaries - 2], merged_ids
        )
        ranks[rows, boundaries] = self._ranks(
            merged_ids, parts[rows, np.minimum(boundaries, last - 1)]
        )
        ranks[:, 0] = ranks[:, -1] = _NO_MERGE
        return parts, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _by_heap(self, parts: list[int | None]) -> list[int]:
        size = len(parts)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def get_rank(pos: int) -> int:
            return self._rank_of.get(parts[prev_idx[pos]] << 32 | parts[pos], _NO_MERGE)

        heap = [(get_rank(pos), pos) for pos in range(1, size)]
        heapq.heapify(heap)
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if parts[pos] is not None and rank == get_rank(pos):
                left, right = prev_idx[pos], next_idx[pos]
                parts[left], parts[pos], next_idx[left], prev_idx[right] = (
                    int(self._results[rank]),
                    None,
                    right,
                    left,
                )
                for neighbour in (left, right):
                    if 0 < neighbour < size:
                        heapq.heappush(heap, (get_rank(neighbour), neighbour))
        return [part for part in parts if part is not None]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}


class Tokenizer:
    """Byte-level BPE tokenizer defined by each token's bytes, the merge pairs and the special token ids."""

    def __init__(
        self,
        name: str,
        pieces: Sequence[bytes],
        pairs: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int],
    ):
        self.name = name
        self.pieces = pa.array(pieces, pa.binary())
        self.specials = specials
        ids = {piece: token_id for token_id, piece in enumerate(pieces)}
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in dict.fromkeys(pairs)
        ]
        self._merges = Merges(np.array(merges, np.int64).reshape(-1, 3))
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(re.escape(special.encode()) for special in longest_first)
            or b"(?!)"
        )

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a local byte-level BPE file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            not config["normalizer"]
            and not pre_tokenizer.get("add_prefix_space")
            and pre_tokenizer.get("use_regex", True)
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable)}
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        pairs = [(token_bytes[left], token_bytes[right]) for left, right in merges]
        specials = {added["content"]: added["id"] for added in config["added_tokens"]}
        pieces = {
            token_id: token_bytes[token] for token, token_id in model["vocab"].items()
        }
        pieces |= {token_id: special.encode() for special, token_id in specials.items()}
        return cls(
            file.stem,
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            pairs,
            specials,
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special token strings map to their special ids."""
        data, offsets = concat_bytes(texts)
        starts, stops, special_ids = self._specials_in(data.tobytes(), offsets.tolist())
        boundaries = word_offsets(data, np.concatenate([offsets, starts, stops]))
        boundaries = boundaries[
            np.searchsorted(starts, boundaries)
            == np.searchsorted(stops, boundaries, side="right")
        ]

        # Run BPE once per distinct word. Special tokens are appended as extra dictionary entries.
        words = split_bytes(data, boundaries).dictionary_encode()
        word_bytes, byte_offsets = concat_bytes(words.dictionary)
        ids, id_offsets = self._merges.apply(self._byte_ids[word_bytes], byte_offsets)
        id_offsets = np.append(id_offsets, len(ids) + 1 + np.arange(len(starts)))
        encoded_words = split_bytes(
            np.append(ids, special_ids).astype(np.int32), 4 * id_offsets
        )
        word_indices = words.indices.to_numpy().copy()
        word_indices[np.searchsorted(boundaries, starts)] = len(
            words.dictionary
        ) + np.arange(len(starts))

        packed, packed_offsets = concat_bytes(encoded_words.take(word_indices))
        return as_lists(
            packed_offsets[np.searchsorted(boundaries, offsets)] // 4,
            packed.view(np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null id lists to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        pieces = self.pieces.take(
            pa.array(tokens, mask=(tokens < 0) | (tokens >= len(self)))
        )
        data, offsets = concat_bytes(pieces.fill_null(b""))
        texts = split_bytes(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _specials_in(self, data: bytes, offsets: list[int]) -> np.ndarray:
        """Return the start offsets, end offsets and ids of the special tokens in the concatenated texts."""
        matches = [
            (*match.span(), self.specials[match[0].decode()])
            for start, stop in pairwise(offsets)
            for match in self._special.finditer(data, start, stop)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for ``text``, with no extra tokens, truncation or padding. Null text is treated as empty."""
    return with_computed_columns(
        docs,
        sanitize_text(),
        partial(_encode_batch, tokenizer),
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. A null list gives an empty string."""
    ids = coalesce(col("token_ids"), array())
    return with_computed_columns(
        encoded, ids, partial(_decode_batch, tokenizer), "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, without sending the ids through Spark in between."""
    output_schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs,
        sanitize_text(),
        partial(_round_trip_batch, tokenizer),
        output_schema,
        _SLICE_BYTES,
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, the number of tokens :func:`encode` would produce, and the ``tokenizer`` name."""
    with_counts = with_computed_columns(
        docs,
        sanitize_text(),
        partial(_count_batch_tokens, tokenizer),
        "n_tokens long",
        _SLICE_BYTES,
    )
    return with_counts.withColumn("tokenizer", lit(tokenizer.name))


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> tuple[pa.Array]:
    return (tokenizer.encode(texts),)


def _decode_batch(tokenizer: Tokenizer, ids: pa.ListArray) -> tuple[pa.Array]:
    return (tokenizer.decode(ids),)


def _round_trip_batch(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    ids = tokenizer.encode(texts)
    return ids, tokenizer.decode(ids)


def _count_batch_tokens(tokenizer: Tokenizer, texts: pa.Array) -> tuple[pa.Array]:
    return (pc.list_value_length(tokenizer.encode(texts)).cast(pa.int64()),)
