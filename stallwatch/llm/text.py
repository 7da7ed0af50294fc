"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from stallwatch.llm.workers import lengths_to_offsets, positions_in_runs

SPACE, LETTER, DIGIT, SYMBOL, ACCENT = range(5)

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split a byte buffer at ``offsets`` without copying it. The inverse of :func:`concat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), SYMBOL, np.uint8)
    for char_class, pattern in {
        SPACE: r"\s+",
        LETTER: r"\p{L}+",
        DIGIT: r"\p{N}+",
        ACCENT: r"\p{M}+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    # The regex module recognizes characters too new for Arrow's case mapping and for tokenizers; treat them as symbols.
    alphanumeric = np.flatnonzero((classes == LETTER) | (classes == DIGIT))
    classes[
        alphanumeric[
            ~np.array(pc.utf8_is_printable(pa.array(map(chr, alphanumeric.tolist()))))
        ]
    ] = SYMBOL
    return classes


def classify_bytes(data: np.ndarray, accents: int = LETTER) -> np.ndarray:
    """Label each byte with the class of its character. Combining marks get the class given by ``accents``."""
    classes = np.frombuffer(
        bytearray(data).translate(character_kinds()[:256]), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii])
    non_ascii_classes = character_kinds()[codes]
    non_ascii_classes[non_ascii_classes == ACCENT] = accents
    classes[non_ascii] = np.repeat(
        non_ascii_classes, 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return classes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijective 64-bit hash that decorrelates similar inputs."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
    ) -> Words:
        """Tokenize each text into maximal runs of bytes with the same character class, skipping ``SPACE``."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        in_word = classes != SPACE
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        return cls(
            data, starts, ends + 1 - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncating words to ``max_bytes`` to approximate stemming."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = mix64(
            windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        offsets = lengths_to_offsets(n_extra_chunks)
        byte_offsets = 8 * (1 + positions_in_runs(offsets))
        chunks = windows[
            np.repeat(self.starts[long_words], n_extra_chunks) + byte_offsets
        ]
        chunks &= _BYTE_PREFIX_MASKS[
            np.minimum(np.repeat(lengths[long_words], n_extra_chunks) - byte_offsets, 8)
        ]
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets.astype(np.uint64))), offsets[:-1]
        )
        return mix64(hashes)
