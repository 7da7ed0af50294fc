from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm.text import Words, classify_bytes, concat_bytes
from stallwatch.llm.workers import slices


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\u0301…7\n\0\U0001f600", max_size=40), max_size=6))
def test_words_split_by_character_class_and_hash_without_collisions(texts):
    data, offsets = concat_bytes(pa.array(["cut off", *texts])[1:])
    words = Words.find(data, offsets, classify_bytes(data))
    actual = [
        bytes(data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    expected = [
        regex.findall(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+", text)
        for text in texts
    ]
    assert [actual[start:stop] for start, stop in pairwise(words.offsets)] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_slices_respect_size_and_row_limits_and_isolate_oversized_values():
    texts = pa.array(["aa", "bb", "c" * 9, "", "", "", "d"])
    assert [(chunk.start, chunk.stop) for chunk in slices(texts, 4, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
