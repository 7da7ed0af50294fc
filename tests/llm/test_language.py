from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import concat, lit, unhex

from stallwatch.llm.language import (
    identify_language,
    fit_language_profiles,
    letter_vectors,
    compute_text_profiles,
)
from tests.llm.corpora import SYLLABLES, column, make_docs_df, prose

SCHEMA = "text string, lang string"


def reference_profile(texts: list[str], dimensions: int) -> np.ndarray:
    normalized_texts = [
        " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""]) for text in texts
    ]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        text[i : i + 3] for text in normalized_texts for i in range(len(text) - 2)
    ).items():
        first, middle, last = letter_vectors(
            np.array([*map(ord, trigram)]), dimensions
        ).astype(int)
        profile += (
            math.ceil(math.sqrt(count)) * np.roll(first, 2) * np.roll(middle, 1) * last
        )
    return profile


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    rng = random.Random(1)
    return [(prose(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(10)]


@pytest.fixture(scope="module")
def profiles(spark, lessons):
    return fit_language_profiles(
        spark.createDataFrame(
            [*lessons, ("kalo", None), (None, "aa"), ("42", "dd")], SCHEMA
        )
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = ["Kalo, kalo KALO!", "", "a", "7 даНИ -- öl", "..."]
    assert np.array_equal(
        compute_text_profiles(pa.array(texts), 128),
        [reference_profile([text], 128) for text in texts],
    )


def test_prototypes_aggregate_all_texts_per_language(profiles, lessons):
    assert profiles.languages == tuple(SYLLABLES)
    for lang, prototype in zip(profiles.languages, profiles.prototypes):
        assert np.array_equal(
            prototype,
            reference_profile(
                [text for text, label in lessons if label == lang], len(prototype)
            ),
        )


def test_identifies_language_of_short_unseen_texts(spark, profiles):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 30
    predictions_df = identify_language(
        make_docs_df(spark, [prose(rng, 4, lang) for lang in langs]), profiles
    )
    assert column(predictions_df, "lang_pred") == langs


def test_scores_long_text_without_truncation(spark, profiles):
    rng = random.Random(3)
    [row] = identify_language(
        make_docs_df(spark, [prose(rng, 5_000) + prose(rng, 200_000, "cc")]), profiles
    ).collect()
    assert row.lang_pred == "cc"
    assert 0.8 < row.lang_score <= 1


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, profiles
):
    predictions_df = identify_language(
        make_docs_df(spark, [None, "", " \n", "12 + 3", "\u0301", "ζώα και φυτά"]),
        profiles,
    )
    *no_letter_preds, unknown_lang_pred = zip(
        column(predictions_df, "lang_pred"), column(predictions_df, "lang_score")
    )
    assert no_letter_preds == [("und", 0)] * 5
    assert unknown_lang_pred[0] in SYLLABLES
    assert 0 <= unknown_lang_pred[1] < 0.1


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = fit_language_profiles(
        spark.createDataFrame([("kalo", "yy"), ("kalo", "xx")], SCHEMA)
    )
    assert identify_language(make_docs_df(spark, ["kalo"]), tied_profiles).first()[
        2:
    ] == ("xx", pytest.approx(1))


def test_preserves_duplicate_rows_and_extra_columns(spark, profiles):
    # Deliberately append an invalid UTF-8 byte.
    malformed_text = concat(lit("kalo mitan"), unhex(lit("FF")).cast("string"))
    docs = spark.range(2).select(
        malformed_text.alias("text"), lit(7).alias("lang_pred"), lit(8).alias("count")
    )
    assert (
        identify_language(docs, profiles).select("lang_pred", "count").collect()
        == [("aa", 8)] * 2
    )


def test_handles_empty_input_and_empty_training_set(spark, profiles):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert identify_language(empty_df, profiles).collect() == []
    assert identify_language(
        make_docs_df(spark, ["kalo"]), fit_language_profiles(empty_df)
    ).first()[2:] == ("und", 0)
