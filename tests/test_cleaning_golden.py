"""Every punctuation rule of the five cleaning profiles, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.text import clean_text, clean_tokens

# A made-up description holding each special character once (plus 's and É).
TEXT = "Ab.c-d—e–f!g?h+i/j'k\"l“m\\n=o{p}q~r,s(t)u*v;w's x:y&z$1”2’É"

EXPECTED = {
    "target": "ab c d e f g h i j k l m n o p q r s t u v;w s x:y&z$1”2’É",
    "listing_corpus": "ab c d e f g h i j k l m n o p q rstuv;w s x:y&z$1”2’É",
    "neighbourhood_corpus": "ab c d e f g h i j k l m n o p q r s t u v w s x:y&z$1”2’É",
    "substring_listing": "ab c d—e–fg?h i j'k\"l“m\\n o p q~rstuv;w  x:y&z$1”2’é",
    "substring_neighbourhood": "ab c d—e–f g?h i j'k\"l“m\\n o p q~r s t u v;w  x:y&z$1”2’é",
}


@pytest.fixture(scope="module")
def row(spark):
    df = spark.createDataFrame([(TEXT,)], "description string")
    return df.select(*[clean_text(F.col("description"), p).alias(p) for p in EXPECTED]).first()


@pytest.mark.parametrize("profile", list(EXPECTED))
def test_profile(row, profile):
    assert row[profile] == EXPECTED[profile]


def test_deleting_can_join_apostrophe_and_s(spark):
    df = spark.createDataFrame([("it'!s here",)], "description string")
    assert df.select(clean_text(F.col("description"), "substring_listing")).first()[0] == "it  here"


def test_ascii_white_space_splits_and_no_break_space_does_not(spark):
    df = spark.createDataFrame([(" a\tb\nc\rd\x0be\x0cf g\u00a0h  ",)], "description string")
    tokens = df.select(clean_tokens(F.col("description"), "target")).first()[0]
    assert tokens == ["a", "b", "c", "d", "e", "f", "g\u00a0h"]
    textbook = df.select(clean_tokens(F.col("description"), "conventional")).first()[0]
    assert textbook == ["a", "b", "c", "d", "e", "f", "g", "h"]


def test_null_and_empty_descriptions_have_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "description string")
    assert [r[0] for r in df.select(clean_tokens(F.col("description"), "target")).collect()] == [[], [], []]
