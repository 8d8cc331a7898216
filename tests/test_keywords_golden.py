"""Keyword scores on a five-listing corpus worked out by hand."""

import math

import pytest
from tables import write_tables

from staylens.plans import keywords as K

# Made-up listings for the test: listing, neighbourhood, description
CORPUS = [
    (1, "North", "Cozy room, cozy bed."),
    (2, "North", "Quiet; room near park"),
    (3, "South", "Park view,deck CAFÉ"),
    (4, "", "Cozy bedroom"),
    (5, "South", None),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    return write_tables(
        folder,
        listings=[(i, f"n{i}", d, "C", "Private room", "$1.00", "1", "1", "{}") for i, _, d in CORPUS],
        listing_neighbourhoods=[(i, n) for i, n, _ in CORPUS],
    )


def scores(df):
    return [(r["term"], r["score"]) for r in df.collect()]


def approx(pairs):
    return [(t, pytest.approx(s, rel=1e-12)) for t, s in pairs]


def test_listing_keywords_divide_by_distinct_terms(spark, corpus_dir):
    # N = 4 mapped listings; "cozy" occurs twice among 3 distinct terms and in 2 corpus listings.
    assert scores(K.listing_keywords(spark, corpus_dir, 1)) == approx([("bed", 4 / 3), ("cozy", 4 / 3), ("room", 2 / 3)])


def test_listing_keywords_corpus_cleaning_differs(spark, corpus_dir):
    # The corpus deletes commas, so "view,deck" becomes one word there and "view"/"deck" get no df.
    assert scores(K.listing_keywords(spark, corpus_dir, 3)) == approx([("cafÉ", 1.0), ("park", 0.5)])


@pytest.mark.parametrize("listing_id", [4, 5, 99])
def test_unmapped_empty_or_unknown_listing_has_no_keywords(spark, corpus_dir, listing_id):
    assert scores(K.listing_keywords(spark, corpus_dir, listing_id)) == []


def test_neighbourhood_keywords(spark, corpus_dir):
    # "quiet;" is a target term the neighbourhood corpus never sees (";" is replaced there).
    expected = [("cozy", 2 / 3), ("room", 2 / 3), ("bed", 1 / 3), ("near", 1 / 3), ("park", 1 / 6)]
    assert scores(K.neighbourhood_keywords(spark, corpus_dir, "North")) == approx(expected)


def test_substring_keywords_count_words_inside_words(spark, corpus_dir):
    rows = [(r["term"], r["score"], r["rank"]) for r in K.substring_listing_keywords(spark, corpus_dir, 1).orderBy("rank").collect()]
    assert rows == [("cozy", pytest.approx(4 / 3), 1), ("bed", pytest.approx(2 / 3), 2), ("room", pytest.approx(4 / 9), 3)]


def test_keywords_all_agree_with_single_listing(spark, corpus_dir):
    every = K.listing_keywords_all(spark, corpus_dir).where("listing_id = 1").orderBy("rank").collect()
    assert [(r["term"], r["score"]) for r in every] == scores(K.listing_keywords(spark, corpus_dir, 1))


def test_log_idf_weights(spark, corpus_dir):
    rows = {(r["listing_id"], r["term"]): (r["count"], r["weight"]) for r in K.log_idf_term_weights(spark, corpus_dir).collect()}
    # five listings; "cozy" (target cleaning) is in listings 1 and 4
    assert rows[(1, "cozy")] == (2, pytest.approx(2 * math.log(6 / 3)))


def test_conventional_keywords_use_total_terms_and_log(spark, corpus_dir):
    got = dict(scores(K.conventional_listing_keywords(spark, corpus_dir, 1)))
    # 4 terms in listing 1; cozy appears in listings 1 (and 4, unmapped): df over mapped = 1
    assert got["cozy"] == pytest.approx(2 / 4 * math.log(4 / 1))
    assert got["room"] == pytest.approx(1 / 4 * math.log(4 / 2))


def test_options_give_the_conventional_forms(spark, corpus_dir):
    # all listings count (N = 5), the corpus is cleaned like the target, log idf, total-term tf
    got = dict(scores(K.listing_keywords(spark, corpus_dir, 1, mapped_only=False, tf_norm="total", idf="log",
                                         corpus_profile="target")))
    assert got["cozy"] == pytest.approx(2 / 4 * math.log(5 / 2))
    assert got["bed"] == pytest.approx(1 / 4 * math.log(5 / 1))
