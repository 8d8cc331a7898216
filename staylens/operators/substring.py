"""Document frequency where a document counts if it contains the term
anywhere, even inside a longer word.

Terms never contain white space, so a term occurs in a text exactly when it
occurs inside one of the text's white-space-separated tokens. Instead of
testing every term against every text (terms x corpus), each *distinct*
corpus token is expanded once into its substrings of the lengths the terms
have, and those are equi-joined with the terms. Everything is a shuffle-based
join or aggregation; nothing is broadcast whose size grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import clean_text, tokenize


def substrings_of_lengths(token, lengths):
    """All distinct substrings of ``token`` whose length is in ``lengths``.

    Only the lengths the terms actually have are generated, so a long token
    yields (its length x number of distinct term lengths) pieces at most, and
    one long term does not make every long token explode.
    """
    n = F.length(token)
    usable = F.filter(lengths, lambda size: size <= n)
    nested = F.transform(
        usable, lambda size: F.transform(F.sequence(F.lit(1), n - size + 1), lambda start: F.substring(token, start, size))
    )
    return F.array_distinct(F.flatten(nested))


def substring_document_frequency(terms: DataFrame, docs: DataFrame, key: str, profile: str) -> DataFrame:
    """``(term, df)``: how many distinct ``key`` values have a cleaned text
    containing the term. ``docs`` has ``key`` and ``description``; several rows
    may share a key. Terms found nowhere get no row."""
    cleaned = clean_text(F.coalesce(F.col("description"), F.lit("")), profile)
    # a key's rows repeat most tokens: each pair goes into the join once
    doc_tokens = docs.select(key, F.explode(F.array_distinct(tokenize(cleaned))).alias("token")).distinct()
    lengths = terms.select(F.array_sort(F.collect_set(F.length("term")))).scalar()
    vocabulary = doc_tokens.select("token").distinct()
    # Subquery values cannot enter a lambda, so the lengths become a column first.
    with_lengths = vocabulary.select("token", lengths.alias("lengths"))
    pieces = with_lengths.select("token", F.explode(substrings_of_lengths(F.col("token"), F.col("lengths"))).alias("term"))
    hits = pieces.join(terms.distinct(), "term")
    # Texts take far less room in files than their tokens do as rows, so the size
    # of the files would have all tokens broadcast.
    return doc_tokens.hint("merge").join(hits, "token").groupBy("term").agg(F.count_distinct(key).alias("df"))
