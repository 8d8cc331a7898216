"""TF-IDF over listing descriptions, by listing or by neighbourhood.

The scores follow the project's own definition, kept for reproducibility:

* term frequency divides a term's count by the number of *distinct* terms of
  the document (so it can exceed 1), or by the total term count
  (``tf_norm="total"``);
* inverse document frequency is the plain ratio N / df, or ln(N / df)
  (``idf="log"``);
* the document being described and the corpus may be cleaned with different
  profiles, and terms the corpus never saw get no score.

A neighbourhood's document is its listings' descriptions joined by spaces.
Joining with a space never creates or splits a token, so the neighbourhood's
term counts are the sums of its listings' counts and no concatenated string is
ever built: documents stay one row per listing and the grouping is done by
Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.text import clean_tokens

KEY_LISTING = "listing_id"
KEY_NEIGHBOURHOOD = "neighbourhood"


def mapped_listing_ids(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Ids of listings that have a mapping row with a non-empty name."""
    named = mapping.where(F.col("neighbourhood").isNotNull() & (F.col("neighbourhood") != ""))
    return listings.select("listing_id").join(named.select("listing_id"), "listing_id", "left_semi")


def neighbourhood_members(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct (neighbourhood, listing_id, description) for named mapping rows
    whose listing exists: each listing counts once per name."""
    named = (
        mapping.where(F.col("neighbourhood").isNotNull() & (F.col("neighbourhood") != ""))
        .select("listing_id", "neighbourhood")
        .dropDuplicates()
    )
    return named.join(listings.select("listing_id", "description"), "listing_id")


def document_terms(docs: DataFrame, key: str, profile: str) -> DataFrame:
    """``(key, term, occurrences)`` for every term of every document.

    ``docs`` has ``key`` and ``description``; several rows may share a key (a
    neighbourhood), their tokens pooled. Partial aggregation runs before the
    shuffle, so a key holding a third of all rows costs one combined row per
    map task and term.
    """
    tokens = docs.select(key, F.explode(clean_tokens(F.col("description"), profile)).alias("term"))
    return tokens.groupBy(key, "term").agg(F.count(F.lit(1)).alias("occurrences"))


def listing_term_frequency(docs: DataFrame, profile: str = "target", tf_norm: str = "distinct") -> DataFrame:
    """``(listing_id, term, occurrences, tf)`` for one-row-per-listing documents.

    The per-listing denominator is computed inside the row (the token array is
    there), so no second shuffle is needed to count distinct terms.
    """
    tokens = docs.select(KEY_LISTING, clean_tokens(F.col("description"), profile).alias("tokens"))
    if tf_norm == "total":
        denominator = F.size("tokens")
    else:
        denominator = F.size(F.array_distinct("tokens"))
    # The denominator is projected before the explode: in one select with a
    # generator, Spark would evaluate it again for every exploded token.
    sized = tokens.select(KEY_LISTING, denominator.cast("long").alias("terms"), "tokens")
    per_doc = sized.select(KEY_LISTING, "terms", F.explode("tokens").alias("term"))
    counts = per_doc.groupBy(KEY_LISTING, "terms", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(
        KEY_LISTING, "term", "occurrences", (F.col("occurrences") / F.col("terms")).alias("tf")
    )


def grouped_term_frequency(docs: DataFrame, key: str, profile: str = "target", tf_norm: str = "distinct") -> DataFrame:
    """``(key, term, occurrences, tf)`` for documents pooled from many rows.

    The denominators are one row per document; for a handful of documents the
    adaptive planner broadcasts them, for many it joins them on the key.
    """
    counts = document_terms(docs, key, profile)
    if tf_norm == "total":
        denominators = counts.groupBy(key).agg(F.sum("occurrences").alias("terms"))
    else:
        denominators = counts.groupBy(key).agg(F.count(F.lit(1)).alias("terms"))
    return counts.join(denominators, key).select(
        key, "term", "occurrences", (F.col("occurrences") / F.col("terms")).alias("tf")
    )


def listing_document_frequency(docs: DataFrame, profile: str = "listing_corpus") -> DataFrame:
    """``(term, df)``: listings whose cleaned description contains the term.

    A listing's repeats are removed inside the row before exploding, so the
    only shuffle is the partially aggregated count by term.
    """
    distinct_terms = docs.select(F.explode(F.array_distinct(clean_tokens(F.col("description"), profile))).alias("term"))
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def grouped_document_frequency(docs: DataFrame, key: str, profile: str) -> DataFrame:
    """``(term, df)``: documents (pooled by ``key``) containing the term."""
    pairs = docs.select(key, F.explode(F.array_distinct(clean_tokens(F.col("description"), profile))).alias("term"))
    return pairs.groupBy("term").agg(F.count_distinct(key).alias("df"))


def idf_column(n_docs: Column, df: Column, idf: str = "ratio") -> Column:
    """N / df, or ln(N / df) with ``idf="log"``."""
    ratio = n_docs / df
    return F.ln(ratio) if idf == "log" else ratio


def score_terms(tf: DataFrame, dfs: DataFrame, n_docs: Column, idf: str = "ratio") -> DataFrame:
    """Inner join on term and ``score = tf * idf``; terms without a df vanish.

    Evaluated as ``(count / distinct) * (N / df)``, the same order of floating
    point operations as the definition, so scores are reproducible exactly.
    """
    return tf.join(dfs, "term").withColumn("score", F.col("tf") * idf_column(n_docs.cast("double"), F.col("df"), idf))


def top_terms(scored: DataFrame, k: int) -> DataFrame:
    """The k best ``(term, score)`` rows, ties by term (code point order)."""
    return scored.select("term", "score").orderBy(F.desc("score"), F.asc("term")).limit(k)


def rank_within(scored: DataFrame, key: str, k: int | None) -> DataFrame:
    """Adds ``rank`` 1.. per ``key`` by score descending, then term; keeps rank <= k.

    Filtering ``row_number`` against a literal lets Spark plan a
    ``WindowGroupLimit`` that trims each group before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked
