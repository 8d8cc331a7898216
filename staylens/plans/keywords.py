"""Keyword jobs: the characteristic terms of listings and neighbourhoods.

Default parameters: listing 1144813, neighbourhood ``Quarry Terrace``, k = 100.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import clean_text, clean_tokens
from staylens.operators import substring as sub
from staylens.operators import tfidf
from staylens.operators.ranking import global_rank
from staylens.operators.spatial import assign, listing_points
from staylens.plans import inputs
from staylens.plans import sqlparts as _q
from staylens.sources.store import append_once, new_output_path, read_tsv, write_tsv

DEFAULT_LISTING = 1144813
DEFAULT_NEIGHBOURHOOD = "Quarry Terrace"
DEFAULT_K = 100
LISTINGS_PER_TASK = 4000

KEYWORD_SCHEMA = "term string, score double"


def _docs(spark, tables_dir):
    return inputs.listings(spark, tables_dir).select("listing_id", "description")


# --- building blocks ---------------------------------------------------------


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and term: occurrences and occurrences / distinct terms."""
    return tfidf.listing_term_frequency(_docs(spark, tables_dir), "target")


def listing_inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: listings containing it (all listings) and N / df, where N
    counts the mapped listings only."""
    docs = _docs(spark, tables_dir)
    n_docs = tfidf.mapped_listing_ids(docs, inputs.mapping(spark, tables_dir)).select(F.count(F.lit(1))).scalar()
    dfs = tfidf.listing_document_frequency(docs, "listing_corpus")
    return dfs.select("term", "df", (n_docs.cast("double") / F.col("df")).alias("idf"))


def neighbourhood_inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: neighbourhood documents containing it and N / df."""
    members = tfidf.neighbourhood_members(_docs(spark, tables_dir), inputs.mapping(spark, tables_dir))
    n_docs = members.select(F.count_distinct("neighbourhood")).scalar()
    dfs = tfidf.grouped_document_frequency(members, "neighbourhood", "neighbourhood_corpus")
    return dfs.select("term", "df", (n_docs.cast("double") / F.col("df")).alias("idf"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's ordered tokens after the target cleaning."""
    return _docs(spark, tables_dir).select("listing_id", clean_tokens(F.col("description"), "target").alias("tokens"))


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each description under the five cleaning profiles (null stays null)."""
    d = F.col("description")
    return _docs(spark, tables_dir).select(
        "listing_id",
        *[
            clean_text(d, p).alias(p)
            for p in ("target", "listing_corpus", "neighbourhood_corpus", "substring_listing", "substring_neighbourhood")
        ],
    )


def neighbourhood_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per neighbourhood: its listings' descriptions in id order,
    joined by single spaces.

    The output row is the whole text, so each neighbourhood's descriptions are
    necessarily gathered into one row; the keyword jobs never build it.
    """
    members = tfidf.neighbourhood_members(_docs(spark, tables_dir), inputs.mapping(spark, tables_dir))
    ordered = F.array_sort(F.collect_list(F.struct("listing_id", F.coalesce("description", F.lit("")).alias("d"))))
    return members.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_join(F.transform(ordered, lambda s: s["d"]), " ").alias("text"),
    )


# --- one listing / one neighbourhood -------------------------------------------


def listing_keyword_scores(
    spark: SparkSession,
    tables_dir: str,
    listing_id: int = DEFAULT_LISTING,
    tf_norm: str = "distinct",
    idf: str = "ratio",
    target_profile: str = "target",
    corpus_profile: str = "listing_corpus",
    mapped_only: bool = True,
) -> DataFrame:
    """All scored terms of one listing (``term, occurrences, tf, df, score``).

    Defaults: the listing must be mapped, N counts mapped listings while df
    counts every listing, tf divides by distinct terms, idf = N / df, and the
    corpus is cleaned with its own profile. ``mapped_only=False`` uses all
    listings for N and the target; ``tf_norm="total"``, ``idf="log"`` and
    ``corpus_profile="target"`` give the conventional choices.
    """
    docs = _docs(spark, tables_dir)
    if mapped_only:
        population = tfidf.mapped_listing_ids(docs, inputs.mapping(spark, tables_dir))
    else:
        population = docs.select("listing_id")
    n_docs = population.select(F.count(F.lit(1))).scalar()
    target = docs.where(F.col("listing_id") == F.lit(listing_id).cast("long")).join(
        population, "listing_id", "left_semi"
    )
    tf = tfidf.listing_term_frequency(target, target_profile, tf_norm)
    # One description's distinct terms: bounded by the size of one row.
    terms = F.broadcast(tf.select("term"))
    corpus = docs.select(F.explode(F.array_distinct(clean_tokens(F.col("description"), corpus_profile))).alias("term"))
    dfs = corpus.join(terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tfidf.score_terms(tf, dfs, n_docs, idf)


def listing_keywords(
    spark: SparkSession, tables_dir: str, listing_id: int = DEFAULT_LISTING, k: int = DEFAULT_K, **options
) -> DataFrame:
    """The k best ``(term, score)`` of one listing, scored against all listings.

    ``options`` are those of :func:`listing_keyword_scores`.
    """
    return tfidf.top_terms(listing_keyword_scores(spark, tables_dir, listing_id, **options), k)


def neighbourhood_keyword_scores(
    spark: SparkSession,
    tables_dir: str,
    neighbourhood: str = DEFAULT_NEIGHBOURHOOD,
    tf_norm: str = "distinct",
    idf: str = "ratio",
    target_profile: str = "target",
    corpus_profile: str = "neighbourhood_corpus",
) -> DataFrame:
    """All scored terms of one neighbourhood's pooled descriptions, with the
    same switches as :func:`listing_keyword_scores`."""
    members = tfidf.neighbourhood_members(_docs(spark, tables_dir), inputs.mapping(spark, tables_dir))
    n_docs = members.select(F.count_distinct("neighbourhood")).scalar()
    target = members.where(F.col("neighbourhood") == F.lit(neighbourhood))
    tf = tfidf.grouped_term_frequency(target, "neighbourhood", target_profile, tf_norm)
    pairs = members.select(
        "neighbourhood",
        F.explode(F.array_distinct(clean_tokens(F.col("description"), corpus_profile))).alias("term"),
    ).join(tf.select("term"), "term", "left_semi")
    dfs = pairs.groupBy("term").agg(F.count_distinct("neighbourhood").alias("df"))
    return tfidf.score_terms(tf, dfs, n_docs, idf)


def neighbourhood_keywords(
    spark: SparkSession, tables_dir: str, neighbourhood: str = DEFAULT_NEIGHBOURHOOD, k: int = DEFAULT_K, **options
) -> DataFrame:
    """The k best ``(term, score)`` of one neighbourhood against all neighbourhoods."""
    return tfidf.top_terms(neighbourhood_keyword_scores(spark, tables_dir, neighbourhood, **options), k)


def _write_keywords(spark: SparkSession, keywords: DataFrame, output_path: str | None, name: str) -> DataFrame:
    path = output_path or new_output_path(spark, name)
    write_tsv(keywords, path)
    return read_tsv(spark, path, KEYWORD_SCHEMA)


def write_listing_keywords(
    spark: SparkSession,
    tables_dir: str,
    listing_id: int = DEFAULT_LISTING,
    k: int = DEFAULT_K,
    output_path: str | None = None,
) -> DataFrame:
    """Write one listing's keywords as one headerless TSV file in rank order
    into a new folder (failing if it exists); returns the rows read back."""
    return _write_keywords(spark, listing_keywords(spark, tables_dir, listing_id, k), output_path, "listing_keywords")


def write_neighbourhood_keywords(
    spark: SparkSession,
    tables_dir: str,
    neighbourhood: str = DEFAULT_NEIGHBOURHOOD,
    k: int = DEFAULT_K,
    output_path: str | None = None,
) -> DataFrame:
    """Write one neighbourhood's keywords as one headerless TSV file in rank
    order into a new folder (failing if it exists); returns the rows read back."""
    return _write_keywords(
        spark, neighbourhood_keywords(spark, tables_dir, neighbourhood, k), output_path, "neighbourhood_keywords"
    )


# --- every listing / every neighbourhood ---------------------------------------


def listing_keywords_for(docs: DataFrame, corpus: DataFrame, n_docs, k: int) -> DataFrame:
    """``(listing_id, term, score, rank)`` for the listings of ``docs``.

    A task counts and ranks the terms of some ``LISTINGS_PER_TASK``, so it needs no
    more memory when there are more listings.
    """
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(corpus.count() / LISTINGS_PER_TASK))
    tf = tfidf.listing_term_frequency(docs.repartition(parts, "listing_id"), "target")
    dfs = tfidf.listing_document_frequency(corpus, "listing_corpus")
    scored = tfidf.score_terms(tf, dfs, n_docs).repartition(parts, "listing_id")
    return tfidf.rank_within(scored, "listing_id", k).select("listing_id", "term", "score", F.col("rank").cast("int"))


def listing_keywords_all(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best terms of every mapped listing, ranked."""
    docs = _docs(spark, tables_dir)
    mapped = docs.join(tfidf.mapped_listing_ids(docs, inputs.mapping(spark, tables_dir)), "listing_id", "left_semi")
    n_docs = mapped.select(F.count(F.lit(1))).scalar()
    return listing_keywords_for(mapped, docs, n_docs, k)


def write_listing_keywords_all(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, output_path: str | None = None
) -> DataFrame:
    """Write every mapped listing's keywords to a Parquet table.

    Listings already in the table are skipped and each run's rows are
    committed by one Spark job, so a rerun after a stop neither duplicates nor
    loses listings. Returns the table's rows.
    """
    docs = _docs(spark, tables_dir)
    mapping = inputs.mapping(spark, tables_dir)
    mapped = docs.join(tfidf.mapped_listing_ids(docs, mapping), "listing_id", "left_semi")
    n_docs = mapped.select(F.count(F.lit(1))).scalar()
    path = output_path or new_output_path(spark, "listing_keywords_all")
    return append_once(
        spark,
        path,
        mapped,
        "listing_id",
        lambda todo: listing_keywords_for(todo, docs, n_docs, k),
        "listing_done",
    )


def grouped_keywords(members: DataFrame, key: str, k: int) -> DataFrame:
    """``(key, term, score, rank)`` with documents pooled by ``key``."""
    n_docs = members.select(F.count_distinct(key)).scalar()
    tf = tfidf.grouped_term_frequency(members, key, "target")
    dfs = tfidf.grouped_document_frequency(members, key, "neighbourhood_corpus")
    scored = tfidf.score_terms(tf, dfs, n_docs)
    return tfidf.rank_within(scored, key, k).select(key, "term", "score", F.col("rank").cast("int"))


def neighbourhood_keywords_all(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best terms of every neighbourhood of the mapping, ranked."""
    members = tfidf.neighbourhood_members(_docs(spark, tables_dir), inputs.mapping(spark, tables_dir))
    return grouped_keywords(members, "neighbourhood", k)


def polygon_neighbourhood_keywords(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """As :func:`neighbourhood_keywords_all`, with listings placed in shapes by
    their coordinates (first outer ring, strict containment) instead of by the
    mapping."""
    listings = inputs.listings(spark, tables_dir)
    placed = assign(listing_points(listings, "description"), inputs.shapes(spark, tables_dir), "outer")
    members = placed.where(F.col("neighbourhood").isNotNull()).select("neighbourhood", "listing_id", "description")
    return grouped_keywords(members, "neighbourhood", k)


def neighbourhood_keyword_drift(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(neighbourhood, term, mapping_rank, polygon_rank)``: each name's top-k
    terms when listings are grouped by the mapping file and when they are
    placed by coordinates, side by side (null where a term is only in one
    list). Large differences point at mapping rows or shapes worth checking."""
    by_mapping = neighbourhood_keywords_all(spark, tables_dir, k).select(
        "neighbourhood", "term", F.col("rank").alias("mapping_rank")
    )
    by_shape = polygon_neighbourhood_keywords(spark, tables_dir, k).select(
        "neighbourhood", "term", F.col("rank").alias("polygon_rank")
    )
    return by_mapping.join(by_shape, ["neighbourhood", "term"], "full")


# --- textbook TF-IDF -----------------------------------------------------------


def conventional_listing_keywords(
    spark: SparkSession, tables_dir: str, listing_id: int = DEFAULT_LISTING, k: int = DEFAULT_K
) -> DataFrame:
    """Top k terms of one mapped listing: occurrences / total terms times
    ln(N / df) over mapped listings, one cleaning, full case folding."""
    docs = _docs(spark, tables_dir)
    mapped = docs.join(tfidf.mapped_listing_ids(docs, inputs.mapping(spark, tables_dir)), "listing_id", "left_semi")
    n_docs = mapped.select(F.count(F.lit(1))).scalar()
    target = mapped.where(F.col("listing_id") == F.lit(listing_id).cast("long"))
    tf = tfidf.listing_term_frequency(target, "conventional", tf_norm="total")
    terms = F.broadcast(tf.select("term"))
    corpus = mapped.select(F.explode(F.array_distinct(clean_tokens(F.col("description"), "conventional"))).alias("term"))
    dfs = corpus.join(terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tfidf.top_terms(tfidf.score_terms(tf, dfs, n_docs, idf="log"), k)


def conventional_neighbourhood_keywords(
    spark: SparkSession, tables_dir: str, neighbourhood: str = DEFAULT_NEIGHBOURHOOD, k: int = DEFAULT_K
) -> DataFrame:
    """Top k terms of one neighbourhood by textbook TF-IDF."""
    profile = "conventional_neighbourhood"
    return neighbourhood_keywords(
        spark, tables_dir, neighbourhood, k, tf_norm="total", idf="log", target_profile=profile, corpus_profile=profile
    )


# --- substring document frequency ---------------------------------------------


def substring_listing_keywords(spark: SparkSession, tables_dir: str, listing_id: int = DEFAULT_LISTING) -> DataFrame:
    """Full ranking of one listing's terms where a listing counts toward df if
    its cleaned text contains the term anywhere, even inside a word."""
    docs = _docs(spark, tables_dir)
    mapped = tfidf.mapped_listing_ids(docs, inputs.mapping(spark, tables_dir))
    n_docs = mapped.select(F.count(F.lit(1))).scalar()
    target = docs.where(F.col("listing_id") == F.lit(listing_id).cast("long")).join(mapped, "listing_id", "left_semi")
    tf = tfidf.listing_term_frequency(target, "target")
    dfs = sub.substring_document_frequency(tf.select("term"), docs, "listing_id", "substring_listing")
    scored = tfidf.score_terms(tf, dfs, n_docs).select("term", "score")
    return global_rank(scored, F.desc("score"), F.asc("term"))


def substring_neighbourhood_keywords(
    spark: SparkSession, tables_dir: str, neighbourhood: str = DEFAULT_NEIGHBOURHOOD
) -> DataFrame:
    """Full ranking of one neighbourhood's terms with substring document frequency."""
    members = tfidf.neighbourhood_members(_docs(spark, tables_dir), inputs.mapping(spark, tables_dir))
    n_docs = members.select(F.count_distinct("neighbourhood")).scalar()
    target = members.where(F.col("neighbourhood") == F.lit(neighbourhood))
    tf = tfidf.grouped_term_frequency(target, "neighbourhood", "target")
    dfs = sub.substring_document_frequency(tf.select("term"), members, "neighbourhood", "substring_neighbourhood")
    scored = tfidf.score_terms(tf, dfs, n_docs).select("term", "score")
    return global_rank(scored, F.desc("score"), F.asc("term"))


# --- hashed vectors and their collision-free weights --------------------------

HASH_FEATURES = 1 << 20


def hashed_tf_idf_vectors(spark: SparkSession, tables_dir: str, num_features: int = HASH_FEATURES) -> DataFrame:
    """Sparse TF-IDF vectors of the target-cleaned descriptions: raw counts
    hashed into ``num_features`` buckets times ln((N + 1) / (df + 1)), as an
    ML vector (``features``) and as its ``indices`` and ``values`` arrays.

    Fitting the IDF is one distributed aggregation (an eager step); the
    vectors stay sparse and are never densified.
    """
    from pyspark.ml.feature import IDF, HashingTF

    tokens = document_tokens(spark, tables_dir)
    counts = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="tf").transform(tokens)
    model = IDF(inputCol="tf", outputCol="features").fit(counts)
    vectors = model.transform(counts)
    # The same vector as plain columns, read from its sparse storage.
    raw = F.unwrap_udt("features")
    return vectors.select("listing_id", "features", raw["indices"].alias("indices"), raw["values"].alias("values"))


def log_idf_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and term: count and count * ln((N + 1) / (df + 1)), the
    hashed vectors' weights without bucket collisions."""
    docs = _docs(spark, tables_dir)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    tf = tfidf.listing_term_frequency(docs, "target")
    dfs = tfidf.listing_document_frequency(docs, "target")
    smoothed = F.ln((n_docs.cast("double") + 1) / (F.col("df") + 1))
    return tf.join(dfs, "term").select(
        "listing_id", "term", F.col("occurrences").alias("count"), (F.col("occurrences") * smoothed).alias("weight")
    )


# --- reference SQL (DuckDB, raw tables as views) ---------------------------------

_DOCS = "docs AS (SELECT id AS listing_id, description FROM listings)"
_MAPPED = """mapped AS (
  SELECT DISTINCT d.listing_id, d.description FROM docs d
  JOIN listing_neighbourhoods m ON m.listing_id = d.listing_id WHERE m.neighbourhood <> ''
)"""
_MEMBERS = """members AS (
  SELECT DISTINCT m.neighbourhood, d.listing_id, d.description FROM docs d
  JOIN listing_neighbourhoods m ON m.listing_id = d.listing_id WHERE m.neighbourhood <> ''
)"""


def _term_rows(source: str, key: str, profile: str) -> str:
    """``(key, term)`` rows, one per token occurrence."""
    return f"SELECT {key}, unnest({_q.tokens('description', profile)}) AS term FROM {source}"


def _tf(source: str, key: str, profile: str = "target", norm: str = "distinct") -> str:
    denominator = "count(*) OVER (PARTITION BY {k})" if norm == "distinct" else "sum(occ) OVER (PARTITION BY {k})"
    return f"""SELECT {key}, term, occ, CAST(occ AS DOUBLE) / {denominator.format(k=key)} AS tf
  FROM (SELECT {key}, term, count(*) AS occ FROM ({_term_rows(source, key, profile)}) GROUP BY {key}, term)"""


def _df(source: str, key: str, profile: str) -> str:
    return f"""SELECT term, count(DISTINCT {key}) AS df FROM ({_term_rows(source, key, profile)}) GROUP BY term"""


TERM_FREQUENCY_SQL = f"""
WITH {_DOCS}
SELECT listing_id, term, occ AS occurrences, tf FROM ({_tf('docs', 'listing_id')})
"""

LISTING_INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_DOCS}, {_MAPPED}
SELECT term, df, (SELECT count(*) FROM mapped) / df AS idf
FROM ({_df('docs', 'listing_id', 'listing_corpus')})
"""

NEIGHBOURHOOD_INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_DOCS}, {_MEMBERS}
SELECT term, df, (SELECT count(DISTINCT neighbourhood) FROM members) / df AS idf
FROM ({_df('members', 'neighbourhood', 'neighbourhood_corpus')})
"""


def _score(tf: str, df: str, n: str, log: bool = False) -> str:
    idf = f"ln(CAST({n} AS DOUBLE) / d.df)" if log else f"(CAST({n} AS DOUBLE) / d.df)"
    return f"SELECT t.*, t.tf * {idf} AS score FROM ({tf}) t JOIN ({df}) d ON d.term = t.term"


LISTING_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MAPPED},
target AS (SELECT * FROM mapped WHERE listing_id = {DEFAULT_LISTING})
SELECT term, score FROM ({_score(_tf('target', 'listing_id'), _df('docs', 'listing_id', 'listing_corpus'),
                                 '(SELECT count(*) FROM mapped)')})
ORDER BY score DESC, term LIMIT {DEFAULT_K}
"""

NEIGHBOURHOOD_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MEMBERS},
target AS (SELECT * FROM members WHERE neighbourhood = '{DEFAULT_NEIGHBOURHOOD}')
SELECT term, score FROM ({_score(_tf('target', 'neighbourhood'),
                                 _df('members', 'neighbourhood', 'neighbourhood_corpus'),
                                 '(SELECT count(DISTINCT neighbourhood) FROM members)')})
ORDER BY score DESC, term LIMIT {DEFAULT_K}
"""

LISTING_KEYWORDS_ALL_SQL = f"""
WITH {_DOCS}, {_MAPPED}
SELECT listing_id, term, score, rank FROM (
  SELECT listing_id, term, score,
         CAST(row_number() OVER (PARTITION BY listing_id ORDER BY score DESC, term) AS INT) AS rank
  FROM ({_score(_tf('mapped', 'listing_id'), _df('docs', 'listing_id', 'listing_corpus'),
                '(SELECT count(*) FROM mapped)')})
) WHERE rank <= {DEFAULT_K}
"""


def _grouped_keywords_sql(members_cte: str) -> str:
    return f"""
WITH {members_cte}
SELECT neighbourhood, term, score, rank FROM (
  SELECT neighbourhood, term, score,
         CAST(row_number() OVER (PARTITION BY neighbourhood ORDER BY score DESC, term) AS INT) AS rank
  FROM ({_score(_tf('members', 'neighbourhood'), _df('members', 'neighbourhood', 'neighbourhood_corpus'),
                '(SELECT count(DISTINCT neighbourhood) FROM members)')})
) WHERE rank <= {DEFAULT_K}
"""


NEIGHBOURHOOD_KEYWORDS_ALL_SQL = _grouped_keywords_sql(f"{_DOCS}, {_MEMBERS}")

POLYGON_NEIGHBOURHOOD_KEYWORDS_SQL = _grouped_keywords_sql(
    f"{_q.ASSIGNED_CTE},\nmembers AS (SELECT neighbourhood, listing_id, description FROM assigned "
    "WHERE neighbourhood IS NOT NULL)"
)

CONVENTIONAL_LISTING_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MAPPED},
target AS (SELECT * FROM mapped WHERE listing_id = {DEFAULT_LISTING})
SELECT term, score FROM ({_score(_tf('target', 'listing_id', 'conventional', 'total'),
                                 _df('mapped', 'listing_id', 'conventional'),
                                 '(SELECT count(*) FROM mapped)', log=True)})
ORDER BY score DESC, term LIMIT {DEFAULT_K}
"""

CONVENTIONAL_NEIGHBOURHOOD_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MEMBERS},
target AS (SELECT * FROM members WHERE neighbourhood = '{DEFAULT_NEIGHBOURHOOD}')
SELECT term, score FROM ({_score(_tf('target', 'neighbourhood', 'conventional_neighbourhood', 'total'),
                                 _df('members', 'neighbourhood', 'conventional_neighbourhood'),
                                 '(SELECT count(DISTINCT neighbourhood) FROM members)', log=True)})
ORDER BY score DESC, term LIMIT {DEFAULT_K}
"""


def _substring_df(source: str, key: str, profile: str) -> str:
    text = _q.clean(f"coalesce(description, {_q.EMPTY})", profile)
    return f"""SELECT t.term, count(DISTINCT c.{key}) AS df
  FROM (SELECT DISTINCT term FROM tf) t
  JOIN (SELECT {key}, {text} AS text FROM {source}) c ON contains(c.text, t.term)
  GROUP BY t.term"""


SUBSTRING_LISTING_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MAPPED},
target AS (SELECT * FROM mapped WHERE listing_id = {DEFAULT_LISTING}),
tf AS ({_tf('target', 'listing_id')})
SELECT term, score, CAST(row_number() OVER (ORDER BY score DESC, term) AS INT) AS rank
FROM ({_score('SELECT * FROM tf', _substring_df('docs', 'listing_id', 'substring_listing'),
              '(SELECT count(*) FROM mapped)')})
"""

SUBSTRING_NEIGHBOURHOOD_KEYWORDS_SQL = f"""
WITH {_DOCS}, {_MEMBERS},
target AS (SELECT * FROM members WHERE neighbourhood = '{DEFAULT_NEIGHBOURHOOD}'),
tf AS ({_tf('target', 'neighbourhood')})
SELECT term, score, CAST(row_number() OVER (ORDER BY score DESC, term) AS INT) AS rank
FROM ({_score('SELECT * FROM tf', _substring_df('members', 'neighbourhood', 'substring_neighbourhood'),
              '(SELECT count(DISTINCT neighbourhood) FROM members)')})
"""

LOG_IDF_TERM_WEIGHTS_SQL = f"""
WITH {_DOCS}
SELECT t.listing_id, t.term, t.occ AS count,
       t.occ * ln((CAST((SELECT count(*) FROM docs) AS DOUBLE) + 1) / (d.df + 1)) AS weight
FROM ({_tf('docs', 'listing_id')}) t JOIN ({_df('docs', 'listing_id', 'target')}) d ON d.term = t.term
"""

DOCUMENT_TOKENS_SQL = f"SELECT id AS listing_id, {_q.tokens('description', 'target')} AS tokens FROM listings"

NEIGHBOURHOOD_DOCUMENTS_SQL = f"""
WITH {_DOCS}, {_MEMBERS}
SELECT neighbourhood, count(*) AS listings,
       string_agg(coalesce(description, ''), ' ' ORDER BY listing_id) AS text
FROM members GROUP BY neighbourhood
"""

CLEAN_DESCRIPTIONS_SQL = "SELECT id AS listing_id, " + ", ".join(
    f"{_q.clean('description', p)} AS {p}"
    for p in ("target", "listing_corpus", "neighbourhood_corpus", "substring_listing", "substring_neighbourhood")
) + " FROM listings"

NEIGHBOURHOOD_KEYWORD_DRIFT_SQL = f"""
SELECT neighbourhood, term, m.rank AS mapping_rank, p.rank AS polygon_rank
FROM ({NEIGHBOURHOOD_KEYWORDS_ALL_SQL}) m
FULL OUTER JOIN ({POLYGON_NEIGHBOURHOOD_KEYWORDS_SQL}) p USING (neighbourhood, term)
"""
