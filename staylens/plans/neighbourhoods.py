"""Neighbourhood jobs: placing listings in neighbourhood shapes by their
coordinates, checking the placement against hand labels, and summaries per
placed neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import pricing
from staylens.operators.spatial import assign, listing_points
from staylens.plans import inputs
from staylens.plans import sqlparts as _q
from staylens.sources.store import new_output_path, read_tsv, write_tsv

ASSIGNMENT_SCHEMA = "listing_id long, neighbourhood string"


def assignments(spark: SparkSession, tables_dir: str, geometry: str = "outer", *carry: str) -> DataFrame:
    """``(listing_id, neighbourhood, *carry)``: one row per containing shape
    name, or one row with a null name; listings without a point have none."""
    listings = inputs.listings(spark, tables_dir)
    placed = assign(listing_points(listings, *carry), inputs.shapes(spark, tables_dir), geometry)
    return placed.select("listing_id", "neighbourhood", *carry)


def assign_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing with every shape name whose first outer ring strictly
    contains its point (holes and further parts ignored)."""
    return assignments(spark, tables_dir, "outer")


def write_assign_neighbourhoods(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the assignments as headerless tab-separated lines into a new
    folder (several part files); returns the rows read back."""
    path = output_path or new_output_path(spark, "assign_neighbourhoods")
    write_tsv(assign_neighbourhoods(spark, tables_dir), path, single_file=False)
    return read_tsv(spark, path, ASSIGNMENT_SCHEMA)


def assign_neighbourhoods_full_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`assign_neighbourhoods`, testing every polygon of a shape with
    its holes: inside an outer ring and neither inside nor on a hole."""
    return assignments(spark, tables_dir, "full")


def unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a point that no shape's ring contains."""
    return assign_neighbourhoods(spark, tables_dir).where(F.col("neighbourhood").isNull()).select("listing_id")


def overlapping_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings inside two or more differently named shapes, with that number."""
    named = assign_neighbourhoods(spark, tables_dir).where(F.col("neighbourhood").isNotNull())
    return (
        named.groupBy("listing_id")
        .agg(F.count_distinct("neighbourhood").alias("neighbourhoods"))
        .where(F.col("neighbourhoods") >= 2)
    )


def _labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assignment row with each distinct hand label of the same listing."""
    truth = inputs.truth(spark, tables_dir).withColumnRenamed("neighbourhood", "labelled")
    assigned = assign_neighbourhoods(spark, tables_dir).withColumnRenamed("neighbourhood", "assigned")
    return assigned.join(truth, "listing_id")


def assignment_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: matches, mismatches (null assignments included) and the match
    percentage (null when nothing was compared)."""
    pairs = _labelled_pairs(spark, tables_dir)
    same = F.coalesce(F.col("assigned") == F.col("labelled"), F.lit(False))
    counts = pairs.agg(F.count_if(same).alias("matches"), F.count_if(~same).alias("mismatches"))
    total = F.col("matches") + F.col("mismatches")
    return counts.select(
        "matches",
        "mismatches",
        F.when(total > 0, F.col("matches") / total * 100).alias("match_pct"),
    )


def assignment_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment and label pairs that disagree, for review."""
    pairs = _labelled_pairs(spark, tables_dir)
    same = F.coalesce(F.col("assigned") == F.col("labelled"), F.lit(False))
    return pairs.where(~same).select("listing_id", "assigned", "labelled")


def assignment_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(labelled, assigned, pairs)``: how often each hand label meets each
    coordinate-based name (null when no shape contains the listing), so that
    systematic misplacements, such as one border drawn in the wrong place,
    stand out from scattered labelling errors."""
    return _labelled_pairs(spark, tables_dir).groupBy("labelled", "assigned").agg(F.count(F.lit(1)).alias("pairs"))


def listings_per_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings placed in each shape name, 0 for names with none."""
    return pricing.listings_per_neighbourhood(
        assign_neighbourhoods(spark, tables_dir), inputs.shapes(spark, tables_dir)
    )


def average_price_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean nightly price of the listings placed in each shape name."""
    return pricing.average_price_by_neighbourhood(assignments(spark, tables_dir, "outer", "price"))


def mapping_names_without_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping names that no shape carries (exact comparison), with the number
    of distinct listings mapped to each."""
    named = inputs.named_mapping(spark, tables_dir)
    shape_names = inputs.shapes(spark, tables_dir).select("neighbourhood").distinct()
    return (
        named.join(shape_names, "neighbourhood", "left_anti")
        .groupBy("neighbourhood")
        .agg(F.count_distinct("listing_id").alias("listings"))
    )


# --- reference SQL (DuckDB, raw tables as views) ---------------------------------

_ASSIGNED = f"WITH {_q.ASSIGNED_CTE}"

ASSIGN_NEIGHBOURHOODS_SQL = f"{_ASSIGNED} SELECT listing_id, neighbourhood FROM assigned"

ASSIGN_NEIGHBOURHOODS_FULL_GEOMETRY_SQL = f"""
WITH {_q.SHAPES_CTE},
{_q.POINTS_CTE},
parts AS (SELECT neighbourhood, unnest(polygons) AS part FROM typed_shapes WHERE polygons IS NOT NULL),
hits AS (
  SELECT DISTINCT p.listing_id, s.neighbourhood
  FROM points p JOIN parts s
    ON {_q.ring_contains('s.part[1]', 'p.x', 'p.y')}
   AND NOT coalesce(list_bool_or([{_q.ring_covers('h', 'p.x', 'p.y')} for h in s.part[2:]]), false)
)
SELECT p.listing_id, h.neighbourhood FROM points p LEFT JOIN hits h ON h.listing_id = p.listing_id
"""

UNMATCHED_LISTINGS_SQL = f"{_ASSIGNED} SELECT listing_id FROM assigned WHERE neighbourhood IS NULL"

OVERLAPPING_ASSIGNMENTS_SQL = f"""
{_ASSIGNED}
SELECT listing_id, count(DISTINCT neighbourhood) AS neighbourhoods
FROM assigned WHERE neighbourhood IS NOT NULL
GROUP BY listing_id HAVING count(DISTINCT neighbourhood) >= 2
"""

_PAIRS = f"""{_q.ASSIGNED_CTE},
truth AS (SELECT DISTINCT listing_id, neighbourhood FROM neighbourhood_truth),
pairs AS (
  SELECT a.listing_id, a.neighbourhood AS assigned, t.neighbourhood AS labelled,
         coalesce(a.neighbourhood = t.neighbourhood, false) AS same
  FROM assigned a JOIN truth t ON t.listing_id = a.listing_id
)"""

ASSIGNMENT_ACCURACY_SQL = f"""
WITH {_PAIRS}
SELECT CAST(count_if(same) AS BIGINT) AS matches, CAST(count_if(NOT same) AS BIGINT) AS mismatches,
       CASE WHEN count(*) > 0 THEN count_if(same) / (count_if(same) + count_if(NOT same)) * 100 END AS match_pct
FROM pairs
"""

ASSIGNMENT_MISMATCHES_SQL = f"WITH {_PAIRS} SELECT listing_id, assigned, labelled FROM pairs WHERE NOT same"

ASSIGNMENT_CONFUSION_SQL = f"""
WITH {_PAIRS}
SELECT labelled, assigned, count(*) AS pairs FROM pairs GROUP BY labelled, assigned
"""

LISTINGS_PER_NEIGHBOURHOOD_SQL = f"""
{_ASSIGNED}
SELECT n.neighbourhood, count(DISTINCT a.listing_id) AS listings
FROM (SELECT DISTINCT neighbourhood FROM neighbourhood_shapes) n
LEFT JOIN assigned a ON a.neighbourhood = n.neighbourhood
GROUP BY n.neighbourhood
"""

AVERAGE_PRICE_BY_NEIGHBOURHOOD_SQL = f"""
{_ASSIGNED}
SELECT neighbourhood, count(price) AS listings, sum(price) / count(price) AS average_price
FROM (SELECT DISTINCT neighbourhood, listing_id, price FROM assigned WHERE neighbourhood IS NOT NULL)
GROUP BY neighbourhood
"""

MAPPING_NAMES_WITHOUT_SHAPE_SQL = """
SELECT neighbourhood, count(DISTINCT listing_id) AS listings
FROM listing_neighbourhoods
WHERE neighbourhood <> '' AND neighbourhood NOT IN (SELECT neighbourhood FROM neighbourhood_shapes)
GROUP BY neighbourhood
"""
