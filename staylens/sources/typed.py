"""Typed forms of the raw tables.

These are lazy projections: nothing is read until an action runs, and the
casts stay inside whole-stage generated code. Bad numbers become null and the
job continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import parse_geometry
from staylens.functions.parse import parse_amenities, parse_double, parse_price

LISTING_COLUMNS = (
    "listing_id",
    "name",
    "description",
    "city",
    "room_type",
    "price",
    "latitude",
    "longitude",
    "amenities",
)


def typed_listings(raw: DataFrame, keep_amenity_text: bool = False) -> DataFrame:
    """One row per raw listing with numeric price and coordinates and parsed
    amenity items; names, descriptions, cities and room types unchanged.

    ``keep_amenity_text`` adds the raw brace list as ``amenities_text``.
    """
    extra = [F.col("amenities").alias("amenities_text")] if keep_amenity_text else []
    return raw.select(
        F.col("id").cast("long").alias("listing_id"),
        "name",
        "description",
        "city",
        "room_type",
        parse_price(F.col("price")).alias("price"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        parse_amenities(F.col("amenities")).alias("amenities"),
        *extra,
    )


def availability_flag(available):
    """``t`` is true, ``f`` false, anything else null."""
    return F.when(available == "t", True).when(available == "f", False)


def typed_calendar(raw: DataFrame) -> DataFrame:
    """Distinct raw calendar rows with a boolean flag and a numeric price.

    Late and conflicting scrapes are kept; only exact repeats collapse.
    """
    return raw.dropDuplicates().select(
        "listing_id",
        "date",
        availability_flag(F.col("available")).alias("available"),
        parse_price(F.col("price")).alias("price"),
        "scraped_at",
    )


def named_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (listing_id, neighbourhood) pairs with a non-empty name.

    Names are compared exactly: ``'X'``, ``'X '`` and ``'x'`` differ.
    """
    return (
        raw.where(F.col("neighbourhood").isNotNull() & (F.col("neighbourhood") != ""))
        .select("listing_id", "neighbourhood")
        .dropDuplicates()
    )


def truth_pairs(raw: DataFrame) -> DataFrame:
    """Distinct hand labels; a listing with two different labels keeps both."""
    return raw.select("listing_id", "neighbourhood").dropDuplicates()


def typed_shapes(raw: DataFrame) -> DataFrame:
    """Neighbourhood shapes as nested coordinates, one row per input row."""
    parsed = parse_geometry(F.col("geometry"))
    return raw.select(
        "neighbourhood",
        "city",
        parsed["type"].alias("geometry_type"),
        parsed["polygons"].alias("polygons"),
    )
