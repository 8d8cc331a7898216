"""Typed inputs of the jobs, read from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.tables import read_table
from staylens.sources.typed import named_pairs, truth_pairs, typed_listings, typed_shapes


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_listings(read_table(spark, tables_dir, "listings"))


def listings_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listings that also keep the raw amenity text (``amenities_text``)."""
    return typed_listings(read_table(spark, tables_dir, "listings"), keep_amenity_text=True)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw calendar (string flag and price, as scraped)."""
    return read_table(spark, tables_dir, "calendar")


def mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_neighbourhoods")


def named_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_pairs(mapping(spark, tables_dir))


def shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_shapes(read_table(spark, tables_dir, "neighbourhood_shapes"))


def truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truth_pairs(read_table(spark, tables_dir, "neighbourhood_truth"))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alternative_requests")
