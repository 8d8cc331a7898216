"""Price and amenity summaries per city or neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CITIES = ("Port Halvard", "Brennick", "Saltmere Bay")


def average_price_by_city(listings: DataFrame) -> DataFrame:
    """``(city, listings, average_price)``: listings with a price and their mean.

    Cities are grouped exactly as written (case and spaces count; null is a
    group of its own).
    """
    return listings.groupBy("city").agg(
        F.count("price").alias("listings"),
        (F.sum("price") / F.count("price")).alias("average_price"),
    )


def city_prices(listings: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """``(listing_id, city, price)`` for listings of the named cities."""
    return listings.where(F.col("city").isin(list(cities))).select("listing_id", "city", "price")


def amenity_counts_by_city(listings: DataFrame) -> DataFrame:
    """``(city, amenity, listings)``: listings per city offering each item.

    Items as parsed for ranking (not trimmed); empty items ignored; a repeated
    item counts once per listing, removed inside the row before exploding.
    """
    items = F.array_distinct(F.filter("amenities", lambda item: item != ""))
    exploded = listings.select("city", F.explode(items).alias("amenity"))
    return exploded.groupBy("city", "amenity").agg(F.count(F.lit(1)).alias("listings"))


def average_price_by_neighbourhood(assigned: DataFrame) -> DataFrame:
    """``(neighbourhood, listings, average_price)`` from point assignments
    carrying ``price``; a listing in two shapes counts in both."""
    named = assigned.where(F.col("neighbourhood").isNotNull())
    return named.groupBy("neighbourhood").agg(
        F.count("price").alias("listings"),
        (F.sum("price") / F.count("price")).alias("average_price"),
    )


def listings_per_neighbourhood(assigned: DataFrame, shapes: DataFrame) -> DataFrame:
    """``(neighbourhood, listings)`` for every shape name, 0 when none."""
    counts = (
        assigned.where(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .agg(F.count_distinct("listing_id").alias("listings"))
    )
    names = shapes.select("neighbourhood").distinct()
    return names.join(counts, "neighbourhood", "left").select(
        "neighbourhood", F.coalesce("listings", F.lit(0)).cast("long").alias("listings")
    )
