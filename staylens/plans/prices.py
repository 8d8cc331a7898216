"""Price and amenity summaries of the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import pricing
from staylens.plans import inputs
from staylens.plans import sqlparts as _q


def average_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a price and their mean price, per city as written."""
    return pricing.average_price_by_city(inputs.listings(spark, tables_dir))


def city_prices(spark: SparkSession, tables_dir: str, cities=pricing.DEFAULT_CITIES) -> DataFrame:
    """The prices of all listings in the named cities (exact names)."""
    return pricing.city_prices(inputs.listings(spark, tables_dir), cities)


def amenity_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings of each city offer each amenity item."""
    return pricing.amenity_counts_by_city(inputs.listings(spark, tables_dir))


# --- reference SQL (DuckDB, raw tables as views) ---------------------------------


AVERAGE_PRICE_BY_CITY_SQL = f"""
SELECT city, count(p) AS listings, sum(p) / count(p) AS average_price
FROM (SELECT city, {_q.price('price')} AS p FROM listings)
GROUP BY city
"""

CITY_PRICES_SQL = f"""
SELECT id AS listing_id, city, {_q.price('price')} AS price
FROM listings
WHERE city IN ('Port Halvard', 'Brennick', 'Saltmere Bay')
"""

AMENITY_COUNTS_BY_CITY_SQL = f"""
SELECT city, item AS amenity, count(DISTINCT id) AS listings
FROM (SELECT id, city, unnest({_q.amenities('amenities')}) AS item FROM listings)
WHERE item <> ''
GROUP BY city, item
"""
