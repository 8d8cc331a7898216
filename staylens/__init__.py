"""staylens: short-term rental analytics on Spark DataFrames.

Characteristic words of listings and neighbourhoods (TF-IDF), alternative
listings by date, room type, price, distance and shared amenities,
neighbourhood assignment from coordinates and polygons, calendar state and
price summaries. Every job is a function from DataFrames (or a folder of
Parquet tables) to a DataFrame; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
