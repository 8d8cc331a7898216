"""Suggesting nightly prices from what listings like a home ask.

A linear model of the logarithm of the price, fitted with Huber's loss so that
joke prices count little, and then moved so that half of the prices learned from
lie above what it says. Traits are hashed to a fixed number of features: the model
keeps its size however many cities or amenities there are. It is an ordinary
Spark ML pipeline, ``suggested_price`` included, that can be saved and loaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parse import strip_unicode, tidy_amenities

FEATURES = 1 << 10
REGULARIZATION = 0.1
LEAST_LISTINGS = 200  # below that, the median of the prices is suggested for all
PLACE_DEGREES = 0.1
PRICE_OF_NOTHING = 100.0  # what is suggested if no price at all could be learned from


def held_out(listing_id: Column) -> Column:
    """A fixed fifth of all listings, whatever they cost."""
    return F.pmod(F.xxhash64(listing_id.cast("long")), F.lit(5)) == 0


def traits(listings: DataFrame) -> DataFrame:
    """What the model sees of typed listings with ``amenities_text``; missing values are traits too."""
    place = F.concat_ws("/", *[F.floor(F.col(c) / PLACE_DEGREES) for c in ("latitude", "longitude")])
    return listings.select(
        "listing_id",
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        F.coalesce("room_type", F.lit("")).alias("room_type"),
        F.coalesce(F.lower(strip_unicode(F.col("city"))), F.lit("")).alias("city"),
        place.alias("place"),
        F.coalesce(tidy_amenities(F.col("amenities_text")), F.array()).alias("items"),
    )


def _suggestion(expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, greatest(round({expression}, 2), 0.01D) AS suggested_price FROM __THIS__")


def learn_prices(homes: DataFrame) -> PipelineModel:
    """Fit the model to all ``traits`` rows that have a price."""
    priced = homes.where(F.col("price").isNotNull()).withColumn("log_price", F.ln("price"))
    spread = F.percentile_approx("log_price", F.array(*map(F.lit, (0.01, 0.5, 0.99))), F.lit(10_000))
    n, quantiles = priced.agg(F.count("*"), spread).first()
    if n < LEAST_LISTINGS or quantiles[0] == quantiles[2]:
        usual = f"exp({quantiles[1]!r}D)" if n else f"{PRICE_OF_NOTHING!r}D"
        return Pipeline(stages=[_suggestion(usual)]).fit(priced)
    stages = [
        FeatureHasher(inputCols=["room_type", "city", "place"], outputCol="traits", numFeatures=FEATURES),
        HashingTF(inputCol="items", outputCol="amenities", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["traits", "amenities"], outputCol="features"),
        LinearRegression(loss="huber", labelCol="log_price", regParam=REGULARIZATION, predictionCol="log_suggestion"),
    ]
    fitted = Pipeline(stages=stages).fit(priced)
    off = fitted.transform(priced).agg(F.percentile_approx(F.col("log_price") - F.col("log_suggestion"), 0.5, 10_000)).first()[0]
    low, _, high = quantiles
    inside = f"least(greatest(log_suggestion + {off!r}D, {low!r}D), {high!r}D)"
    return PipelineModel(stages=[*fitted.stages, _suggestion(f"exp({inside})")])
