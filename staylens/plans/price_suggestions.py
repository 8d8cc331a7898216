"""Nightly prices suggested to hosts, learned from the listings that have one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.price_model import held_out, learn_prices, traits
from staylens.plans import inputs
from staylens.sources.store import new_output_path


def learn_price_model(spark: SparkSession, tables_dir: str, model_path: str) -> None:
    """Learn from the priced listings that are not held out, and save the model as a new folder."""
    homes = traits(inputs.listings_with_text(spark, tables_dir))
    learn_prices(homes.where(~held_out(F.col("listing_id")))).save(model_path)


def suggest_prices_with(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """A price for every listing from a saved model: ``(listing_id, price,
    suggested_price, held_out)``. Nothing is learned, so the listings may be new."""
    homes = traits(inputs.listings_with_text(spark, tables_dir))
    untaught = F.col("price").isNotNull() & held_out(F.col("listing_id"))
    return PipelineModel.load(model_path).transform(homes).select("listing_id", "price", "suggested_price", untaught.alias("held_out"))


def suggest_prices(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn, save the model, and suggest a price for every listing with it."""
    path = model_path or new_output_path(spark, "price_model")
    learn_price_model(spark, tables_dir, path)
    return suggest_prices_with(spark, tables_dir, path)
