"""Calendar state and last sightings of listings, kept current from a stream of scrape rows.

Scrape files arriving in a folder are read as a file stream. Each micro-batch adds
its own folder of newest rows to an ordinary Parquet table, partitioned by batch;
a batch replayed after a failure replaces its own folder only. What holds now is
one ``max`` over the table, so late, older scrapes never win and the order of
batches does not matter. The query's checkpoint records which files are done: a
restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.calendar import coded_rows, decode_table, free_counts_from_state, merge_codes
from staylens.sources.tables import exists, matching

CALENDAR_SCHEMA = "listing_id long, date date, available string, price string, scraped_at timestamp"
STALE_HOURS = 72


def newest_codes(batch: DataFrame) -> DataFrame:
    """The newest state per listing and night of a batch, sorted: most nights of a
    listing are scraped together, so their rows are alike and take little space."""
    return merge_codes(coded_rows(batch)).sortWithinPartitions("listing_id", "code", "date")


def last_sightings(batch: DataFrame) -> DataFrame:
    """``(listing_id, last_seen)``: when each listing of a batch was last scraped."""
    return batch.groupBy("listing_id").agg(F.max("scraped_at").alias("last_seen"))


def add_batch(batch: DataFrame, batch_id: int, out_path: str, newest: Callable[[DataFrame], DataFrame] = newest_codes) -> None:
    """Write what is newest in a micro-batch as that batch's part of the table."""
    newest(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")


def run_calendar_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    newest: Callable[[DataFrame], DataFrame] = newest_codes,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    options = {"pathGlobFilter": glob, "maxFilesPerTrigger": max_files_per_trigger}
    stream = spark.readStream.schema(CALENDAR_SCHEMA).options(**{k: v for k, v in options.items() if v}).parquet(source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, out_path, newest)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches so far; none before the first one."""
    # the checkpoint may be there before any batch is
    if not exists(spark, f"{path}/batch_id=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_state(spark: SparkSession, out_path: str) -> DataFrame:
    """``(listing_id, date, available, scraped_at)``: the newest scrape of each listing and night."""
    schema = "listing_id long, date date, code long"
    batches = matching(spark, f"{out_path}/batch_id=*")
    if len(batches) == 1:  # a batch has one row per listing and night: nothing to merge
        return decode_table(spark.read.schema(schema).parquet(*batches))
    return decode_table(merge_codes(_table(spark, out_path, schema)))


def free_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``(date, free_listings, listings)`` of the current state."""
    return free_counts_from_state(current_state(spark, out_path))


def stale_listings(spark: SparkSession, out_path: str, hours: int = STALE_HOURS) -> DataFrame:
    """``(listing_id, last_seen)`` of the listings that were last seen more than ``hours`` before
    the newest scrape of any listing. ``out_path`` is a table of ``last_sightings``."""
    sightings = _table(spark, out_path, "listing_id long, last_seen timestamp")
    seen = sightings.groupBy("listing_id").agg(F.max("last_seen").alias("last_seen"))
    now = sightings.select(F.max("last_seen")).scalar()
    return seen.where(F.col("last_seen") < now - F.make_interval(hours=F.lit(hours)))
