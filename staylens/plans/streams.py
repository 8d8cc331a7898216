"""Streaming calendar jobs run over a data folder's calendar table.

The calendar table, one file or a folder of files, is streamed as it lies; a production stream
points :func:`staylens.streaming.calendar_stream.run_calendar_stream` at the
landing folder of new scrape files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.store import new_output_path
from staylens.sources.tables import is_folder, table_path
from staylens.streaming import calendar_stream as cs


def _run(spark: SparkSession, tables_dir: str, out_path: str | None, newest=cs.newest_codes) -> str:
    out = out_path or new_output_path(spark, "calendar_stream")
    table = table_path(tables_dir, "calendar")
    # Spark streams folders only, so a single file is picked out of its folder by name
    source, glob = (table, None) if is_folder(spark, table) else (tables_dir, "calendar.parquet")
    cs.run_calendar_stream(spark, source, out, f"{out}/_checkpoint", newest, glob=glob).awaitTermination()
    return out


def calendar_upsert_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Current availability after streaming the whole calendar."""
    return cs.current_state(spark, _run(spark, tables_dir, out_path))


def free_listing_counts_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Free listings per night after streaming the whole calendar."""
    return cs.free_counts(spark, _run(spark, tables_dir, out_path))


def stale_listings_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Listings that no scrape has seen for three days, after streaming the whole calendar."""
    return cs.stale_listings(spark, _run(spark, tables_dir, out_path, cs.last_sightings))


# --- reference SQL (DuckDB, raw tables as views) ---------------------------------

STALE_LISTINGS_SQL = f"""
SELECT listing_id, max(scraped_at) AS last_seen FROM calendar GROUP BY listing_id
HAVING last_seen < (SELECT max(scraped_at) FROM calendar) - INTERVAL {cs.STALE_HOURS} HOUR
"""
