"""Streaming calendar state survives stops and late rows."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tables import SCHEMAS
from staylens.streaming import calendar_stream as cs

NIGHT, NEXT = dt.date(2026, 7, 1), dt.date(2026, 7, 2)


def at(hour):
    return dt.datetime(2026, 2, 20, hour, tzinfo=dt.timezone.utc)


# Made-up scrape rows for the test, one list per arriving file.
BATCHES = [
    [(1, NIGHT, "t", None, at(5)), (2, NIGHT, "f", None, at(5)), (1, NEXT, "f", None, at(5))],
    [(1, NIGHT, "f", None, at(9)), (3, NIGHT, "t", None, at(9))],
    # late, older scrapes and an exact repeat
    [(1, NIGHT, "t", None, at(1)), (2, NIGHT, "t", None, at(1)), (3, NIGHT, "t", None, at(9))],
    # two rows of the newest scrape disagree: free wins
    [(2, NIGHT, "f", None, at(9)), (2, NIGHT, "t", None, at(9))],
]


def write_file(path, rows):
    schema = SCHEMAS["calendar"]
    columns = list(zip(*rows))
    pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema), path)


import pytest


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    out = str(tmp_path / "out")
    batch = spark.createDataFrame(BATCHES[0], SCHEMAS_SPARK)
    for _ in range(2):
        cs.add_batch(batch, 0, out)
    counts = sorted(map(tuple, cs.free_counts(spark, out).collect()))
    assert counts == [(NIGHT, 1, 2), (NEXT, 0, 1)]


SCHEMAS_SPARK = "listing_id long, date date, available string, price string, scraped_at timestamp"


def test_a_listing_seen_again_is_no_longer_stale(spark, tmp_path):
    source, out = tmp_path / "landing", str(tmp_path / "seen")
    source.mkdir()

    def stale_after(name, *rows):
        write_file(source / name, [(i, NIGHT, "t", None, at(0) + dt.timedelta(hours=hours)) for i, hours in rows])
        cs.run_calendar_stream(spark, str(source), out, f"{out}/_checkpoint", cs.last_sightings).awaitTermination()
        return {r.listing_id for r in cs.stale_listings(spark, out).collect()}

    assert stale_after("part-0.parquet", (1, 0), (2, 1), (3, 73)) == {1}
    assert stale_after("part-1.parquet", (4, 74), (3, 0)) == {1, 2}  # the old row of 3 comes late
    assert stale_after("part-2.parquet", (1, 74)) == {2}


def test_nothing_streamed_yet_is_empty(spark, tmp_path):
    out = str(tmp_path / "out")
    assert cs.current_state(spark, out).collect() == []
    assert cs.free_counts(spark, out).collect() == []
    assert cs.stale_listings(spark, out).collect() == []


def test_a_single_batch_is_read_without_merging_again(spark, tmp_path):
    out = str(tmp_path / "out")
    cs.add_batch(spark.createDataFrame(BATCHES[3], cs.CALENDAR_SCHEMA), 0, out)
    state = cs.current_state(spark, out)
    assert "Exchange" not in state._jdf.queryExecution().executedPlan().toString()
    assert [row["available"] for row in state.collect()] == [True]


def test_newest_rows_of_a_batch_are_written_in_order(spark):
    batch = spark.range(200).selectExpr(
        "id % 7 as listing_id", "date_add(date'2026-03-01', cast(id * 37 % 100 as int)) as date", "'t' as available",
        "timestamp_seconds(1771500000 + id % 3) as scraped_at",
    )
    rows = cs.newest_codes(batch).withColumn("part", F.spark_partition_id()).collect()
    order = [(r.part, r.listing_id, r.code, r.date) for r in rows]
    assert len(rows) > 50 and order == sorted(order)
