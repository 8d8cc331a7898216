"""Ranking without gathering everything into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.store import new_output_path, write_table


def global_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add a dense 1-based position over the whole DataFrame.

    The rows are range-partitioned and sorted within partitions on ``order``
    (which must be a total order); each row's position is its partition's
    offset (a prefix sum over one count per partition, a table of at most
    ``spark.sql.shuffle.partitions`` rows) plus its place inside the
    partition. Unlike an unpartitioned window, no task ever holds more than
    one range of the data.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    # Written once: computed twice, the ranges could get different borders.
    path = new_output_path(spark, "ranked")
    write_table(rows, path)
    sorted_rows = spark.read.schema(rows.schema).parquet(path)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1).cast("int")).drop(
        "_part", "_local", "_offset"
    )
