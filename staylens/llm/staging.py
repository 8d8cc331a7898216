"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylens.sources.store import new_output_path, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's ``spark.checkpoint.dir`` and read it back.

    Later jobs read the files instead of computing ``df`` again, a lost executor
    costs nothing, and the planner knows the table's true size.
    """
    path = new_output_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
