"""Access to the raw Parquet tables of a listings data folder.

A data folder holds one Parquet file (or folder) per table, named after the
table: ``listings``, ``calendar``, ``listing_neighbourhoods``,
``neighbourhood_shapes``, ``neighbourhood_truth`` and ``alternative_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "listings",
    "calendar",
    "listing_neighbourhoods",
    "neighbourhood_shapes",
    "neighbourhood_truth",
    "alternative_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _files(spark: SparkSession, path: str):
    """A path and its file system, of whatever kind that is."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path with wildcards names, in order."""
    path, files = _files(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, or any that its wildcards name, is there."""
    return bool(matching(spark, pattern))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder rather than a single file; a missing path is an error."""
    hadoop_path, files = _files(spark, path)
    if not files.exists(hadoop_path):
        raise FileNotFoundError(path)
    return files.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
