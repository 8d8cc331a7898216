"""Where results go: text files and Parquet tables under a shared folder.

Every output folder lives under the session's ``spark.checkpoint.dir``, the
shared location a cluster names for durable intermediate data, so outputs
survive the loss of any executor. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from staylens.operators.calendar import decode_table, merge_codes
from staylens.sources.tables import exists, matching

# Null is written as \N (the usual marker of tab-separated dumps), so an
# empty string and a missing value stay different.
NULL_MARKER = "\\N"

_TEXT_OPTIONS = dict(
    header=False,
    quote="",
    escapeQuotes=False,
    emptyValue="",
    nullValue=NULL_MARKER,
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="staylens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, under the shared root."""
    return f"{shared_root(spark)}/outputs/{name}-{uuid.uuid4().hex}"


# Characters that would break a line-per-row file, and how they are written.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escape(text: Column) -> Column:
    for plain, written in {"\\": "\\\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    def restore(part: Column) -> Column:
        for plain, written in _ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")


def _escaped(df: DataFrame) -> DataFrame:
    """Strings with backslashes, tabs and line breaks escaped, so that a row stays one line."""
    return df.select(
        [_escape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields]
    )


def write_tsv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Headerless tab-separated lines, values unquoted and untrimmed; tabs, line
    breaks and backslashes in text are escaped (``\\t``, ``\\n``, ``\\r``, ``\\\\``).

    ``single_file`` writes one part file; on an ordered input the order is
    kept, because coalescing concatenates partitions in order. Fails if the
    folder exists.
    """
    out = _escaped(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(sep="\t", **_TEXT_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless tab-separated lines written by :func:`write_tsv` with a
    fixed schema; ``\\N`` is null and an empty field is an empty string."""
    fields = StructType.fromDDL(schema).fields
    pieces = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[
            F.when(F.get(pieces, i) == NULL_MARKER, F.lit(None))
            .otherwise(_unescape(F.get(pieces, i)) if isinstance(f.dataType, StringType) else F.get(pieces, i))
            .cast(f.dataType)
            .alias(f.name)
            for i, f in enumerate(fields)
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated text files; fails if the folder exists."""
    _escaped(df).write.mode("errorifexists").options(sep=",", **_TEXT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(sep=",", **_TEXT_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_once(
    spark: SparkSession,
    path: str,
    work: DataFrame,
    key: str,
    compute,
    done_marker: str,
) -> DataFrame:
    """Add to the table at ``path`` the results for the ``key`` values of
    ``work`` that no committed run has answered yet.

    ``compute(todo)`` returns the result rows for the pending work rows. Each
    key also gets one marker row (``done_marker`` true, other result columns
    null) written in the same Spark job as its results. Every run writes its
    own folder ``run=<id>`` and readers only see runs whose ``_SUCCESS`` marker
    exists, so a run stopped at any point, even half way through committing,
    counts as not done and its keys are answered again by the next run:
    nothing is answered twice and nothing is lost. Returns the result rows.
    """
    def committed():
        runs = [marker.removesuffix("/_SUCCESS") for marker in matching(spark, f"{path}/run=*/_SUCCESS")]
        return spark.read.parquet(*runs) if runs else None

    existing = committed()
    todo = work if existing is None else work.join(existing.select(key).distinct(), key, "left_anti")
    results = compute(todo).withColumn(done_marker, F.lit(False))
    markers = todo.select(key).distinct().withColumn(done_marker, F.lit(True))
    rows = results.unionByName(markers, allowMissingColumns=True)
    rows.write.mode("errorifexists").parquet(f"{path}/run={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")
    return committed().where(~F.col(done_marker)).drop(done_marker)


def merge_into_state(spark: SparkSession, coded: DataFrame, path: str) -> DataFrame:
    """Upsert coded calendar rows into the Parquet table at ``path`` and return the current state.

    Only rows newer than what the table has are appended; the state is the newest
    row per listing and night. So merging the same rows again changes nothing, and
    a merge stopped half way is completed by the next one.
    """
    newer = merge_codes(coded)
    known_before = exists(spark, f"{path}/*.parquet")
    if known_before:
        known = merge_codes(spark.read.parquet(path)).withColumnRenamed("code", "known")
        newer = newer.join(known, ["listing_id", "date"], "left").where("known is null or code > known").drop("known")
        if newer.isEmpty():
            return decode_table(merge_codes(spark.read.parquet(path)))
    # sorted by night, so that a search for one reads few row groups
    newer.sortWithinPartitions("date", "listing_id").write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    # the first merge leaves one row per listing and night: nothing to merge again
    return decode_table(merge_codes(table) if known_before else table)
