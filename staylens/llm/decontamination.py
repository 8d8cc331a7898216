"""Benchmark passages in a corpus, found by a prefix-filtered set join.

A benchmark item is contaminated text wherever ten consecutive words of it
occur. Each such window is a set of word shingles, and a document that holds
the window holds all of them, the rarest included. So the join needs one
shingle per window only: shingles are ordered by how often the corpus has them,
windows with a shingle that it lacks are out, and documents are matched on each
window's rarest shingle. Its offset fixes where the window would have to lie;
a match counts only if the words there are exactly those of the window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from staylens.llm.bloom import build_filter, passing
from staylens.llm.staging import stored
from staylens.llm.words import shingle_hashes, word_blocks
from staylens.sources.tables import read_table

WINDOW = 10
SHINGLE = 3

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    """Words of a text: A-Z lower-cased, parted by ASCII characters other than letters and digits."""
    return [w.decode() for w in _WORD.findall((text or "").encode().lower())]


def _window_rows(texts: pa.Array) -> pa.Array:
    rows: list[list[dict]] = []
    for _, hashes, starts in word_blocks(texts):
        for row in range(len(starts) - 1):
            own = hashes[starts[row] : starts[row + 1]]
            words = words_of(texts[len(rows)].as_py())
            size = min(WINDOW, len(own))
            shingles = shingle_hashes(own, min(SHINGLE, size)).view(np.int64).tolist() if size else []
            inner = size - min(SHINGLE, size) + 1
            rows.append([
                {"words": words[at : at + size], "shingles": shingles[at : at + inner]}
                for at in range(len(own) - size + 1 if size else 0)
            ])
    kind = pa.struct([("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))])
    return pa.array(rows, pa.list_(kind))


_WINDOWS = ArrayType(StructType().add("words", ArrayType(StringType())).add("shingles", ArrayType(LongType())))
_CANDIDATES = StructType().add("n_words", LongType()).add(
    "places",
    ArrayType(
        StructType().add("shingle", LongType()).add("at", IntegerType()).add("before", IntegerType()).add("around", ArrayType(StringType()))
    ),
)


def _matching_shingles(texts: pa.Array, bits: np.ndarray, widths: list[int]) -> Iterator[tuple]:
    """Per block: first row, where each text's words begin, and per width the text,
    word position and hash of the shingles that pass the filter."""
    for row, hashes, starts in word_blocks(texts):
        found = []
        for width in widths:
            shingles = shingle_hashes(hashes, width)
            at = passing(bits, shingles)
            owner = np.searchsorted(starts, at, "right") - 1
            inside = at + width <= starts[owner + 1]
            found.append((width, owner[inside], at[inside], shingles[at[inside]]))
        yield row, starts, found


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per window of each item; an item of fewer than ``WINDOW`` words, but not none, is one window."""
    rows = F.arrow_udf(_window_rows, _WINDOWS)
    return benchmark.select(F.col(item).cast("string").alias("item"), F.explode(rows(F.col(text))).alias("w")).select(
        "item", F.array_join("w.words", " ").alias("window"), "w.words", "w.shingles"
    )


def _rarest_shingles(texts: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Each window that can occur, with its rarest shingle in the corpus and that shingle's offset."""
    spark = texts.sparkSession
    shingles = windows.groupBy("window").agg(F.any_value("shingles").alias("shingles"), F.any_value("words").alias("words"))
    every = shingles.select("window", "words", F.posexplode("shingles").alias("offset", "shingle"))
    bits = spark.sparkContext.broadcast(build_filter(every.select("shingle")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found in _matching_shingles(batch.column(0), bits.value, widths):
                seen, times = np.unique(np.concatenate([x[3] for x in found]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(times)], ["shingle", "times"])

    times = texts.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    return (
        every.join(times, "shingle", "left")
        .groupBy("window", "words")
        .agg(
            F.min_by(F.struct("shingle", "offset"), F.struct("times", "offset")).alias("rarest"),
            F.bool_and(F.col("times").isNotNull()).alias("possible"),
        )
        .where("possible")
        .select("window", "words", "rarest.*")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` without its text, with a struct column ``contamination``:
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids of the items hit, as sorted distinct strings).

    One row per input row, repeated rows included. Null and empty texts have no
    words, on either side. A column already named ``contamination`` is replaced.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    widths = list(range(1, SHINGLE + 1))
    wanted = stored(_rarest_shingles(docs.select(text), windows, widths), "rarest-shingles")
    bits = spark.sparkContext.broadcast(build_filter(wanted.select("shingle")))
    reach = WINDOW - SHINGLE

    @F.arrow_udf(_CANDIDATES)
    def candidates(texts: pa.Array) -> pa.Array:
        rows: list[dict] = []
        for row, starts, found in _matching_shingles(texts, bits.value, widths):
            rows += [{"n_words": int(n), "places": []} for n in np.diff(starts)]
            words: dict[int, list[str]] = {}
            for width, owners, places, shingles in found:
                # a shingle narrower than the usual one is a whole window
                side = reach if width == SHINGLE else 0
                for owner, place, shingle in zip(owners.tolist(), places.tolist(), shingles.view(np.int64).tolist()):
                    if owner not in words:
                        words = {owner: words_of(texts[row + owner].as_py())}
                    at = place - int(starts[owner])
                    before = min(side, at)
                    around = words[owner][at - before : at + width + side]
                    rows[row + owner]["places"].append({"shingle": shingle, "at": at, "before": before, "around": around})
        kind = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(kind))]))

    others = [c for c in docs.columns if c != text]
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("doc"),
            F.struct(*[F.col(c) for c in others], F.lit(None).cast("boolean").alias("_")).alias("row"),
            candidates(F.col(text)).alias("found"),
        ),
        "benchmark-candidates",
    )
    first = F.col("before") - F.col("offset")
    hits = (
        scanned.select("doc", F.explode("found.places").alias("place"))
        .select("doc", "place.*")
        .join(wanted, "shingle")
        .where((first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("words")) == F.col("words")))
        .select("doc", "window", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.size("words")).alias("end"))
    )
    hits = stored(hits, "benchmark-hits")
    earlier = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    n_hit = (
        hits.select("doc", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)).alias("new"))
        .groupBy("doc")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = (
        hits.select("doc", "window").distinct().join(windows.select("window", "item").distinct(), "window")
        .groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        scanned.select("doc", "row", F.col("found.n_words").alias("n_words"))
        .join(n_hit, "doc", "left")
        .join(items, "doc", "left")
        .select(
            *[F.col("row")[c].alias(c) for c in others if c != "contamination"],
            F.struct(
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ).alias("contamination"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any benchmark item."""
    key = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    found = find_contamination(docs.select(key.alias("key"), F.col(text).alias("text")), benchmark)
    hit = stored(found.where("contamination.n_hit > 0").select("key").distinct(), "contaminated")
    return docs.join(hit, key == hit["key"], "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a checksum of the items hit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )
