"""Passages that several documents share, wherever they stand in them.

Two kinds of paragraph are compared by MinHash. The lines of a text are its own
paragraphs: each is signed with the smallest hashes of its five-word shingles, the
signature is cut into bands, and lines that share a band match if 80 % of their
distinct shingles are the same. Passages may also stand in the middle of other
text, so every stretch of 14 words has the smallest of its shingles as an anchor,
and the 36 words around each anchor are a paragraph too. Two of those that are 80 %
the same differ at their ends alone, so it is enough to match equal ones.

Paragraphs of different documents that match, directly or through others, form a
cluster, which is kept in its first document and removed from the others: of no
passage do all versions disappear.

Any passage of 45 words or more that is equal in two documents is found, each time
that they have it; lines of 36 words or more that are 80 % the same are found in
99.8 % of cases at that limit, and more often above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from staylens.llm.bloom import build_filter, passing
from staylens.llm.near_duplicates import linked_classes
from staylens.llm.staging import stored
from staylens.llm.words import mix, shingle_hashes, text_shingles, word_blocks
from staylens.sources.tables import read_table

PARAGRAPH = 36
SHINGLE = 5
PASSAGE = 45  # an equal passage of so many words has an anchor with its whole paragraph inside
LEAD = 16  # words of a paragraph before its anchor
BANDS, ROWS = 6, 2

_PLACES = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("node", LongType()))
_LINES = ArrayType(
    StructType().add("start", IntegerType()).add("end", IntegerType()).add("node", LongType()).add("bands", ArrayType(LongType()))
)
_SETS = ArrayType(StructType().add("node", LongType()).add("shingles", ArrayType(IntegerType())))


def anchors(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position and hash of every place of the MinHash shingles of all stretches."""
    shingles = shingle_hashes(words, SHINGLE)
    inside = PASSAGE - PARAGRAPH + 1
    stretch = inside + SHINGLE - 1
    if len(shingles) < inside:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.arange(len(shingles) - inside + 1)
    owner = np.searchsorted(starts, begins, "right") - 1
    within = (begins + stretch <= starts[owner + 1]) & (starts[owner + 1] - starts[owner] >= PARAGRAPH)
    at = np.unique(begins[within] + np.argmin(sliding_window_view(shingles, inside), axis=1)[within])
    return np.searchsorted(starts, at, "right") - 1, at, shingles[at]


def _count_anchors(batches):
    for batch in batches:
        for _, words, starts in word_blocks(batch.column(0)):
            owner, _, anchor = anchors(words, starts)
            order = np.lexsort((owner, anchor))
            owner, anchor = owner[order], anchor[order]
            first = np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])][: len(anchor)]
            seen, texts = np.unique(anchor[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(texts)], ["anchor", "texts"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def _by_text(texts: int, blocks: list[tuple[np.ndarray, pa.Table]], empty: pa.Schema) -> pa.Array:
    """One list per text of the rows of all ``blocks``, each given with the texts of its rows, in order."""
    rows = pa.concat_tables([empty.empty_table(), *(rows for _, rows in blocks)]).to_struct_array().combine_chunks()
    rows = rows if isinstance(rows, pa.StructArray) else pa.concat_arrays(rows.chunks)
    owner = np.concatenate([np.zeros(0, np.int64), *(owner for owner, _ in blocks)])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), rows)


_PLACE = pa.schema([("start", pa.int32()), ("end", pa.int32()), ("node", pa.int64())])
_LINE = _PLACE.append(pa.field("bands", pa.list_(pa.int64())))
_SET = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int32()))])


def _long_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of the lines of ``PARAGRAPH`` words or more: text, first word, end and
    identity of each; all their shingles, and where each line's begin."""
    split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    lines, sizes = split.flatten(), split.value_lengths().to_numpy()
    owner, first = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = np.zeros(len(lines) + 1, np.int64)  # words of the batch before each line
    for row, words, starts in word_blocks(lines):
        begins[row : row + len(starts)] = begins[row] + starts
        shingles, line = text_shingles(words, starts, SHINGLE)
        long = (np.diff(starts) >= PARAGRAPH)[line]
        shingles, line = shingles[long], line[long]
        if len(line):
            at = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
            which = row + line[at]
            base = begins[first[which]]
            yield owner[which], begins[which] - base, begins[which + 1] - base, np.add.reduceat(shingles, at), shingles, at


def band_hashes(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash per band (lines x ``BANDS``) of the MinHash signatures of lines whose shingles begin ``at``."""
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(at), BANDS)).copy()
    for k in range(BANDS * ROWS):
        smallest = np.minimum.reduceat(mix(shingles ^ mix(np.array([k + 1], np.uint64))), at)
        out[:, k % BANDS] = mix(out[:, k % BANDS] * np.uint64(0xD1342543DE82EF95) + smallest)
    return out


@F.arrow_udf(_LINES)
def _signed_lines(texts: pa.Array) -> pa.Array:
    blocks = []
    for owner, start, end, node, shingles, at in _long_lines(texts):
        bands = _lists(band_hashes(shingles, at).view(np.int64).ravel(), np.full(len(at), BANDS))
        columns = [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(node.view(np.int64)), bands]
        blocks.append((owner, pa.Table.from_arrays(columns, schema=_LINE)))
    return _by_text(len(texts), blocks, _LINE)


def _similar_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the lines of ``texts`` that resemble a different one."""
    spark = texts.sparkSession
    cells = lines.select("node", F.explode("bands").alias("band"))
    ends = cells.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    several = spark.sparkContext.broadcast(build_filter(ends.where("low != high").select("band")))

    @F.arrow_udf(BooleanType())
    def may_be_shared(bands: pa.Array) -> pa.Array:
        out = np.zeros(len(bands), bool)
        out[passing(several.value, bands.to_numpy().view(np.uint64))] = True
        return pa.array(out)

    cells = stored(cells.where(may_be_shared("band")).distinct(), "line-bands")
    shared = stored(cells.join(cells.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "shared-bands")
    wanted = spark.sparkContext.broadcast(build_filter(shared.select("node").distinct()))

    @F.arrow_udf(_SETS)
    def shingle_sets(texts: pa.Array) -> pa.Array:
        blocks = []
        for owner, _, _, node, shingles, at in _long_lines(texts):
            some = np.sort(passing(wanted.value, node))
            bounds = np.append(at, len(shingles))
            sets = [np.unique((shingles[bounds[i] : bounds[i + 1]] >> np.uint64(32)).astype(np.uint32)).view(np.int32) for i in some]
            if sets:
                columns = [pa.array(node[some].view(np.int64)), _lists(np.concatenate(sets), np.array([len(s) for s in sets]))]
                blocks.append((owner[some], pa.Table.from_arrays(columns, schema=_SET)))
        return _by_text(len(texts), blocks, _SET)

    sets = texts.select(F.explode(shingle_sets("text")).alias("s")).select("s.*")
    return linked_classes(stored(sets.dropDuplicates(["node"]), "line-shingles"), shared, parities=True)


def _anchored_paragraphs(keyed: DataFrame) -> DataFrame:
    """``key``, ``start``, ``end`` and ``node`` of the paragraphs around anchors that several texts have."""
    spark = keyed.sparkSession
    texts = keyed.select("text").mapInArrow(_count_anchors, "anchor long, texts long").groupBy("anchor").agg(F.sum("texts").alias("texts"))
    repeated = spark.sparkContext.broadcast(build_filter(texts.where("texts > 1").select("anchor")))

    @F.arrow_udf(_PLACES)
    def places(texts: pa.Array) -> pa.Array:
        blocks = []
        for row, words, starts in word_blocks(texts):
            owner, at, anchor = anchors(words, starts)
            some = np.sort(passing(repeated.value, anchor))
            if len(some):
                owner, at = owner[some], at[some]
                begins = np.clip(at - LEAD, starts[owner], starts[owner + 1] - PARAGRAPH)
                first = np.flatnonzero(np.r_[True, begins[1:] != begins[:-1]])
                owner, begins = owner[first], begins[first]
                start, node = begins - starts[owner], shingle_hashes(words, PARAGRAPH)[begins]
                columns = [pa.array(start, pa.int32()), pa.array(start + PARAGRAPH, pa.int32()), pa.array(node.view(np.int64))]
                blocks.append((row + owner, pa.Table.from_arrays(columns, schema=_PLACE)))
        return _by_text(len(texts), blocks, _PLACE)

    return keyed.select("key", F.explode(places("text")).alias("p")).select("key", "p.*")


def find_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and passage that it shares with another document:
    ``key``, ``start`` and ``end`` (words from 0, end exclusive), ``cluster``
    (the key of the first document that has the passage) and ``removed``, false
    in that document.

    A passage that is a line of its own is given whole; of one in the middle of
    other text, up to nine words may be missing at the ends. Null and empty texts
    have no passages, nor have texts of fewer than 36 words. Rows with the same
    key count as one document; rows with a null key are left out.
    """
    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    lines = stored(keyed.select("key", F.explode(_signed_lines("text")).alias("p")).select("key", "p.*"), "signed-lines")
    places = stored(_anchored_paragraphs(keyed), "passage-places")
    classes = stored(_similar_lines(keyed.select("text"), lines), "line-classes")

    # equal paragraphs are one node; each cluster of matching nodes stays in its first document
    paragraphs = places.withColumn("line", F.lit(False)).union(lines.drop("bands").withColumn("line", F.lit(True)))
    nodes = paragraphs.groupBy("node").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    nodes = nodes.join(classes, "node", "left").where("first != last or component is not null")
    nodes = stored(nodes.withColumn("component", F.coalesce("component", "node")), "paragraph-nodes")
    clusters = nodes.groupBy("component").agg(F.min("first").alias("cluster"), F.max("last").alias("last")).where("cluster != last")
    shared = stored(nodes.join(clusters.drop("last"), "component").select("node", "cluster"), "shared-paragraphs")
    hits = paragraphs.join(shared, "node").select("key", "cluster", "start", "end", "line")

    # what lies in a line that an earlier document keeps needs no row of its own
    in_text = Window.partitionBy("key").orderBy("start", F.desc("line"), "end", "cluster").rowsBetween(Window.unboundedPreceding, 0)
    around = F.last(F.when(F.col("line"), F.struct("end", "cluster")), ignorenulls=True).over(in_text)
    hits = hits.withColumn("around", around).where("line or around is null or around.end < end or around.cluster > cluster")
    in_cluster = Window.partitionBy("key", "cluster").orderBy("start", "end", "line")
    before = F.max("end").over(in_cluster.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hits.withColumn("apart", F.when(F.col("start") > before, 1).otherwise(0))
        .withColumn("passage", F.sum("apart").over(in_cluster.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "cluster", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(F.col("key").alias(key), "start", "end", "cluster", (F.col("key") != F.col("cluster")).alias("removed"))
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that documents share, with its cluster and whether it is to be removed."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
