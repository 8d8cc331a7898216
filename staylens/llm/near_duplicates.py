"""Near-duplicate documents by ProbMinHash.

A document is a set of word shingles, weighted by how often it has them. Each
shingle sends out arrivals at random times, the faster the heavier it is, and
each arrival falls on one place of the signature; the earliest one there wins.
Two documents then agree on a place with the probability Jaccard similarity of
their shingles. Signatures are cut into bands, documents that share a band are
compared on their exact shingle sets, and linked documents form classes. That
comparison counts each shingle once, so texts that repeat some have bands of
equal weights too: a line repeated in one text alone hides no link.

Copies are one node, and a band's documents are compared with one leader first.
Those still in different classes afterwards are compared if they share one of
their rarest shingles, which similar documents always do. So large groups of
copies cost no quadratic work, and no link of a band is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructType

from staylens.llm.bloom import build_filter, passing
from staylens.llm.components import connected_components
from staylens.llm.staging import stored
from staylens.llm.words import mix, text_shingles, word_blocks
from staylens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
LEAST_SHARED = SIMILARITY / (1 + SIMILARITY) - 1e-9  # of the sum of both sizes
MOST_APART = (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9  # likewise, shingles that only one of both has
BANDS, ROWS = 25, 5  # a pair at the limit shares a band in 99.99 % of cases

_SIGNED = (
    StructType()
    .add("node", BinaryType())
    .add("bands", ArrayType(LongType()))
    .add("shingles", ArrayType(IntegerType()))
)


def signatures(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures (texts x places) of weighted shingles grouped by ``owner``.

    A shingle stops sending arrivals once they come later than every place's
    earliest one (early termination). Texts without shingles get zeros.
    """
    times = np.full(texts * places, np.inf)
    winners = np.zeros(texts * places, np.uint64)
    latest = np.full(texts, np.inf)
    clock, sent = np.zeros(len(shingles)), 0
    while len(shingles):
        batch = int(np.clip(30_000 // len(shingles), 1, 64))
        draws = mix(shingles[:, None] + np.arange(sent + 1, sent + batch + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, axis=1)
        place = owner[:, None] * places + (mix(draws) % np.uint64(places)).astype(np.int64)
        early = arrivals < latest[owner][:, None]
        at, when = place[early], arrivals[early]
        np.minimum.at(times, at, when)
        won = times[at] == when
        winners[at[won]] = np.broadcast_to(shingles[:, None], early.shape)[early][won]
        latest = times.reshape(texts, places).max(axis=1)
        clock, sent = arrivals[:, -1], sent + batch
        going = clock < latest[owner]
        shingles, owner, weights, clock = shingles[going], owner[going], weights[going], clock[going]
    return winners.reshape(texts, places)


def _bands(signed: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; the band's number is part of it."""
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signed), BANDS)).copy()
    for row in range(ROWS):
        out = mix(out * np.uint64(0xD1342543DE82EF95) + signed[:, row::ROWS])
    return out


def sign_texts(texts: pa.Array) -> pa.Array:
    """Per text: identity of its shingle set, band hashes and shingle hashes; null for texts without words."""
    nodes, bands, sets = [], [], []
    for _, words, starts in word_blocks(texts):
        n = len(starts) - 1
        shingles, owner = text_shingles(words, starts, SHINGLE)
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        first = np.flatnonzero(np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][: len(shingles)])
        times = np.diff(np.append(first, len(shingles)))
        shingles, owner = shingles[first], owner[first]
        band_hashes = _bands(signatures(shingles, owner, 1 + np.log(times), n)).view(np.int64)
        repeats = np.zeros(n, bool)
        repeats[owner[times > 1]] = True
        some, nth = repeats[owner], np.cumsum(repeats) - 1
        equal = _bands(signatures(shingles[some], nth[owner[some]], np.ones(some.sum()), int(repeats.sum()))).view(np.int64)
        bounds = np.searchsorted(owner, np.arange(n + 1))
        sums = [np.r_[np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(salt)))] for salt in (1, 2)]
        identity = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
        short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
        for i in range(n):
            known = bounds[i] < bounds[i + 1]
            nodes.append(identity[i].tobytes() if known else None)
            bands.append((np.r_[band_hashes[i], equal[nth[i]]] if repeats[i] else band_hashes[i]) if known else None)
            sets.append(short[bounds[i] : bounds[i + 1]] if known else None)
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int32()))],
        ["node", "bands", "shingles"],
    )


def _sets_of(nodes: DataFrame, signed: DataFrame) -> DataFrame:
    """``node``, ``shingles`` and any ``low`` and ``high`` of at least the given nodes; a filter spares most others."""
    node_hash = F.xxhash64("node")
    bits = nodes.sparkSession.sparkContext.broadcast(build_filter(nodes.select(node_hash)))

    @F.arrow_udf(BooleanType())
    def may_be_wanted(hashes: pa.Array) -> pa.Array:
        out = np.zeros(len(hashes), bool)
        out[passing(bits.value, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(out)

    known = signed.where("node is not null")
    known = known.where(may_be_wanted(node_hash))
    if "low" not in signed.columns:
        return known.select("node", "shingles").dropDuplicates(["node"])
    return known.groupBy("node").agg(F.first("shingles").alias("shingles"), F.min("low").alias("low"), F.max("high").alias("high"))


def _linked(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    sets = _sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), signed)
    ends = [c for c in ("low", "high") if c in signed.columns]
    one, other = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}"), *[F.col(c).alias(f"{c}_{x}") for c in ends]) for x in "ab")
    apart = F.least("low_a", "low_b") != F.greatest("high_a", "high_b") if ends else F.lit(True)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .where(apart)
        .where(shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared))
        .select("a", "b")
    )


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _mixed(rows: DataFrame, by: str) -> DataFrame:
    """The rows of those ``by`` values whose nodes are in different classes."""
    spread = rows.groupBy(by).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(spread.where("low != high").select(by), by)


def _rare_shingles(nodes: DataFrame, signed: DataFrame, parities: bool) -> DataFrame:
    """Per node the fifth of its shingles, and one more, that fewest of the nodes
    have, each with the number of shingles from there on (``left``).

    Two sets that are similar enough have one of these in common: if they had
    not, more than a fifth of either would be missing in the other. What they
    share begins there, so ``left`` must be at least ``LEAST_SHARED`` of both
    sizes; shingles of which no other holder is small enough are left out.

    With ``parities``, bit k of ``even`` and ``odd`` says whether the node has an odd
    number of shingles in the k-th of 128 groups.
    """
    sets = _sets_of(nodes.select("node"), signed).join(nodes, "node")
    single = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = single.groupBy("shingle").agg(F.count("*").alias("holders"))
    bits = [
        F.coalesce(F.bit_xor(F.expr(f"if(pmod(shingle, 128) {half} 64, shiftleft(1L, pmod(shingle, 64)), 0L)")), F.lit(0)).alias(name)
        for half, name in ((("<", "even"), (">=", "odd")) if parities else ())
    ]
    ranked = single.join(holders, "shingle").groupBy("node", "component", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"), *bits
    )
    kept = ["node", "component", "size", *(["even", "odd"] if parities else [])]
    count = F.floor((1 - SIMILARITY) * F.col("size") + 1e-6).cast("int") + 1
    rare = ranked.select(*kept, F.posexplode(F.slice("ranked", F.lit(1), count)).alias("at", "r"))
    rare = rare.where("r.holders > 1").select(*kept, (F.col("size") - F.col("at")).alias("left"), "r.shingle")
    smallest = rare.groupBy("shingle").agg(F.min("size").alias("smallest"))
    return rare.join(smallest, "shingle").where(F.col("left") >= LEAST_SHARED * (F.col("size") + F.col("smallest"))).drop("smallest")


def _classes(signed: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents with a link."""
    cells = signed.where("node is not null").select("node", F.explode("bands").alias("band")).distinct()
    sizes = cells.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return linked_classes(signed, stored(cells.join(sizes, "band"), "shared-bands"))


def linked_classes(signed: DataFrame, shared: DataFrame, parities: bool = False) -> DataFrame:
    """``node`` and ``component`` of all nodes with a link, given the ``shingles`` of
    each ``node``, and the nodes of each ``band`` with their number ``n``.

    If ``signed`` has the first and last holder of each node (``low``, ``high``),
    nodes that one holder alone has are not linked with each other. ``parities``
    changes no result; for short texts it rules out most unlike pairs early.
    """
    # a band's leader is its node with the most company elsewhere: of a group of
    # copies mostly the original, to which all others are closest
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    leaders = shared.join(company, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("leader"))
    with_leader = stored(
        shared.join(leaders, "band").where("node != leader").select(*_pair("node", "leader")).distinct(), "leader-pairs"
    )
    links = stored(_linked(with_leader, signed), "near-duplicates")
    classes = connected_components(links)

    # What the leaders have not joined: nodes of a band in different classes. They
    # are compared if they share a rare shingle, as all that are similar enough do.
    placed = shared.select("band", "node").join(classes, "node", "left")
    placed = _mixed(placed.select("band", "node", F.coalesce("component", "node").alias("component")), "band")
    rest = stored(placed.select("node", "component").distinct(), "unsettled-nodes")
    rare = stored(_mixed(_rare_shingles(rest, signed, parities), "shingle"), "rare-shingles")
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in rare.columns if c != "shingle"])
    # shingles that only one of both has are at least as many as groups of different parity
    apart_bits = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("even", "odd")) if parities else F.lit(0)
    apart = rare.join(other, "shingle").where(
        (F.col("component") < F.col("other_component"))
        & (F.least("left", "other_left") >= LEAST_SHARED * (F.col("size") + F.col("other_size")))
        & (apart_bits <= MOST_APART * (F.col("size") + F.col("other_size")))
    )
    more = _linked(apart.select(*_pair("node", "other_node")).distinct().join(with_leader, ["a", "b"], "left_anti"), signed)
    return connected_components(links.union(more))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its text, with a struct column ``duplicates``: ``class_id``,
    the smallest ``key`` among the documents linked with this one directly or
    through others, and ``class_size``, their number.

    Documents are linked if they share at least 80 % of their distinct five-word
    shingles; a text of fewer words is one shingle. One row per input row,
    repeated rows included. Null and empty texts, and texts without words, are
    classes of their own. A column already named ``duplicates`` is replaced.
    """
    others = [c for c in docs.columns if c != text]
    sign = F.arrow_udf(sign_texts, _SIGNED)
    signed = stored(
        docs.select(F.struct(*others).alias("row"), F.col(key).alias("key"), sign(F.col(text)).alias("s")).select("row", "key", "s.*"),
        "signatures",
    )
    classes = stored(_classes(signed), "classes")
    placed = signed.select("row", "key", "node").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    sizes = placed.where("class is not null").groupBy("class").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(sizes, "class", "left").select(
        *[F.col("row")[c].alias(c) for c in others if c != "duplicates"],
        F.struct(F.coalesce("class_id", "key").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")).alias("duplicates"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest ``key`` of each class.

    Rows that share a key are one document and stay or go together. Null and
    empty texts are kept, and so are rows with a null key.
    """
    found = near_duplicate_classes(docs.select(key, text), key, text)
    copies = stored(found.where(F.col("duplicates.class_id") != F.col(key)).select(key).distinct(), "copies")
    return docs.join(copies, key, "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near duplicates and the size of that class."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "duplicates.class_id", "duplicates.class_size")
