"""Hard negatives for contrastive training, by exact search in cover trees.

For an anchor, the positives are the vectors of its own label with the highest
inner product. A hard negative has another label and scores almost as high: in a
window below the positive's score, so that mislabelled twins of the anchor stay
out. Candidates are put into cover trees of a few thousand vectors. A further
component gives all vectors of a tree the same length; then the distance of a
node to the anchor and the radius that covers what is below it bound all inner
products there. The search descends into the most promising node first and skips
nodes that lie outside all windows, or below what has been found already.

Anchors meet the trees in packs, as an ordinary join, so neither side has to fit
one machine, and a label or a vector that a third of all rows share is spread
over all trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.staging import stored
from staylens.llm.vector_codes import finite_vectors, whole_numbers

SCALE = 256
LARGEST = 1 << 20  # integers are held to +- this; inner products of up to 8,192 components are then exact in doubles
TREE_VECTORS = 1 << 13
PACK_ANCHORS = 1 << 10
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # per cent of the positive's score
_HEADS = 64


def _distances(one: np.ndarray, other: np.ndarray, length: float) -> np.ndarray:
    """Distances between vectors that all have this squared length."""
    return np.sqrt(np.maximum(2 * (length - one @ other.T), 0))


def _cover(points: np.ndarray, rows: np.ndarray, radius: float, length: float) -> Iterator[tuple[int, np.ndarray]]:
    """The rows dealt out to centers among them that are over ``radius`` apart and at most that far away."""
    while len(rows):
        heads = rows[:_HEADS]
        near = _distances(points[heads], points[heads], length) <= radius
        kept: list[int] = []
        for i in range(len(heads)):
            if not near[i, kept].any():
                kept.append(i)
        away = _distances(points[rows], points[heads[kept]], length)
        away[kept, np.arange(len(kept))] = -1
        which = away.argmin(axis=1)
        inside = np.flatnonzero(away[np.arange(len(rows)), which] <= radius)
        inside = inside[np.argsort(which[inside], kind="stable")]
        groups = np.split(rows[inside], np.searchsorted(which[inside], np.arange(1, len(kept))))
        yield from ((int(heads[i]), group[group != heads[i]]) for i, group in zip(kept, groups))
        left = np.ones(len(rows), bool)
        left[inside] = False
        rows = rows[left]


class CoverTree:
    """Integer vectors in a tree. Each node is one vector; those of its children
    stand in a row, from ``first`` to ``last``, and ``radius`` covers all below it."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, numbers: np.ndarray, first: np.ndarray, last: np.ndarray, radius: np.ndarray) -> None:
        self.keys, self.labels, self.numbers = keys, labels, numbers.astype(np.float64)
        self.first, self.last, self.radius = first, last, radius
        self._length = float((self.numbers**2).sum(axis=1).max(initial=0))
        self._parents = np.flatnonzero(last > first)

    @classmethod
    def build(cls, keys: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> CoverTree:
        squares = (numbers.astype(np.float64) ** 2).sum(axis=1)
        length = float(squares.max())
        points = np.c_[numbers, np.sqrt(length - squares)]
        least = 1e-6 * np.sqrt(length)
        order, members = [0], [np.arange(1, len(keys))]
        first, last, radii = [], [], []
        for node, _ in enumerate(order):  # grows meanwhile
            left, members[node] = members[node], None
            away = _distances(points[left], points[[order[node]]], length)[:, 0]
            first.append(len(order))
            radii.append(radius := float(away.max(initial=0)))
            while len(left):
                radius /= 2
                beyond = away > radius if radius > least else np.ones(len(left), bool)
                groups = _cover(points, left[beyond], radius, length) if radius > least else ((x, left[:0]) for x in left)
                for center, covered in groups:
                    order.append(center)
                    members.append(covered)
                left, away = left[~beyond], away[~beyond]
            last.append(len(order))
        return cls(keys[order], labels[order], numbers[order], np.array(first), np.array(last), np.array(radii))

    def search(self, query: np.ndarray, windows: list[tuple[float, float]], allowed: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest and highest score) the keys and scores of its ``most``
        highest allowed vectors; of equal scores the smaller keys."""
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        least, highest = (np.array(x, np.float64) for x in zip(*windows))
        own = float(query @ query)
        slack = 1e-6 * (np.sqrt(own) + np.sqrt(self._length))
        waiting: list[tuple[float, float, int]] = []

        def meet(start: int, stop: int) -> None:
            scores = self.numbers[start:stop] @ query
            for w in np.flatnonzero((scores.max() >= least) & (scores.min() <= highest)):
                hits = np.flatnonzero((scores >= least[w]) & (scores <= highest[w]) & allowed[start:stop])
                if len(hits):
                    keys, values = np.r_[found[w][0], self.keys[start:stop][hits]], np.r_[found[w][1], scores[hits]]
                    best = np.lexsort((keys, -values))[:most]
                    found[w] = keys[best], values[best]
                    if len(best) == most:
                        least[w] = values[best[-1]]
            nodes = self._parents[slice(*np.searchsorted(self._parents, (start, stop)))]
            both = own + self._length
            away = np.sqrt(np.maximum(both - 2 * scores[nodes - start], 0))
            reach = self.radius[nodes] + slack
            upper, lower = (both - np.maximum(away - reach, 0) ** 2) / 2, (both - (away + reach) ** 2) / 2
            for x in zip(-upper, lower, nodes.tolist()):
                heappush(waiting, x)

        meet(0, 1)
        while waiting:
            upper, lower, node = heappop(waiting)
            if ((-upper >= least) & (lower <= highest)).any():
                meet(self.first[node], self.last[node])
        return found


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``; the last one may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - sum(b.num_rows for b in held))
            held, batch = [*held, part], batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == rows:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def cover_trees(candidates: DataFrame) -> DataFrame:
    """Cover trees over ``key``, ``label`` and ``vector``, one in each row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, TREE_VECTORS):
            keys, labels, vectors = batch.columns
            tree = CoverTree.build(keys.to_numpy(), labels.to_numpy(), whole_numbers(vectors, SCALE, LARGEST))
            values = {"keys": tree.keys, "labels": tree.labels, "numbers": tree.numbers.astype(np.int32), "first": tree.first, "last": tree.last, "radius": tree.radius}
            yield pa.RecordBatch.from_pylist([{name: x.tobytes() for name, x in values.items()}])

    columns = ", ".join(f"{name} binary" for name in ("keys", "labels", "numbers", "first", "last", "radius"))
    return candidates.select("key", "label", "vector").mapInArrow(build, columns)


def _tree(row: dict) -> CoverTree:
    keys, labels, first, last = (np.frombuffer(row[x], np.int64) for x in ("keys", "labels", "first", "last"))
    return CoverTree(keys, labels, np.frombuffer(row["numbers"], np.int32).reshape(len(keys), -1), first, last, np.frombuffer(row["radius"], np.float64))


def _packed(anchors: DataFrame) -> DataFrame:
    """Rows gathered in arrays of bounded size (``pack``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, PACK_ANCHORS):
            rows = batch.to_struct_array()
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["pack"])

    return anchors.mapInArrow(pack, f"pack array<{anchors.schema.simpleString()}>")


def _best(anchors: DataFrame, trees: DataFrame, n_trees: int, same_label: bool, most: int) -> DataFrame:
    """For each anchor and each of its ``windows`` (``name``, ``low``, ``high``) the
    ``most`` highest vectors of all trees: ``anchor``, ``window``, ``key``, ``score``, ``rank``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree = _tree(batch.slice(i, 1).drop_columns(["pack"]).to_pylist()[0])
                pack = batch.column("pack")[i].values
                numbers = whole_numbers(pack.field("vector"), SCALE, LARGEST).astype(np.float64)
                out: list[tuple[np.ndarray, ...]] = []
                for anchor, label, windows, query in zip(*(pack.field(x).to_pylist() for x in ("key", "label", "windows")), numbers):
                    allowed = (tree.labels == label) == same_label
                    allowed &= tree.keys != anchor
                    for window, (keys, scores) in zip(windows, tree.search(query, [(w["low"], w["high"]) for w in windows], allowed, most)):
                        out.append((np.full(len(keys), anchor), np.full(len(keys), window["name"]), keys, scores.astype(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["anchor", "window", "key", "score"])

    # every pack goes to every tree: trees are dealt out to as many numbers as there are trees
    number = F.pmod(F.xxhash64("keys"), F.lit(n_trees))
    packs = _packed(anchors).select("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long"))).alias("number"))
    pairs = packs.join(trees.withColumn("number", number), "number").drop("number")
    found = pairs.mapInArrow(search, "anchor long, window long, key long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _window(name: Column, low: Column, high: Column) -> Column:
    return F.struct(name.cast("long").alias("name"), low.cast("double").alias("low"), high.cast("double").alias("high"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score`` for all rows that meet ``is_anchor``.

    Scores are inner products of ``floor(256 * x)``. An anchor's positives are its
    first ``positives`` other rows of the same label, its negatives the first
    ``negatives`` rows of other labels whose score lies in ``window`` (per cent of
    the positive's score, both ends included); all, if there are fewer. Higher
    scores come first, then smaller keys. Rows with a null key or label, or a
    vector that is null or has null or non-finite components, take no part. Rows
    with an equal key count as the same vector for their own anchor alone.
    """
    usable = finite_vectors(vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()), vector)
    columns = F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")
    trees = stored(cover_trees(usable.select(*columns)), "cover-trees")
    n_trees = max(1, trees.count())
    anchors = usable.where(is_anchor).select(*columns)

    everything = F.array(_window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    nearest = _best(anchors.withColumn("windows", everything), trees, n_trees, True, positives)
    nearest = stored(nearest.select(F.col("anchor").alias("key"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # in whole numbers: window[0] * positive <= 100 * negative <= window[1] * positive
    low, high = F.ceil(F.col("positive_score") * window[0] / 100), F.floor(F.col("positive_score") * window[1] / 100)
    windows = nearest.groupBy("key").agg(F.collect_list(_window(F.col("positive_id"), low, high)).alias("windows"))
    hard = _best(anchors.join(windows, "key"), trees, n_trees, False, negatives)
    named = hard.select(F.col("anchor").alias("key"), F.col("window").alias("positive_id"), "rank", F.col("key").alias("negative_id"), F.col("score").alias("negative_score"))
    return named.join(nearest, ["key", "positive_id"]).select(
        F.col("key").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
