"""Vector codes and hard negatives against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import hard_negatives, vector_codes
from staylens.llm.staging import stored

VECTORS = "vec_id long, embedding array<float>, label int, row string, score int, code string"


def _table(spark, vectors, labels):
    """Vectors plus null, incomplete and non-finite ones, with columns whose names operators use themselves."""
    odd = [None, [None] * 16, [1.0] * 15 + [float("nan")], [float("inf")] + [0.0] * 15]
    rows = [(i, v, label, "kept", 1, "x") for i, (v, label) in enumerate(zip([*vectors, *odd], [*labels, 1, 1, 1, 1]))]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, VECTORS)


def _vectors(seed, n):
    """Random ones, a few that many rows share, and one without direction."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (n, 16))
    vectors[: n // 3] = vectors[0]
    vectors[n // 3 : n // 2] = vectors[n // 3] + rng.normal(0, 0.002, (n // 2 - n // 3, 16))
    vectors[n // 2] = 0
    return vectors.astype(np.float32).astype(float)


def test_codes_equal_brute_force(spark):
    vectors = _vectors(1, 300)
    parts = np.floor(vectors * 4096).astype(int).reshape(-1, 4, 4)
    books = parts[:8].transpose(1, 0, 2).copy()
    for _ in range(3):
        nearest = ((parts[:, :, None] - books[None]) ** 2).sum(-1).argmin(2)
        for part, entry in np.ndindex(books.shape[:2]):
            own = parts[nearest[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    away = ((parts[:, :, None] - books[None]) ** 2).sum(-1)

    kept = vector_codes.finite_vectors(_table(spark, vectors.tolist(), [None] * 300))
    blocks = stored(vector_codes.dictionary_blocks(kept), "test-blocks")
    found = vector_codes.learn_codebooks(kept, blocks, parts=4, entries=8, rounds=3)
    assert (found == books).all()
    coded = vector_codes.decode_vectors(vector_codes.encode_vectors(blocks, found), found).collect()
    assert len(coded) == 300 and coded[0]["row"] == "kept"
    for row in coded:
        assert list(row.code) == away[row.vec_id].argmin(1).tolist()
        assert row.error == away[row.vec_id].min(1).sum()
        assert row.approximation == [x for part, entry in enumerate(row.code) for x in books[part, entry]]


def test_codes_of_few_vectors_and_none(spark):
    kept = vector_codes.finite_vectors(_table(spark, [[0.5] * 16, [-0.5] * 16], [1, 2]))
    blocks = vector_codes.dictionary_blocks(kept)
    books = vector_codes.learn_codebooks(kept, blocks)
    assert {r.error for r in vector_codes.encode_vectors(blocks, books).collect()} == {0}
    none = vector_codes.finite_vectors(_table(spark, [], []))
    blocks = vector_codes.dictionary_blocks(none)
    assert vector_codes.encode_vectors(blocks, vector_codes.learn_codebooks(none, blocks)).count() == 0


def test_report_adds_up_errors_by_label(spark, tmp_path):
    vectors = _vectors(2, 60)
    _table(spark, vectors.tolist(), [None, 3, 4] * 20).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.vector_code_report(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in found} == set(range(60)) and len({r.codebooks_sha256 for r in found}) == 1
    for row in found:
        assert len(row.code) == 16
        assert row.label_error == sum(r.error for r in found if r.vec_id % 3 == row.vec_id % 3)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", 7)
    vectors, rng = _vectors(3, 400), random.Random(3)
    labels = [rng.choice([1, 1, 2, 3, None]) for _ in vectors]
    numbers = np.floor(vectors * 256).astype(int)
    expected = set()
    for anchor in range(0, 400, 9):
        if labels[anchor] is None:
            continue
        scores = (numbers @ numbers[anchor]).tolist()
        order = sorted((i for i in range(400) if labels[i] is not None and i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            window = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            expected |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(window[:10], 1)}
    table = _table(spark, vectors.tolist(), labels).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 9 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_search_leaves_out_what_lies_outside_the_window():
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 200, (20, 8))
    numbers = np.floor(np.repeat(centers, 100, axis=0) + rng.normal(0, 2, (2000, 8))).astype(int)
    tree = hard_negatives.CoverTree.build(np.arange(2000), np.zeros(2000, int), numbers)
    met = []
    keep = tree.numbers
    tree.numbers = type("Counted", (), {"__getitem__": lambda self, rows: met.append(keep[rows]) or keep[rows]})()
    query = keep[0]
    scores = keep @ query
    low, high = sorted(scores)[1200], sorted(scores)[1300]
    [(keys, values)] = tree.search(query, [(low, high)], np.ones(2000, bool), 10)
    assert values.tolist() == sorted(scores[(scores >= low) & (scores <= high)], reverse=True)[:10]
    assert sum(map(len, met)) < 1000
