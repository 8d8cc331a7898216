"""Short codes for vectors, made by product quantization on whole numbers.

A vector is scaled to integers and cut into parts; each part is replaced by the
index of the nearest entry of that part's codebook. Vectors are kept in blocks
with a dictionary for each dimension: its distinct integers, and for each vector
their indices. A round of learning tabulates the squared difference of every
distinct integer to all entries once per block; the distance of a part is then a
sum of looked-up numbers. All sums are whole numbers, so results do not depend
on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.staging import stored
from staylens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 1 << 27  # integers are held to +- this, so that no sum of squares overflows
BLOCK_VECTORS = 1 << 13


def finite_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds only finite numbers."""
    return vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))


def whole_numbers(vectors: pa.Array, scale: int = SCALE, largest: int = LARGEST) -> np.ndarray:
    """``floor(scale * x)`` of each component; one row per vector. All have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -largest, largest).astype(np.int64).reshape(len(vectors), -1)


def dictionary_blocks(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Vectors in blocks with dictionaries, for ``learn_codebooks`` and ``encode_vectors``.

    A block has for each dimension its distinct integers (``values``, ``sizes`` of
    them) and for each vector their indices in these (``codes``). ``rows`` are the
    other columns of the vectors.
    """
    row = F.struct(*[c for c in vectors.columns if c != vector]).alias("row")

    def with_dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                rows, part = batch.slice(at, BLOCK_VECTORS).columns
                found = [np.unique(column, return_inverse=True) for column in whole_numbers(part).T]
                sizes = [len(values) for values, _ in found]
                values = np.concatenate([values for values, _ in found]).astype("<i4").tobytes()
                codes = np.stack([codes for _, codes in found]).astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays([rows])),
                        pa.array([sizes], pa.list_(pa.int32())),
                        pa.array([values], pa.binary()),
                        pa.array([codes], pa.binary()),
                    ],
                    ["rows", "sizes", "values", "codes"],
                )

    chosen = vectors.select(row, vector)
    rows = chosen.schema["row"].dataType.simpleString()
    return chosen.mapInArrow(with_dictionaries, f"rows array<{rows}>, sizes array<int>, values binary, codes binary")


def nearest_entries(block: dict, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Index of the nearest entry (vectors x parts), its squared distance, and the block's integers.

    ``codebooks`` are parts x entries x width. Of equally near entries the first one counts.
    """
    parts, entries, width = codebooks.shape
    values = np.split(np.frombuffer(block["values"], "<i4").astype(np.int64), np.cumsum(block["sizes"])[:-1])
    codes = np.frombuffer(block["codes"], "<u2").reshape(parts * width, -1)
    n = codes.shape[1]
    nearest, distances = np.zeros((n, parts), np.int64), np.zeros((n, parts), np.int64)
    for part in range(parts):
        total = np.zeros((n, entries), np.int64)
        for i in range(width):
            d = part * width + i
            differences = values[d][:, None] - codebooks[part, :, i]
            total += (differences * differences)[codes[d]]
        nearest[:, part] = np.argmin(total, axis=1)
        distances[:, part] = total[np.arange(n), nearest[:, part]]
    return nearest, distances, [v[c] for v, c in zip(values, codes)]


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of the mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                nearest, _, columns = nearest_entries(block, shared.value)
                for part in range(parts):
                    order = np.argsort(nearest[:, part], kind="stable")
                    used, first, uses = np.unique(nearest[order, part], return_index=True, return_counts=True)
                    counts[part, used] += uses
                    for i in range(width):
                        sums[part, used, i] += np.add.reduceat(columns[part * width + i][order], first)
        at = [pa.array(x.ravel()) for x in np.indices(counts.shape)]
        yield pa.RecordBatch.from_arrays(
            [*at, pa.array(counts.ravel()), pa.array(list(sums.reshape(-1, width)), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"]
        )

    added = blocks.drop("rows").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    moved = codebooks.copy()
    for part, entry, n, *sums in totals.where("n > 0").collect():  # one row per entry
        moved[part, entry] = [s // n for s in sums]
    return moved


def learn_codebooks(
    vectors: DataFrame, blocks: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (parts x entries x width) after ``rounds`` passes over all blocks.

    They start as the parts of the vectors with the smallest keys; fewer vectors
    than ``entries`` give as many entries. An entry that no part is nearest to stays.
    """
    seeds = vectors.select(key, vector).orderBy(key, vector).limit(entries).toArrow()
    if not seeds.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    numbers = whole_numbers(seeds.column(1).combine_chunks())
    if numbers.shape[1] % parts:
        raise ValueError(f"vectors of {numbers.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    return codebooks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of the blocks with ``code`` (one byte per part) and ``error`` (the
    squared distance to what the code stands for); columns of these names are replaced."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)
    rows = blocks.schema["rows"].dataType.elementType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column("rows"), batch.drop_columns(["rows"]).to_pylist()):
                nearest, distances, _ = nearest_entries(block, shared.value)
                codes = pa.array([row.tobytes() for row in nearest.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.values, codes, pa.array(distances.sum(axis=1))], ["row", "code", "error"])

    coded = blocks.mapInArrow(encode, f"row {rows.simpleString()}, code binary, error long")
    return coded.select(*[F.col("row")[c].alias(c) for c in rows.names if c not in ("code", "error")], "code", "error")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray, code: str = "code", output: str = "approximation") -> DataFrame:
    """``codes`` with the integers that each code stands for."""
    books = [F.array(*[F.array(*map(F.lit, entry)) for entry in book]) for book in codebooks.tolist()]
    entries = [F.conv(F.hex(F.substring(code, i + 1, 1)), 16, 10).cast("int") for i in range(len(books))]
    return codes.withColumn(output, F.flatten(F.array(*[book[entry] for book, entry in zip(books, entries)])))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code, how far off it is, and the sum of that over all vectors of its label.

    Rows whose vector is null or holds null or non-finite components are left
    out. Rows without a label are added up together.
    """
    vectors = finite_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    blocks = stored(dictionary_blocks(vectors), "vector-blocks")
    codebooks = learn_codebooks(vectors, blocks)
    codes = stored(encode_vectors(blocks, codebooks), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
