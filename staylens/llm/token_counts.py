"""Token counts of a corpus, without writing its tokens.

A piece model never joins what stands before a blank with what follows, nor
anything with a line feed. So a text is cut there into pre-tokens, whose token
counts add up to the text's. They are found in two steps, both within the scan
of the texts: a small hash table of the corpus's frequent pre-tokens is sent to
all workers, and the others are encoded once and remembered in a cache of fixed
size that each worker has. No pre-token is sent anywhere to be counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staylens.llm.words import BLOCK_BYTES, hash_runs, text_blocks
from staylens.sources.tables import read_table

TOKEN_LIMIT = 4096
FREQUENT = 1 << 16  # pre-tokens in the table that is sent to all workers
RARE = 20_000  # a pre-token counts as frequent where it is one of so many
_BLANK = "▁".encode()
_TABLE_BITS, _CACHE_BITS = 18, 20


class CountTable:
    """Token counts by the 64-bit hash of a pre-token, one in each slot: a later one takes its slot over."""

    def __init__(self, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._hashes = np.zeros(1 << bits, np.uint64)
        self._counts = np.zeros(1 << bits, np.uint32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Their counts, 0 for those that the table lacks."""
        slots = (hashes >> self._shift).astype(np.int64)
        return np.where(self._hashes[slots] == hashes, self._counts[slots], 0)

    def put(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        slots = (hashes >> self._shift).astype(np.int64)
        slots, last = np.unique(slots[::-1], return_index=True)
        self._hashes[slots], self._counts[slots] = hashes[::-1][last], counts[::-1][last]


class Counter:
    """Token counts of pre-tokens as the ``sentencepiece`` library gives them."""

    def __init__(self, model: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
            raise ValueError("a piece of this vocabulary reaches over the end of a word")
        self.known = CountTable(_CACHE_BITS)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        # a line feed keeps the library from putting a blank before the pre-token itself
        before = len(self._library.encode("\n"))
        return np.array([len(ids) - before for ids in self._library.encode(["\n" + p for p in pre_tokens], num_threads=1)], np.uint32)


@cache
def _counter(model: bytes) -> Counter:
    return Counter(model)


def pre_tokens(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end and hash of each pre-token of a block of texts, some thousands at a time:
    a line feed, or blanks with the letters after them. The character by which the
    model writes a blank counts as one if a blank follows."""
    blank, feed = data == 32, data == 10
    begins = feed.copy()
    at = np.flatnonzero(blank[3:] & (data[2:-1] == _BLANK[2])) + 3 if len(data) > 3 else np.zeros(0, int)
    written = at[(data[at - 2] == _BLANK[1]) & (data[at - 3] == _BLANK[0])]
    begins[1:] |= (blank[1:] & ~blank[:-1]) | feed[:-1]
    begins[written] = False
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low = starts[at]
        letters = data[low : ends[to - 1]].astype(np.uint16) + 1
        yield starts[at:to], ends[at:to], hash_runs(letters, starts[at:to] - low, ends[at:to] - low)
        at = to


def _as_encoded(text: str) -> Column:
    """A text as the model reads it: a blank is put before it, as in training, if it isn't empty."""
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))


def _frequent_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in text_blocks(batch.column(0)):
            found = list(pre_tokens(data, bounds))
            if not found:
                continue
            starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
            _, first, uses = np.unique(hashes, return_index=True, return_counts=True)
            often = np.flatnonzero(uses > max(2, len(hashes) // RARE))
            texts = [data[starts[i] : ends[i]].tobytes().decode() for i in first[often]]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(uses[often])], ["pre_token", "uses"])


def frequent_pre_tokens(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[str]:
    """The ``most`` frequent pre-tokens of the whole corpus, the most frequent first.

    Each task names those that are frequent in its texts, so few rows are added up.
    """
    named = docs.select(_as_encoded(text)).mapInArrow(_frequent_in_batch, "pre_token string, uses long")
    totals = named.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return [row.pre_token for row in totals.orderBy(F.desc("uses"), "pre_token").limit(most).collect()]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text, exactly as the library encodes it.

    ``model`` is the content of a SentencePiece model file; no ids are added at
    the start or end. One row per input row, repeated ones included; null and
    empty texts have 0 tokens. A column already named ``output`` is replaced.
    """
    frequent = frequent_pre_tokens(docs, text)
    table = CountTable(_TABLE_BITS)
    if frequent:
        known = pa.array(frequent[::-1], pa.string())  # the most frequent ones keep their slots
        hashes = [h for _, data, bounds in text_blocks(known) for h in _whole_hashes(data, bounds)]
        table.put(np.array(hashes, np.uint64), Counter(model).count(known.to_pylist()))
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        model, table = shared.value
        counter, totals = _counter(model), np.zeros(len(texts), np.int64)
        for row, data, bounds in text_blocks(texts):
            for starts, ends, hashes in pre_tokens(data, bounds):
                counts = table.get(hashes)
                missed = np.flatnonzero(counts == 0)
                counts[missed] = counter.known.get(hashes[missed])
                missed = missed[counts[missed] == 0]
                if len(missed):
                    new, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
                    at = missed[first]
                    found = counter.count([data[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at])])
                    counter.known.put(new, found)
                    counts[missed] = found[which]
                owner = np.searchsorted(bounds, starts, "right") - 1
                totals[row : row + len(bounds) - 1] += np.bincount(owner, counts, len(bounds) - 1).astype(np.int64)
        return pa.array(totals)

    return docs.withColumn(output, count(_as_encoded(text)))


def _whole_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each text taken as one pre-token."""
    return hash_runs(data.astype(np.uint16) + 1, bounds[:-1], bounds[1:])


def token_count_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its size in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counted = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file.read())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
