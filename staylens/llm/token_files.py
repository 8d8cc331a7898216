"""Token-id files: a corpus as numbers, compressed by grammar and readable at any place.

Documents are put in ascending ``doc_id`` order, encoded, and packed into
blocks of about a quarter of a million ids. Re-Pair compression then replaces frequent pairs
of ids by new symbols, again and again. A block stores its rules as pairs and
the length each rule expands to, so any stretch of ids can be decoded without
expanding what lies before it. The files are Parquet with one block per row:
Spark's writer commits them, and a lost task leaves no half-written block.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.staging import stored
from staylens.sources.tables import read_table

END_ID = 2
_END = np.uint32(END_ID).astype("<u4").tobytes()
BLOCK_IDS = 1 << 18
LEAST_USES = 24  # a rarer pair is not worth a rule
_SLOT_BITS = 17
_CACHED_WORDS = 1_000_000

BLOCKS = (
    "shard int, start_in_shard long, doc_ids array<long>, doc_lengths array<long>, "
    "first_symbol int, rules binary, rule_lengths binary, symbol_bytes int, body binary"
)

_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_MARKS = ".,;:!?"
_RUNS = ("  ", " \n", "\n ", "\n\n")


_BEYOND_LATIN = "\u0250"


def _byte_signs() -> dict[int, int]:
    """The visible character that stands for each byte in a byte-level vocabulary:
    itself if it is one in Latin-1, else the next one from 256 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_SIGNS = _byte_signs()


def _little_endian(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class Encoder(dict):
    """The ids of whole texts, exactly as the ``tokenizers`` library gives them.

    A byte-level tokenizer never joins a visible character with white space after
    it. So a text whose words are parted by single blanks and line feeds is
    encoded word by word, and the ids of known words are reused. This dictionary
    holds them: a word after a line feed has that in front, any other word
    stands for itself after a blank.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_feed = self._encode("\n")
        self._marks = {mark: self._encode(mark) for mark in _MARKS}

    def _encode(self, text: str) -> bytes:
        return _little_endian(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if word[-1] in _MARKS and word[-2:-1].isascii() and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self._marks[word[-1]]  # letters and marks are always parted
        else:
            after_line_feed = word[0] == "\n"
            letters = word[after_line_feed:]
            if letters.isalpha() and (letters.isascii() or max(letters) < _BEYOND_LATIN):
                # letters alone are one part to the tokenizer: its model can have them as they are
                part = letters.encode() if after_line_feed else b" " + letters.encode()
                pieces = self._model.tokenize(part.decode("latin-1").translate(_BYTE_SIGNS))
                ids = self._line_feed * after_line_feed + _little_endian([piece.id for piece in pieces])
            else:
                ids = self._encode(word if after_line_feed else " " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, one after another."""
        if (
            text[:1] in (" ", "\n", "")
            or text[-1] in " \n"
            or any(run in text for run in _RUNS)
            or any(c in text for c in _OTHER_SPACE)
            or any(s in text for s in self._special)
        ):
            return self._encode(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))


@cache
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def compress(ids: np.ndarray, end_id: int = END_ID) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, rules (n x 2), expanded length of each rule, and the compressed ids.

    Each round counts all neighbouring pairs and gives the frequent ones a new
    symbol, until none is frequent. ``end_id`` is never the left half of a pair, so no symbol reaches
    over the end of a document.
    """
    body = ids.astype(np.uint32)
    first = next_symbol = int(body.max(initial=end_id)) + 1
    rules, lengths = [], np.ones(first, np.int64)
    while True:
        pairs = (body[:-1].astype(np.uint64) << np.uint64(32)) | body[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        held = np.zeros(1 << _SLOT_BITS, np.uint64)
        held[slots] = pairs  # one pair per slot; the others wait for a later round
        counted = np.flatnonzero((held[slots] == pairs) & (body[:-1] != end_id))
        slots = slots[counted]
        counts = np.bincount(slots, minlength=len(held))
        chosen = np.flatnonzero(counts >= LEAST_USES)
        if not len(chosen):
            break
        symbols = np.zeros(len(held), np.uint32)
        symbols[chosen] = np.arange(next_symbol, next_symbol + len(chosen))
        new = symbols[slots]
        places, new = counted[new > 0], new[new > 0]
        # of overlapping pairs in a row, every second one is replaced
        begins = np.r_[True, np.diff(places) > 1]
        run = np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))
        every_second = (np.arange(len(places)) - run) % 2 == 0
        places = places[every_second]
        body[places] = new[every_second]
        left = np.ones(len(body), bool)
        left[places + 1] = False
        body = body[left]
        rule = np.stack([held[chosen] >> np.uint64(32), held[chosen] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64)
        rules.append(rule)
        lengths = np.r_[lengths, lengths[rule].sum(axis=1)]
        next_symbol += len(chosen)
    return first, np.concatenate(rules or [np.zeros((0, 2), np.int64)]), lengths[first:], body


def expand(first: int, rules: np.ndarray, lengths: np.ndarray, body: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a block; only symbols that reach into them are expanded."""
    ends = np.cumsum(np.r_[np.ones(first, np.int64), lengths][body])
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    ids = body[low:high].astype(np.int64)
    while len(compound := np.flatnonzero(ids >= first)):
        pairs = rules[ids[compound] - first]
        ids = np.insert(ids, compound + 1, pairs[:, 1])
        ids[compound + np.arange(len(compound))] = pairs[:, 0]
    return ids[start - skipped : stop - skipped].astype(np.uint32)


def _packed(shard: int, start: int, doc_ids: list, texts: list[bytes]) -> dict:
    first, rules, lengths, body = compress(np.frombuffer(b"".join(texts), "<u4"))
    width = 2 if first + len(rules) <= 1 << 16 else 4
    return {
        "shard": shard,
        "start_in_shard": start,
        "doc_ids": doc_ids,
        "doc_lengths": [len(t) // 4 for t in texts],
        "first_symbol": first,
        "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": lengths.astype("<u4").tobytes(),
        "symbol_bytes": width,
        "body": body.astype(f"<u{width}").tobytes(),
    }


_ARROW_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("first_symbol", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ("symbol_bytes", pa.int32()), ("body", pa.binary()),
])


def token_blocks(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The blocks of all documents, in ascending ``key`` order within and across shards.

    Every document ends with ``END_ID``; null and empty texts are that id alone.
    Documents with a null key come first; those that share a key are ordered by
    text. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(shared.value), TaskContext.get().partitionId()
        start, size, keys, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(doc_id)
                texts.append(encoder.encode(value.as_py() or "") + _END)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_packed(shard, start, keys, texts)], _ARROW_BLOCKS)
                    start, size, keys, texts = start + size, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_packed(shard, start, keys, texts)], _ARROW_BLOCKS)

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return ordered.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(pack, BLOCKS)


def read_tokens(blocks: DataFrame) -> DataFrame:
    """One row per document of stored blocks: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rules, lengths = (np.frombuffer(block[x], "<u4").astype(np.int64) for x in ("rules", "rule_lengths"))
                body = np.frombuffer(block["body"], f"<u{block['symbol_bytes']}")
                ids = expand(block["first_symbol"], rules.reshape(-1, 2), lengths, body)
                sizes = np.array(block["doc_lengths"], np.int64)
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 500):
                    part = slice(at, at + 500)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block["shard"]] * len(sizes[part]), pa.int32()),
                            pa.array(block["doc_ids"][part], pa.int64()),
                            pa.array(block["start_in_shard"] + ends[part] - sizes[part]),
                            pa.array(sizes[part]),
                            pa.array([ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends[part], sizes[part])], pa.binary()),
                        ],
                        ["shard", "doc_id", "start", "n_tokens", "ids"],
                    )

    # one row per shard: as many as there are files, however large the corpus
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select(F.col("shard").alias("of"), before.alias("before"))
    docs = blocks.mapInArrow(unpack, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), F.col("shard") == F.col("of")).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe each from what the files hold."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        blocks = token_blocks(read_table(spark, tables_dir, "documents"), file.read())
    return read_tokens(stored(blocks, "token-ids")).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
