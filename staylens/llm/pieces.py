"""SentencePiece encoding and decoding of a corpus.

An Aho-Corasick automaton holds all pieces of the vocabulary. It reads a word
once, and at each letter its output links name every piece that ends there;
each of them may improve the best score so far (Viterbi). The result is the
split of highest total score, whichever way the vocabulary was made. No piece
reaches over a word's end, so words are split one by one and known ones reused.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from staylens.sources.tables import read_table

BLANK = "▁"  # stands for a blank in pieces
_CACHED_WORDS = 300_000  # in two halves; the older one goes when the newer one is full
_BLOCK_IDS = 1 << 17
_UNKNOWN_PENALTY = 10.0
_MARKS = ".,;:!?"
_RUNS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def _little_endian(ids: list[int]) -> bytes:
    found = array("i", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class Codec(dict):
    """Splits texts into piece ids and joins them again.

    The dictionary holds the ids of words already split, as little-endian
    32-bit integers. A word stands for itself after a blank; one after a line
    feed has that in front.
    """

    def __init__(self, model: bytes) -> None:
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(len(known)) if known.is_control(i) or known.is_unknown(i) or known.is_unused(i)}
        self._bytes = {int(known.id_to_piece(i)[3:5], 16): i for i in range(len(known)) if known.is_byte(i)}
        ids = [i for i in range(len(known)) if i not in special and not known.is_byte(i)]
        self._pieces = {i: known.id_to_piece(i) for i in ids}
        texts = {i: bytes([b]) for b, i in self._bytes.items()} | {
            i: piece.replace(BLANK, " ").encode() for i, piece in self._pieces.items()
        }
        values = [texts.get(i, b"\xef\xbf\xbd") for i in range(len(known) + 1)]  # the last one: no such id
        self._text = np.frombuffer(b"".join(values), np.uint8)
        self._sizes = np.array([len(v) for v in values])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._unknown = known.unk_id()
        self._unknown_score = min(map(known.get_score, ids)) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for i, piece in self._pieces.items():
            self._automaton.add_word(piece, (i, len(piece), known.get_score(i)))
        self._automaton.make_automaton()
        self._letters = {piece for piece in self._pieces.values() if len(piece) == 1}
        inside = "\n".join(self._pieces.values())
        self._marks = {m for m in _MARKS if not re.search(f"[A-Za-z]{re.escape(m)}", inside)}
        self._older: dict[str, bytes] = {}
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self._pieces.values()):
            raise ValueError("a piece of this vocabulary reaches over the end of a word")

    def _spelled(self, text: str) -> list[int]:
        """A character that no piece has, byte by byte."""
        return [self._bytes.get(b, self._unknown) for b in text.encode()] if self._bytes else [self._unknown]

    def split(self, word: str) -> list[int]:
        """Piece ids of highest total score; of equal splits the one with the longest last piece."""
        best, last = [0.0] + [-np.inf] * len(word), [(0, 0)] * (len(word) + 1)
        found = self._automaton.iter(word)
        if unknown := [i for i, c in enumerate(word) if c not in self._letters]:
            fillers = [(i, (-1, 1, self._unknown_score)) for i in unknown]
            found = sorted(chain(found, fillers), key=lambda x: x[0])
        for end, (piece, size, score) in found:
            end += 1
            total = best[end - size] + score
            if total > best[end]:
                best[end] = total
                last[end] = piece, size
        ids, at = [], len(word)
        while at:
            piece, size = last[at]
            ids += [piece] if piece >= 0 else reversed(self._spelled(word[at - 1]))
            at -= size
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS // 2:
            self._older = dict(self)
            self.clear()
        if ids := self._older.get(word):
            pass  # still in use: it stays with the newer ones
        elif word[-1:] in self._marks and word[-2:-1].isascii() and word[-2:-1].isalpha():
            ids = self[word[:-1]] + _little_endian(self.split(word[-1]))
        elif word[:1] == "\n":
            ids = _little_endian(self._spelled("\n") + self.split(word[1:]))
        else:
            ids = _little_endian(self.split(BLANK + word))
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Drop the words already split."""
        self.clear()
        self._older = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, little-endian 32-bit. A blank is put before it, as in training."""
        if not text:
            return b""
        if text[0] != " " and "  " not in text and BLANK not in text:
            return b"".join(map(self.__getitem__, text.replace("\n", " \n").split(" ")))
        ids: list[int] = []
        for i, part in enumerate((" " + text).split(BLANK)):  # the blank's stand-in itself is spelled out
            ids += self._spelled(BLANK) if i else []
            for run in _RUNS.findall(part.replace(" ", BLANK)):
                ids += self.split(run)
        return _little_endian(ids)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text of each row of ids, without the blank put before it.

        Ids that the vocabulary lacks, and bytes that make up no character, give U+FFFD.
        """
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        ids = rows.flatten().to_numpy()
        texts: list[str | None] = []
        while len(texts) < len(rows):
            row = len(texts)
            low = int(ends[row] - lengths[row])
            to = max(row + 1, int(np.searchsorted(ends, low + _BLOCK_IDS, "right")))
            block = ids[low : ends[to - 1]]
            block = np.where((block >= 0) & (block < len(self._sizes)), block, len(self._sizes) - 1)
            sizes = self._sizes[block]
            after = np.cumsum(sizes)
            data = self._text[np.arange(sizes.sum()) + np.repeat(self._starts[block] - after + sizes, sizes)].tobytes()
            bounds = np.r_[0, after][np.r_[0, ends[row:to] - low]].tolist()
            texts += [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
        return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))


@cache
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _list_array(rows: list[bytes | None]) -> pa.Array:
    sizes = [len(row or b"") // 4 for row in rows]
    offsets = np.cumsum([0, *sizes]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(row or b"" for row in rows), "<i4"))
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([row is None for row in rows]))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` with an array column of piece ids.

    ``model`` is the content of a SentencePiece model file. One row per input
    row; an empty text has an empty array and a null text a null. A column
    already named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        try:
            for texts in batches:
                yield _list_array([None if (t := x.as_py()) is None else codec.encode(t) for x in texts])
        finally:
            codec.forget()  # the worker goes on to other work
            pa.default_memory_pool().release_unused()

    return docs.withColumn(output, encode(F.col(text)))


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
    """``docs`` with the text of its piece ids; null ids give a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        return _codec(shared.value).decode(rows)

    return docs.withColumn(output, decode(F.col(pieces)))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece model in a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, and whether decoding them gives the text back."""
    model = read_model(tokenizer_dir)
    encoded = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        "pieces",
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"),
    )
