"""A Bloom filter of fixed size over a column of 64-bit hashes.

It is built by Spark, fits every machine whatever the number of hashes, and
lets a scan leave out most rows that a later join would drop.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25  # 4 MB


def build_filter(hashes: DataFrame) -> np.ndarray:
    """The filter over the one column of ``hashes``; each hash sets two bits."""
    column = F.col(hashes.columns[0])
    # the bitmap functions count from 1
    bits = F.array(*[F.pmod(x, F.lit(FILTER_BITS)) + 1 for x in (column, F.shiftright(column, 32))])
    pieces = (
        hashes.select(F.explode(bits).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for piece, piece_bits in pieces.collect():
        out[(piece - 1) * len(piece_bits) : piece * len(piece_bits)] = np.frombuffer(piece_bits, np.uint8)
    return out


def passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the unsigned hashes that may be in the filter: all that are, and few others."""

    def has(bit: np.ndarray) -> np.ndarray:
        return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1

    mask = np.uint64(FILTER_BITS - 1)
    found = np.flatnonzero(has(hashes & mask))
    return found[has(hashes[found] >> np.uint64(32) & mask)]
