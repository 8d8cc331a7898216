"""Text spans found by the scanning operators, as one array column per row."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def spans_array(rows: list[list[Span]], kinds: tuple[str, ...]) -> pa.Array:
    """Spans of each text, sorted by start and then by the order of ``kinds``."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return pa.array(
        [
            [{"kind": k, "start": s, "end": e} for k, s, e in sorted(row, key=lambda x: (x[1], order[x[0]], x[2]))]
            for row in rows
        ],
        _ARROW_SPANS,
    )


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span in order, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
