"""Writing small hand-made tables in the raw layout, for golden tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "listings": pa.schema(
        [
            ("id", pa.int64()),
            ("name", pa.string()),
            ("description", pa.string()),
            ("city", pa.string()),
            ("room_type", pa.string()),
            ("price", pa.string()),
            ("latitude", pa.string()),
            ("longitude", pa.string()),
            ("amenities", pa.string()),
        ]
    ),
    "calendar": pa.schema(
        [
            ("listing_id", pa.int64()),
            ("date", pa.date32()),
            ("available", pa.string()),
            ("price", pa.string()),
            ("scraped_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "listing_neighbourhoods": pa.schema([("listing_id", pa.int64()), ("neighbourhood", pa.string())]),
    "neighbourhood_shapes": pa.schema([("neighbourhood", pa.string()), ("city", pa.string()), ("geometry", pa.string())]),
    "neighbourhood_truth": pa.schema([("listing_id", pa.int64()), ("neighbourhood", pa.string())]),
    "alternative_requests": pa.schema(
        [
            ("request_id", pa.int64()),
            ("listing_id", pa.int64()),
            ("stay_date", pa.date32()),
            ("price_pct", pa.float64()),
            ("radius_km", pa.float64()),
            ("max_results", pa.int32()),
            ("requested_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
}

SCRAPED = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)


def write_tables(folder: str, **tables: list[tuple]) -> str:
    """Write each given table (rows as tuples in the raw column order); the
    tables not given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
