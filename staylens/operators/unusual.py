"""Nights whose price lies far from what the same listing asks around them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOUND = pa.schema([("listing_id", pa.int64()), ("day", pa.int32()), ("price", pa.float64()), ("usual_price", pa.float64())])


def quartiles(prices: np.ndarray, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """The three quartiles of ``prices[first:end]`` for each pair of places, between two prices in proportion."""
    at = first[:, None] + np.arange((end - first).max())
    ordered = np.sort(np.where(at < end[:, None], prices[np.minimum(at, len(prices) - 1)], np.inf), axis=1)
    found = []
    for part in (0.25, 0.5, 0.75):
        position = (end - first - 1) * part
        below, above = np.floor(position).astype(np.int64), np.ceil(position).astype(np.int64)
        low, high = (np.take_along_axis(ordered, x[:, None], 1)[:, 0] for x in (below, above))
        found.append(np.where(low == high, low, (above - position) * low + (position - below) * high))
    return found


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _newest(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray] | None]:
    """Listing, day and lowest price of every night in its newest scrape, if that has one; None at the end.

    Rows come in order of listing, day and scrape time. The last night of a batch waits for
    the next one, as a single row.
    """
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for batch in _and_end(batches):
        rows = held if batch is None else [np.concatenate(x) for x in zip(held, (c.to_numpy() for c in batch.columns))]
        listing, day, scraped, price = rows
        if len(listing):
            first = np.flatnonzero(np.r_[True, (listing[1:] != listing[:-1]) | (day[1:] != day[:-1])])
            sizes = np.diff(np.append(first, len(listing)))
            newest = scraped[first + sizes - 1]
            lowest = np.minimum.reduceat(np.where(scraped == np.repeat(newest, sizes), price, np.inf), first)
            nights = [listing[first], day[first], newest, lowest]
            done = len(first) if batch is None else len(first) - 1
            held = [x[done:] for x in nights]
            priced = np.flatnonzero(lowest[:done] < np.inf)
            yield [nights[i][priced] for i in (0, 1, 3)]
    yield None


def _far_from_usual(days: int, spread: float):
    """A batch may end anywhere: nights wait until all those around them are there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listing, day, price = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        answered = 0
        for nights in _newest(batches):
            if nights is not None:
                listing, day, price = (np.concatenate(x) for x in zip((listing, day, price), nights))
            if not len(listing):
                continue
            # one number that grows from night to night, with wide gaps between listings
            order = np.cumsum(np.r_[0, listing[1:] != listing[:-1]]) * (1 << 34) + day
            ready = len(order) if nights is None else int(np.searchsorted(order, order[-1] - days))
            if ready > answered:
                asked, own = order[answered:ready], price[answered:ready]
                low, usual, high = quartiles(price, np.searchsorted(order, asked - days), np.searchsorted(order, asked + days, "right"))
                margin = np.maximum(spread * (high - low), np.abs(usual) / 10)
                far = np.flatnonzero((own > high + margin) | (own < low - margin))
                at = answered + far
                columns = (listing[at], day[at].astype(np.int32), price[at], usual[far])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=_FOUND)
                answered = ready
            kept = int(np.searchsorted(order, order[min(answered, len(order) - 1)] - days))
            listing, day, price, answered = listing[kept:], day[kept:], price[kept:], answered - kept

    return search


def far_from_usual(scrapes: DataFrame, days: int, spread: float) -> DataFrame:
    """``(listing_id, date, price, usual_price)`` of the nights whose price is farther from the middle half of
    the listing's prices from ``days`` days before to ``days`` after than ``spread`` times the width of that
    half, and than a tenth of the median.

    ``scrapes`` has ``listing_id``, ``date``, ``scraped_at`` and ``price``. The price of a night is the lowest
    of its newest scrape. Rows are shuffled and sorted once, which needs no more memory for
    larger tables, and the quartiles of thousands of nights are found together.
    """
    in_order = (
        scrapes.select(
            F.col("listing_id").cast("long"),
            F.unix_date("date").cast("long").alias("day"),
            F.unix_micros("scraped_at").alias("scraped"),
            F.coalesce("price", F.lit(float("inf"))).alias("price"),
        )
        .repartition("listing_id")
        .sortWithinPartitions("listing_id", "day", "scraped")
    )
    found = in_order.mapInArrow(_far_from_usual(days, spread), "listing_id long, day int, price double, usual_price double")
    return found.select("listing_id", F.date_from_unix_date("day").alias("date"), "price", "usual_price")
