"""Unusual prices against a plain computation."""

import datetime
import random

import numpy as np
import pytest

from staylens.operators.unusual import far_from_usual


@pytest.mark.parametrize("batch", [3, 10_000])
def test_unusual_prices_wherever_a_batch_ends(spark, batch):
    rng = random.Random(4)
    start = datetime.date(2026, 1, 1)
    nights = {
        (listing, day): float(rng.choice([90, 95, 100, 105, 110, 400, 5]))
        for listing in (1, 2, 3, 10**18)
        for day in rng.sample(range(120), 1 if listing == 2 else 70)
    }
    old, new = datetime.datetime(2025, 12, 1), datetime.datetime(2025, 12, 9)
    rows = []
    for (listing, day), price in nights.items():
        night = start + datetime.timedelta(day)
        rows += [(listing, night, old, 1.0)] * rng.randrange(9) + [(listing, night, new, p) for p in (price, None, price + 1)]
    # the newest scrape of a night without a price hides the older one
    rows += [(1, start + datetime.timedelta(500), old, 9.0), (1, start + datetime.timedelta(500), new, None)]
    df = spark.createDataFrame(rows, "listing_id long, date date, scraped_at timestamp, price double")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        result = far_from_usual(df, 14, 3.0)
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Aggregate" not in plan
        found = {(r.listing_id, (r.date - start).days): (r.price, r.usual_price) for r in result.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = {}
    for (listing, day), price in nights.items():
        around = [p for (other, d), p in nights.items() if other == listing and abs(d - day) <= 14]
        low, usual, high = np.percentile(around, [25, 50, 75])
        margin = max(3 * (high - low), usual / 10)
        if price > high + margin or price < low - margin:
            expected[listing, day] = (price, usual)
    assert expected and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
