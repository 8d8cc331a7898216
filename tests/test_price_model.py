"""Suggested prices: what is learned, what isn't, and the saved model."""

import math
import random
from statistics import median

import pytest
from tables import write_tables

from staylens.plans import price_suggestions as P

TYPICAL = {"Entire home/apt": 200, "Private room": 60}


def _homes(n, first=0, change=lambda i, price: price):
    """Made-up listings whose price depends on the room type and a hot tub, and a few joke prices."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        room, tub = rng.choice(list(TYPICAL)), rng.random() < 0.5
        price = TYPICAL[room] * (1.5 if tub else 1) * rng.uniform(0.9, 1.1)
        price = rng.choice([f"${price:.2f}"] * 30 + ["ask host", None, "$99,999.00", "0"])
        rows.append((first + i, "n", None, rng.choice(["Brennick", None]), room, change(first + i, price), "1.5", None, '{TV,"Hot tub"}' if tub else None))
    return rows


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("homes")
    model = str(folder / "model")
    return model, P.suggest_prices(spark, write_tables(str(folder / "in"), listings=_homes(1500)), model).collect()


def test_suggestions_come_close_to_held_out_prices(learned):
    rows = learned[1]
    assert len(rows) == 1500 and all(r.suggested_price > 0 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert 0.15 < len(unseen) / sum(r.price is not None for r in rows) < 0.25
    off = [abs(math.log(r.suggested_price / r.price)) for r in unseen]
    assert median(off) < 0.2


def test_held_out_prices_are_not_learned_from(spark, learned, tmp_path):
    held_out = {r.listing_id for r in learned[1] if r.held_out}
    changed = _homes(1500, change=lambda i, price: "$7" if i in held_out else price)
    again = P.suggest_prices(spark, write_tables(str(tmp_path), listings=changed)).collect()
    assert {r.listing_id: r.suggested_price for r in again} == {r.listing_id: r.suggested_price for r in learned[1]}


def test_saved_model_prices_new_listings(spark, learned, tmp_path):
    new = [(9000, "n", None, None, "Entire home/apt", None, None, None, None), (9001, None, None, "Elsewhere", "Houseboat", "", "x", "", "{}")]
    found = P.suggest_prices_with(spark, write_tables(str(tmp_path), listings=new), learned[0]).collect()
    suggested = {r.listing_id: r.suggested_price for r in found}
    assert suggested[9000] == pytest.approx(200, rel=0.3) and suggested[9001] > 0


@pytest.mark.parametrize("n", [0, 1, 30])
def test_few_prices_give_their_median(spark, tmp_path, n):
    rows = _homes(n) + [(5000, "n", None, None, "Private room", None, None, None, None)]
    found = P.suggest_prices(spark, write_tables(str(tmp_path), listings=rows)).collect()
    assert len(found) == n + 1 and len({r.suggested_price for r in found}) == 1 and found[0].suggested_price > 0
