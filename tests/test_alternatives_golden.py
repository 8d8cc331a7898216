"""Alternatives, availability and city prices on ten listings worked out by hand."""

import datetime as dt

import pytest
from tables import SCRAPED, write_tables
from staylens.plans import prices as P

NIGHT = "2017-05-28"
E, P_ = "Entire home/apt", "Private room"
# Made-up listings for the test.
# id, city, room type, price, latitude, amenities, calendar flag on the night (None: no row)
LISTINGS = [
    (10, "Seattle", E, "$100.00", "47.600", '{TV,"Wireless Internet",Kitchen}', "t"),
    (11, "Seattle", E, "$110.00", "47.601", "{TV,Kitchen}", "t"),
    (12, "Seattle", E, "$111.00", "47.601", "{TV}", "t"),
    (13, "Seattle", P_, "$90.00", "47.601", "{TV}", "t"),
    (14, "Seattle", E, "$90.00", "47.610", "{TV}", "t"),
    (15, "Seattle", E, "$90.00", "47.601", "{TV}", "f"),
    (16, "New York", E, "$80.00", "47.602", "{Pool}", "t"),
    (17, "New York", E, "$70.00", "47.603", "{TV,tv, Kitchen}", "t"),
    (18, "New York", E, "$1,200.00", "47.600", "{}", "t"),
    (19, "San Francisco", E, "$90.00", "47.601", "{TV}", None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    night = dt.date(2017, 5, 28)
    return write_tables(
        str(tmp_path_factory.mktemp("alt")),
        listings=[(i, f"L{i}", "", c, r, p, lat, "-122.3", a) for i, c, r, p, lat, a, _ in LISTINGS],
        calendar=[(i, night, f, None, SCRAPED) for i, *_, f in LISTINGS if f is not None],
    )


def test_average_price_by_city(spark, folder):
    got = {r["city"]: (r["listings"], r["average_price"]) for r in P.average_price_by_city(spark, folder).collect()}
    assert got == {"Seattle": (6, pytest.approx(98.5)), "New York": (3, pytest.approx(450.0)), "San Francisco": (1, 90.0)}
