"""Polygon assignment on two hand-drawn shapes."""

import json

import pytest
from tables import write_tables

from staylens.operators import spatial
from staylens.operators import spatial
from staylens.plans import neighbourhoods as N



def square(x0, y0, x1, y1):
    """A closed counter-clockwise ring."""
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


# Made-up shapes and points for the test.
# A: square (0,0)-(4,4) with a hole (1,1)-(2,2), plus a second square (10,10)-(12,12); ring left open.
A = {"type": "MultiPolygon", "coordinates": [[square(0, 0, 4, 4), square(1, 1, 2, 2)], [square(10, 10, 12, 12)[:-1]]]}
# B: square (3,3)-(6,6), clockwise.
B = {"type": "Polygon", "coordinates": [square(3, 3, 6, 6)[::-1]]}
POINTS = [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 3.5, 3.5), (4, 11, 11), (5, 2, 0), (6, 5, 5), (7, 0, 0)]
TRUTH = [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (6, "A")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        str(tmp_path_factory.mktemp("geo")),
        listings=[(i, "n", "", "C", "Private room", "$1", str(y), str(x), "{}") for i, x, y in POINTS]
        + [(8, "n", "", "C", "Private room", "$1", "", "1", "{}")],
        neighbourhood_shapes=[("A", "C", json.dumps(A)), ("B", "C", json.dumps(B)), ("Z", "C", "not json")],
        neighbourhood_truth=TRUTH + [(1, "A")],
    )


def pairs(df):
    return sorted((r["listing_id"], r["neighbourhood"]) for r in df.collect())


def test_outer_ring_only(spark, folder):
    assert pairs(N.assign_neighbourhoods(spark, folder)) == [
        (1, "A"), (2, "A"), (3, "A"), (3, "B"), (4, None), (5, None), (6, "B"), (7, None),
    ]


def test_full_geometry_respects_holes_and_parts(spark, folder):
    assert pairs(N.assign_neighbourhoods_full_geometry(spark, folder)) == [
        (1, "A"), (2, None), (3, "A"), (3, "B"), (4, "A"), (5, None), (6, "B"), (7, None),
    ]


def test_unmatched_and_overlapping(spark, folder):
    assert sorted(r["listing_id"] for r in N.unmatched_listings(spark, folder).collect()) == [4, 5, 7]
    assert [(r["listing_id"], r["neighbourhoods"]) for r in N.overlapping_assignments(spark, folder).collect()] == [(3, 2)]


def test_accuracy(spark, folder):
    (row,) = N.assignment_accuracy(spark, folder).collect()
    # pairs: 1 A/A, 2 A/A, 3 A/A, 3 B/A, 4 null/A, 6 B/A
    assert (row["matches"], row["mismatches"], row["match_pct"]) == (3, 3, 50.0)


def test_listings_per_neighbourhood_counts_zero(spark, folder):
    got = {r["neighbourhood"]: r["listings"] for r in N.listings_per_neighbourhood(spark, folder).collect()}
    assert got == {"A": 3, "B": 2, "Z": 0}


def test_confusion(spark, folder):
    got = sorted((r["labelled"], r["assigned"] or "", r["pairs"]) for r in N.assignment_confusion(spark, folder).collect())
    assert got == [("A", "", 1), ("A", "A", 3), ("A", "B", 2)]


def test_grid_cells_follow_each_polygon(spark):
    """Shapes of one name far apart get the cells of their own boxes, and a very
    large shape does not get very many."""

    def square(x, y, side):
        return [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]

    rows = [("Downtown", square(-120.0, 45.0, 0.02)), ("Downtown", square(10.0, 50.0, 0.02)), ("Downtown", square(10.01, 50.0, 0.02))]
    small = spark.createDataFrame(rows, "neighbourhood string, polygon array<array<array<double>>>")
    assert spatial.shape_cells(small, spatial.cell_size(small)).count() <= 30
    country = small.union(spark.createDataFrame([("Country", square(-10.0, 40.0, 25.0))], small.schema))
    assert spatial.shape_cells(country, spatial.cell_size(country)).count() <= spatial.MAX_CELLS
    shapes = country.selectExpr("neighbourhood", "array(polygon) as polygons")
    points = spark.createDataFrame([(1, 10.015, 50.01), (2, -119.99, 45.01), (3, 0.0, 0.0)], "listing_id long, longitude double, latitude double")
    found = spatial.assign(points, shapes, "full").select("listing_id", "neighbourhood").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "Country"), (1, "Downtown"), (2, "Downtown"), (3, None)]


def test_grid_cells_follow_the_size_of_many_shapes(spark):
    ring = "array(array(x, y), array(x + 0.02, y), array(x + 0.02, y + 0.02), array(x, y + 0.02), array(x, y))"
    squares = spark.range(30_000).selectExpr("string(id) AS name", "id % 200 / 10D AS x", "floor(id / 200) / 10D AS y")
    shapes = squares.selectExpr("name AS neighbourhood", f"array(array({ring})) AS polygons")
    parts = spatial.shape_parts(shapes)
    cells = spatial.shape_cells(parts, spatial.cell_size(parts))
    assert cells.select("cx", "cy").distinct().count() > 10_000
    points = squares.selectExpr("int(name) AS listing_id", "x + 0.01 AS longitude", "y + 0.01 AS latitude")
    found = spatial.assign(points, shapes)
    assert found.count() == 30_000 and found.where("neighbourhood = listing_id").count() == 30_000
