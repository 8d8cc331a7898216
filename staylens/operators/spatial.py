"""Assigning points to neighbourhood polygons.

Polygons are spread over the grid cells their own bounding boxes touch, then
grouped by cell and name (a name carried by two shapes gets one row in a cell
that both touch). A point is joined only with the shapes of its own cell, and the exact
ring test sits inside the join condition of a left outer join: a point gets
one row per containing name, or a single row with a null name, from one join.
The shape side is small and fixed, so the adaptive planner broadcasts it and
the point side is never shuffled; with many shapes the same plan becomes a
shuffled equi-join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import polygon_contains, ring_bounds, ring_contains

SMALLEST_CELL_DEGREES = 0.01
MAX_CELLS = 100_000
CELLS_EACH = 16


def shape_parts(shapes: DataFrame, geometry: str = "outer") -> DataFrame:
    """``(neighbourhood, polygon)`` rows to test against.

    ``outer``: only the first ring of the first polygon of each shape (holes and
    further parts ignored). ``full``: every polygon with its holes.
    """
    typed = shapes.where(F.col("polygons").isNotNull())
    if geometry == "outer":
        return typed.select("neighbourhood", F.array(F.get(F.get("polygons", 0), 0)).alias("polygon"))
    return typed.select("neighbourhood", F.explode("polygons").alias("polygon"))


def cell_size(parts: DataFrame) -> Column:
    """Side of the grid cells: the smallest doubling of ``SMALLEST_CELL_DEGREES``
    at which all polygons together touch at most about ``MAX_CELLS`` cells or, if
    there are many, ``CELLS_EACH`` cells on average."""
    box = ring_bounds(F.get("polygon", 0))
    sizes = [SMALLEST_CELL_DEGREES * 2**i for i in range(16)]
    boxes = parts.select((box["max_x"] - box["min_x"]).alias("width"), (box["max_y"] - box["min_y"]).alias("height"))
    most = F.greatest(F.lit(MAX_CELLS), F.count("*") * CELLS_EACH)
    fits = [F.when(F.sum((F.col("width") / s + 2) * (F.col("height") / s + 2)) <= most, F.lit(s)) for s in sizes]
    return boxes.agg(F.coalesce(*fits, F.lit(sizes[-1])).alias("cell")).scalar()


def shape_cells(parts: DataFrame, cell: Column) -> DataFrame:
    """``(neighbourhood, polygons, cx, cy)``: per grid cell and name, the
    polygons of that name whose boxes touch the cell."""
    box = ring_bounds(F.get("polygon", 0))
    boxes = parts.select("neighbourhood", "polygon", box.alias("box"), cell.alias("cell"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(f"box.{x}") / F.col("cell")).cast("long") for x in (low, high)]))

    return (
        boxes.withColumn("cx", cells("min_x", "max_x"))
        .withColumn("cy", cells("min_y", "max_y"))
        .groupBy("neighbourhood", "cx", "cy")
        .agg(F.collect_list("polygon").alias("polygons"))
    )


def assign(
    points: DataFrame,
    shapes: DataFrame,
    geometry: str = "outer",
    cell: float | None = None,
) -> DataFrame:
    """Left spatial join of points on shapes.

    ``points`` has ``listing_id``, ``longitude`` and ``latitude`` (non-null)
    plus any columns to carry along; ``shapes`` is the typed shapes table.
    Returns the point columns and ``neighbourhood``: one row per containing
    name, or one row with null when no shape contains the point. Containment
    is strict; with ``geometry="full"`` a point in or on a hole is outside.
    """
    parts = shape_parts(shapes, geometry)
    cell = cell_size(parts) if cell is None else F.lit(cell)
    cells = shape_cells(parts, cell).withColumnRenamed("neighbourhood", "shape_name").withColumnRenamed("polygons", "shape_polygons")
    located = points.withColumn("cell", cell)
    located = located.withColumn("px", F.floor(F.col("longitude") / F.col("cell")).cast("long")).withColumn(
        "py", F.floor(F.col("latitude") / F.col("cell")).cast("long")
    )
    x, y = F.col("longitude"), F.col("latitude")
    if geometry == "outer":
        inside = F.exists("shape_polygons", lambda p: ring_contains(F.get(p, 0), x, y))
    else:
        inside = F.exists("shape_polygons", lambda p: polygon_contains(p, x, y))
    joined = located.join(cells, (F.col("px") == F.col("cx")) & (F.col("py") == F.col("cy")) & inside, "left")
    return joined.select(*points.columns, F.col("shape_name").alias("neighbourhood"))


def listing_points(listings: DataFrame, *extra: str) -> DataFrame:
    """Listings whose latitude and longitude both read as numbers."""
    return listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "listing_id", "longitude", "latitude", *extra
    )
