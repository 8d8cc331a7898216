"""Geometry as column expressions: great-circle distance, GeoJSON polygons,
and point-in-ring tests.

Spark has no containment function, so rings are tested with a crossing count
written with higher-order array functions. The test has no division, so
horizontal and vertical edges are safe, and it treats points on an edge or a
vertex as outside (strict containment).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    Degrees are converted to radians before differencing. The asin argument
    is clamped to 1 with ``when`` (``least`` would turn a null into 1), so
    rounding at antipodal points gives pi rather than NaN.
    """
    phi1, lam1, phi2, lam2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    half_dlat = F.sin((phi2 - phi1) / 2)
    half_dlon = F.sin((lam2 - lam1) / 2)
    a = half_dlat * half_dlat + F.cos(phi1) * F.cos(phi2) * (half_dlon * half_dlon)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return 2 * F.asin(root) * F.lit(EARTH_RADIUS_KM)


def parse_geometry(geometry: Column) -> Column:
    """GeoJSON geometry text to ``struct(type, polygons)``.

    ``polygons`` is parts > rings > vertices > [longitude, latitude]; a Polygon
    becomes one part. Open rings are closed by appending their first vertex.
    Text that is not a Polygon or MultiPolygon whose rings all have at least
    four vertices once closed gives null polygons.
    """
    gtype = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    as_multi = F.when(gtype == "MultiPolygon", coords).when(
        gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))
    )
    parts = F.from_json(as_multi, POLYGONS_TYPE)
    valid = F.forall(
        parts,
        lambda part: (F.size(part) > 0)
        & F.forall(
            part,
            lambda ring: (F.size(close_ring(ring)) >= 4)
            & F.forall(ring, lambda v: (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull()),
        ),
    )
    closed = F.transform(parts, lambda part: F.transform(part, close_ring))
    polygons = F.when((F.size(parts) > 0) & valid, closed)
    return F.struct(gtype.alias("type"), polygons.alias("polygons"))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs from it."""
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    return F.when(last == first, ring).otherwise(F.concat(ring, F.array(first)))


def _edges(ring: Column) -> Column:
    """Indices 0..n-2 of the edges of a closed ring (empty for fewer than 2 vertices)."""
    return F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(
        F.array().cast("array<int>")
    )


def _edge_parts(ring: Column, i: Column, x: Column, y: Column):
    p1, p2 = F.get(ring, i), F.get(ring, i + 1)
    x1, y1, x2, y2 = F.get(p1, 0), F.get(p1, 1), F.get(p2, 0), F.get(p2, 1)
    cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    return x1, y1, x2, y2, cross


def on_ring_boundary(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge or vertex of the ring."""

    def on_edge(i: Column) -> Column:
        x1, y1, x2, y2, cross = _edge_parts(ring, i, x, y)
        return (
            (cross == 0)
            & (x >= F.least(x1, x2))
            & (x <= F.greatest(x1, x2))
            & (y >= F.least(y1, y2))
            & (y <= F.greatest(y1, y2))
        )

    return F.exists(_edges(ring), on_edge)


def ring_crossings(ring: Column, x: Column, y: Column) -> Column:
    """Number of ring edges crossed by the ray from (x, y) towards +x."""

    def crossed(i: Column) -> Column:
        x1, y1, x2, y2, cross = _edge_parts(ring, i, x, y)
        return ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1))

    return F.aggregate(_edges(ring), F.lit(0), lambda acc, i: acc + F.when(crossed(i), 1).otherwise(0))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Strictly inside the ring: an odd crossing count and not on the boundary.

    Ring orientation does not matter.
    """
    return (ring_crossings(ring, x, y) % 2 == 1) & ~on_ring_boundary(ring, x, y)


def ring_covers(ring: Column, x: Column, y: Column) -> Column:
    """Inside the ring or on its boundary."""
    return (ring_crossings(ring, x, y) % 2 == 1) | on_ring_boundary(ring, x, y)


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Strictly inside the outer ring (element 0) and neither inside nor on any hole."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(1)))
    holes = F.when(F.size(polygon) > 1, holes).otherwise(F.array().cast("array<array<array<double>>>"))
    return ring_contains(F.get(polygon, 0), x, y) & ~F.exists(holes, lambda h: ring_covers(h, x, y))


def ring_bounds(ring: Column) -> Column:
    """``struct(min_x, min_y, max_x, max_y)`` of a ring's vertices."""
    xs = F.transform(ring, lambda v: F.get(v, 0))
    ys = F.transform(ring, lambda v: F.get(v, 1))
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )
