"""DuckDB expressions restating the column rules, for the reference SQL that
the tests compare each job with. The SQL runs over the raw tables registered
as views under their own names."""

from __future__ import annotations

from staylens.functions.text import ASCII_LOWER, ASCII_UPPER, PROFILES

TOKENS_RE = r"[^ \t\n\r\x0B\f]+"
UNICODE_TOKENS_RE = r"[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
ASCII_STRIP_RE = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"
UNICODE_STRIP_RE = r"^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"


EMPTY = "''"


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def clean(expr: str, profile: str) -> str:
    p = PROFILES[profile]
    out = f"translate({expr}, {lit(p['spaces'] + p['delete'])}, {lit(' ' * len(p['spaces']))})"
    if p["apostrophe_s"]:
        out = f"replace({out}, '''s', ' ')"
    if p["fold"] == "unicode":
        return f"lower({out})"
    return f"translate({out}, {lit(ASCII_UPPER)}, {lit(ASCII_LOWER)})"


def tokens(expr: str, profile: str) -> str:
    pattern = UNICODE_TOKENS_RE if profile.startswith("conventional") else TOKENS_RE
    return f"regexp_extract_all({clean(f'coalesce({expr}, {EMPTY})', profile)}, {lit(pattern)})"


def price(expr: str) -> str:
    return f"try_cast(replace(replace({expr}, '$', ''), ',', '') AS DOUBLE)"


def amenities(expr: str) -> str:
    bare = f"translate({expr}, {lit(ASCII_UPPER + '{}' + chr(34))}, {lit(ASCII_LOWER)})"
    return f"string_split(regexp_replace({bare}, {lit(ASCII_STRIP_RE)}, '', 'g'), ',')"


def tidy_amenities(expr: str) -> str:
    items = f"string_split(translate({expr}, {lit('{}' + chr(34))}, ''), ',')"
    trimmed = f"[lower(regexp_replace(i, {lit(UNICODE_STRIP_RE)}, '', 'g')) for i in {items}]"
    return f"list_distinct([i for i in {trimmed} if i <> ''])"


def shared(items: str, anchor_items: str) -> str:
    return f"CAST(len([i for i in {items} if list_contains({anchor_items}, i)]) AS BIGINT)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    hd = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    hl = f"sin((radians({lon2}) - radians({lon1})) / 2)"
    a = f"({hd} * {hd} + cos(radians({lat1})) * cos(radians({lat2})) * ({hl} * {hl}))"
    return f"(2 * asin(CASE WHEN sqrt({a}) > 1 THEN 1.0 ELSE sqrt({a}) END) * 6371.0)"


def _edge(ring: str, x: str, y: str):
    x1, y1, x2, y2 = f"{ring}[i][1]", f"{ring}[i][2]", f"{ring}[i + 1][1]", f"{ring}[i + 1][2]"
    cross = f"(({x2} - {x1}) * ({y} - {y1}) - ({x} - {x1}) * ({y2} - {y1}))"
    return x1, y1, x2, y2, cross


def on_boundary(ring: str, x: str, y: str) -> str:
    x1, y1, x2, y2, cross = _edge(ring, x, y)
    test = (
        f"{cross} = 0 AND {x} >= least({x1}, {x2}) AND {x} <= greatest({x1}, {x2}) "
        f"AND {y} >= least({y1}, {y2}) AND {y} <= greatest({y1}, {y2})"
    )
    return f"coalesce(list_bool_or([{test} for i in range(1, len({ring}))]), false)"


def crossings_odd(ring: str, x: str, y: str) -> str:
    x1, y1, x2, y2, cross = _edge(ring, x, y)
    test = f"(({y1} > {y}) <> ({y2} > {y})) AND (({cross} > 0) = ({y2} > {y1}))"
    return f"coalesce(list_sum([CASE WHEN {test} THEN 1 ELSE 0 END for i in range(1, len({ring}))]), 0) % 2 = 1"


def ring_contains(ring: str, x: str, y: str) -> str:
    return f"({crossings_odd(ring, x, y)} AND NOT {on_boundary(ring, x, y)})"


def ring_covers(ring: str, x: str, y: str) -> str:
    return f"({crossings_odd(ring, x, y)} OR {on_boundary(ring, x, y)})"


def close(ring: str) -> str:
    return f"CASE WHEN {ring}[len({ring})] = {ring}[1] THEN {ring} ELSE list_append({ring}, {ring}[1]) END"


SHAPES_CTE = """shape_parts AS (
  SELECT neighbourhood, city, json_extract_string(geometry, '$.type') AS geometry_type,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'MultiPolygon' THEN try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
           WHEN 'Polygon' THEN [try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
         END AS raw_parts
  FROM neighbourhood_shapes
),
typed_shapes AS (
  SELECT neighbourhood, city, geometry_type,
         [[""" + close("r") + """ for r in part] for part in raw_parts] AS polygons
  FROM shape_parts
)"""

POINTS_CTE = """points AS (
  SELECT id AS listing_id, try_cast(longitude AS DOUBLE) AS x, try_cast(latitude AS DOUBLE) AS y,
         """ + price("price") + """ AS price, description
  FROM listings
  WHERE try_cast(longitude AS DOUBLE) IS NOT NULL AND try_cast(latitude AS DOUBLE) IS NOT NULL
)"""

ASSIGNED_CTE = (
    SHAPES_CTE
    + ",\n"
    + POINTS_CTE
    + """,
outer_rings AS (SELECT neighbourhood, polygons[1][1] AS ring FROM typed_shapes WHERE polygons IS NOT NULL),
hits AS (
  SELECT DISTINCT p.listing_id, r.neighbourhood
  FROM points p JOIN outer_rings r ON """
    + ring_contains("r.ring", "p.x", "p.y")
    + """
),
assigned AS (
  SELECT p.listing_id, h.neighbourhood, p.price, p.description
  FROM points p LEFT JOIN hits h ON h.listing_id = p.listing_id
)"""
)
