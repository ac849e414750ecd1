"""Shared SQL fragments for the DuckDB reference queries that the analyses are tested against.

They reimplement the parsing rules with regular expressions, independently of the Spark parsers.
"""

from __future__ import annotations

import math

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
TIMESTAMP_PATTERN = (
    " *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *"
)


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, or null if invalid."""
    well_formed = (
        f"regexp_full_match({text}, '{TIMESTAMP_PATTERN}') AND trim({text}) >= '0001'"
    )
    return f"CASE WHEN {well_formed} THEN TRY_CAST({text} AS TIMESTAMP) END"


def point(text: str, x: str = "x", y: str = "y") -> str:
    """Return SELECT expressions for the two coordinates; both are null if either is invalid."""
    x_expr, y_expr = (number(f"split_part({text}, ',', {field})") for field in (1, 2))
    return f"{x_expr} + 0 * {y_expr} AS {x}, {y_expr} + 0 * {x_expr} AS {y}"


def location(text: str, x: str = "x", y: str = "y") -> str:
    """Return the ``point`` expressions for a trip location, stripping parentheses first."""
    return point(f"translate({text}, '()', '')", x, y)


def rectangles(source: str, text: str = "rect_text") -> str:
    """Return a query for the rows of ``source`` with a valid rectangle, adding min/max bounds."""
    corners = ", ".join(
        number(f"split_part({text}, ',', {field})") + f" AS c{field}"
        for field in (1, 2, 3, 4)
    )
    return f"""
    SELECT *, least(c1, c3) AS min_x, least(c2, c4) AS min_y,
           greatest(c1, c3) AS max_x, greatest(c2, c4) AS max_y
    FROM (SELECT *, {corners} FROM {source})
    WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL"""


def distance(left_alias: str, right_alias: str) -> str:
    """Return SQL for the Euclidean distance between the points of two table aliases."""
    return distance_to(f"{right_alias}.x", f"{right_alias}.y", left_alias)


def distance_to(x: str | float, y: str | float, alias: str = "p") -> str:
    """Return SQL for the distance from the point of ``alias`` to x/y expressions or constants."""
    dx = f"({alias}.x - ({x})::DOUBLE)"
    dy = f"({alias}.y - ({y})::DOUBLE)"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def _valid_points(table: str) -> str:
    return f"(SELECT *, {point('point_text')} FROM {table} WHERE x IS NOT NULL)"


# Spatial predicates between a point p and a rectangle r, and between two rectangles a and b.
CONTAINS = "p.x BETWEEN r.min_x AND r.max_x AND p.y BETWEEN r.min_y AND r.max_y"
CONTAINS_STRICTLY = (
    "r.min_x < p.x AND p.x < r.max_x AND r.min_y < p.y AND p.y < r.max_y"
)
INTERSECTS = "a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y"

# Named common table expressions (CTEs) for use in a WITH clause.
POINTS = f"points AS MATERIALIZED {_valid_points('landmarks')}"
CENTRES = f"centres AS MATERIALIZED {_valid_points('sites')}"
STANDS = f"stands AS MATERIALIZED {_valid_points('taxi_stands')}"
AREAS = f"areas AS MATERIALIZED ({rectangles('postal_areas')})"
ZONES = f"zones AS MATERIALIZED ({rectangles('city_zones')})"

CELL = "floor(x / 1e-2)::BIGINT AS cx, floor(y / 1e-2)::BIGINT AS cy"
IN_AREA = "cx BETWEEN -7450 AND -7370 AND cy BETWEEN 4050 AND 4090"

# Tile indices that would overflow are clamped to the BIGINT range.
TILE = ", ".join(
    f"coalesce(TRY_CAST(floor({axis} / 5) AS BIGINT), if({axis} < 0, {-(2**63)}, {2**63 - 1}))"
    f"::BIGINT AS t{axis}"
    for axis in "xy"
)

TRIPS = f"""trips AS MATERIALIZED (
    SELECT *, {CELL} FROM (
        SELECT *, {location("pickup_point")}, {parse_timestamp("pickup_time")} AS ts,
               {location("dropoff_point", "to_x", "to_y")}, {parse_timestamp("dropoff_time")} AS to_ts
        FROM taxi_trips)),
located AS (SELECT * FROM trips WHERE x IS NOT NULL),
pickups AS (SELECT * FROM located WHERE ts IS NOT NULL)"""

FEED = f"""feed AS MATERIALIZED (
    SELECT *, {CELL} FROM (
        SELECT *, {location("split_part(raw_line, ';', 6)")},
               {parse_timestamp("split_part(raw_line, ';', 2)")} AS ts
        FROM trip_feed))"""

# Connected components by label propagation from nodes with no lower-numbered neighbour. Requires
# WITH RECURSIVE and a symmetric edge table links(node, other) with a self-loop for every node.
COMPONENTS = """reached(node, label) AS (
    SELECT node, node FROM links GROUP BY node HAVING min(other) = node
    UNION
    SELECT other, label FROM reached JOIN links USING (node) WHERE label < other),
components AS (SELECT node, min(label) AS component FROM reached GROUP BY node)"""


def scored_cells(
    events: str = "(SELECT 0 AS part, cx, cy, day(ts) AS cz, 1 AS weight FROM pickups)",
    x: tuple[int, int] = (-7450, -7370),
    y: tuple[int, int] = (4050, 4090),
    z: tuple[int, int] = (1, 31),
    empty_cells_too: bool = False,
) -> str:
    """Build the ``scored`` CTE: each cell's neighbourhood size ``w`` and sum ``s``, scores and rank.

    ``events`` must have cell indices, a ``weight`` and a ``part`` key, with one cube per key.
    """
    axes = {"x": x, "y": y, "z": z}
    num_cells = math.prod(last - first + 1 for first, last in axes.values())

    def in_cube(col_template: str) -> str:
        return " AND ".join(
            f"{col_template.format(a)} BETWEEN {s[0]} AND {s[1]}"
            for a, s in axes.items()
        )

    all_cells = ", ".join(
        f"generate_series{span} {a}s(c{a})" for a, span in axes.items()
    )
    cells = f"(SELECT 0 AS part, * FROM {all_cells})" if empty_cells_too else "counts"
    return f"""counts AS MATERIALIZED (
    SELECT part, cx, cy, cz, sum(weight) AS n FROM {events} WHERE {in_cube("c{0}")} GROUP BY ALL),
moments AS (
    SELECT part, sum(n) / {num_cells} AS mean, nullif(sqrt(sum(n * n) / {num_cells} - mean * mean), 0) AS sd
    FROM counts GROUP BY part),
around AS (
    SELECT part, cx, cy, cz, cx + dx AS nx, cy + dy AS ny, cz + dz AS nz
    FROM {cells}, range(-1, 2) i(dx), range(-1, 2) j(dy), range(-1, 2) k(dz)
    WHERE {in_cube("n{0}")}),
blocks AS (
    SELECT a.part, a.cx, a.cy, a.cz, count(*) AS w, coalesce(sum(n), 0)::BIGINT AS s,
           coalesce(sum(n) FILTER ((nx, ny, nz) = (a.cx, a.cy, a.cz)), 0)::BIGINT AS n
    FROM around a LEFT JOIN counts c ON c.part = a.part AND c.cx = nx AND c.cy = ny AND c.cz = nz
    GROUP BY a.part, a.cx, a.cy, a.cz),
scored AS (
    SELECT *, row_number() OVER (PARTITION BY part ORDER BY score DESC, cx, cy, cz)::INT AS rank
    FROM (SELECT blocks.*, coalesce(mean, 0) AS mean, sd,
                 (s - mean * w) / (sd * sqrt((w * {num_cells} - w * w) / {num_cells} - 1)) AS score,
                 (s - mean * w) / (sd * sqrt((w * {num_cells} - w * w) / ({num_cells} - 1))) AS z
          FROM blocks LEFT JOIN moments USING (part)))"""
