"""Synthetic versions of the standard tables: one with edge cases and one with no valid rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import generate_edge_case_boxes, generate_edge_case_points

# Deliberately malformed synthetic test values.
BAD_POINTS = [None, "", " ", "1", "1,", ",1", "1 2", "a,b"]
BAD_POINTS += ["NaN,1", "1,Infinity", "1e999,2", "−1,2"]
BAD_TIMES = [
    None,
    "",
    "2009-02-30 01:00:00",
    "2009-01-01T10:00:00",
    "2009-01-01 24:00:00",
]
STATION = "(-74.0,40.7)"


def write_edge_case_tables(output_dir: Path, like: str) -> str:
    """Write tables with hotspots, ties, cell boundaries, a DST transition and malformed fields."""
    rng = random.Random(5)
    kinds = ["park", "Park", "park ", "café", "", None]
    landmarks = [f"{x!r},{y!r}" for x, y in generate_edge_case_points(1)]
    landmarks += ["-109.73,35.08"] * 7 + [
        "-113.79,33",
        "-111,34,a name",
        " -93.63173 , +33.1 ",
    ]
    landmarks += ["-87.331492,32.324142", "180,89.99", "0,90", "-179.99,3", *BAD_POINTS]
    sites = [f"{x!r},{y!r}" for x, y in generate_edge_case_points(2, 90)] + [
        "-180,3",
        "10,89.98",
        *BAD_POINTS,
    ]
    radii = [0.0, 0.1, 0.05, 2.0, -1.0, float("nan"), float("inf"), None]
    areas = (
        [f"{c!r},{b!r},{a!r},{d!r}" for a, b, c, d in generate_edge_case_boxes(3)]
        + BAD_POINTS
        + ["1,2,3"]
    )
    zones = ["-74.0,40.7,-73.98,40.72"] * 2 + [
        "-73.98,40.72,-74.0,40.7",
        " -74,40.7,-74,40.7 ",
    ]
    zones += ['-74.5,40.5,-73.7,40.9,the "whole"\ncity']
    zones += ["-1,-1,1,1", "5,5,6,6", "-1e9,-1e9,1e9,1e9"]
    zones += [
        f"-74.0{i},40.6{j},-73.9{i},40.7{j}" for i in range(3) for j in (7, 9)
    ] + BAD_POINTS
    stands = ["-74.0,40.7"] * 2 + [
        "-73.999,40.7",
        "-73.99,40.71",
        "-74.01,40.69",
        "3,3",
    ]
    stands += BAD_POINTS

    trips = [_generate_trip(rng) for _ in range(900)]
    trips += trips[:20]
    lines = [
        ";".join("" if v is None else str(v) for v in trip[:-1]) for trip in trips[:200]
    ]
    feed = [
        (i, trips[i][-1], line)
        for i, line in enumerate([*lines, None, "", "a;b", lines[0]])
    ]

    edit_times = [None, *(datetime(2009, 1, day) for day in (1, 2, 3))]
    edit_types = ["put", "put", "put", "delete", "PUT", None]
    edits = [
        (
            i,
            *map(
                rng.choice,
                (
                    [None, -7, -7, *range(-7, 60, 3)],
                    edit_times,
                    edit_types,
                    sites,
                    kinds,
                ),
            ),
        )
        for i in range(120)
    ]
    query_names = [
        "rangequery",
        "RangeQuery",
        "distancequery",
        "DISTANCEQUERY",
        "rangequery ",
        None,
    ]
    query_params = ["0,0,1,1", " 1,1,0.5,0.5 ", "0.5,0.5 0.1", "0.5,0.5  0", "0,0 -1"]
    query_params += ["0,0 NaN", "", None]
    coordinates = [0.0, 0.5, 0.5, 0.3, -0.4, 1.0, 0.1, -2.0]
    triangles = [[rng.choice(coordinates) for _ in range(6)] for _ in range(60)]
    triangles += [
        [0.0, 0.0, 1.0, 0.0, invalid, 1.0]
        for invalid in (None, float("nan"), float("inf"))
    ]
    return _write(
        output_dir,
        like,
        taxi_trips=_with_ids(trips),
        trip_feed=feed + feed[:30] + feed[-4:],
        city_zones=_with_ids([zone] for zone in zones),
        taxi_stands=_with_ids([stand] for stand in stands),
        landmarks=_with_ids([text, rng.choice(kinds)] for text in landmarks),
        postal_areas=_with_ids([area] for area in areas),
        sites=_with_ids([text, rng.choice(radii)] for text in sites),
        landmark_edits=edits + edits[:10],
        search_requests=_with_ids(
            [name, text] for name in query_names * 3 for text in query_params
        ),
        survey_triangles=_with_ids(triangles),
    )


def write_null_tables(output_dir: Path, like: str) -> str:
    """Write one row per table, with every nullable column set to null."""
    received_at = datetime(2009, 1, 1)
    return _write(
        output_dir,
        like,
        taxi_trips=[(1, *[None] * 9, received_at)],
        trip_feed=[(1, received_at)],
        **dict.fromkeys(("city_zones", "taxi_stands"), [(1,)]),
        **dict.fromkeys(("landmarks", "postal_areas", "sites"), [(1,)]),
        **dict.fromkeys(
            ("landmark_edits", "search_requests", "survey_triangles"), [(1,)]
        ),
    )


def _generate_trip(rng: random.Random) -> tuple:
    def generate_location() -> str | None:
        nearby_point = f"({-74 + rng.randint(-12, 12) / 1000:.3f},{40.7 + rng.randint(-4, 24) / 2000:.4f})"
        edge_cases = [
            "(0,0)",
            "(-0.0,0)",
            "((-74.5,40.5))",
            "-73.695,40.905",
            "(40.7,-74)",
            *BAD_POINTS,
        ]
        return rng.choices([STATION, nearby_point, rng.choice(edge_cases)], [3, 5, 2])[
            0
        ]

    base_times = [
        (2009, 1, 1),
        (2009, 2, 1),
        (2009, 3, 8, 2),
        (2009, 3, 20),
        (2009, 4, 1),
    ]
    base_times += [(2012, 12, 31)]
    start = datetime(*rng.choice(base_times)) + timedelta(
        seconds=100 * rng.randint(-70, 70)
    )
    end = start + timedelta(seconds=rng.choice([0, 300, 900]))
    pickup_time = rng.choices(
        [str(start), f" {start} ", rng.choice(BAD_TIMES)], [17, 1, 2]
    )[0]
    fleet = rng.choice(["A", "a", "A ", None])
    passengers = rng.choice([0, 1, 2, 2**31 - 1, None])
    received_at = start + timedelta(hours=24, microseconds=rng.choice([-1, 0, 1]))
    return (
        fleet,
        pickup_time,
        str(end),
        passengers,
        1.0,
        generate_location(),
        generate_location(),
        None,
        None,
        received_at,
    )


def _with_ids(records) -> list[tuple]:
    """Prepend non-consecutive IDs, some of them negative, to the records."""
    return [(3 * i - 7, *record) for i, record in enumerate(records)]


def _write(output_dir: Path, like: str, **tables: list[tuple]) -> str:
    for name, records in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
