"""Data quality checks for raw trips before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.clock import is_late
from quadrat.functions.parsing import with_location, with_time
from quadrat.operators.cube import Cube

DELIVERY_COLUMNS = ("trip_id", "received_at")


def audit_trips(trips: DataFrame, cube: Cube, group_key: str = "fleet") -> DataFrame:
    """Return each group's record count ``n`` and the number of records failing each quality check.

    ``bad_time`` and ``bad_point`` count parse failures, ``outside`` counts pickups outside the
    cube's area, ``late`` counts records received over a day after pickup, and ``repeats`` counts
    duplicates, ignoring id and arrival time. The table is scanned once, and duplicates are
    aggregated before the shuffle.
    """
    dedup_keys = [name for name in trips.columns if name not in DELIVERY_COLUMNS]
    parsed = cube.with_place(
        with_location(with_time(trips, "pickup_time"), "pickup_point")
    )
    failure_conditions = {
        "bad_time": F.col("ts").isNull(),
        "bad_point": F.col("x").isNull(),
        "outside": ~cube.in_area(),
        "late": is_late("ts", "received_at"),
    }
    record_counts = parsed.groupBy(*dedup_keys).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return record_counts.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in ("n", *failure_conditions)),
        F.expr("sum(n - 1) AS repeats"),
    )
