"""Clean raw trips into an archive that the hot-spot jobs can read instead of the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat import files
from quadrat.operators.cube import Cube
from quadrat.operators.repeats import with_canonical_id, with_duplicate_candidate_flag
from quadrat.operators.skew import rebalance_for_write
from quadrat.sources.records import (
    TRIP_FIELDS,
    validate_pickups,
    read_raw,
    with_trip_fields,
)
from quadrat.workspace import as_table

PICKUP_COLUMNS = ("pickup_ts", "x", "y")


def build_trip_archive(
    spark: SparkSession,
    trips_path: str,
    archive_path: str,
    quarantine_path: str,
    cube: Cube = Cube(),
) -> DataFrame:
    """Deduplicate and archive the trips that start in the cube's area, and quarantine the rest.

    Overwrites ``archive_path`` with all fields of the kept trips, partitioned by ``pickup_date``.
    Overwrites ``quarantine_path`` with the unmodified rejected records and their ``status``:
    'invalid' if the pickup time or location cannot be parsed, 'outside' if it is out of the area,
    or 'resent' if the record duplicates one with a lower id. Returns every ``trip_id`` and
    ``status``; kept and resent trips also have their parsed pickup and canonical ``kept_id``.

    Only rejected records and duplicate candidates are written to intermediate tables. All other
    records go from the input to the archive in a single shuffle.
    """
    lines = read_raw(spark, trips_path, "trip_id", "raw_line", traced=True)
    if files.may_contain_any(spark, archive_path, lines.inputFiles()):
        # Materialise the input first, as it is still being read while the archive is overwritten.
        lines = as_table(lines)
    fields = list(TRIP_FIELDS)
    records = _with_status(
        with_duplicate_candidate_flag(with_trip_fields(lines, fields), fields), cube
    )
    is_valid_and_unique = F.expr("status IS NULL AND NOT may_recur")
    flagged = as_table(records.filter(~is_valid_and_unique).drop("may_recur"))
    candidates = as_table(
        with_canonical_id(flagged.filter("status IS NULL"), "trip_id", fields)
    )

    canonical = candidates.filter("kept_id = trip_id").drop("kept_id")
    valid_trips = (
        records.filter(is_valid_and_unique)
        .drop("may_recur")
        .unionByName(canonical)
        .drop("status", "raw_line")
    )
    partitioned = rebalance_for_write(
        valid_trips.withColumn("pickup_date", F.to_date("pickup_ts")), "pickup_date"
    )
    archived = as_table(partitioned, archive_path, ["pickup_date"])
    if not files.is_parquet(spark, archive_path):
        partitioned.limit(0).write.mode("append").parquet(archive_path)

    duplicates = candidates.filter("kept_id < trip_id").withColumn(
        "status", F.lit("resent")
    )
    rejected = flagged.filter("status IS NOT NULL")
    quarantined = as_table(
        duplicates.unionByName(rejected, allowMissingColumns=True), quarantine_path
    )
    statuses = archived.selectExpr(
        "trip_id", "'kept' AS status", "trip_id AS kept_id", *PICKUP_COLUMNS
    )
    return statuses.union(quarantined.select(statuses.columns))


def _with_status(raw_trips: DataFrame, cube: Cube) -> DataFrame:
    """Add the parsed pickup columns to valid records and a rejection ``status`` to the rest."""
    validated = cube.with_place(validate_pickups(raw_trips))
    status = F.when(~F.col("valid"), "invalid").when(~cube.in_area(), "outside")
    fields = raw_trips.drop(*PICKUP_COLUMNS, "pickup_date").columns
    pickup_columns = (
        F.when(status.isNull(), F.col(name)).alias(name) for name in PICKUP_COLUMNS
    )
    return validated.select(*fields, *pickup_columns, status.alias("status"))
