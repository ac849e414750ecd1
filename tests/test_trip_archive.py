"""Test trip archive deduplication. All trip data is synthetic."""

import re
from pathlib import Path

from quadrat.jobs.trip_archive import build_trip_archive
from quadrat.workspace import get_shared_dir
from tests.plans import recorded_plans
from tests.samples import rows


def trip(ending):
    """Return a valid CSV line ending with the given drop-off point, fare and remark."""
    return f"A;2009-01-04 10:00:00;;1;0.5;(-73.995,40.705);{ending}\n"


def build(spark, base_dir, *batches):
    for batch_index, lines in enumerate(batches):
        (base_dir / f"{batch_index}.csv").write_text("".join(lines))
    return build_trip_archive(
        spark, f"{base_dir}/*.csv", f"{base_dir}/archive", f"{base_dir}/aside"
    )


def test_unique_trips_are_not_materialised_or_compared(spark, tmp_path, any_size):
    shared_dir = Path(get_shared_dir(spark))
    existing_tables = set(shared_dir.glob("*/data"))
    lines = [trip(f";{fare};") for fare in range(1000)]
    with recorded_plans() as query_plans:
        status_df = build(spark, tmp_path, lines[:400], lines[400:], lines[395:405])
    expected_duplicates = [(1000 + i, "resent", 395 + i) for i in range(10)]
    assert [row[:3] for row in rows(status_df)] == [
        (i, "kept", i) for i in range(1000)
    ] + expected_duplicates
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    assert rows(archive_df, "trip_id", "fare") == [(i, i) for i in range(1000)]

    intermediate_tables = set(shared_dir.glob("*/data")) - existing_tables
    assert (
        max(spark.read.parquet(str(table)).count() for table in intermediate_tables)
        == 20
    )
    record_shuffle_plans = [
        plan for plan in query_plans if re.search(r"hashpartitioning\(.*record#", plan)
    ]
    assert record_shuffle_plans and not any(
        "FileScan text" in plan for plan in record_shuffle_plans
    )


def test_deduplicates_by_field_equality_and_preserves_original_values(
    spark, tmp_path, any_size
):
    # Spark's hash functions skip nulls, so the last two records have a hash collision.
    line_suffixes = [";-0.0;", ";0;", ";NaN;", ";NaN;", ";;", ";;", "A;;", "a;;", ";;a"]
    status_df = build(spark, tmp_path, map(trip, line_suffixes))
    assert [row[2] for row in rows(status_df)] == [0, 0, 2, 2, 4, 4, 6, 7, 8]
    fares = rows(spark.read.parquet(f"{tmp_path}/archive"), "trip_id", "fare")
    assert [str(fare) for _, fare in fares] == ["-0.0", "nan", *["None"] * 4]


def test_archive_can_be_rebuilt_in_place(spark, tmp_path):
    build(spark, tmp_path, map(trip, [";1;", ";2;", ";1;"]))
    archive_path = f"{tmp_path}/archive"
    rows_before = rows(spark.read.parquet(archive_path))
    (tmp_path / "link").symlink_to(archive_path)
    # Disable AQE: it happens to read the input before the directory is cleared, masking an unsafe overwrite.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        status_df = build_trip_archive(
            spark, f"{tmp_path}/link", archive_path, f"{tmp_path}/aside"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert rows(status_df, "trip_id", "status") == [(0, "kept"), (1, "kept")]
    assert rows(spark.read.parquet(archive_path)) == rows_before
