"""End-to-end job tests on headerless text files. The malformed lines are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from quadrat import cli
from quadrat.jobs import hot_spots, ingest, searches, spatial_queries
from quadrat.jobs.batch import UsageError, parse_jobs
from quadrat.jobs.derived_tables import write_cell_counts, write_density_pyramid
from quadrat.jobs.match_export import export_matches
from quadrat.jobs.searches import ReadOptions
from quadrat.jobs.spatial_queries import ResultTableOptions
from quadrat.jobs.trip_archive import build_trip_archive
from quadrat.plans.hot_cells import HOT_CELL_ANALYSIS_SQL
from quadrat.plans.spatial_queries import RANGE_JOIN_SQL
from quadrat.plans.zones import HOT_ZONE_ANALYSIS_SQL
from quadrat.sources.reports import read_report, write_report
from tests.comparison import fetch_rows
from tests.plans import recorded_plans
from tests.samples import BOX_SCHEMA, create_df_with_ids, rows

POINT_LINES = ["0,0", "1,1", "1,1,twin", "2,1", "3,4", "-0.5,-0.5", "lon,lat"]
RECTANGLE_LINES = [
    "0,0,2,2",
    "0,0,2,2",
    " 2,2,0,0",
    "3,4,3,4",
    "10,10,11,11",
    "-1,-1,0,0",
    "1,2",
]


@pytest.fixture
def write(tmp_path):
    def write_lines(name, lines):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write_lines


@pytest.fixture
def points(write):
    return write("points.csv", POINT_LINES)


@pytest.fixture
def rectangles(write):
    return write("rectangles.csv", RECTANGLE_LINES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_output_lines(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def make_trip_line(pickup_time, pickup_point):
    return f'A"B;{pickup_time};;1;0.5;({pickup_point});(0,0);4.5;'


def test_cli_runs_spatial_queries(spark, points, rectangles, output):
    cli.main(
        [
            output,
            *("RangeQuery", points, "-1,-1,1,1"),
            *("rangejoinquery", points, rectangles),
            *("distancequery", points, "-0,0", "5"),
            *("DISTANCEJOINQUERY", points, points, "1"),
        ]
    )
    assert [read_output_lines(f"{output}{index}") for index in range(4)] == [
        ["RangeQuery", "4"],
        ["rangejoinquery", "15"],
        ["distancequery", "6"],
        ["DISTANCEJOINQUERY", "14"],
    ]


def test_cli_hot_spot_analyses_are_idempotent(spark, write, rectangles, output):
    lines = [make_trip_line("no time", point) for point in POINT_LINES]
    lines += [
        make_trip_line(f"2009-0{month}-04 13:05:00", "-73.93,40.51") for month in (1, 2)
    ]
    lines += [make_trip_line("2009-01-20 12:00:00", "-74.205,40.705")]
    trips = write("trips.csv", lines)
    for _ in range(2):
        cli.main(
            [output, "hotcellanalysis", trips, "HotZoneAnalysis", trips, rectangles]
        )
    assert read_output_lines(f"{output}0") == ["-7394,4050,4", "-7421,4070,20"]
    assert read_output_lines(f"{output}1") == [
        '" 2,2,0,0",4',
        '"-1,-1,0,0",2',
        '"0,0,2,2",8',
        '"3,4,3,4",1',
    ]


def test_reports_from_text_exports_match_reference_sql(spark, data_dir, write, output):
    def export_table(table, line_expr):
        lines = fetch_rows(f"SELECT coalesce({line_expr}, '') FROM {table}", data_dir)
        return write(f"{table}.csv", [text for (text,) in lines])

    trips = export_table(
        "taxi_trips", "concat(fleet, ';', pickup_time, ';;;;', pickup_point, ';')"
    )
    zones = export_table("city_zones", "rect_text")
    areas = export_table("postal_areas", "rect_text")
    landmarks = export_table("landmarks", "point_text")
    cli.main(
        [
            output,
            *("hotcellanalysis", trips),
            *("hotzoneanalysis", trips, zones),
            *("rangejoinquery", landmarks, areas),
        ]
    )
    cells = sorted(fetch_rows(HOT_CELL_ANALYSIS_SQL, data_dir))
    counts = sorted(fetch_rows(HOT_ZONE_ANALYSIS_SQL, data_dir))
    assert read_output_lines(f"{output}0") == [
        f"{cx},{cy},{cz}" for _, cx, cy, cz, _ in cells
    ]
    assert read_output_lines(f"{output}1") == [f'"{text}",{n}' for _, text, n in counts]
    assert read_output_lines(f"{output}2") == [
        "rangejoinquery",
        str(len(fetch_rows(RANGE_JOIN_SQL, data_dir))),
    ]


@pytest.mark.parametrize(
    "words, message",
    [
        (["nearestquery", "a"], "Unknown job 'nearestquery'"),
        (["hotcellanalysis", "a", "b"], "too many parameters for hotcellanalysis"),
        (["hotzoneanalysis", "a", "hotcellanalysis", "a"], "takes 2 parameter"),
        (["rangequery", "a", "1,2,3"], "finite numbers for X1,Y1,X2,Y2"),
        (["distancequery", "a", "1,2", "0,5"], "finite numbers for LIMIT"),
        (["knnquery", "a", "1,2", "2.5"], "a whole number for K"),
    ],
)
def test_parse_jobs_rejects_invalid_arguments(words, message):
    with pytest.raises(UsageError, match=message):
        parse_jobs(words)


def test_jobs_raise_on_invalid_records_in_error_mode(
    spark, write, points, rectangles, output
):
    trips = write("trips.csv", [make_trip_line("2009-02-30 01:05:00", "0,0")])
    with pytest.raises(Exception, match="Invalid point_text: lon,lat"):
        spatial_queries.run_range_query(
            spark, points, "0,0,1,1", output, on_invalid="error"
        )
    with pytest.raises(Exception, match="Invalid rect_text: 1,2"):
        hot_spots.run_hot_zone_analysis(
            spark, trips, rectangles, output, on_invalid="error"
        )
    with pytest.raises(Exception, match="Invalid pickup_time: 2009-02-30"):
        hot_spots.run_hot_cell_analysis(spark, trips, output, on_invalid="error")
    assert not Path(output).exists()


def test_range_join_ignores_trailing_tab_separated_columns(spark, write, output):
    points = write("points.tsv", ["1,1\tnote"])
    rectangles = write("boxes.tsv", ["0,0,2,2\t7"])
    assert rows(spatial_queries.run_range_join(spark, points, rectangles, output)) == [
        (0, 0)
    ]


def test_searches_read_from_column_offset(spark, write, output):
    points = write("named.csv", [f"name,{line}" for line in POINT_LINES])
    rectangles = write("boxes.csv", [f"name,{line}" for line in RECTANGLE_LINES])
    members = searches.list_rectangle_members(
        spark, points, rectangles, output, ReadOptions(offset=1)
    )
    assert rows(members) == [(0, 2, "1,2"), (1, 2, "1,2"), (2, 2, "1,2"), (5, 1, "5")]
    assert read_output_lines(output) == ["rectanglemembers", "4"]


def test_index_is_reused_until_source_changes(spark, tmp_path, write, output):
    read_options = ReadOptions(index=str(tmp_path / "index"))
    rectangles = str(tmp_path / "rectangles")
    create_df_with_ids(spark, [(0, 0, 2, 2), (-1, -1, 0, 0)], BOX_SCHEMA).write.parquet(
        rectangles
    )

    def run_searches():
        inside = searches.run_envelope_search(
            spark, source, "0,0,2,2", output, read_options
        )
        nearest = searches.run_nearest_search(
            spark, source, "0,0", 3, output, read_options
        )
        counts = searches.count_rectangle_members(
            spark, source, rectangles, output, read_options
        )
        return rows(inside, "point_id"), rows(nearest, "rank", "point_id"), rows(counts)

    source = write("indexed.csv", POINT_LINES)
    expected = [(1,), (2,)], [(1, 0), (2, 5), (3, 1)], [(0, 2), (1, 1)]
    assert run_searches() == expected
    with recorded_plans() as plans:
        assert run_searches() == expected
    assert not plans.count_of("FileScan text")

    write("indexed.csv", ["0.5,0.5"])
    assert run_searches() == ([(0,)], [(1, 0)], [(0, 1)])


def test_join_scans_each_input_once_and_executes_once(
    spark, any_size, points, rectangles, output
):
    with recorded_plans() as plans:
        spatial_queries.run_range_join(
            spark, points, rectangles, output, keep=ResultTableOptions()
        ).collect()
    assert plans.count_of("FileScan text") == 2 and plans.count_of("Join [cell#") == 1
    with recorded_plans() as plans:
        spatial_queries.run_distance_join(
            spark, points, points, 1, output, keep=ResultTableOptions()
        ).collect()
    assert plans.count_of("FileScan text") == plans.count_of("Join [cell#") == 1
    assert read_output_lines(output) == ["distancejoinquery", "14"]


def test_ingested_tables_give_same_results_as_raw_files(
    spark, tmp_path, points, rectangles, output
):
    ingest.ingest_points(spark, points, str(tmp_path / "p"))
    ingest.ingest_rectangles(spark, rectangles, str(tmp_path / "r"))
    table_paths = [ingest.get_valid_table_path(str(tmp_path / name)) for name in "pr"]
    for job in (spatial_queries.run_range_join, searches.list_rectangle_members):
        assert rows(job(spark, *table_paths, output)) == rows(
            job(spark, points, rectangles, output)
        )

    with recorded_plans() as plans:
        spatial_queries.run_range_query(spark, table_paths[0], "0,0,5,5", output)
    assert read_output_lines(output) == ["rangequery", "5"]
    assert "GreaterThanOrEqual(x,0.0)" in plans[0].partition("PushedFilters")[2]


def test_exported_matches_record_source_file_and_line(
    spark, tmp_path, write, rectangles, output
):
    (tmp_path / "points").mkdir()
    write("points/a.csv", [f"{100 + i},0" for i in range(40)] + POINT_LINES)
    write("points/b.csv", ["", "1.5,1.5,second file"])
    centres = write("centres.csv", ["bad", "1,1.2"])

    def read_line(file_uri, line_number):
        return Path(urlparse(file_uri).path).read_text().splitlines()[line_number - 1]

    spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    try:
        matches = export_matches(
            spark, str(tmp_path / "points"), rectangles, centres, 0.6, output
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(matches.groupBy("query_name").count(), "count") == [(3,), (18,)]
    for match in matches.collect():
        assert read_line(match.left_file, match.left_line) == match.left_text
        assert read_line(match.right_file, match.right_line) == match.right_text
    quarantined = spark.read.parquet(ingest.quarantine(f"{output}/points")).collect()
    source_lines = {
        (row.point_id, read_line(row.source_file, row.source_line))
        for row in quarantined
    }
    assert source_lines == {(46, "lon,lat"), (47, "")}


def test_result_tables_include_geometry_of_both_join_sides(
    spark, write, points, output
):
    box = write("box.csv", ["2,3,4,5"])
    jobs = ["rangejoinquery", points, box, "rectanglemembers", points, box]
    cli.main(["--keep-rows", output, *jobs])
    pairs, members = (spark.read.parquet(f"{output}{index}-rows") for index in (0, 1))
    assert rows(pairs, "left_text", "right_text", "right_line") == [
        ("2,3,4,5", "3,4", 5)
    ]
    assert rows(members) == [(0, 1, "4", "3.0 4.0", 2, 3, 4, 5)]


def test_zones_with_extra_columns_are_grouped_by_rectangle(spark, write, output):
    trips = write("trips.csv", [make_trip_line("", "1,1")])
    zones = write("zones.tsv", ["0,0,2,2\tA", "0,0,2,2\tB"])
    assert rows(hot_spots.run_hot_zone_analysis(spark, trips, zones, output)) == [
        (1, "0,0,2,2", 2)
    ]


def test_archive_feeds_hot_spot_jobs_and_is_overwritten_on_rerun(
    spark, tmp_path, write, output
):
    archive_path = str(tmp_path / "archive")
    rejected_path = str(tmp_path / "set-aside")
    first, second = (
        make_trip_line(f"2009-01-0{day} 10:00:00", "-73.995,40.705") for day in (4, 5)
    )
    out_of_bounds = make_trip_line("2009-01-04 10:00:00", "0,0")
    lines = [first, second, first.replace("4.5", "4.50"), out_of_bounds, "?"]
    statuses = build_trip_archive(
        spark, write("trips.csv", lines), archive_path, rejected_path
    )
    assert [row[1:3] for row in rows(statuses)] == [
        ("kept", 0),
        ("kept", 1),
        ("resent", 0),
        ("outside", None),
        ("invalid", None),
    ]
    partition_df = spark.read.parquet(f"{archive_path}/pickup_date=2009-01-05")
    assert rows(partition_df, "trip_id", "fleet", "fare") == [(1, 'A"B', 4.5)]
    assert (
        rows(spark.read.parquet(rejected_path), "trip_id", "raw_line")
        == list(enumerate(lines))[2:]
    )
    zones = write("zones.csv", ["-75,-1,1,41"])
    cli.main(
        [
            output,
            "hotcellanalysis",
            archive_path,
            "hotzoneanalysis",
            archive_path,
            zones,
        ]
    )
    assert read_output_lines(f"{output}0") == ["-7400,4070,4", "-7400,4070,5"]
    assert read_output_lines(f"{output}1") == ['"-75,-1,1,41",2']

    assert (
        build_trip_archive(
            spark, write("trips.csv", ["?"]), archive_path, rejected_path
        ).count()
        == 1
    )
    assert rows(hot_spots.run_hot_cell_analysis(spark, archive_path, output)) == []


def test_rerun_overwrites_cell_counts(spark, write, output):
    for day in (4, 5):
        trips = write(
            "trips.csv", [make_trip_line(f"2009-01-0{day} 10:00:00", "-73.995,40.705")]
        )
        write_cell_counts(spark, trips, output)
    assert rows(spark.read.parquet(output)) == [(-7400, 4070, 5, 1)]


def test_cli_writes_result_tables_and_indexes_each_file(
    spark, tmp_path, write, points, output
):
    options = ["--keep-rows", "--index", str(tmp_path / "index"), output]
    other_points = write("other.csv", ["7,8"])
    cli.main(
        [*options, "knnquery", points, "9,9", "1", "knnquery", other_points, "9,9", "5"]
    )
    assert rows(spark.read.parquet(f"{output}0-rows"), "x", "y") == [(3.0, 4.0)]
    assert rows(spark.read.parquet(f"{output}1-rows"), "x", "y") == [(7.0, 8.0)]
    assert read_output_lines(f"{output}1") == ["knnquery", "1"]


def test_pyramid_is_partitioned_by_level_and_overwritten_on_rerun(spark, write, output):
    trips = write("trips.csv", [make_trip_line("", point) for point in POINT_LINES])
    for top_level in (3, 2):
        write_density_pyramid(spark, trips, output, step=1.0, top_level=top_level)
    assert rows(spark.read.parquet(f"{output}/level=2")) == [
        (-1, -1, 1),
        (0, 0, 4),
        (0, 1, 1),
    ]
    assert not Path(output, "level=3").exists()


def test_ingest_quarantines_invalid_lines_and_rerun_overwrites_both_tables(
    spark, write, points, output
):
    assert rows(ingest.ingest_points(spark, points, output))[-1] == (
        6,
        None,
        None,
        False,
    )
    assert spark.read.parquet(ingest.get_valid_table_path(output)).count() == 6
    quarantined = spark.read.parquet(ingest.quarantine(output))
    assert rows(quarantined, "point_id", "point_text") == [(6, "lon,lat")]

    ingest.ingest_points(spark, write("clean.csv", ["5,6"]), output)
    assert rows(spark.read.parquet(ingest.get_valid_table_path(output)), "x", "y") == [
        (5.0, 6.0)
    ]
    assert spark.read.parquet(ingest.quarantine(output)).isEmpty()


def test_ingests_rectangles_and_trips(spark, write, rectangles, output):
    assert rows(ingest.ingest_rectangles(spark, rectangles, output))[2] == (
        (2, 0.0, 0.0, 2.0, 2.0, True, " 2,2,0,0")
    )
    lines = [
        make_trip_line("2009-01-01 00:00:00", "1,2"),
        make_trip_line("soon", "1,2"),
        "cut;short",
    ]
    trips = ingest.ingest_trips(spark, write("trips.csv", lines), output)
    assert rows(trips, "x", "valid") == [(1.0, False), (1.0, True), (None, False)]
    quarantined = spark.read.parquet(ingest.quarantine(output))
    assert rows(quarantined, "msg_id", "raw_text") == [(1, lines[1]), (2, lines[2])]


def test_report_round_trip_preserves_order_and_text_across_files(
    spark, as_if_large, output
):
    text_expr = r"""concat(' "', id, '\\,\r\n ')"""
    lines = spark.range(50).selectExpr("id + 1 AS line", f"{text_expr} AS text")
    write_report(lines.orderBy("line"), output)
    report = read_report(spark, output, "line long, text string")
    assert rows(report, "position", "text") == rows(lines)
