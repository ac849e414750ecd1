"""Tests for stored tables: partition pruning, idempotent writes and failure recovery."""

import random
from datetime import datetime

import pytest

from quadrat.jobs.maintenance import (
    update_and_query_store,
    apply_landmark_edits,
    merge_feed_batch,
)
from quadrat.operators import search
from quadrat.operators.regions import Regions
from quadrat.operators.shapes import Rectangles
from quadrat.sources.cube_store import CubeStore
from quadrat.sources.region_store import RegionStore
from quadrat.sources.snapshots import Delivery, SnapshotTable
from quadrat.sources.tile_store import TileStore
from quadrat.workspace import create_small_df
from tests.plans import recorded_plans
from tests.samples import (
    BOX_SCHEMA,
    EDIT_SCHEMA,
    MESSAGE_SCHEMA,
    POINTS,
    generate_edge_case_points,
    make_message,
    create_df_with_ids,
    rows,
    stop_at_commit,
)


def test_commit_modifies_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "part int, value long", ["part"])

    def commit(records, batch, replacing=()):
        table.commit(
            create_small_df(spark, records, table.schema),
            Delivery("feed", batch),
            replacing,
        )

    commit([(1, 10), (2, 20), (None, 0)], batch=0)
    null_partition_files = table.read([(None,)]).inputFiles()
    commit([(1, 11)], batch=1, replacing=[(2,)])
    commit([(1, 99)], batch=1)

    assert rows(table.read()) == [(1, 10), (1, 11), (None, 0)]
    assert table.read([(None,)]).inputFiles() == null_partition_files
    assert [folder.rsplit("/")[-1] for folder in table.unused_folders()] == ["part=2"]

    table.compact()
    commit([(1, 99)], batch=1)
    assert rows(table.read()) == [(1, 10), (1, 11), (None, 0)]
    assert len(table.read([(1,)]).inputFiles()) == 1


def test_rejects_concurrent_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    first, second = (table.stage(spark.range(size), table.current()) for size in (1, 2))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert rows(table.read()) == [(0,)]


def test_tile_searches_match_full_scan_and_prune_files(spark, tmp_path):
    points_df = create_df_with_ids(spark, generate_edge_case_points(1), POINTS)
    store = TileStore(spark, str(tmp_path)).build(points_df, tile_size=1.0)
    total_file_count = len(store.points().inputFiles())
    for method_name, args in [
        ("within_rectangle", [(0.6, -0.3, -0.2, 0.5)]),
        ("within_distance", [(0.0, 0.0), 0.5]),
        ("nearest_to", [(0.0, 0.0), 9]),
        ("nearest_to", [(170.0, 50.0), 2]),
    ]:
        pruned_df = getattr(store, method_name)(*args)
        full_scan_df = getattr(search, method_name)(points_df, *args)
        assert rows(pruned_df, *full_scan_df.columns) == rows(full_scan_df)
        assert 0 < len(pruned_df.inputFiles()) < total_file_count / 3
    assert store.nearest_to((0.0, 0.0), 1000).count() == points_df.count()


def corrupt_files(files):
    """Overwrite files with invalid Parquet data so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_shape_queries_prune_distant_partitions(spark, any_size, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS point_id", "id % 64 + 0D x", "id DIV 64 + 0D y"
    )
    store = RegionStore(spark, str(tmp_path))
    store.save(Regions.build(grid_df), shelf_level=2)
    min_coords_df = (
        spark.read.parquet(str(tmp_path / "points")).groupBy("shelf").min("x", "y")
    )
    distant_partitions = [
        partition for partition, x, y in rows(min_coords_df) if max(x, y) > 20
    ]
    corrupt_files(
        [
            file
            for partition in distant_partitions
            for file in tmp_path.glob(f"*/shelf={partition}/*.parquet")
        ]
    )
    shapes = Rectangles.of(
        create_df_with_ids(spark, [(1, 1, 3, 3), (0, 0, 17, 17)], BOX_SCHEMA)
    )
    assert len(distant_partitions) >= 10 and rows(
        store.near(shapes).counts(shapes)
    ) == [(0, 9), (1, 324)]


def test_queries_reflect_prior_edits_and_prune_distant_tiles(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1,1\n2,2\n50,50\n")
    queries = [("rangequery", "0,0,3,3"), ("distancequery", "1,1 0.5")]
    requests_df = create_df_with_ids(
        spark, queries, "request_id long, query_name string, params string"
    )

    def update_and_query(*edits):
        store_path = str(tmp_path / "store")
        points_path = str(tmp_path / "points.csv")
        return update_and_query_store(
            store_path,
            points_path,
            create_small_df(spark, edits, EDIT_SCHEMA),
            requests_df,
        )

    assert rows(
        update_and_query((1, 9, datetime(2009, 1, 1), "put", "1,1.2", None)), "n"
    ) == [(2,), (3,)]
    with recorded_plans() as plans:
        after_delete_df = update_and_query(
            (2, 1, datetime(2009, 1, 1), "delete", None, None)
        )
    corrupt_files(list(tmp_path.glob("store/data/*/tx=10/*/*.parquet")))
    assert rows(after_delete_df) == [(0, "ok", 2), (1, "ok", 2)] and not plans.count_of(
        "FileScan text"
    )


def test_rebuild_overwrites_tile_store(spark, tmp_path):
    TileStore(spark, str(tmp_path)).build(
        create_df_with_ids(spark, [(1.0, 1.0), (20.0, 1.0)], POINTS)
    )
    TileStore(spark, str(tmp_path)).build(
        create_df_with_ids(spark, [(-3.0, 4.0)], POINTS), tile_size=2.0
    )
    store = TileStore(spark, str(tmp_path))
    assert (store.tile_size, rows(store.summary())) == (
        2.0,
        [(-2, 2, 1, -3.0, 4.0, -3.0, 4.0)],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_edits_are_order_independent_and_idempotent(spark, tmp_path, seed):
    earlier_ts = datetime(2009, 1, 1)
    later_ts = datetime(2009, 1, 2)
    edit_log = [
        (1, 0, later_ts, "put", "12,1", None),
        (2, 0, earlier_ts, "put", "30,1", "overtaken"),
        (3, 1, later_ts, "delete", "7,7", None),
        (4, 1, earlier_ts, "put", "2,2", "overtaken"),
        (5, 9, later_ts, "delete", None, None),
        (6, 9, later_ts, "put", "-1,1", "new"),
        (7, 2, later_ts, "PUT", "4,4", "unusable"),
    ]
    random.Random(seed).shuffle(edit_log)
    store_path = str(tmp_path / "store")
    quarantine_path = str(tmp_path / "quarantine")
    TileStore(spark, store_path).build(
        create_df_with_ids(spark, [(1.0, 1.0), (2.0, 2.0), (8.0, 8.0)], POINTS)
    )

    def apply_edits(edits):
        edits_df = create_small_df(spark, edits, EDIT_SCHEMA)
        return apply_landmark_edits(
            TileStore(spark, store_path), edits_df, quarantine_path
        )

    apply_edits(edit_log[:3])
    with stop_at_commit(1):
        apply_edits(edit_log[3:])
    for edits in (edit_log[3:], edit_log):
        store = apply_edits(edits)
        assert rows(store.points()) == [
            (0, 12.0, 1.0, None, 2, 0),
            (2, 8.0, 8.0, None, 1, 1),
            (9, -1.0, 1.0, "new", -1, 0),
        ]
        assert rows(store.summary(), "tx", "ty", "n") == [
            (-1, 0, 1),
            (1, 1, 1),
            (2, 0, 1),
        ]
    assert rows(spark.read.parquet(quarantine_path), "edit_id") == [(7,)]


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_cube_recovers_from_failed_commit_and_ignores_duplicates(
    spark, tmp_path, failing_commit
):
    store = CubeStore(spark, str(tmp_path))
    history = [(-73.995, 40.705, datetime(2009, 1, 4))]
    store.build(create_small_df(spark, history, "x double, y double, ts timestamp_ntz"))
    first_batch_df = create_small_df(
        spark,
        [make_message(1, day=4), make_message(1, day=4), make_message(2, day=4)],
        MESSAGE_SCHEMA,
    )
    second_batch_df = create_small_df(
        spark, [make_message(2, day=4), make_message(3, day=5)], MESSAGE_SCHEMA
    )

    merge_feed_batch(store, first_batch_df, "first")
    with stop_at_commit(failing_commit):
        merge_feed_batch(store, second_batch_df, "second")
    assert rows(store.counts()) == [(-7400, 4070, 4, 3, 2)]

    merge_feed_batch(store, second_batch_df, "second")
    merge_feed_batch(store, first_batch_df, "first")
    assert rows(store.counts()) == [(-7400, 4070, 4, 3, 2), (-7400, 4070, 5, 1, 1)]
