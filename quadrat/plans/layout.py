"""Partition landmarks into spatial tiles and keep the tile store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.jobs.derived_tables import write_balanced_tiles
from quadrat.jobs.maintenance import apply_landmark_edits
from quadrat.operators.skew import bounded_lookup_join
from quadrat.operators.tiling import Tiling
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables, table_path
from quadrat.sources.tile_store import TileStore
from quadrat.workspace import make_unique_path

STRIPS = 8
BANDS = 8


def tiled_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store landmarks in five-degree tiles and return each tile's row count and bounding box."""
    return _build_tile_store(Tables(spark, data_dir)).summary()


TILED_STORE_BUILD_SQL = f"""
WITH {sql.POINTS}
SELECT {sql.TILE}, count(*) AS n,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM points GROUP BY ALL
"""


def landmark_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landmark tile store, apply the change log and return the updated contents."""
    tables = Tables(spark, data_dir)
    quarantine_path = make_unique_path(spark, "unusable-edits")
    store = apply_landmark_edits(
        _build_tile_store(tables), tables.raw("landmark_edits"), quarantine_path
    )
    return store.points().withColumnRenamed("point_id", "landmark_id")


LANDMARK_STORE_UPSERT_SQL = f"""
WITH {sql.POINTS},
deciding AS (
    SELECT *, {sql.point("point_text")} FROM landmark_edits
    WHERE landmark_id IS NOT NULL AND edited_at IS NOT NULL
      AND (edit_type = 'delete' OR edit_type = 'put' AND x IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY landmark_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT *, {sql.TILE} FROM (
    SELECT landmark_id, x, y, kind FROM points ANTI JOIN deciding USING (landmark_id)
    UNION ALL
    SELECT landmark_id, x, y, kind FROM deciding WHERE edit_type = 'put')
"""


def balanced_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition landmarks into at most 64 balanced tiles and write them with the tile boundaries."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "balanced-tiles")
    return write_balanced_tiles(spark, landmarks_path, output_path, STRIPS, BANDS)


def shape_copartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition landmarks into 8 x 8 balanced tiles and assign each area to the tiles it overlaps."""
    tables = Tables(spark, data_dir)
    landmarks = tables.landmarks()
    tiling = Tiling.fit(landmarks, STRIPS, BANDS, exact=True)
    tile_counts = (
        tiling.assign_points(landmarks).groupBy("tile_id").agg(F.count("*").alias("n"))
    )
    area_tiles = tiling.assign_boxes(tables.areas())
    return bounded_lookup_join(
        area_tiles, tile_counts, ["tile_id"], tiling.tile_count, "left"
    ).selectExpr(
        "shape_id AS area_id", "strip", "band", "coalesce(n, 0) AS tile_points"
    )


SHAPE_COPARTITION_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
x_cuts AS (
    SELECT x AS cut
    FROM (SELECT x, row_number() OVER (ORDER BY x) AS place, count(*) OVER () AS total FROM points),
         range(1, 8) parts(i)
    WHERE place = ceil(i * total / 8)),
in_strips AS (SELECT y, (SELECT count(*) FROM x_cuts WHERE cut <= x) AS strip FROM points),
y_cuts AS (
    SELECT strip, y AS cut
    FROM (SELECT *, row_number() OVER (PARTITION BY strip ORDER BY y) AS place,
                 count(*) OVER (PARTITION BY strip) AS total FROM in_strips),
         range(1, 8) parts(i)
    WHERE place = ceil(i * total / 8)),
in_tiles AS (
    SELECT strip, (SELECT count(*) FROM y_cuts c WHERE c.strip = p.strip AND cut <= y) AS band
    FROM in_strips p)
SELECT area_id, s::INT AS strip, b::INT AS band,
       (SELECT count(*) FROM in_tiles t WHERE t.strip = s AND t.band = b) AS tile_points
FROM areas, range(8) strips(s), range(8) bands(b)
WHERE s BETWEEN (SELECT count(*) FROM x_cuts WHERE cut <= min_x)
            AND (SELECT count(*) FROM x_cuts WHERE cut <= max_x)
  AND b BETWEEN (SELECT count(*) FROM y_cuts c WHERE c.strip = s AND cut <= min_y)
            AND (SELECT count(*) FROM y_cuts c WHERE c.strip = s AND cut <= max_y)
"""


def _build_tile_store(tables: Tables) -> TileStore:
    return TileStore(tables.spark, make_unique_path(tables.spark, "tiles")).build(
        tables.landmarks()
    )
