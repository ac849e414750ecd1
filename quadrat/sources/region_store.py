"""A persisted hierarchy of point regions, partitioned so joins read only those near the shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat import files
from quadrat.operators.regions import LEVEL_BITS, Regions
from quadrat.operators.shapes import Shapes
from quadrat.workspace import as_table

# Each ``shelf`` partition stores one region at this level, which holds a million points. A higher
# level is used when there are more than 4096 such regions.
PARTITION_LEVEL = 5
LEVELS_ABOVE_PARTITIONS = 2
UPPER_LEVELS_PARTITION = -1

SCHEMAS = {
    "points": "point_id long, x double, y double, region long",
    "regions": """level int, region long, region_n long, region_min_x double, region_min_y double,
        region_max_x double, region_max_y double""",
}


class RegionStore:
    """Write-once storage at ``path`` for the ``Regions`` of a point table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.description = f"{path}/regions.json"

    @property
    def exists(self) -> bool:
        """Whether an earlier run finished saving regions here."""
        return bool(files.list_matching_paths(self.spark, self.description))

    def save(self, regions: Regions, shelf_level: int = PARTITION_LEVEL) -> None:
        """Write the points and lower-level regions, partitioned by ``shelf``.

        The upper levels, which are traversed for partition pruning, go in a separate partition.
        """
        if self.exists:
            raise FileExistsError(f"Regions are already stored at {self.path}")
        shelf_level = max(shelf_level, regions.levels[0] - LEVELS_ABOVE_PARTITIONS, 2)
        point_key_sql = f"region >> {LEVEL_BITS * (shelf_level - 1)} AS shelf"
        ancestor_sql = f"region >> ({LEVEL_BITS} * ({shelf_level} - level))"
        region_key_sql = f"if(level < {shelf_level - 1}, {ancestor_sql}, {UPPER_LEVELS_PARTITION}) AS shelf"
        as_table(
            regions.points.selectExpr("*", point_key_sql),
            f"{self.path}/points",
            ["shelf"],
        )
        rebalanced_df = regions.regions.selectExpr("*", region_key_sql).hint(
            "rebalance", "shelf"
        )
        as_table(rebalanced_df, f"{self.path}/regions", ["shelf"])
        metadata = {"point_count": regions.point_count, "shelf_level": shelf_level}
        files.publish_json(self.spark, self.description, metadata)

    def near(self, shapes: Shapes) -> Regions:
        """Read the stored regions, pruning partitions that cannot intersect any of ``shapes``."""
        metadata = files.read_json(self.spark, self.description)
        shelf_level = metadata["shelf_level"]
        tables = [self._read(name) for name in SCHEMAS]

        def filter_partitions(condition: Column) -> Regions:
            points, regions = (
                table.filter(condition).drop("shelf") for table in tables
            )
            return Regions(points, regions, metadata["point_count"])

        upper_regions = filter_partitions(F.col("shelf") == UPPER_LEVELS_PARTITION)
        if upper_regions.levels[0] < shelf_level:
            return filter_partitions(F.lit(True))
        stop_level = max(
            level for level in upper_regions.levels if level <= shelf_level
        )
        partition_key = F.shiftright("region", LEVEL_BITS * (shelf_level - stop_level))
        partitions = (
            upper_regions.assign(shapes, shelf_level)
            .select(partition_key)
            .distinct()
            .collect()
        )
        return filter_partitions(
            F.col("shelf").isin(UPPER_LEVELS_PARTITION, *(row[0] for row in partitions))
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS[name]}, shelf long").parquet(
            f"{self.path}/{name}"
        )
