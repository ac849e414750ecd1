"""Readers for the standard tables in a data directory, raw or with parsed geometry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.parsing import with_location, with_time
from quadrat.operators.zones import Zones
from quadrat.sources.records import read_pickups, read_points, read_rectangles

# The study area of the trip analyses, as x1, y1, x2, y2.
CITY_BOUNDS = (-74.5, 40.5, -73.7, 40.9)


@dataclass(frozen=True)
class Tables:
    """A directory with one ``<name>.parquet`` per table. Parsed views skip invalid records."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        """Read a table without parsing or validation."""
        return self.spark.read.parquet(self.path(name))

    def landmarks(self) -> DataFrame:
        """Read the landmark points with their ``kind``."""
        return read_points(self.spark, self.path("landmarks"))

    def sites(self) -> DataFrame:
        """Read the search centres with their ``radius``."""
        return read_points(self.spark, self.path("sites"))

    def stands(self) -> DataFrame:
        """Read the taxi stand locations."""
        return read_points(self.spark, self.path("taxi_stands"))

    def areas(self) -> DataFrame:
        """Read the postal area rectangles."""
        return read_rectangles(self.spark, self.path("postal_areas")).drop("rect_text")

    def zones(self) -> Zones:
        """Read the city zone rectangles."""
        return Zones(
            read_rectangles(self.spark, self.path("city_zones")).drop("rect_text")
        )

    def pickups(self, timed: bool = True) -> DataFrame:
        """Read trips with the pickup parsed into ``x``, ``y`` and, if ``timed``, ``ts``."""
        return read_pickups(self.spark, self.path("taxi_trips"), timed=timed)

    def dropoffs(self) -> DataFrame:
        """Read trips with the drop-off parsed into ``x``, ``y`` and ``ts``."""
        with_dropoff = with_location(self.raw("taxi_trips"), "dropoff_point").filter(
            "x IS NOT NULL"
        )
        return with_time(with_dropoff, "dropoff_time").filter("ts IS NOT NULL")

    def rides(self, timed: bool = False) -> DataFrame:
        """Read pickups with the drop-off location parsed into ``to_x`` and ``to_y``."""
        with_dropoff = with_location(
            self.pickups(timed), "dropoff_point", "to_x", "to_y"
        )
        return with_dropoff.filter("to_x IS NOT NULL")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"
