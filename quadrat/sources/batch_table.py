"""An append-only Parquet table with one partition per delivery."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrat import files
from quadrat.sources.snapshots import NULL_PARTITION, Delivery
from quadrat.workspace import create_small_df


class BatchTable:
    """A table at ``path``, partitioned by an optional integer column and by ``delivery``.

    Rewriting a delivery overwrites only its own partitions, so the cost of a write does not grow
    with the table's history. Any Parquet reader can read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = f"{schema}, delivery string"
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = [partition_by] if partition_by else []

    def write(self, df: DataFrame, delivery: Delivery) -> None:
        """Write ``df`` to the partitions of ``delivery`` using dynamic partition overwrite."""
        tagged_df = df.select(*self.columns, F.lit(delivery.name).alias("delivery"))
        writer = tagged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by, "delivery").parquet(self.path)

    def read(
        self,
        partitions: Iterable[int | None] | None = None,
        other_than: Delivery | None = None,
    ) -> DataFrame:
        """Read the table, optionally excluding the delivery ``other_than``.

        If ``partitions`` is given, all other partitions are pruned without listing their files.
        """
        path_glob = self.path
        if partitions is not None:
            values = ",".join(
                NULL_PARTITION if p is None else str(p) for p in partitions
            )
            path_glob = f"{self.path}/{self.partition_by[0]}={{{values}}}"
        if folders := files.list_matching_paths(self.spark, path_glob):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            df = reader.parquet(*folders)
        else:
            df = create_small_df(self.spark, [], self.schema)
        if other_than is not None:
            df = df.filter(F.col("delivery") != other_than.name)
        return df.select(self.columns)
