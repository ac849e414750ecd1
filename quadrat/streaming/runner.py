"""Start streaming jobs, and replay stored tables through them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quadrat.sources.snapshots import Delivery
from quadrat.workspace import make_temp_path

MIN_ROWS_PER_FILE = 25_000


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, Delivery], None],
    job_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query runs every ``trigger_interval`` (e.g. "1 minute"). Without an interval, it processes
    all available data and stops.

    The checkpoint is stored in ``job_dir`` alongside the job's tables. On restart, Spark replays
    the unfinished batch with the same batch ID, and tables that already committed it skip it.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(batch, Delivery("stream", batch_id))
        )
        .option("checkpointLocation", f"{job_dir}/progress")
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Limit streams started in this context to ``at_most`` state store partitions.

    Every partition writes files in every micro-batch, so a query with little state should not
    inherit the shuffle partition count of a large cluster.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, min(int(original_value), at_most))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


class DeliveryFiles(NamedTuple):
    """A Parquet table in ``folder``, with its ``files`` grouped into batches for replay."""

    spark: SparkSession
    schema: StructType
    folder: str
    files: list[list[str]]

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, num_batches: int, *columns: str
    ) -> DeliveryFiles:
        """Split a table into about ``num_batches`` batches, optionally selecting ``columns``.

        The table is read in place unless it has too few files, in which case it is first copied
        to a temporary path as smaller files.
        """
        df = spark.read.parquet(path).select(*columns or ["*"])
        if len(df.inputFiles()) < num_batches:
            path = make_temp_path(spark, "inbox")
            rows_per_batch = math.ceil(df.count() / num_batches)
            rows_per_core = math.ceil(
                rows_per_batch / spark.sparkContext.defaultParallelism
            )
            rows_per_file = min(rows_per_batch, max(rows_per_core, MIN_ROWS_PER_FILE))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        paths = sorted(df.inputFiles())
        files_per_batch = math.ceil(len(paths) / num_batches)
        groups = [
            paths[i : i + files_per_batch]
            for i in range(0, len(paths), files_per_batch)
        ]
        return cls(spark, df.schema, path, groups)

    def batches(self) -> list[DataFrame]:
        """Return one DataFrame per batch."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return [reader.parquet(*paths) for paths in self.files]

    def stream(self) -> DataFrame:
        """Read the files as a stream, regardless of their age, to backfill or test a live job."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.option("maxFilesPerTrigger", len(self.files[0])).parquet(
            self.folder
        )
