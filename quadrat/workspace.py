"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrat import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Only a local session may leave it unconfigured, in which case a temporary directory is created
    for the lifetime of the session.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = f"{tempfile.gettempdir()}/quadrat-{uuid.uuid4().hex}"
        files.create_temp_dir(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Like ``make_unique_path``, but the path is deleted when the application exits."""
    temp_dir = make_unique_path(spark, prefix)
    files.create_temp_dir(spark, temp_dir)
    return f"{temp_dir}/data"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint, the fastest option for aggregated results."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise ``rows`` as Parquet, overwriting ``path`` or using a shared temporary path.

    Prefer this to a checkpoint for large results and iterative jobs: downstream steps benefit
    from column pruning, and Spark plans them with accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or make_temp_path(spark, "table")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
