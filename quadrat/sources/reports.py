"""Read and write headerless CSV reports. Writing a report overwrites its folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators.ordering import number_rows

# Use standard CSV quoting and preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, preserving row order across the part files sorted by name."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report, adding each row's 1-based ``position``."""
    report_df = (
        spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    )
    indexed_df = report_df.selectExpr(
        "*",
        r"int(regexp_extract(_metadata.file_name, r'\d+', 0)) AS _part",
        "_metadata.file_name AS _file",
        "monotonically_increasing_id() AS _line",
    )
    sort_keys = ["_part", "_file", "_line"]
    return number_rows(indexed_df, sort_keys).rows.drop(*sort_keys)


def write_count(spark: SparkSession, query_name: str, count: int, path: str) -> None:
    """Write a query's name and row count as two lines."""
    lines = F.explode(F.array(F.lit(query_name), F.lit(str(count))))
    write_report(spark.range(1, numPartitions=1).select(lines), path)


def read_count(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_count`` as one row of ``query_name`` and ``n``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        r"split(value, '\n')[0] AS query_name", r"bigint(split(value, '\n')[1]) AS n"
    )
