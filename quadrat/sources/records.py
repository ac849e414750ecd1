"""Read points, rectangles and trips from headerless text files or from Parquet tables.

The format is detected from the files. A table's first column is the record id. Its geometry is
either raw text or the typed columns written by the ingest jobs. Typed columns are used directly,
which allows predicate pushdown. Text files have one record per line.

Ids generated for text lines are valid only within a run, unless ``traced`` is set, which costs an
extra pass to count the lines. Ids are then sequential from 0 in file name order, and
``source_file`` and the 1-based ``source_line`` give each record's lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat import files
from quadrat.functions.columns import is_finite_sql, with_columns_evaluated_once
from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.functions.parsing import (
    with_location,
    with_point,
    with_rectangle,
    with_time,
)
from quadrat.operators.skew import broadcast_or_salted_join
from quadrat.workspace import as_table

OnInvalid = Literal["skip", "error"]

SOURCE_COLUMNS = ("source_file", "source_line")

# Layout of a trip line: the separator, field names and field types.
TRIP_SEPARATOR = ";"
TRIP_FIELDS = {
    "fleet": "string",
    "pickup_time": "string",
    "dropoff_time": "string",
    "passengers": "int",
    "miles": "double",
    "pickup_point": "string",
    "dropoff_point": "string",
    "fare": "double",
    "remark": "string",
}


class ShapeLayout(NamedTuple):
    """A shape type's column names and the parser that derives ``geometry`` from ``text``."""

    id: str
    text: str
    geometry: Sequence[str]
    parse: Callable[..., DataFrame]

    def is_typed(self, df: DataFrame) -> bool:
        """Return whether ``df`` already has typed geometry columns and needs no parsing."""
        return all(dict(df.dtypes).get(name) == "double" for name in self.geometry)

    def raw(self, spark: SparkSession, path: str, traced: bool = False) -> DataFrame:
        """Read the records without parsing them."""
        return read_raw(spark, path, self.id, self.text, traced)

    def parsed(self, raw_df: DataFrame, offset: int = 0) -> DataFrame:
        """Parse the geometry starting at field ``offset``, leaving it null for invalid records.

        A shape may be the first of several tab-separated columns in a line. Its text is then
        truncated at the tab, while invalid lines are kept in full.
        """
        if self.is_typed(raw_df):
            return raw_df
        first_column = rf"substring_index({self.text}, '\t', 1)"
        parsed_df = self.parse(raw_df, first_column, offset=offset)
        if not raw_df.schema[self.text].metadata.get("is_line"):
            return parsed_df
        text_sql = f"nvl2({self.geometry[0]}, {first_column}, {self.text})"
        return parsed_df.withColumn(self.text, F.expr(text_sql))

    def valid(
        self, raw_df: DataFrame, on_invalid: OnInvalid = "skip", offset: int = 0
    ) -> DataFrame:
        """Return the records with a valid geometry."""
        if self.is_typed(raw_df):
            return _filter_valid_typed(
                raw_df, is_finite_sql(*self.geometry), on_invalid
            )
        return filter_valid(
            self.parsed(raw_df, offset), {self.text: self.geometry}, on_invalid
        )


POINTS = ShapeLayout("point_id", "point_text", ("x", "y"), with_point)
RECTANGLES = ShapeLayout("shape_id", "rect_text", BOX_COLUMNS, with_rectangle)


def read_raw(
    spark: SparkSession, path: str, id_col: str, text_col: str, traced: bool = False
) -> DataFrame:
    """Read unparsed records, with the id in ``id_col`` and any text lines in ``text_col``."""
    if files.is_parquet(spark, path):
        df = spark.read.parquet(path)
        return df.withColumnRenamed(df.columns[0], id_col)
    lines = spark.read.text(path)
    text = F.col("value").alias(text_col, metadata={"is_line": True})
    if traced:
        return _numbered(lines).select(
            F.col("number").alias(id_col), text, *SOURCE_COLUMNS
        )
    return lines.select(F.monotonically_increasing_id().alias(id_col), text)


def source_columns(df: DataFrame) -> list[str]:
    """Return the lineage column names in ``df``; empty if it was not traced to text lines."""
    return [name for name in SOURCE_COLUMNS if name in df.columns]


def read_points(
    spark: SparkSession,
    path: str,
    on_invalid: OnInvalid = "skip",
    offset: int = 0,
    traced: bool = False,
) -> DataFrame:
    """Read valid points as ``point_id``, ``x``, ``y``; coordinates start at field ``offset``."""
    return POINTS.valid(POINTS.raw(spark, path, traced), on_invalid, offset).drop(
        POINTS.text
    )


def read_rectangles(
    spark: SparkSession,
    path: str,
    on_invalid: OnInvalid = "skip",
    offset: int = 0,
    traced: bool = False,
) -> DataFrame:
    """Read valid rectangles as ``shape_id``, the original ``rect_text`` and ordered corners."""
    return RECTANGLES.valid(RECTANGLES.raw(spark, path, traced), on_invalid, offset)


def read_materialized(
    spark: SparkSession,
    path: str,
    layout: ShapeLayout,
    on_invalid: OnInvalid = "skip",
    prefix: str | None = None,
) -> DataFrame:
    """Read the ids and geometry of valid records, for jobs that scan them several times.

    Raw text is parsed into a narrow table in the shared folder. With a ``prefix``, each record also
    has ``<prefix>_text`` and, if it came from a text file, ``<prefix>_file`` and ``<prefix>_line``.
    """
    raw_df = layout.raw(spark, path, traced=prefix is not None)
    columns = [layout.id, *layout.geometry]
    if prefix is not None:
        text_sql = f"concat_ws(',', {', '.join(layout.geometry)})"
        columns.append(
            f"{layout.text if layout.text in raw_df.columns else text_sql} AS {prefix}_text"
        )
        columns += [
            f"{name} AS {name.replace('source', prefix)}"
            for name in source_columns(raw_df)
        ]
    projected_df = layout.valid(raw_df, on_invalid).selectExpr(*columns)
    return projected_df if layout.is_typed(raw_df) else as_table(projected_df)


def read_pickups(
    spark: SparkSession, path: str, on_invalid: OnInvalid = "skip", timed: bool = True
) -> DataFrame:
    """Read trips with a valid pickup as ``trip_id``, ``x``, ``y`` and, if ``timed``, ``ts``."""
    return valid_pickups(
        read_raw(spark, path, "trip_id", "raw_line"), on_invalid, timed
    )


def valid_pickups(
    trips: DataFrame, on_invalid: OnInvalid = "skip", timed: bool = True
) -> DataFrame:
    """Parse raw trips, batch or streaming. The time is parsed and validated only if ``timed``."""
    if POINTS.is_typed(trips) and "pickup_ts" in trips.columns:
        valid_sql = is_finite_sql("x", "y") + (
            " AND pickup_ts IS NOT NULL" if timed else ""
        )
        return _filter_valid_typed(trips, valid_sql, on_invalid).withColumnRenamed(
            "pickup_ts", "ts"
        )
    pickups = with_location(with_trip_fields(trips), "pickup_point")
    parsed_columns = {"pickup_point": ["x", "y"]}
    if timed:
        pickups = with_time(pickups, "pickup_time")
        parsed_columns["pickup_time"] = ["ts"]
    return filter_valid(pickups, parsed_columns, on_invalid)


def validate_pickups(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts``, ``x`` and ``y`` where they parse, and flag trips ``valid`` if all do."""
    raw_df = with_trip_fields(trips.drop("pickup_ts", "x", "y"))
    return with_location(
        with_time(raw_df, "pickup_time", "pickup_ts"), "pickup_point"
    ).selectExpr("*", "pickup_ts IS NOT NULL AND x IS NOT NULL AS valid")


def with_trip_fields(
    trips: DataFrame, field_names: Sequence[str] = ("pickup_time", "pickup_point")
) -> DataFrame:
    """Extract fields from ``raw_line`` unless already split. Empty or malformed ones are null."""
    if "pickup_point" in trips.columns:
        return trips
    field_indices = {name: list(TRIP_FIELDS).index(name) for name in field_names}
    split_limit = min(max(field_indices.values()) + 2, len(TRIP_FIELDS))
    split_sql = f"split(raw_line, '{TRIP_SEPARATOR}', {split_limit})"
    field_exprs = (
        f"try_cast(nullif(get({split_sql}, {index}), '') AS {TRIP_FIELDS[name]}) AS {name}"
        for name, index in field_indices.items()
    )
    return trips.selectExpr("*", *field_exprs)


def filter_valid(
    df: DataFrame, parsed_columns: Mapping[str, Sequence[str]], on_invalid: OnInvalid
) -> DataFrame:
    """Drop rows where a text column failed to parse, or raise an error showing the invalid text.

    ``parsed_columns`` maps each text column to the columns parsed from it.
    """
    if _should_skip_invalid(on_invalid):
        return df.filter(
            " AND ".join(f"{names[0]} IS NOT NULL" for names in parsed_columns.values())
        )

    # The check produces the columns, so no later filter can drop a record before it is validated.
    checks = {
        f"_{name}": F.coalesce(
            name, F.raise_error(F.format_string(f"Invalid {text}: %s", text))
        )
        for text, names in parsed_columns.items()
        for name in names
    }
    columns = (f"_{name}" if f"_{name}" in checks else name for name in df.columns)
    return with_columns_evaluated_once(df, **checks).select(*columns).toDF(*df.columns)


def _filter_valid_typed(
    df: DataFrame, valid_sql: str, on_invalid: OnInvalid
) -> DataFrame:
    if not _should_skip_invalid(on_invalid) and (
        invalid_row := df.filter(f"({valid_sql}) IS NOT TRUE").head()
    ):
        raise ValueError(f"Invalid record: {invalid_row}")
    return df.filter(valid_sql)


def _should_skip_invalid(on_invalid: OnInvalid) -> bool:
    if on_invalid not in ("skip", "error"):
        raise ValueError(f"on_invalid must be 'skip' or 'error', not {on_invalid!r}")
    return on_invalid == "skip"


def _numbered(lines: DataFrame) -> DataFrame:
    """Add global and per-file line numbers using an offset table with one row per file split."""
    block_keys = ["source_file", "block_start"]
    indexed_df = lines.selectExpr(
        "value",
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS slot",
    )
    sizes = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.max("slot").alias("last")
    )
    offsets = sizes.selectExpr(
        *block_keys,
        "sum(n) OVER (ORDER BY source_file, block_start) - last - 1 AS to_number",
        "sum(n) OVER (PARTITION BY source_file ORDER BY block_start) - last AS to_line",
    )
    return broadcast_or_salted_join(
        indexed_df, as_table(offsets), block_keys
    ).selectExpr(
        "value",
        "source_file",
        "slot + to_number AS number",
        "slot + to_line AS source_line",
    )
