"""Remove lines shared by many documents, using LSM-style sorted runs of line hashes.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is the
line with ASCII whitespace trimmed and A-Z lowercased. A non-empty key is frequent if it occurs in
at least ``min_documents`` documents, and every line with that key is dropped. Rows with the same
id and text count as one document, but all of them are returned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat import files
from quadrat.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    join_on_row_key,
    hash128,
    let,
    row_key,
    text_or_empty,
    make_temp_column_name,
)
from quadrat.operators.skew import broadcast_or_salted_join
from quadrat.workspace import as_table, make_temp_path


class Run(NamedTuple):
    """A sorted run of document counts per line hash, covering batches ``first`` to ``last``."""

    level: int
    first: int
    last: int

    def replaces(self, other: Run) -> bool:
        """Return whether ``other`` was compacted into this run."""
        return self.level > other.level and self.first <= other.first <= self.last


@dataclass(frozen=True)
class LineHashStore:
    """Document counts per line hash from previous batches, stored as sorted runs in ``folder``.

    Each run is a Parquet table of ``buckets`` files, bucketed and sorted by hash, so a sort-merge
    join with a batch does not shuffle the run. Every ``fan_in`` runs at one level are compacted
    into one at the next, which keeps the number of runs logarithmic. Always reopen a folder with
    the same settings.
    """

    spark: SparkSession
    folder: str
    buckets: int
    min_documents: int = 10
    fan_in: int = 2

    def clean(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the store and return it with all currently frequent lines removed.

        The output schema matches ``drop_frequent_lines``. Batch ids must be in ascending order.
        A replayed batch is not counted twice, so this is safe to use in ``foreachBatch``.
        """
        lines = as_table(hash_lines(docs))
        self.add(lines, batch_id)
        return _remove_lines(docs, lines, self.frequent(among=lines))

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write a run from ``hash_lines`` output, skipping hashes already frequent in any run."""
        runs = self.runs()
        if all(run.last < batch_id for run in runs):
            doc_hashes = lines.select("hash", "row_key").distinct()
            counts = doc_hashes.groupBy("hash").agg(F.count("*").alias("documents"))
            new_counts = counts.repartition(self.buckets, "hash")
            for run in runs:
                already_frequent = self._read(run).filter(
                    F.col("documents") >= self.min_documents
                )
                new_counts = new_counts.join(
                    already_frequent.hint("merge"), "hash", "left_anti"
                )
            self._write(new_counts, Run(0, batch_id, batch_id))
        self._compact()

    def frequent(self, among: DataFrame | None = None) -> DataFrame:
        """Return the ``hash`` of each frequent key, optionally limited to hashes in ``among``."""
        tables = [self._read(run) for run in self.runs()]
        if not tables:
            return self.spark.range(0).select(F.lit(b"").alias("hash"))
        if among is not None:
            lookup_hashes = (
                among.select("hash").distinct().repartition(self.buckets, "hash")
            )
            tables = [
                table.join(lookup_hashes.hint("merge"), "hash", "left_semi")
                for table in tables
            ]
        return (
            _merge_runs(tables)
            .filter(F.col("documents") >= self.min_documents)
            .select("hash")
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        committed = self._written()
        active = [
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        ]
        return sorted(active, key=lambda run: run.first)

    def unused_folders(self) -> list[str]:
        """Return the folders of runs superseded by compaction, which a cleanup job may delete."""
        return [
            self._path(run) for run in sorted(set(self._written()) - set(self.runs()))
        ]

    def _compact(self) -> None:
        latest_runs = self.runs()[-self.fan_in :]
        if (
            len(latest_runs) == self.fan_in > 1
            and latest_runs[0].level == latest_runs[-1].level
        ):
            merged = Run(
                latest_runs[0].level + 1, latest_runs[0].first, latest_runs[-1].last
            )
            self._write(_merge_runs([self._read(run) for run in latest_runs]), merged)
            self._compact()

    def _written(self) -> list[Run]:
        markers = files.list_matching_paths(self.spark, f"{self.folder}/run_*/_SUCCESS")
        return [
            Run(*map(int, marker.split("/")[-2].split("_")[1:])) for marker in markers
        ]

    def _path(self, run: Run) -> str:
        return f"{self.folder}/run_{run.level}_{run.first}_{run.last}"

    def _write(self, counts: DataFrame, run: Run) -> None:
        """Write a bucketed run through a temporary external table.

        Spark only buckets catalog tables, and dropping an external table keeps its files.
        """
        table_name = f"line_run{make_temp_column_name()}"
        writer = counts.write.bucketBy(self.buckets, "hash").sortBy("hash")
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=self._path(run)
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run: Run) -> DataFrame:
        table_name = f"line_run{make_temp_column_name()}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} (hash BINARY, documents BIGINT) USING parquet
                CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS
                LOCATION {self._path(run)!r}"""
        )
        table = self.spark.table(table_name).select("hash", "documents")
        self.spark.sql(f"DROP TABLE {table_name}")
        return table


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, num_batches: int = 3
) -> DataFrame:
    """Remove frequent lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    The corpus is loaded into a new ``LineHashStore`` in ``num_batches`` batches to reduce the size
    of each shuffle. Lines are dropped after the last batch, so batching does not affect the result.

    Texts without frequent lines are unchanged, including null and empty ones, and texts of any
    length are read in full. Null ids are treated like any other id, other columns pass through,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = LineHashStore(
        spark, make_temp_path(spark, "line-runs"), num_buckets, min_documents
    )
    batch_expr = F.pmod(F.xxhash64("row_key"), F.lit(num_batches))
    lines = as_table(
        hash_lines(docs).withColumn("batch", batch_expr), partition_by=["batch"]
    )
    for batch_id in range(num_batches):
        store.add(lines.filter(F.col("batch") == batch_id), batch_id)
    return _remove_lines(docs, lines, store.frequent())


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``row_key``, ``position`` and key ``hash`` of every non-blank line."""
    texts = docs.select(row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = texts.select(
        "row_key", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = lines.withColumn(
        "line", F.btrim("line", F.lit(ASCII_WHITESPACE))
    ).filter("line != ''")
    return stripped.select(
        "row_key", "position", hash128(ascii_lower(F.col("line"))).alias("hash")
    )


def _merge_runs(tables: list[DataFrame]) -> DataFrame:
    """Sum document counts across runs, newest first to avoid shuffling the larger, older runs."""

    def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
        joined = newer.join(older.toDF("hash", "earlier").hint("merge"), "hash", "full")
        return joined.selectExpr(
            "hash", "coalesce(documents, 0) + coalesce(earlier, 0) AS documents"
        )

    return reduce(merge, reversed(tables))


def _remove_lines(
    docs: DataFrame, lines: DataFrame, frequent_hashes: DataFrame
) -> DataFrame:
    """Remove the ``lines`` whose hash is in ``frequent_hashes`` from each document's text."""
    drop_positions_col = make_temp_column_name()
    lines_to_drop = broadcast_or_salted_join(lines, as_table(frequent_hashes), ["hash"])
    positions = lines_to_drop.groupBy("row_key").agg(
        F.collect_set("position").alias(drop_positions_col)
    )
    all_lines = F.split(text_or_empty(), "\n")
    remaining = let(
        all_lines,
        lambda doc_lines: F.transform(
            F.array_except(
                F.sequence(F.lit(0), F.size(doc_lines) - 1), drop_positions_col
            ),
            lambda i: doc_lines[i],
        ),
    )
    is_unchanged = F.col(drop_positions_col).isNull()
    output_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            F.array_join(remaining, "\n")
        ),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.when(is_unchanged, 0)
        .otherwise(F.size(drop_positions_col))
        .cast("long"),
    }
    return (
        join_on_row_key(docs, positions)
        .withColumns(output_columns)
        .drop(drop_positions_col)
    )
