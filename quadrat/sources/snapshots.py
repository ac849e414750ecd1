"""A partitioned Parquet table with atomic, idempotent commits.

Overwriting Parquet in place loses data if a job fails midway. Instead, each commit writes the
affected partitions to a new folder, then publishes a small manifest listing the folders that make
up the table. Until the manifest exists, readers and restarted jobs see the previous snapshot.

Only one writer per table is supported at a time. Files are never deleted; ``unused_folders`` lists
the folders that a cleanup job may remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrat import files
from quadrat.operators.skew import rebalance_for_write
from quadrat.workspace import create_small_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = Sequence[int | None]

# The single partition of an unpartitioned table.
WHOLE_TABLE = ((),)


class Delivery(NamedTuple):
    """The idempotency key of a commit: its ``source`` and an optional ``batch`` number."""

    source: str
    batch: int = 0

    @property
    def name(self) -> str:
        """The identifier in the form ``<source>-<batch>``."""
        return f"{self.source}-{self.batch}"


@dataclass(frozen=True)
class Snapshot:
    """One table version: the write ids per partition and the last committed batch per source."""

    version: int = 0
    writes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    def includes(self, delivery: Delivery) -> bool:
        """Return whether ``delivery`` has already been committed."""
        return self.batches.get(delivery.source, -1) >= delivery.batch


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by integer columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if the table is new."""
        latest = files.list_matching_paths(
            self.spark, f"{self.path}/versions/*.json", last=1
        )
        return (
            Snapshot(**files.read_json(self.spark, latest[0])) if latest else Snapshot()
        )

    def partitions(self) -> list[Partition]:
        """Return the values of the non-empty partitions."""
        return [_parse_partition(name) for name in self.current().writes]

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Read all rows, or only ``partitions``; other partitions are pruned without listing."""
        writes = (snapshot or self.current()).writes
        names = (
            writes.keys()
            if partitions is None
            else self._names(partitions) & writes.keys()
        )
        folders = [
            self._folder(write_id, name)
            for name in sorted(names)
            for write_id in writes[name]
        ]
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, write string")
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*folders)
            .select(self.columns)
        )

    def commit(
        self, df: DataFrame, delivery: Delivery, replacing: Iterable[Partition] = ()
    ) -> None:
        """Append ``df``, overwriting partitions in ``replacing``. Idempotent per ``delivery``."""
        base = self.current()
        if not base.includes(delivery):
            self.publish(self.stage(df, base, replacing), delivery)

    def stage(
        self,
        df: DataFrame,
        base: Snapshot,
        replacing: Iterable[Partition] = (),
        sort_by: Sequence[str] = (),
    ) -> Snapshot:
        """Write ``df`` and return the next snapshot after ``base``, without publishing it."""
        write_id = f"w{uuid.uuid4().hex}"
        output_df = df.select(self.columns)
        if self.partition_by:
            output_df = rebalance_for_write(output_df, *self.partition_by)
        if sort_by:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *sort_by)
        output_df.write.partitionBy(*self.partition_by).parquet(self._folder(write_id))

        overwritten = self._names(replacing)
        writes = {
            name: list(ids)
            for name, ids in base.writes.items()
            if name not in overwritten
        }
        for _, name in self._stored(write_id):
            writes.setdefault(name, []).append(write_id)
        return replace(base, version=base.version + 1, writes=writes)

    def emptied(self) -> Snapshot:
        """Return an empty base snapshot for a full overwrite that resets the delivery history."""
        return Snapshot(version=self.current().version)

    def publish(
        self, snapshot: Snapshot, delivery: Delivery | None = None, **properties: Any
    ) -> None:
        """Atomically make a staged snapshot the current version."""
        manifest = {
            "version": snapshot.version,
            "writes": snapshot.writes,
            "batches": {**snapshot.batches, **dict([delivery] if delivery else [])},
            "properties": {**snapshot.properties, **properties},
        }
        files.publish_json(
            self.spark, f"{self.path}/versions/{snapshot.version:012}.json", manifest
        )

    def compact(self) -> None:
        """Rewrite the partitions that appends have fragmented across several folders."""
        base = self.current()
        fragmented = [
            _parse_partition(name) for name, ids in base.writes.items() if len(ids) > 1
        ]
        if fragmented:
            self.publish(
                self.stage(self.read(fragmented, base), base, replacing=fragmented)
            )

    def unused_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference."""
        writes = self.current().writes
        entries = self._stored("*")
        return [
            self._folder(*entry)
            for entry in entries
            if entry[0] not in writes.get(entry[1], ())
        ]

    def _folder(self, write_id: str, partition_name: str = "") -> str:
        return f"{self.path}/data/write={write_id}/{partition_name}".rstrip("/")

    def _names(self, partitions: Iterable[Partition]) -> set[str]:
        """Return the Hive-style folder names that Spark uses for ``partitions``."""
        return {
            "/".join(
                f"{column}={NULL_PARTITION if value is None else value}"
                for column, value in zip(self.partition_by, partition, strict=True)
            )
            for partition in partitions
        }

    def _stored(self, write_glob: str) -> list[tuple[str, str]]:
        """List the write id and partition name of each folder in writes matching ``write_glob``."""
        pattern = self._folder(
            write_glob, "/".join(f"{column}=*" for column in self.partition_by)
        )
        suffixes = (
            path.rpartition("/write=")[2]
            for path in files.list_matching_paths(self.spark, pattern)
        )
        return [suffix.partition("/")[::2] for suffix in suffixes]


def _parse_partition(name: str) -> Partition:
    """Parse a Hive-style folder name into partition values."""
    values = re.findall("=([^/]+)", name)
    return tuple(None if value == NULL_PARTITION else int(value) for value in values)
