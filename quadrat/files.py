"""Utilities for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from posixpath import basename
from typing import Any

from pyspark.sql import SparkSession

PARQUET_MARK = b"PAR1"


def list_matching_paths(
    spark: SparkSession, pattern: str, last: int | None = None
) -> list[str]:
    """List paths matching a glob, sorted by name. ``last`` limits the result to the last N."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [statuses[i].getPath().toString() for i in range(start, len(statuses))]


def is_parquet(spark: SparkSession, pattern: str) -> bool:
    """Check the first data file at a path, directory or glob for the Parquet magic bytes."""
    fs, path = _get_fs_and_path(spark, pattern)

    def iter_files(statuses: Any) -> Iterator[Any]:
        for status in statuses:
            if status.isFile():
                yield status.getPath()
            else:
                children = fs.listStatus(status.getPath())
                yield from iter_files(
                    c for c in children if c.getPath().getName()[0] not in "._"
                )

    for file in iter_files(fs.globStatus(path) or []):
        if file.getName()[0] not in "._":
            with closing(fs.open(file)) as stream:
                return stream.readNBytes(len(PARQUET_MARK)) == PARQUET_MARK
    return False


def may_contain_any(spark: SparkSession, folder: str, paths: Iterable[str]) -> bool:
    """Check whether ``folder`` contains a file with the same base name as any of ``paths``.

    Only base names are compared because links can give the same file different paths.
    """
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return False
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return not set(map(basename, files_df.inputFiles())).isdisjoint(
        map(basename, paths)
    )


def get_files_fingerprint(spark: SparkSession, pattern: str) -> int | None:
    """Hash the paths, sizes and modification times of matching files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()[0][0]


def read_json(spark: SparkSession, file: str) -> Any:
    """Read and parse a JSON file."""
    fs, path = _get_fs_and_path(spark, file)
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, file: str, content: Any) -> None:
    """Write a JSON file, overwriting any existing file."""
    fs, path = _get_fs_and_path(spark, file)
    with closing(fs.create(path)) as stream:
        stream.write(json.dumps(content).encode())


def publish_json(spark: SparkSession, file: str, content: Any) -> None:
    """Create a new JSON file atomically, so readers never see a partial write."""
    fs, path = _get_fs_and_path(spark, file)
    temp_file = f"{file}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_file, content)
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, temp_file)[1], path):
        raise FileExistsError(f"Another writer has created {file}")


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a new directory that is deleted recursively when the application exits."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} was not made by this run")
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def _get_fs_and_path(spark: SparkSession, name: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
