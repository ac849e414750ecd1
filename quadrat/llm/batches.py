"""Run NumPy and Arrow code over a column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quadrat.llm.documents import make_temp_column_name

MAX_SLICE_BYTES = 2 * 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines, in order: source row indices, codes into ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow slices of ``source``.

    ``source`` must not be null or contain a lambda. It is the only column sent to Python, and is
    sent only once, regardless of how many downstream filters reference the results.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in iter_slices(batches):
            outputs = compute(values)
            arrays = [pa.array(outputs[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    compute_udf = F.arrow_udf(compute_slices, output_schema).asNondeterministic()
    result_col = make_temp_column_name()
    computed = df.withColumn(result_col, compute_udf(source)).drop(*output_schema.names)
    return computed.select("*", f"{result_col}.*").drop(result_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each running task holds several off-heap copies of a batch, and by default a batch can be as
    large as 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, 3 * MAX_SLICE_BYTES // 2)


def iter_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Recursively halve arrays until each fits in ``MAX_SLICE_BYTES`` or holds a single value."""
    for values in arrays:
        if values.nbytes > MAX_SLICE_BYTES and len(values) > 1:
            yield from iter_slices(
                [values[: len(values) // 2], values[len(values) // 2 :]]
            )
        elif len(values):
            yield values


def flatten_parts(lists: pa.ListArray) -> TextParts:
    """Flatten and dictionary-encode lists of strings, dropping empty strings."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    encoded = values.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(lists).filter(is_non_empty).to_numpy()
    return TextParts(
        row_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into words on ASCII whitespace."""
    return flatten_parts(pc.ascii_split_whitespace(texts))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
