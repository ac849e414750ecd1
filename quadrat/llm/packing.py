"""Pack documents into training sequences with multi-dimensional best-fit bin packing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrat.llm.bpe import pack_ids
from quadrat.llm.documents import let, make_temp_column_name
from quadrat.llm.tokens import ID_BYTES
from quadrat.operators.skew import bounded_lookup_join
from quadrat.workspace import as_table

# A (doc_id, piece, length) key with more rows than this is a hot key and is spread across shards.
MAX_PIECES_PER_KEY = 64


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and their ``weights`` in the best-fit score.

    A piece attends only to itself, so its ``attention`` cost is its length squared. The default
    allows any mix of lengths; a lower limit balances compute across sequences.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits, in that order."""
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def split_into_pieces(
    encoded: DataFrame, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the piece's ``ids``. An
    empty or null document produces a single piece containing only ``end_id``.
    """
    max_bytes = max_tokens * ID_BYTES
    terminated_ids = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(pack_ids([end_id])))
    pieces = let(
        terminated_ids,
        lambda ids: F.transform(
            F.sequence(F.lit(1), F.length(ids), F.lit(max_bytes)),
            lambda pos: F.substring(ids, pos, max_bytes),
        ),
    )
    return encoded.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``. Rows are hash-partitioned into shards
    of about ``shard_pieces``, each with the corpus's length distribution, and shards are packed
    independently. Ties are broken by lowest id and earliest sequence. Null ids and duplicate rows
    are packed normally, and hot keys are spread across all shards. A piece that exceeds a limit by
    itself gets its own sequence. Other columns pass through, and empty input produces empty output.
    """
    materialised = as_table(pieces.drop("sequence_id", "offset"))
    shard_col = make_temp_column_name()
    num_shards = materialised.count() // shard_pieces + 1

    def pack_shard(rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = rows.sort_by(sort_keys)
        local_ids, offsets = best_fit(rows["length"].to_numpy(), capacity)
        sequence_ids = local_ids * num_shards + rows[shard_col][0].as_py()
        packed = rows.drop_columns(shard_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(materialised.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = _with_shard_hash(materialised, shard_col).withColumn(
        shard_col, F.pmod(shard_col, F.lit(num_shards))
    )
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.expr("sort_array(collect_list((offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return the sequence id and offset of each piece.

    Among the sequences where it fits within all three limits, a piece is assigned to the one that
    minimises the weighted norm of the remaining capacity fractions. If there is none, it starts a
    new sequence.
    """
    limits = capacity.limits()
    scales = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2]
    )
    remaining = np.tile(limits, (len(lengths), 1)).T.copy()
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            sequence_id = candidates[
                np.where(fits, scales @ residual.astype(float) ** 2, np.inf).argmin()
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            limits[0] - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets


def _with_shard_hash(materialised: DataFrame, hash_col: str) -> DataFrame:
    """Add ``hash_col``, a hash of the piece's key or, for hot keys, its file name and row index.

    Both hashes are deterministic across task retries.
    """
    count_col = make_temp_column_name()
    position_hash_col = make_temp_column_name()
    hashed = materialised.withColumn(hash_col, F.xxhash64("doc_id", "piece", "length"))
    key_counts = hashed.groupBy(hash_col).agg(F.count("*").alias(count_col))
    hot_keys = as_table(key_counts.filter(F.col(count_col) > MAX_PIECES_PER_KEY))
    if not (num_hot_keys := hot_keys.count()):
        return hashed
    metadata = materialised.metadataColumn("_metadata")
    with_position = hashed.withColumn(
        position_hash_col, F.xxhash64(metadata.file_name, metadata.row_index)
    )
    joined = bounded_lookup_join(
        with_position, hot_keys, [hash_col], num_hot_keys, "left"
    )
    shard_hash = F.when(F.isnull(count_col), F.col(hash_col)).otherwise(
        F.col(position_hash_col)
    )
    return joined.withColumn(hash_col, shard_hash).select(hashed.columns)
