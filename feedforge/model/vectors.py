"""Model-sized sparse vectors stored as DataFrames of blocks, with distributed sums and lookups.

A block is a contiguous range of indices. Blocks are processed independently, so a vector can be
arbitrarily large.
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.runtime import ROW_BITS

# Sorted indices, and a matrix with one column of values per index.
SparseVector = tuple[np.ndarray, np.ndarray]

BLOCK_SIZE = 2**16
# Maximum number of vectors a task gathers or sums. Beyond this, shards are split into groups,
# identified by the `team` column.
VECTORS_PER_SUM = 128
BLOCK_SCHEMA = "block INT, offsets BINARY, payload BINARY"
SHARDED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, shard INT"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "offsets": pa.binary(), "payload": pa.binary()}
)
_SHARDED_BLOCK_ARROW_SCHEMA = _BLOCK_ARROW_SCHEMA.append(pa.field("shard", pa.int32()))
# Header of a packed payload: row count, bytes per value, and index count.
_PACKED_HEADER_FORMAT = "<3I"
# Blocks above this density are stored dense, so they can be summed without indexing.
_DENSITY_THRESHOLD = 7 / 8


def to_sparse(matrix: np.ndarray) -> SparseVector:
    """Convert a dense matrix to a sparse vector, dropping all-zero columns."""
    indices = np.flatnonzero(matrix.any(axis=0))
    return indices, matrix.take(indices, axis=1)


def to_dense(vector: SparseVector, size: int) -> np.ndarray:
    indices, values = vector
    matrix = np.zeros((len(values), size), values.dtype)
    add(matrix, indices, values)
    return matrix


def add(matrix: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    for row, row_values in zip(matrix, values):
        row[indices] += row_values


def to_blocks(vector: SparseVector, **constant_columns: int) -> pa.RecordBatch:
    """Serialize a vector to one row per non-empty block, appending any `constant_columns`."""
    indices, values = vector
    block_ids = indices // BLOCK_SIZE
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    spans = [slice(*span) for span in zip(starts, [*starts[1:], len(indices)])]
    offsets = [
        (indices[span] % BLOCK_SIZE).astype(np.uint16).tobytes() for span in spans
    ]
    payloads = [values[:, span].tobytes() for span in spans]
    batch = pa.record_batch(
        [block_ids[starts].tolist(), offsets, payloads], schema=_BLOCK_ARROW_SCHEMA
    )
    for name, value in constant_columns.items():
        batch = batch.append_column(name, pa.array([value] * len(batch), pa.int32()))
    return batch


def to_packed_block(block: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Losslessly compress a block into one row that uses a bitmap instead of offsets."""
    return _pack_block(block, *_select_nonzero_columns(matrix))


def to_bfloat16_block(block: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Pack a block with its values rounded to bfloat16.

    This preserves the single-precision range, with a relative error of at most 1/256.
    """
    column_mask, values = _select_nonzero_columns(matrix)
    bits = values.view(np.uint32)
    return _pack_block(
        block, column_mask, ((bits + 0x7FFF + (bits >> 16 & 1)) >> 16).astype(np.uint16)
    )


def _select_nonzero_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    column_mask = (matrix != 0).any(axis=0)
    if np.count_nonzero(column_mask) > _DENSITY_THRESHOLD * len(column_mask):
        return np.ones_like(column_mask), matrix
    return column_mask, matrix.compress(column_mask, axis=1)


def _pack_block(
    block: int, column_mask: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    if not values.size:
        return pa.RecordBatch.from_pylist([], _BLOCK_ARROW_SCHEMA)
    itemsize = values.itemsize
    rows = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    bitmap = np.packbits(np.pad(column_mask, (0, BLOCK_SIZE - len(column_mask))))
    # Split values into byte planes: the sign and exponent bytes compress well on their own.
    planes = [
        row[byte::itemsize].copy()
        for row in rows.view(np.uint8)
        for byte in range(itemsize)
    ]
    frames = [pa.compress(plane, "zstd", asbytes=True) for plane in (bitmap, *planes)]
    payload = b"".join(
        [
            struct.pack(_PACKED_HEADER_FORMAT, len(values), itemsize, values.shape[1]),
            *frames,
        ]
    )
    return pa.record_batch([[block], [b""], [payload]], schema=_BLOCK_ARROW_SCHEMA)


def _unpack_block(payload: pa.Buffer, dtype: np.dtype) -> SparseVector:
    depth, itemsize, num_indices = struct.unpack_from(_PACKED_HEADER_FORMAT, payload)
    frames = payload[struct.calcsize(_PACKED_HEADER_FORMAT) :]
    bitmap_size = (BLOCK_SIZE + 7) // 8
    size = bitmap_size + depth * itemsize * num_indices
    data = np.frombuffer(pa.decompress(frames, size, "zstd"), np.uint8)
    planes = data[bitmap_size:].reshape(depth, itemsize, num_indices)
    values = np.zeros((depth, num_indices), np.dtype(dtype).newbyteorder("<"))
    high_bytes = values.view(np.uint8).reshape(depth, num_indices, -1)[:, :, -itemsize:]
    for byte in range(itemsize):
        high_bytes[:, :, byte] = planes[:, byte]
    return np.flatnonzero(np.unpackbits(data[:bitmap_size]).view(bool)), values


def from_blocks(
    blocks: pa.RecordBatch | pa.Table, dtype: np.dtype
) -> Iterator[SparseVector]:
    for block, offsets, payload in zip(
        *blocks.select(_BLOCK_ARROW_SCHEMA.names).columns
    ):
        offsets = np.frombuffer(offsets.as_buffer(), np.uint16).astype(np.int64)
        if len(offsets):
            values = np.frombuffer(payload.as_buffer(), dtype).reshape(-1, len(offsets))
        else:
            offsets, values = _unpack_block(payload.as_buffer(), dtype)
        yield block.as_py() * BLOCK_SIZE + offsets, values


def sum_vectors(
    blocks: DataFrame,
    shards: int,
    depth: int,
    dtype: np.dtype,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Sum the per-shard vectors in `blocks`, plus the optional `initial` vector."""

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Accumulate in double precision so single-precision sums are nearly order-independent.
        block_sum = np.zeros((depth, BLOCK_SIZE))
        for batch in batches:
            start = batch["block"][0].as_py() * BLOCK_SIZE
            for indices, values in from_blocks(batch, dtype):
                if len(indices) == BLOCK_SIZE:
                    block_sum[: len(values)] += values
                else:
                    add(block_sum, indices - start, values)
        yield to_packed_block(start // BLOCK_SIZE, block_sum.astype(dtype))

    if shards > VECTORS_PER_SUM:
        blocks = _group_by_shard_group(blocks).applyInArrow(sum_block, BLOCK_SCHEMA)
    terms = blocks.select(*_BLOCK_ARROW_SCHEMA.names)
    terms = terms if initial is None else terms.union(initial)
    return terms.groupBy("block").applyInArrow(sum_block, BLOCK_SCHEMA)


def gather_by_shard(
    vector: DataFrame,
    requests: DataFrame,
    shards: int,
    dtype: np.dtype,
    depth: int | None = None,
) -> DataFrame:
    """Look up the vector's values at the indices requested by each `shard` in `requests`.

    If `depth` is set, only the first `depth` rows of the vector are returned.
    """

    def gather_block(vector_block: pa.Table, block_requests: pa.Table) -> pa.Table:
        if not len(vector_block):
            return _SHARDED_BLOCK_ARROW_SCHEMA.empty_table()
        ((indices, values),) = from_blocks(vector_block, dtype)
        column_by_offset = np.full(BLOCK_SIZE, -1, np.int32)
        column_by_offset[indices % BLOCK_SIZE] = np.arange(len(indices))
        requested = (
            np.frombuffer(offsets, np.uint16)
            for offsets in block_requests["offsets"].to_pylist()
        )
        matched = [offsets[column_by_offset[offsets] >= 0] for offsets in requested]
        payloads = [
            values[:depth].take(column_by_offset[offsets], axis=1).tobytes()
            for offsets in matched
        ]
        columns = [
            block_requests["block"],
            [offsets.tobytes() for offsets in matched],
            payloads,
            block_requests["shard"],
        ]
        responses = pa.table(columns, schema=_SHARDED_BLOCK_ARROW_SCHEMA)
        return responses.filter(pc.not_equal(responses["offsets"], b""))

    shard_groups_sql = (
        f"explode(sequence(0L, {(shards - 1) // VECTORS_PER_SUM}L)) AS team"
    )
    replicas = vector.selectExpr("*", shard_groups_sql).groupBy("block", "team")
    return replicas.cogroup(_group_by_shard_group(requests)).applyInArrow(
        gather_block, SHARDED_BLOCK_SCHEMA
    )


def replicate_to_partitions(vector: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Select `column` from `df` and add all of the vector's blocks to each partition.

    Each output row holds either a `column` value or a block. Every task scans the vector
    directly, so it is neither shuffled nor sent through the driver.
    """
    is_first_sql = f"monotonically_increasing_id() % {2**ROW_BITS} = 0 AS is_first"
    rows_with_markers = (
        df.selectExpr(column, is_first_sql)
        .selectExpr(
            column,
            "explode(IF(is_first, array(true, false), array(false))) AS for_blocks",
        )
        .selectExpr(f"IF(for_blocks, NULL, {column}) AS {column}", "for_blocks")
    )
    null_block = vector.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "NULL", "NULL"
    )
    blocks = vector.select(*_BLOCK_ARROW_SCHEMA.names).union(null_block).coalesce(1)
    join_condition = blocks["block"].isNotNull() == rows_with_markers["for_blocks"]
    return blocks.join(
        rows_with_markers.hint("shuffle_replicate_nl"), join_condition
    ).drop("for_blocks")


def _group_by_shard_group(blocks: DataFrame):
    return blocks.selectExpr("*", f"shard DIV {VECTORS_PER_SUM} AS team").groupBy(
        "block", "team"
    )


def sum_over_partitions(
    total: np.ndarray,
    df: DataFrame,
    partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], SparseVector],
) -> np.ndarray:
    """Apply `partition_fn` to each partition of `df` and add the results to `total` in place.

    Only the sum is collected, so the result size does not grow with the row or partition count.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_blocks(partition_fn(batches))

    blocks = df.mapInArrow(map_partition, BLOCK_SCHEMA).selectExpr(
        "*", "spark_partition_id() AS shard"
    )
    sums = sum_vectors(blocks, partitions, len(total), total.dtype)
    for indices, values in from_blocks(sums.toArrow(), total.dtype):
        add(total, indices, values)
    return total
