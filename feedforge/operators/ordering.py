"""Scalable global ordering: row numbering, random shuffling, epochs and batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedforge.runtime import ROW_BITS, checkpoint, dataframe_from_rows


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers in ascending `order_by` order, and return the count too.

    After a range sort, each partition is numbered independently and offset by the sizes of the
    preceding partitions. Range bounds are resampled each time a sort is evaluated, so the sorted
    result is checkpointed.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    sorted_df = sorted_df.selectExpr("*", f"shiftright(_id, {ROW_BITS}) AS _part")
    partition_sizes = dict(sorted(sorted_df.groupBy("_part").count().collect()))
    partition_starts = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets = dataframe_from_rows(
        df.sparkSession, partition_starts, "_part BIGINT, _start BIGINT"
    )
    numbered = sorted_df.join(broadcast(offsets), "_part").selectExpr(
        *df.columns, f"_start + (_id & {2**ROW_BITS - 1}) AS {output_column}"
    )
    return numbered, sum(partition_sizes.values())


def shuffle_rows(df: DataFrame, row_id: str, seed: int = 0) -> DataFrame:
    """Add `place`, each row's position in a random permutation determined by `seed` and row ids."""
    hashed = df.selectExpr("*", f"xxhash64({int(seed)}L, {row_id}) AS _draw")
    return add_row_numbers(hashed, ["_draw", row_id], "place")[0].drop("_draw")


def assign_batches(
    df: DataFrame, order_by: Sequence[str], epochs: int, batch_size: int
) -> DataFrame:
    """Repeat the ordered rows for each `epoch`, and add `batch_id` and `batch_offset`.

    Batching is applied after repeating, so a batch may span epochs and only the last can be partial.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be at least 1")
    ranked, row_count = add_row_numbers(df, order_by, "_rank")
    position_sql = f"(epoch * {row_count}L + _rank)"
    return ranked.selectExpr(
        f"explode(sequence(0, {epochs - 1})) AS epoch", "*"
    ).selectExpr(
        "epoch",
        *df.columns,
        f"{position_sql} DIV {batch_size} AS batch_id",
        f"CAST({position_sql} % {batch_size} AS INT) AS batch_offset",
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based rank in `rank_column`.

    Spark also pushes the rank limit down before the shuffle, so each task sends at most `limit`
    rows even for a hot key.
    """
    rank_sql = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS {rank_column}"
    )
    return df.selectExpr("*", rank_sql).filter(f"{rank_column} <= {limit}")
