"""Shard rows with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard derives a permutation of the slots in a prime-sized lookup table from its name. Shards
then claim their most preferred free slot in round-robin order. This balances the shards to within
one slot, and adding or removing a shard moves few rows between the others.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from feedforge.llm.frames import (
    pack_passthrough_columns,
    literal_table,
    unpack_passthrough_columns,
)

TABLE_SIZE = 65_537
# Capped because the table is broadcast. Fits 10,000 shards at the typical 100 slots per shard.
MAX_TABLE_SIZE = 2**20

Shards = Sequence[str] | Mapping[str, int]


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table.

    If `shards` is a mapping, each weight is the number of slots that shard claims per round.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "there must be shards, with positive weights that fit into the table"
        )
    fill_order = sorted(
        (turn / weight, name)
        for name, weight in weights.items()
        for turn in range(weight)
    )
    preferences = {name: _iter_slot_preferences(name, size) for name in weights}
    table = [None] * size
    for _, name in islice(cycle(fill_order), size):
        table[next(slot for slot in preferences[name] if table[slot] is None)] = name
    return table


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _iter_slot_preferences(name: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. Since `size` is prime, any stride visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns using a hash and a broadcast join, without a shuffle.

    The key is cast to a string before hashing, so its integer type does not affect the result.
    Equal keys map to the same shard, as do all null keys. Duplicate rows are preserved.
    """
    slots = enumerate(build_lookup_table(shards, table_size))
    lookup_table = literal_table(df.sparkSession, slots, "slot LONG, shard STRING")
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size))
    hashed = df.select(pack_passthrough_columns(df.columns), slot.alias("slot"))
    return unpack_passthrough_columns(
        hashed.join(broadcast(lookup_table), "slot", "left"), "slot", "shard"
    )


def find_reassigned_rows(
    sharded_df: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Return the rows whose shard changes under the new `shards`, with their `previous_shard`."""
    previous = sharded_df.withColumn("previous_shard", col("shard"))
    return assign_shards(previous, shards, key, table_size).filter(
        "NOT shard <=> previous_shard"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard` to a new directory. Large shards use multiple tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
