"""Mergeable sketches for approximate aggregation."""

from pyspark.sql import DataFrame

from feedforge.functions.hashing import fast_hash

# 2^14 registers give a standard error of 0.8% with 16 kB per sketch.
REGISTER_BITS = 14
# Approximate limit on the sketches merged by one task, regardless of the table's file count.
SKETCHES_PER_MERGE = 2_000


def distinct_sketch(*values: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch of a value or tuple of values."""
    return f"hll_sketch_agg({fast_hash(*values)}, {REGISTER_BITS})"


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to few enough partitions for one task to merge all per-partition sketches."""
    return df.coalesce(
        max(SKETCHES_PER_MERGE, df.sparkSession.sparkContext.defaultParallelism)
    )
