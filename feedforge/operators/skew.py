"""Skew-resistant joins and shuffles for data where one key, such as a crawler's, has most rows.

Sampling only affects how rows are distributed across tasks. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SALT_COLUMN = "_salt"
SAMPLE_FRACTION = 0.01
# Keys with no more sampled rows than this are too small to cause skew, whatever their share.
MIN_SAMPLED_ROWS = 20
# Each split of a hot key is 1/SPLITS_PER_TASK of a task's rows, so splits hash evenly across tasks.
SPLITS_PER_TASK = 4
MAX_BROADCAST_BYTES = 128 * 2**20
# Per-row overhead in a broadcast table, excluding the column values.
BROADCAST_ROW_BYTES = 96


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task, each with its number of salts in `_ways`.

    A hot key has more rows than fit in one split, so there are fewer hot keys than
    `SPLITS_PER_TASK` times the shuffle partitions, and their table is always safe to broadcast.
    """

    keys: list[str]
    table: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        spark, keys = df.sparkSession, list(keys)
        num_splits = SPLITS_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        sample = df.select(*keys).dropna().sample(SAMPLE_FRACTION, seed=0)
        key_counts_df = sample.groupBy(*keys).count()
        hot_keys = (
            key_counts_df.filter(f"count > {MIN_SAMPLED_ROWS}")
            .withColumn("_total", key_counts_df.selectExpr("sum(count)").scalar())
            .selectExpr(*keys, f"int(ceil(count / _total * {num_splits})) AS _ways")
            .filter("_ways > 1")
            .toArrow()
        )
        return cls(
            keys, broadcast(spark.createDataFrame(hot_keys)) if len(hot_keys) else None
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def scatter(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Add a salt column that spreads each hot key over its salts. Other rows get salt 0.

        The salt is derived from `row_id` if given, otherwise from the input partition ID. Neither
        depends on row order, so a retried task assigns every row the same salt.
        """
        salt_source = f"xxhash64({row_id})" if row_id else "spark_partition_id()"
        return self._with_salt(
            df, f"CAST(pmod({salt_source}, coalesce(_ways, 1)) AS INT)"
        )

    def join(
        self,
        skewed_df: DataFrame,
        few: DataFrame,
        how: str = "inner",
        row_id: str | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Join after salting the hot keys in `skewed_df` and replicating them in `few` per salt.

        The join runs in `partitions` tasks, if given.
        """
        join_keys = self.keys
        if self:
            skewed_df = self.scatter(skewed_df, row_id)
            join_keys = [*join_keys, SALT_COLUMN]
            few = self._with_salt(few, "explode(sequence(0, coalesce(_ways, 1) - 1))")
        if partitions:
            skewed_df = skewed_df.repartition(partitions, *join_keys)
        return skewed_df.join(few, join_keys, how).drop(SALT_COLUMN)

    def union(
        self, skewed_df: DataFrame, few: DataFrame, row_id: str | None = None
    ) -> DataFrame:
        """Union both sides for a window by key, salting them as in `join` if any key is hot."""
        if self:
            skewed_df = self.scatter(skewed_df, row_id)
            few = self._with_salt(few, "explode(sequence(0, coalesce(_ways, 1) - 1))")
        return skewed_df.unionByName(few, allowMissingColumns=True)

    def only(self, df: DataFrame) -> DataFrame:
        return df.join(self.table, self.keys, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return df.join(self.table, self.keys, "left_anti")

    def _with_salt(self, df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(self.table, self.keys, "left")
        return joined_df.selectExpr(*df.columns, f"{salt_sql} AS {SALT_COLUMN}")


def salted_join(
    skewed_df: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join `skewed_df` to `few`, which has only a few rows per key, salting the hot keys.

    `skewed_df` is sampled first, so it should be a table or cached. In a right join, a row of `few`
    may also appear as unmatched even though it has matches; aggregate such a join afterwards.
    Adaptive query execution (AQE) is not a substitute: it skips skew join optimization when an
    adjacent aggregation shares the join's partitioning.
    """
    return HotKeys.find(skewed_df, keys).join(skewed_df, few, how, row_id, partitions)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    max_lookup_bytes: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left join to a lookup table, using a broadcast join if it is small and salting otherwise.

    `max_lookup_bytes` is an upper bound on the table's size. `sample` is an optional, cheaper
    source of the join keys in `df`, used to detect hot keys.
    """
    if max_lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), keys, "left")
    return HotKeys.find(df if sample is None else sample, keys).join(
        df, lookup_df, "left"
    )
