"""Maintenance jobs for raw log files."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedforge.functions.times import day_text, hour_text, hours_since_epoch
from feedforge.hours import HourWindow, format_hour
from feedforge.runtime import (
    cached,
    get_shuffle_partitions,
    dataframe_from_rows,
    materialize,
)
from feedforge.sources.log_files import find_log_files, hourly_path, read_log_files
from feedforge.sources.outputs import OutputFolder

SHARDS_PER_HOUR = 20
LINES_TABLE = "lines"


def compute_hourly_coverage(
    spark: SparkSession, roots: Mapping[str, str], window: HourWindow
) -> DataFrame:
    """Return the file path, line count and missing flag for each log and hour in the window."""

    def count_lines_per_hour(name: str) -> DataFrame:
        files = find_log_files(spark, roots[name], name, window.hours)
        hourly_counts = (
            read_log_files(spark, files, partitions=0).groupBy("log_hour").count()
        )
        return hourly_counts.selectExpr(
            f"'{name}' AS log_name", f"{hour_text()} AS hour_text", "count"
        )

    expected_hours = dataframe_from_rows(
        spark,
        (
            (name, format_hour(h), hourly_path(name, h))
            for name in roots
            for h in window.hours
        ),
        "log_name STRING, hour_text STRING, path STRING",
    )
    line_counts = reduce(DataFrame.union, map(count_lines_per_hour, roots))
    return expected_hours.join(
        line_counts, ["log_name", "hour_text"], "left"
    ).selectExpr(
        *expected_hours.columns,
        "coalesce(count, 0) AS line_count",
        "count IS NULL AS missing",
    )


def rebalance_log(lines: DataFrame, output: str) -> DataFrame:
    """Publish each hour as evenly sized gzip files and return the lines with a `shard` column.

    Any job can then read `<output>/lines` as a log root. Each shard is a contiguous range of
    lines, so line order is preserved. Partitions for hours absent from `lines` are left unchanged.
    """
    percentiles = ", ".join(
        f"{n}D / {SHARDS_PER_HOUR}" for n in range(1, SHARDS_PER_HOUR)
    )
    num_hour_buckets = math.ceil(
        get_shuffle_partitions(lines.sparkSession) / SHARDS_PER_HOUR
    )
    with cached(lines), OutputFolder(lines.sparkSession, output).publish() as draft:
        # Offset IDs from each hour's first line so they stay exact as doubles in the quantile sketch.
        first_ids = lines.groupBy("log_hour").agg(expr("min(line_id) AS first_id"))
        with_first_id = lines.join(materialize(first_ids, "first-lines"), "log_hour")
        bounds_expr = expr(
            f"percentile_approx(line_id - first_id, array({percentiles})) AS cuts"
        )
        shard_bounds = materialize(
            with_first_id.groupBy("log_hour", "first_id").agg(bounds_expr), "cuts"
        )
        shard_expr = "size(filter(cuts, cut -> cut < line_id - first_id)) AS shard"
        sharded = lines.join(shard_bounds, "log_hour").selectExpr(
            *lines.columns, shard_expr
        )
        # Each task writes one shard for a bucket of hours, and file names follow the partition IDs.
        partition_id = expr(
            f"int(pmod({hours_since_epoch()}, {num_hour_buckets}) * {SHARDS_PER_HOUR} + shard)"
        )
        sorted_lines = (
            sharded.repartitionById(num_hour_buckets * SHARDS_PER_HOUR, partition_id)
            .selectExpr(
                "line_id", "line", f"{day_text()} AS dt", f"{hour_text()} AS hour"
            )
            .sortWithinPartitions("dt", "hour", "line_id")
        )
        draft.replace_partitions(
            LINES_TABLE,
            sorted_lines.drop("line_id"),
            "hour",
            ["dt", "hour"],
            as_text=True,
        )
    return sharded
