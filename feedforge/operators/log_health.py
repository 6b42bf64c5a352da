"""Data quality metrics for parsed logs: defects, arrival delay, heavy hitters and cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.functions.hashing import concat_key
from feedforge.functions.sketches import distinct_sketch, limit_sketch_partitions
from feedforge.functions.times import hours_since_epoch, whole_hours
from feedforge.operators.snapshots import DEFECT_CONDITIONS, IS_VALID
from feedforge.schemas import PAIR_COLUMNS

KEY_COLUMNS_BY_KIND = {"user": ("user_id",), "item": ("item_id",), "pair": PAIR_COLUMNS}


def count_snapshot_defects(snapshots: DataFrame) -> DataFrame:
    """Count the snapshots with each defect per log hour. A snapshot may have several defects."""
    checks = {
        "no_key": "user_id IS NULL OR item_id IS NULL OR feature_ts IS NULL",
        "no_recording": DEFECT_CONDITIONS["no_recording"],
        "no_song_info": DEFECT_CONDITIONS["no_song_info"],
        "no_payload_id": f"{DEFECT_CONDITIONS['no_user_id']} OR {DEFECT_CONDITIONS['no_item_id']}",
        "id_mismatch": (
            "nullif(user_info.user_id, 0) != user_id OR nullif(item_info.sm_id, 0) != item_id"
        ),
        "valid": IS_VALID,
    }
    counts = [
        expr(f"count_if({condition}) AS {name}") for name, condition in checks.items()
    ]
    return snapshots.groupBy("log_hour").agg(expr("count(*) AS snapshots"), *counts)


def measure_arrival_delay(
    logs: Mapping[str, tuple[DataFrame, str]], max_delay_hours: int = 25
) -> DataFrame:
    """Compute the distribution of the delay in hours between event time and log hour.

    `logs` maps each log name to its DataFrame and timestamp column. Negative delays (clock skew)
    are clamped to -1, and long delays are capped at `max_delay_hours`.
    """

    def compute_delays(name: str, df: DataFrame, time_column: str) -> DataFrame:
        delay_sql = f"least(greatest({hours_since_epoch()} - {whole_hours(time_column)}, -1), {max_delay_hours})"
        timestamped = df.filter(f"{time_column} IS NOT NULL")
        return timestamped.selectExpr(
            f"'{name}' AS log_name", f"CAST({delay_sql} AS INT) AS hours_late"
        )

    delays = reduce(
        DataFrame.union, (compute_delays(name, *log) for name, log in logs.items())
    )
    counts = delays.groupBy("log_name", "hours_late").agg(expr("count(*) AS row_count"))
    running_total = "sum(row_count) OVER (PARTITION BY log_name ORDER BY hours_late)"
    total = "sum(row_count) OVER (PARTITION BY log_name)"
    return counts.selectExpr("*", f"{running_total} / {total} AS cumulative_share")


def find_heavy_hitters(actions: DataFrame, min_share: float, error: float) -> DataFrame:
    """Find users, items and pairs that account for at least `min_share` of rows with non-null keys.

    Spark's frequent-items sketch counts them in one pass, so the long tail is never shuffled.
    Estimates are off by less than `error` as a fraction of all rows, and keys up to `2 * error`
    below `min_share` may also be reported.
    """
    top_k = math.ceil(1 / (min_share - error))
    max_items_tracked = math.ceil(4 / error)
    sketches = []
    for kind, keys in KEY_COLUMNS_BY_KIND.items():
        non_null_filter = (
            f"FILTER (WHERE {' AND '.join(f'{name} IS NOT NULL' for name in keys)})"
        )
        top_k_sql = f"approx_top_k({concat_key(*keys)}, {top_k}, {max_items_tracked}) {non_null_filter} AS frequent"
        sketches.append(
            f"struct('{kind}' AS kind, count(*) {non_null_filter} AS total_rows, {top_k_sql})"
        )
    return (
        limit_sketch_partitions(actions)
        .selectExpr(f"array({', '.join(sketches)}) AS kinds")
        .selectExpr("inline(kinds)")
        .selectExpr("kind", "total_rows", "inline(frequent)")
        .filter(f"count >= total_rows * {min_share - error}D")
        .selectExpr("kind", "item AS key_text", "total_rows", "count AS rows_estimate")
    )


def estimate_window_cardinality(actions: DataFrame, hours: int) -> DataFrame:
    """Count rows and estimate distinct users, items and pairs over a trailing window of `hours`.

    A window ends at each non-empty log hour, inclusive. Each hour is sketched once, and windows
    merge the hourly sketches instead of rescanning rows.
    """
    hourly_sketches = (
        actions.dropna(subset=list(PAIR_COLUMNS))
        .groupBy("log_hour")
        .agg(
            expr("count(*) AS action_rows"),
            *(
                expr(f"{distinct_sketch(*keys)} AS {kind}s")
                for kind, keys in KEY_COLUMNS_BY_KIND.items()
            ),
        )
    )
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({kind}s)) AS {kind}s_estimate")
        for kind in KEY_COLUMNS_BY_KIND
    ]
    return (
        hourly_sketches.selectExpr("*", f"explode(sequence(0, {hours - 1})) AS age")
        .groupBy(expr("log_hour + make_dt_interval(0, age) AS log_hour"))
        .agg(
            expr("min(age) AS age"), expr("sum(action_rows) AS action_rows"), *estimates
        )
        .filter("age = 0")
        .drop("age")
    )
