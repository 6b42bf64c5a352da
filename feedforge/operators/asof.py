"""Point-in-time joins that match each action to its pair's latest strictly earlier snapshot.

A snapshot from the same second or later could already reflect the action and leak the label.
Timestamp ties are broken by `snapshot_id`. The two sides of a join must not share any column names
other than the user-item join key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.hours import HourWindow, hour_literal
from feedforge.operators.labels import PRECEDENCE_TIERS
from feedforge.operators.skew import SALT_COLUMN, HotKeys, salted_join
from feedforge.operators.snapshots import drop_null_keys
from feedforge.runtime import checkpoint
from feedforge.schemas import PAIR_COLUMNS

# A hot pair's history is split into time slices of this length, which are processed in parallel.
SLICE_SECONDS = 600
# Number of windows encoded in one bitmask (a page). Additional windows use additional pages.
WINDOWS_PER_PAGE = 62

_SNAPSHOT_ORDER = ("feature_ts", "snapshot_id")
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _snapshot_struct_sql(snapshots: DataFrame) -> str:
    """Return SQL for a snapshot struct, so snapshots' fields never mix. The latest sorts highest."""
    payload_columns = [
        name
        for name in snapshots.columns
        if name not in (*PAIR_COLUMNS, *_SNAPSHOT_ORDER)
    ]
    return f"struct({', '.join([*_SNAPSHOT_ORDER, *payload_columns])})"


def asof_join_winners(
    winners: DataFrame,
    snapshots: DataFrame,
    visible: str = "true",
    keep_unmatched: bool = False,
) -> DataFrame:
    """As-of join a few distinct actions per pair, such as one winning action per window.

    `visible` is a SQL predicate over both sides that restricts which snapshots an action can match.
    With `keep_unmatched`, all actions are retained and `has_snapshots` indicates whether the pair
    has any snapshots.
    """
    how = "right" if keep_unmatched else "inner"
    candidates = salted_join(
        drop_null_keys(snapshots), winners, PAIR_COLUMNS, how, row_id="snapshot_id"
    )
    is_eligible = f"feature_ts < event_ts AND ({visible})"
    latest_sql = f"max({_snapshot_struct_sql(snapshots)})"
    if keep_unmatched:
        joined = candidates.groupBy(*winners.columns).agg(
            expr(f"{latest_sql} FILTER (WHERE {is_eligible}) AS snapshot"),
            expr("count(feature_ts) > 0 AS has_snapshots"),
        )
    else:
        joined = (
            candidates.filter(is_eligible)
            .groupBy(*winners.columns)
            .agg(expr(f"{latest_sql} AS snapshot"))
        )
    return joined.select("*", "snapshot.*").drop("snapshot")


def window_masks_sql(conditions: Sequence[str]) -> str:
    """Return SQL for an array with one bitmask per page, given one condition per window."""
    page_masks = (
        " | ".join(
            f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(page)
        )
        for page in batched(conditions, WINDOWS_PER_PAGE)
    )
    return f"array({', '.join(page_masks)})"


def _with_window_masks(df: DataFrame, windows: Sequence[HourWindow]) -> DataFrame:
    """Explode each row by `page`, adding a bitmask of the `windows` that contain its `log_hour`.

    The mask is the intersection of the windows that have started and those that have not ended,
    both looked up by hour. One comparison per window would generate a method too large for the JVM
    to compile.
    """
    span = HourWindow.spanning(windows)
    hours_since_start = (
        f"int((log_hour - {hour_literal(span.first)}) DIV INTERVAL 1 HOUR)"
    )
    hours_until_end = f"int(({hour_literal(span.last)} - log_hour) DIV INTERVAL 1 HOUR)"

    def mask_literal(bits: Iterable[bool]) -> str:
        return f"{sum(bit << position for position, bit in enumerate(bits))}L"

    def page_mask_sql(page: Sequence[HourWindow]) -> str:
        started = ", ".join(
            mask_literal(w.first <= hour for w in page) for hour in span.hours
        )
        not_ended = ", ".join(
            mask_literal(w.last >= hour for w in page) for hour in reversed(span.hours)
        )
        return f"get(array({started}), {hours_since_start}) & get(array({not_ended}), {hours_until_end})"

    page_masks = ", ".join(map(page_mask_sql, batched(windows, WINDOWS_PER_PAGE)))
    return (
        df.filter(span.condition)
        .selectExpr("*", f"posexplode(array({page_masks})) AS (page, windows)")
        .filter("windows != 0")
    )


def asof_join_windows(
    hourly_winners: DataFrame,
    snapshots: DataFrame,
    windows: Sequence[HourWindow],
    visible: Sequence[HourWindow],
) -> DataFrame:
    """As-of join each pair's winning action in each of the `windows`, given `hourly_winners`.

    `visible` gives the snapshot hours each window can match. A snapshot is emitted once per `page`
    and `label` with a bitmask of its matching `windows`, rather than duplicated per window. Both
    sides are sorted together, and each additional window adds only one bit per row.
    """
    snapshots = drop_null_keys(snapshots)
    payload_columns = [
        name
        for name in snapshots.columns
        if name not in (*PAIR_COLUMNS, *_SNAPSHOT_ORDER)
    ]
    tiebreakers = ", ".join(
        f"{name} DESC" for name in ("snapshot_id", *payload_columns)
    )
    # Snapshots have a null `tier` and sort before same-second actions, which keeps the join strict.
    latest_first = f"feature_ts DESC, tier NULLS FIRST, {tiebreakers}"

    def mask_union_sql(
        condition: str, keys: Sequence[str], frame: str = _PRECEDING_ROWS_FRAME
    ) -> str:
        window_spec = (
            f"PARTITION BY {', '.join(keys)}, page ORDER BY {latest_first} {frame}"
        )
        return f"coalesce(bit_or(IF({condition}, windows, 0)) OVER ({window_spec}), 0)"

    def keep_latest_per_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        remaining_mask = expr(f"windows & ~{mask_union_sql('true', keys)}")
        return df.withColumn("windows", remaining_mask).filter("windows != 0")

    hot_keys = HotKeys.find(snapshots, PAIR_COLUMNS)
    keys = [*PAIR_COLUMNS, SALT_COLUMN] if hot_keys else PAIR_COLUMNS
    actions = _with_window_masks(hourly_winners, windows).selectExpr(
        *PAIR_COLUMNS, "event_ts AS feature_ts", "tier", "label", "page", "windows"
    )
    # A window's winner is later than a snapshot if any action in the window's lowest tier is.
    later_winner_mask = " | ".join(
        f"({mask_union_sql(f'tier = {n}', keys)} & ~{mask_union_sql(f'tier < {n}', keys, _ALL_ROWS_FRAME)})"
        for n in PRECEDENCE_TIERS
    )
    masks = {
        "windows": expr(f"windows & ({later_winner_mask})"),
        "positive": expr(mask_union_sql("label = 1", keys, _ALL_ROWS_FRAME)),
    }
    candidates = (
        hot_keys.union(
            _with_window_masks(snapshots, visible), actions, row_id="snapshot_id"
        )
        .withColumns(masks)
        .filter("tier IS NULL AND windows != 0")
    )
    if hot_keys:
        candidates = keep_latest_per_window(candidates, keys)
    explode_by_label = (
        "posexplode(array(windows & ~positive, windows & positive)) AS (label, windows)"
    )
    matched = keep_latest_per_window(candidates, PAIR_COLUMNS).selectExpr(
        *snapshots.columns, "page", explode_by_label
    )
    return matched.filter("windows != 0")


def asof_join_all_actions(actions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner as-of join any number of actions and snapshots per pair.

    Cost scales with the sum of the two sides' sizes, never their product.
    """
    actions = actions.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL"
    )
    history = drop_null_keys(snapshots).selectExpr(
        *PAIR_COLUMNS,
        "feature_ts AS event_ts",
        f"{_snapshot_struct_sql(snapshots)} AS snapshot",
    )
    hot_keys = HotKeys.find(
        actions.select(*PAIR_COLUMNS).union(history.select(*PAIR_COLUMNS)), PAIR_COLUMNS
    )
    if hot_keys:
        non_skewed = _forward_fill_snapshots(
            hot_keys.without(actions), hot_keys.without(history)
        )
        skewed_inputs = (checkpoint(hot_keys.only(side)) for side in (actions, history))
        joined = non_skewed.unionByName(_asof_join_by_time_slice(*skewed_inputs))
    else:
        joined = _forward_fill_snapshots(actions, history)
    return joined.filter("snapshot IS NOT NULL").select(*actions.columns, "snapshot.*")


def _forward_fill_snapshots(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Sort each pair's actions and snapshots together and forward-fill the latest snapshot."""
    combined = actions.unionByName(history, allowMissingColumns=True)
    # Actions have a null `_tie` and sort before same-second snapshots, which keeps the join strict.
    window_spec = f"PARTITION BY user_id, item_id ORDER BY event_ts, _tie NULLS FIRST {_PRECEDING_ROWS_FRAME}"
    return (
        combined.selectExpr("*", "snapshot.snapshot_id AS _tie")
        .selectExpr(
            *actions.columns,
            "_tie",
            f"last(snapshot, true) OVER ({window_spec}) AS snapshot",
        )
        .filter("_tie IS NULL")
        .drop("_tie")
    )


def _asof_join_by_time_slice(actions: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join pairs that are too large for a single task.

    Both sides are aggregated to one row per pair and second. Each second matches the latest earlier
    snapshot in its time slice, falling back to the one carried forward from earlier slices. Actions
    are then joined to this lookup table by pair and second.
    """
    second_keys = [*PAIR_COLUMNS, "event_ts"]
    slice_keys = [*PAIR_COLUMNS, "slice"]
    latest_snapshot = expr("max(snapshot) AS snapshot")
    per_second = (
        history.unionByName(actions.select(*second_keys), allowMissingColumns=True)
        .groupBy(*second_keys)
        .agg(latest_snapshot)
        .selectExpr("*", f"event_ts DIV {SLICE_SECONDS} AS slice")
    )
    within_slice = f"PARTITION BY user_id, item_id, slice ORDER BY event_ts {_PRECEDING_ROWS_FRAME}"
    across_slices = (
        f"PARTITION BY user_id, item_id ORDER BY slice {_PRECEDING_ROWS_FRAME}"
    )
    carried_forward = (
        per_second.groupBy(*slice_keys)
        .agg(latest_snapshot)
        .selectExpr(
            *slice_keys, f"last(snapshot, true) OVER ({across_slices}) AS inherited"
        )
    )
    snapshot_lookup = (
        per_second.selectExpr(
            *second_keys,
            "slice",
            f"last(snapshot, true) OVER ({within_slice}) AS nearby",
        )
        .join(carried_forward, slice_keys)
        .selectExpr(*second_keys, "coalesce(nearby, inherited) AS snapshot")
    )
    return salted_join(actions, snapshot_lookup, second_keys)
