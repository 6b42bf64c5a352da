"""Diagnostics for rows dropped between the logs and the datasets, and parameter sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timezone
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.hours import HOUR, HourWindow, Run, hour_literal
from feedforge.operators import asof, labels
from feedforge.operators.labels import DEFAULT_RULE, LabelRule
from feedforge.operators.snapshots import (
    FEATURE_EXPRESSIONS,
    FIRST_DEFECT_SQL,
    IS_VALID,
    get_latest_per_key,
    drop_null_keys,
)
from feedforge.operators.totals import aggregate_with_zero_fill
from feedforge.schemas import PAIR_COLUMNS

_SNAPSHOT_KEY = (*PAIR_COLUMNS, "feature_ts", "snapshot_id")


def compute_funnel(
    actions: DataFrame, snapshots: DataFrame, run: Run, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Count the rows remaining after each stage of building each split's dataset."""
    splits = list(run.splits)
    windows = list(run.splits.values())
    actions = HourWindow.spanning(windows).select(actions)
    memberships_sql = ", ".join(
        f"IF({w.condition}, '{s}', NULL)" for s, w in run.splits.items()
    )
    per_row = actions.selectExpr(
        f"explode(array({memberships_sql})) AS split", f"{rule.can_label} AS labelled"
    ).filter("split IS NOT NULL")

    winners = labels.select_winners_by_window(
        labels.label_actions(actions, rule), windows, rule
    )
    snapshot_validity = run.snapshots.select(snapshots).selectExpr(
        *_SNAPSHOT_KEY, f"{IS_VALID} AS valid", "user_info.user_id AS payload_user"
    )
    split = expr(f"array({', '.join(map(repr, splits))})[window_index] AS split")
    per_user = (
        asof.asof_join_winners(winners, snapshot_validity, keep_unmatched=True)
        .groupBy(split, "payload_user")
        .agg(
            expr("count(*) AS pairs"),
            expr("count(feature_ts) AS matched"),
            expr("count_if(valid) AS valid"),
            expr("count_if(valid AND label = 1) AS engaged"),
        )
    )
    return aggregate_with_zero_fill(
        per_row.unionByName(per_user, allowMissingColumns=True),
        "split STRING",
        splits,
        action_rows="count(labelled)",
        labelled_rows="count_if(labelled)",
        pairs="sum(pairs)",
        matched_pairs="sum(matched)",
        valid_pairs="sum(valid)",
        examples="sum(IF(split != 'train' OR engaged > 0, valid, 0))",
        positives="sum(engaged)",
    )


def find_dropped_pairs(
    actions: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Return the winning actions that produce no example, with the first applicable `reason`."""
    winners = labels.compute_pair_labels(actions, rule)
    snapshot_defects = snapshots.selectExpr(
        *_SNAPSHOT_KEY, f"{FIRST_DEFECT_SQL} AS defect"
    )
    reason_sql = """CASE
        WHEN NOT has_snapshots THEN 'no_snapshot'
        WHEN feature_ts IS NULL THEN 'no_earlier_snapshot'
        ELSE defect
    END"""
    return (
        asof.asof_join_winners(winners, snapshot_defects, keep_unmatched=True)
        .selectExpr(*winners.columns, f"{reason_sql} AS reason", "snapshot_id")
        .filter("reason IS NOT NULL")
    )


def measure_snapshot_staleness(
    actions: DataFrame,
    snapshots: DataFrame,
    age_bounds: Sequence[int],
    rule: LabelRule = DEFAULT_RULE,
) -> DataFrame:
    """Count pairs and positives, bucketed by snapshot age in seconds at the time of the action.

    `age_bounds` are the buckets' ascending lower bounds. Smaller ages fall into the first bucket.
    """
    winners = labels.compute_pair_labels(actions, rule)
    matched = asof.asof_join_winners(winners, snapshots.select(*_SNAPSHOT_KEY))
    age_sql = "double(event_ts) - feature_ts"
    bucket_cases = " ".join(
        f"WHEN {age_sql} < {upper} THEN {lower}"
        for lower, upper in pairwise(age_bounds)
    )
    return aggregate_with_zero_fill(
        matched.selectExpr(
            "label", f"CASE {bucket_cases} ELSE {age_bounds[-1]} END AS min_age_seconds"
        ),
        "min_age_seconds INT",
        age_bounds,
        pairs="count(*)",
        positives="count_if(label = 1)",
    )


def measure_feature_leakage(
    actions: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Measure per label the leakage from using each pair's latest snapshot, not its as-of match.

    `leaky_pairs` have a snapshot from the same second as the action or later. If their
    `mean_like_gain` differs between labels, the like count would leak the label.
    """
    likes = snapshots.selectExpr(
        *_SNAPSHOT_KEY, f"double({FEATURE_EXPRESSIONS['like_num']}) AS likes"
    )
    latest = get_latest_per_key(drop_null_keys(likes), PAIR_COLUMNS).selectExpr(
        *PAIR_COLUMNS, "feature_ts AS latest_ts", "likes AS latest_likes"
    )
    is_leaky = "latest_ts >= event_ts"
    return (
        asof.asof_join_winners(labels.compute_pair_labels(actions, rule), likes)
        .join(latest, list(PAIR_COLUMNS))
        .groupBy("label")
        .agg(
            expr("count(*) AS pairs"),
            expr(f"count_if({is_leaky}) AS leaky_pairs"),
            expr(
                f"avg(latest_likes - likes) FILTER (WHERE {is_leaky}) AS mean_like_gain"
            ),
        )
    )


def sweep_lookback_hours(
    actions: DataFrame,
    snapshots: DataFrame,
    run: Run,
    extra_hours: Sequence[int],
    rule: LabelRule = DEFAULT_RULE,
) -> DataFrame:
    """Count training pair matches with the snapshot lookback extended by each of `extra_hours`."""
    starts = {extra: run.snapshots.first - extra * HOUR for extra in extra_hours}
    lookbacks_sql = ", ".join(
        f"struct({extra} AS extra_hours, {hour_literal(start)} AS since)"
        for extra, start in starts.items()
    )
    winners = labels.compute_pair_labels(run.train.select(actions), rule)
    winners = winners.selectExpr("*", f"inline(array({lookbacks_sql}))")
    lookback_snapshots = HourWindow(min(starts.values()), run.snapshots.last).select(
        snapshots
    )
    snapshot_validity = lookback_snapshots.selectExpr(
        *_SNAPSHOT_KEY, "log_hour", f"{IS_VALID} AS valid"
    )
    return aggregate_with_zero_fill(
        asof.asof_join_winners(
            winners, snapshot_validity, visible="log_hour >= since", keep_unmatched=True
        ),
        "extra_hours INT",
        extra_hours,
        pairs="count(*)",
        matched_pairs="count(feature_ts)",
        valid_pairs="count_if(valid)",
        positives="count_if(valid AND label = 1)",
    )


def sweep_completion_thresholds(
    actions: DataFrame, pcts: Sequence[int], rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Count positive rows, pairs and users at each play completion percentage in `pcts`.

    Each threshold gets its own columns, so the actions are read and shuffled once for all of them.
    """
    rules = {f"at_{pct}": replace(rule, completion=pct / 100) for pct in pcts}
    per_pair = (
        actions.filter(rule.can_label)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("count(*) AS labelled"),
            *(
                expr(f"sum({variant.label}) AS rows_{suffix}")
                for suffix, variant in rules.items()
            ),
        )
    )
    per_user = per_pair.groupBy("user_id").agg(
        expr("sum(labelled) AS labelled"),
        expr("count(*) AS pairs"),
        *(expr(f"sum(rows_{suffix}) AS rows_{suffix}") for suffix in rules),
        *(expr(f"count_if(rows_{suffix} > 0) AS pairs_{suffix}") for suffix in rules),
    )
    report_sql = ", ".join(
        f"""struct(
            {pct} AS threshold_pct,
            coalesce(sum(labelled), 0) AS labelled_rows,
            coalesce(sum(rows_{suffix}), 0) AS positive_rows,
            coalesce(sum(pairs), 0) AS pairs,
            coalesce(sum(pairs_{suffix}), 0) AS positive_pairs,
            count_if(pairs_{suffix} > 0) AS positive_users)"""
        for pct, suffix in zip(pcts, rules, strict=True)
    )
    return per_user.selectExpr(f"array({report_sql}) AS report").selectExpr(
        "inline(report)"
    )


def find_late_label_flips(
    actions: DataFrame, window: HourWindow, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Find pairs that are negative in the window but have a positive action in a later log hour.

    `arrived_late` indicates that the action's event time is before the end of the window, meaning
    the label was already wrong when it was computed.
    """
    actions_since_start = actions.filter(f"log_hour >= {hour_literal(window.first)}")
    is_after_window = f"log_hour > {hour_literal(window.last)}"
    window_end = int((window.last + HOUR).replace(tzinfo=timezone.utc).timestamp())
    return (
        labels.label_actions(actions_since_start, rule)
        .filter(f"NOT {is_after_window} OR label = 1")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr(f"max(label) FILTER (WHERE NOT {is_after_window}) AS window_label"),
            expr(
                f"min(event_ts) FILTER (WHERE {is_after_window}) AS first_positive_ts"
            ),
            expr(
                f"min(log_hour) FILTER (WHERE {is_after_window}) AS first_positive_hour"
            ),
        )
        .filter("window_label = 0 AND first_positive_ts IS NOT NULL")
        .selectExpr(
            "* EXCEPT (window_label)",
            f"first_positive_ts < {window_end} AS arrived_late",
        )
    )
