"""Incrementally slide a stored train set to a new window, rebuilding only the affected pairs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from feedforge.hours import HourWindow, Run, format_hour, hour_literal, parse_hour
from feedforge.operators import examples
from feedforge.operators.examples import ACTION_PAIR
from feedforge.operators.labels import DEFAULT_RULE, LabelRule
from feedforge.operators.skew import salted_join
from feedforge.runtime import materialize
from feedforge.schemas import PAIR_COLUMNS
from feedforge.sources.outputs import (
    DraftVersion,
    OutputFolder,
    Version,
    list_partition_names,
)

TRAIN, CHANGES = "train", "changes"
# All examples in the window, including users with no positive label, who may get one later.
_CANDIDATES_TABLE = "candidates"


def update_train_set(
    actions: DataFrame,
    snapshots: DataFrame,
    output: str,
    run: Run,
    rule: LabelRule = DEFAULT_RULE,
) -> Version:
    """Update the stored `train` table, keyed by user-item pair, to match the train set of `run`.

    Only pairs from hours that entered the window, left it or gained rows are rebuilt, and only
    their users are rechecked for a positive label. Inserts, updates and deletes are published as
    a `changes` table for consumers that maintain a replica. The first run inserts all rows.
    """
    with OutputFolder(actions.sparkSession, output).publish(run=str(run)) as draft:
        logs = [run.train.select(actions), run.snapshots.select(snapshots)]
        hourly_counts = list(map(_count_rows_per_hour, logs))
        affected_pairs = None
        if draft.notes.get("rule") == repr(rule):
            affected_pairs = _find_affected_pairs(
                [actions, snapshots], draft.notes["rows_per_hour"], hourly_counts
            )
        if affected_pairs is not None:
            logs = [
                salted_join(log, affected_pairs, PAIR_COLUMNS, "left_semi")
                for log in logs
            ]
        rebuilt_df = examples.run_examples(*logs, [run], rule).filter("split = 'train'")
        users = _replace_candidates(
            draft,
            materialize(rebuilt_df.drop("test_hour", "split"), "built"),
            affected_pairs,
        )
        _recompute_train_rows(draft, users)
        draft.notes.update(rule=repr(rule), rows_per_hour=hourly_counts)
    return draft


def _count_rows_per_hour(log: DataFrame) -> dict[str, int]:
    return {
        format_hour(hour): count
        for hour, count in log.groupBy("log_hour").count().collect()
    }


def _filter_by_hours(log: DataFrame, hours: Iterable[str]) -> DataFrame:
    sorted_hours = sorted(map(parse_hour, hours))
    if not sorted_hours:
        return log.limit(0)
    hour_literals = ", ".join(map(hour_literal, sorted_hours))
    return (
        HourWindow(sorted_hours[0], sorted_hours[-1])
        .select(log)
        .filter(f"log_hour IN ({hour_literals})")
    )


def _find_affected_pairs(
    logs: list[DataFrame], old_counts: list[dict], new_counts: list[dict]
) -> DataFrame | None:
    """Return the pairs in changed hours, or None if rows were deleted and any pair may be affected."""
    affected = []
    for log, old, new in zip(logs, old_counts, new_counts):
        current_counts = new | _count_rows_per_hour(
            _filter_by_hours(log, old.keys() - new.keys())
        )
        if any(current_counts.get(hour, 0) < count for hour, count in old.items()):
            return None
        affected.append(
            _filter_by_hours(log, dict(old.items() ^ new.items())).select(*PAIR_COLUMNS)
        )
    return materialize(reduce(DataFrame.union, affected).distinct(), "touched-pairs")


def _replace_candidates(
    draft: DraftVersion, rebuilt_df: DataFrame, pairs: DataFrame | None
) -> DataFrame:
    """Replace the candidates for `pairs` (all if None) and return the users in the old or new rows."""
    draft.declare(_CANDIDATES_TABLE, rebuilt_df)
    bucket = draft.bucket_of(_CANDIDATES_TABLE, ACTION_PAIR)
    key_cols = list(ACTION_PAIR)
    keys = (
        draft.read(_CANDIDATES_TABLE).unionByName(rebuilt_df).select(key_cols)
        if pairs is None
        else pairs
    )
    keys = keys.toDF(*key_cols)
    stale_df = draft.read(_CANDIDATES_TABLE, list_partition_names(keys, bucket)).join(
        keys, key_cols, "left_semi"
    )
    draft.rewrite(
        _CANDIDATES_TABLE,
        keys,
        bucket,
        lambda df: df.join(keys, key_cols, "left_anti").unionByName(rebuilt_df),
    )
    return materialize(
        stale_df.unionByName(rebuilt_df).select("user_id").distinct(), "touched-users"
    )


def _recompute_train_rows(draft: DraftVersion, users: DataFrame) -> None:
    candidates = draft.read(_CANDIDATES_TABLE)
    join_key = ["user_id"]
    draft.declare(TRAIN, candidates)
    engaged_users = (
        candidates.filter("label = 1")
        .select(join_key)
        .distinct()
        .join(users, join_key, "left_semi")
    )
    old_df = salted_join(draft.read(TRAIN), users, join_key, "left_semi", "snapshot_id")
    new_df = salted_join(
        candidates, engaged_users, join_key, "left_semi", "snapshot_id"
    )
    draft.replace(CHANGES, examples.changes_between(old_df, new_df))
    changes = draft.read(CHANGES)
    bucket = draft.bucket_of(TRAIN, ACTION_PAIR)
    draft.rewrite(
        TRAIN, changes, bucket, lambda df: examples.apply_changes(df, changes)
    )
