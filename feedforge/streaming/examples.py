"""Build point-in-time examples from an action stream and a snapshot stream.

Each log hour is treated like a test hour. Event timestamps are too unreliable for a watermark, so
progress is tracked in log hours: an hour can be built once both streams have advanced past it.
If late data arrives for an hour, it is rebuilt and its partition is overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from feedforge.functions.times import hour_text
from feedforge.hours import HOUR, TEST_HOURS, TRAIN_HOURS, format_hour, parse_hour
from feedforge.operators import examples, labels
from feedforge.operators.snapshots import drop_null_keys
from feedforge.runtime import get_shuffle_partitions, run_concurrently
from feedforge.schemas import EXAMPLE_COLUMNS, PAIR_COLUMNS
from feedforge.sources.outputs import DraftVersion, OutputFolder
from feedforge.streaming.runner import follow

SNAPSHOT_HOURS = TRAIN_HOURS + TEST_HOURS
# Process a backlog this many hours at a time to bound the number of winners joined to each snapshot.
HOURS_PER_PASS = 24

_WINNERS = "hourly_winners"
_SNAPSHOTS = "snapshots"


def follow_examples(
    actions: DataFrame, snapshots: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Update the `examples` table, partitioned by `hour`, from both streams and return it.

    With a trigger interval, each batch builds the hours it completes. Without one, complete hours
    are deferred until they fill a pass, since each pass rereads a day of earlier snapshots. Once the
    input is exhausted, any deferred or incomplete hours are built from the available data.
    """
    combined_stream = actions.selectExpr("log_hour", "struct(*) AS action").unionByName(
        snapshots.selectExpr("log_hour", "struct(*) AS snapshot"),
        allowMissingColumns=True,
    )
    version = follow(
        combined_stream, output, partial(_process_batch, whole_passes=not every), every
    )
    if version.notes["due"]:
        with OutputFolder(version.spark, output).publish() as version:
            _build_hours(version, version.notes["due"])
    return version.read("examples").drop("hour")


def _process_batch(batch: DataFrame, draft: DraftVersion, whole_passes: bool) -> None:
    """Buffer a batch, mark the affected hours as `due` and build those that are complete."""
    batch_hours = _buffer_batch(batch, draft)
    stored_hours = {table: set(draft.parts(table)) for table in batch_hours}
    affected_hours = (
        _expand_hours_by_window(batch_hours[_SNAPSHOTS], HOUR) & stored_hours[_WINNERS]
    )
    due_hours = draft.notes["due"] = sorted(
        {*draft.notes.get("due", []), *batch_hours[_WINNERS], *affected_hours}
    )
    if "examples" not in draft.tables:
        draft.declare(
            "examples",
            _build_examples(*(draft.read(table, []) for table in batch_hours)),
        )
    cutoff_hour = min(max(hours, default="") for hours in stored_hours.values())
    complete_hours = [hour for hour in due_hours if hour < cutoff_hour]
    num_deferred = len(complete_hours) % HOURS_PER_PASS if whole_passes else 0
    _build_hours(draft, complete_hours[: len(complete_hours) - num_deferred])


def _buffer_batch(batch: DataFrame, draft: DraftVersion) -> dict[str, list[str]]:
    """Write a batch's winners and snapshots to hourly partitions and return the hours per table."""
    partition_expr = f"{hour_text()} AS hour"
    winners = _select_hourly_winners(labels.label_actions(batch.select("action.*")))
    writers = {
        _WINNERS: lambda: draft.merge(
            _WINNERS, winners, partition_expr, _select_hourly_winners
        ),
        _SNAPSHOTS: lambda: draft.extend(
            _SNAPSHOTS, drop_null_keys(batch.select("snapshot.*")), partition_expr
        ),
    }
    return dict(
        zip(
            writers,
            run_concurrently(
                draft.spark, lambda table: writers[table](), list(writers)
            ),
        )
    )


def _select_hourly_winners(labelled: DataFrame) -> DataFrame:
    return labels.select_winners(labelled, ["log_hour", *PAIR_COLUMNS])


def _build_hours(draft: DraftVersion, hours: Sequence[str]) -> None:
    for pass_hours in batched(hours, HOURS_PER_PASS):
        lookback_hours = (
            _expand_hours_by_window(pass_hours, -HOUR) & draft.parts(_SNAPSHOTS).keys()
        )
        # Scale the partition count so that a task gets no more snapshots than for a single hour.
        num_windows = max(1, len(lookback_hours) / SNAPSHOT_HOURS)
        num_partitions = math.ceil(num_windows * get_shuffle_partitions(draft.spark))
        # Each pair has one winner per hour, so this shuffle is not skewed. The join also reuses it.
        winners = draft.read(_WINNERS, pass_hours).hint(
            "rebalance", num_partitions, *PAIR_COLUMNS
        )
        examples_df = _build_examples(winners, draft.read(_SNAPSHOTS, lookback_hours))
        draft.replace_partitions(
            "examples", examples_df, "hour", ["hour"], covered=pass_hours
        )
    draft.notes["due"] = sorted(set(draft.notes["due"]) - set(hours))


def _expand_hours_by_window(hours: Collection[str], step: timedelta) -> set[str]:
    """Return `hours` plus every hour within one snapshot window in the direction of `step`."""
    return {
        format_hour(parse_hour(h) + n * step)
        for h in hours
        for n in range(SNAPSHOT_HOURS)
    }


def _build_examples(winners: DataFrame, snapshots: DataFrame) -> DataFrame:
    return examples.hourly_examples(winners, snapshots, SNAPSHOT_HOURS).selectExpr(
        "log_hour",
        examples.PAIR_KEY,
        "snapshot_id",
        *EXAMPLE_COLUMNS,
        f"{hour_text()} AS hour",
    )
