"""Keyed tables maintained from the log streams: label counts, winning actions and item counters.

Each batch is reduced to one row per key before it is merged, and the result does not depend on
batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.functions.times import hours_since_epoch, whole_hours
from feedforge.jobs.ingest import QUARANTINE
from feedforge.jobs.winners import merge_actions, read_winners
from feedforge.operators import labels, parsing
from feedforge.operators.snapshots import FEATURE_EXPRESSIONS, get_latest_per_key
from feedforge.runtime import cached, repartition_small_scan
from feedforge.schemas import ACTION_LOG, FEATURE_LOG
from feedforge.sources.log_files import with_line_ids
from feedforge.sources.outputs import CombineFn, DraftVersion
from feedforge.streaming.runner import follow

COUNTER_COLUMNS = ("report_num", "share_num", "like_num", "comment_num")


def follow_winning_actions(
    actions: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert the winning action for each user-item pair and return the stored table."""
    return read_winners(follow(actions, output, merge_actions, every))


def follow_label_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Count labels in raw action log lines by event-time hour and return the stored table."""

    def project_counts(actions: DataFrame) -> DataFrame:
        event_hour = whole_hours("event_ts")
        return labels.label_actions(actions).selectExpr(
            f"try_multiply({event_hour}, 3600) AS hour_start",
            "1L AS labelled_rows",
            "bigint(label) AS positives",
            f"IF({hours_since_epoch()} > {event_hour}, 1L, 0L) AS late_rows",
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        key, *count_columns = df.columns
        return df.groupBy(key).agg(
            *(expr(f"sum({name}) AS {name}") for name in count_columns)
        )

    return _stream_log_to_table(
        lines, ACTION_LOG, "label_counts", project_counts, sum_counts, output, every
    )


def follow_item_counters(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each item's latest counters from raw feature log lines and return the stored table."""

    def project_counters(snapshots: DataFrame) -> DataFrame:
        counter_exprs = [
            f"{FEATURE_EXPRESSIONS[name]} AS {name}" for name in COUNTER_COLUMNS
        ]
        return snapshots.selectExpr(
            "item_id", "line_id", "feature_ts", *counter_exprs, "1L AS snapshots"
        )

    def get_latest_per_item(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, ["item_id"], tie_break="line_id", totals=["snapshots"]
        )

    return _stream_log_to_table(
        lines,
        FEATURE_LOG,
        "item_counters",
        project_counters,
        get_latest_per_item,
        output,
        every,
    )


def _stream_log_to_table(
    lines: DataFrame,
    log_name: str,
    table: str,
    project: CombineFn,
    combine: CombineFn,
    output: str,
    every: str | None,
) -> DataFrame:
    """Parse each batch once, quarantine invalid lines and upsert the rest by the first projected column."""

    def upsert_batch(batch: DataFrame, draft: DraftVersion) -> None:
        lines_df = batch if "line_id" in batch.columns else with_line_ids(batch)
        with cached(
            parsing.parse_log(repartition_small_scan(lines_df, "line_id"), log_name)
        ) as parsed_df:
            updates_df = combine(project(parsing.accepted(parsed_df)))
            draft.upsert(table, updates_df, updates_df.columns[:1], combine)
            draft.append(QUARANTINE, parsing.rejected(parsed_df))

    return follow(lines, output, upsert_batch, every).read(table)
