"""Maintain a table of the winning action for each user-item pair through batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.operators import labels
from feedforge.schemas import PAIR_COLUMNS
from feedforge.sources.outputs import (
    NUM_KEY_BUCKETS,
    DraftVersion,
    OutputFolder,
    Version,
)

WINNERS_TABLE = "winners"


def upsert_batch(
    actions: DataFrame, batch_name: str, output: str, buckets: int = NUM_KEY_BUCKETS
) -> Version:
    """Upsert a batch of actions, skipping it if `batch_name` has already been merged.

    The first batch partitions the table by pair into `buckets` buckets. Later batches rewrite
    only the affected buckets.
    """
    folder = OutputFolder(actions.sparkSession, output)
    if folder.has_finished(batch_name):
        return folder.current()
    with folder.publish(finishes=[batch_name]) as draft:
        merge_actions(actions, draft, buckets)
    return draft


def merge_actions(
    actions: DataFrame, draft: DraftVersion, buckets: int = NUM_KEY_BUCKETS
) -> None:
    labeled_df = labels.label_actions(actions).selectExpr("*", "1L AS action_count")
    draft.upsert(
        WINNERS_TABLE, _merge_winners(labeled_df), PAIR_COLUMNS, _merge_winners, buckets
    )


def read_winners(version: Version) -> DataFrame:
    """Return each pair's winning action across all batches, with `action_count` counting labeled rows."""
    return version.read(WINNERS_TABLE)


def _merge_winners(rows: DataFrame) -> DataFrame:
    return labels.select_winners(rows, totals=["action_count"])
