"""Buffer each user's training examples until that user's first positive label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.operators.skew import salted_join
from feedforge.runtime import cached
from feedforge.sources.outputs import BUCKET_COLUMN, DraftVersion, list_partition_names
from feedforge.streaming.runner import follow

_USER_KEY = ["user_id"]


def follow_engaged_users(
    examples: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append training examples to `released` once their user has engaged, and return that table.

    Pending rows are stored in a table rather than in per-user state, so a crawler that never engages
    can safely accumulate any number of them. The `waiting` and `engaged` tables are bucketed
    identically by user, and each batch reads and writes only the buckets it affects.
    """
    return follow(
        examples.filter("split = 'train'"),
        output,
        _release_engaged_user_examples,
        every,
    ).read("released")


def _release_engaged_user_examples(batch: DataFrame, draft: DraftVersion) -> None:
    draft.declare("waiting", batch)
    bucket_expr = draft.bucket_of("waiting", _USER_KEY)
    with cached(batch):
        positive_users_df = batch.filter("label = 1").select(*_USER_KEY).distinct()
        draft.merge(
            "engaged",
            positive_users_df,
            bucket_expr,
            lambda users_df: users_df.distinct(),
        )
        affected_buckets = list_partition_names(batch, bucket_expr)
        engaged_df = draft.read("engaged", affected_buckets).selectExpr(
            "*", "true AS _engaged"
        )
        pending_df = draft.read("waiting", affected_buckets).unionByName(batch)
        with cached(
            salted_join(pending_df, engaged_df, _USER_KEY, "left", "example_id")
        ) as joined_df:
            draft.append(
                "released", joined_df.filter("_engaged").select(*batch.columns)
            )
            waiting_df = joined_df.filter("_engaged IS NULL").selectExpr(
                *batch.columns, bucket_expr
            )
            rebalanced_df = waiting_df.hint("rebalance", BUCKET_COLUMN)
            draft.replace_partitions(
                "waiting",
                rebalanced_df,
                BUCKET_COLUMN,
                [BUCKET_COLUMN],
                covered=affected_buckets,
            )
