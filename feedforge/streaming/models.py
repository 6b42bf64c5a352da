"""Streaming inference and online training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.model.scoring import create_scorer
from feedforge.model.settings import DEFAULT_SETTINGS, TrainingSettings
from feedforge.model.shards import sharded
from feedforge.model.stored import StoredModel
from feedforge.model.training import Trainer
from feedforge.operators.snapshots import FIRST_DEFECT_SQL, flatten
from feedforge.runtime import cached, repartition_small_scan
from feedforge.sources.outputs import DraftVersion, OutputFolder
from feedforge.streaming.runner import follow


def follow_snapshot_scores(
    snapshots: DataFrame, model: StoredModel, output: str, every: str | None = None
) -> DataFrame:
    """Append each valid snapshot's predicted probability to `scores` and return that table.

    Invalid snapshots are appended to the `invalid` table, with the reason in the `defect` column.
    """

    def score_batch(batch: DataFrame, draft: DraftVersion) -> None:
        # Scan the batch twice instead of caching it: cached nested rows are many times their file size.
        valid_df = flatten(repartition_small_scan(batch, "snapshot_id"), "snapshot_id")
        scored_df = scorer.score(valid_df, ["snapshot_id", "user_id", "item_id"])
        draft.append("scores", scored_df.drop("logit"))
        invalid_df = batch.selectExpr("*", f"{FIRST_DEFECT_SQL} AS defect").filter(
            "defect IS NOT NULL"
        )
        draft.append("invalid", invalid_df.hint("rebalance"))

    with create_scorer(model) as scorer:
        return follow(snapshots, output, score_batch, every).read("scores")


def follow_with_training(
    examples: DataFrame,
    model: StoredModel,
    output: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Score each batch, then train for one epoch on its train split, and return the `scores` table.

    Rows are scored before they are trained on, so the scores reflect serving performance without
    label leakage. Each batch publishes one checkpoint of the weights and optimizer state. A restart
    resumes from that checkpoint, and `open_model` can load it as a model.
    """
    checkpoint = OutputFolder(examples.sparkSession, output).current()
    trainer = (
        Trainer.load(checkpoint, settings)
        if checkpoint.number
        else Trainer.from_model(model, settings)
    )

    def score_then_train(batch: DataFrame, draft: DraftVersion) -> None:
        with cached(repartition_small_scan(batch, "example_id")) as df:
            scored_df = (
                trainer.scorer()
                .score(df, ["example_id", "split", "label"])
                .drop("logit")
            )
            draft.append(
                "scores",
                scored_df.selectExpr("*", f"{trainer.epoch} AS batches_learned"),
            )
            with sharded(
                df.filter("split = 'train'"), trainer.architecture, settings
            ) as shards:
                trainer.run_epoch(shards, draft)

    return follow(examples, output, score_then_train, every).read("scores")
