"""Hourly production cycle: build datasets, train a candidate model and promote it if it is better.

In the output folder, `serving` holds one version per model that has been served, and
`candidates/<test hour>` holds each run's candidate, scores, both losses and promotion decision.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from feedforge.functions.probability import log_loss
from feedforge.hours import Run
from feedforge.jobs import sets
from feedforge.jobs.models import SCORES
from feedforge.model.scoring import compare_scores, create_scorer
from feedforge.model.settings import DEFAULT_SETTINGS, TrainingSettings
from feedforge.model.stored import StoredModel
from feedforge.model.training import train
from feedforge.runtime import cached
from feedforge.sources.example_files import read_splits
from feedforge.sources.outputs import OutputFolder, Version

logger = logging.getLogger(__name__)


def refresh_serving_model(
    initial_model: StoredModel,
    action_log: str,
    feature_log: str,
    output: str,
    runs: Sequence[Run],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    sets_output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process pending `runs` and return the serving and candidate scores for every run's test set.

    `initial_model` is served until a candidate is promoted. Each log is a root directory or a path
    template, read in `partitions` tasks if specified. The latest datasets are written to fixed
    paths under `sets_output`, which defaults to `<output>/data`. An interruption at any point
    leaves a complete model in serving.
    """
    spark = initial_model.layers.sparkSession
    serving_folder = OutputFolder(spark, f"{output}/serving")
    if not serving_folder.current().number:
        with serving_folder.publish() as draft:
            initial_model.save(draft)
    reports = []
    for run in runs:
        candidate_folder = OutputFolder(spark, f"{output}/candidates/{run.test_hour}")
        serving_version = serving_folder.current()
        if not candidate_folder.current().number:
            paths = action_log, feature_log, sets_output or f"{output}/data"
            sets_version = sets.build_from_logs(
                spark, *paths, run, partitions=partitions
            )
            _evaluate_candidate(
                read_splits(sets_version), serving_version, candidate_folder, settings
            )
        candidate = candidate_folder.current()
        if (
            candidate.notes["promoted"]
            and candidate.notes["serving_version"] == serving_version.number
        ):
            with serving_folder.publish(test_hour=run.test_hour) as draft:
                StoredModel.load(candidate).save(draft)
        reports.append(_build_score_report(candidate, run))
    return reduce(DataFrame.union, reports)


def _evaluate_candidate(
    examples: DataFrame,
    serving_version: Version,
    folder: OutputFolder,
    settings: TrainingSettings,
) -> None:
    serving_model = StoredModel.load(serving_version)
    with (
        cached(examples.filter("split = 'train'")) as train_df,
        folder.publish(
            settings=asdict(settings), serving_version=serving_version.number
        ) as draft,
    ):
        checkpoint_folder = OutputFolder(folder.spark, f"{folder.root}/progress")
        train(train_df, serving_model, settings, checkpoint_folder).save(draft)
        with (
            create_scorer(serving_model) as old_scorer,
            create_scorer(StoredModel.load(draft)) as new_scorer,
        ):
            test_df = examples.filter("split = 'test'")
            draft.replace(
                SCORES,
                compare_scores(
                    test_df, old_scorer, new_scorer, ["user_id", "item_id", "label"]
                ),
            )
        loss_exprs = [
            f"avg({log_loss(name)})" for name in ("old_probability", "probability")
        ]
        serving_loss, candidate_loss = (
            draft.read(SCORES).selectExpr(*loss_exprs).first()
        )
        train_rows = train_df.count()
        promoted = (
            train_rows > 0
            and serving_loss is not None
            and candidate_loss < serving_loss
        )
        draft.notes.update(
            train_rows=train_rows,
            serving_log_loss=serving_loss,
            log_loss=candidate_loss,
            promoted=promoted,
        )
    logger.info(
        "test log loss %s against %s; promoted: %s",
        candidate_loss,
        serving_loss,
        promoted,
    )


def _build_score_report(candidate: Version, run: Run) -> DataFrame:
    return candidate.read(SCORES).selectExpr(
        f"'{run.test_hour}' AS test_hour",
        "user_id",
        "item_id",
        "label",
        "old_probability AS serving_probability",
        "probability AS candidate_probability",
        f"{candidate.notes['train_rows']}L AS train_rows",
        f"{candidate.notes['promoted']} AS promoted",
    )
