"""Helpers for inspecting Spark stage metrics (from the status store) and shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_bytes: int
    rows_read: int


@contextmanager
def stages_run(spark) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics = (
                stage.numCompleteTasks(),
                stage.shuffleWriteBytes(),
                stage.inputRecords(),
            )
            stages.append(StageMetrics(*metrics))


def shuffled_bytes(spark, action) -> int:
    with stages_run(spark) as stages:
        action()
    return sum(stage.shuffled_bytes for stage in stages)


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }
