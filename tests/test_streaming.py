"""Test streaming jobs on synthetic data, including restarts before and after a batch is published."""

import os
import random
from collections import defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest
from feedforge.model.scoring import create_scorer
from feedforge.model.stored import StoredModel
from feedforge.operators.snapshots import flatten
from feedforge.schemas import FEATURE_LOG
from feedforge.sources.log_files import stream_hourly_log
from feedforge.sources.outputs import OutputFolder, Version
from feedforge.sources.tables import stream_table
from feedforge.streaming import counters, models
from feedforge.streaming import examples as streamed_examples
from feedforge.streaming.examples import follow_examples
from feedforge.streaming.release import follow_engaged_users
from feedforge.streaming.runner import follow
from tests import builders, dense_model
from tests.builders import (
    make_action,
    make_example,
    make_snapshot,
    stopped,
    table,
    collect_sorted_tuples,
)

before_and_after_publish = pytest.mark.parametrize("once_published", [False, True])


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends one file per batch to a table and streams one file per micro-batch."""
    mtimes = count(1000)

    def append_batches(name, *batches):
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        for rows, mtime in zip(batches, mtimes):
            pq.write_table(
                table(spark, name, rows).toArrow(), table_dir / f"{mtime}.parquet"
            )
            os.utime(table_dir / f"{mtime}.parquet", (mtime, mtime))
        return stream_table(spark, str(tmp_path), name, files_per_batch=1)

    return append_batches


@pytest.fixture(scope="module")
def model(spark):
    return StoredModel.from_weights(
        spark, dense_model.ARCHITECTURE, dense_model.make_random_parameters()
    )


def test_item_counters_use_latest_record_despite_out_of_order_arrival(
    spark, tmp_path, output
):
    log_dir = str(tmp_path / "log")
    for hour_offset, lines in [
        (1, [(1, 20, 5), (1, 20, None), (2, 10, 3)]),
        (0, [(1, 20, 9), (2, 11, 4)]),
    ]:
        builders.write_hourly_log(
            log_dir,
            FEATURE_LOG,
            hour_offset,
            [builders.make_feature_line(7, *line) for line in lines],
        )
        counters_df = counters.follow_item_counters(
            stream_hourly_log(spark, log_dir, FEATURE_LOG), output
        )
    assert collect_sorted_tuples(counters_df, "item_id", "like_num", "snapshots") == [
        (1, 0, 3),
        (2, 4, 2),
    ]


def test_winning_actions_start_empty_and_never_revert_to_negative(arrive, output):
    assert counters.follow_winning_actions(arrive("interactions"), output).count() == 0
    batches = (
        [make_action(1, 1, action, event_time)]
        for action, event_time in [("show", 5), ("like", 1), ("show", 9)]
    )
    winning_actions_df = counters.follow_winning_actions(
        arrive("interactions", *batches), output
    )
    assert collect_sorted_tuples(winning_actions_df) == [(1, 1, 1, 1, "like", 3)]


@before_and_after_publish
def test_buffered_examples_are_released_exactly_once(arrive, output, once_published):
    arrivals = [
        (0, 1, 0),
        (0, 2, 0),
        (0, 3, 0),
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 0),
        (3, 2, 1),
    ]
    batches = defaultdict(list, {0: [make_example(99, "test", 1, user_id=3)]})
    for example_id, (batch_id, user_id, label) in enumerate(arrivals):
        batches[batch_id].append(make_example(example_id, label=label, user_id=user_id))
    stream = arrive("examples", *batches.values())
    with stopped(1, once_published):
        follow_engaged_users(stream, output)
    released_rows = collect_sorted_tuples(
        follow_engaged_users(stream, output), "example_id"
    )
    assert [example_id for (example_id,) in released_rows] == [0, 1, 3, 4, 5, 6]


@pytest.fixture
def parts_read(monkeypatch):
    """Return a mapping of table name to the directories read since the mapping was last cleared."""
    dirs_by_table = defaultdict(set)
    original_read = Version.read

    def read_spy(version, name, parts=None):
        dirs_by_table[name].update(version.folders(name, parts))
        return original_read(version, name, parts)

    monkeypatch.setattr(Version, "read", read_spy)
    return dirs_by_table


def test_small_example_batch_reads_one_state_bucket(arrive, output, parts_read):
    initial_rows = [make_example(n, label=n % 2, user_id=n) for n in range(400)]
    follow_engaged_users(arrive("examples", initial_rows), output)
    parts_read.clear()
    released_df = follow_engaged_users(
        arrive("examples", [make_example(400, label=1, user_id=0)]), output
    )
    assert released_df.count() == 202
    assert len(parts_read["waiting"]) == 1 and len(parts_read["engaged"]) == 2


def test_late_action_reads_only_partitions_in_its_join_window(
    arrive, output, parts_read
):
    hour_offsets = (0, 30, 60)
    snapshot_stream = arrive(
        "feature_snapshots",
        [make_snapshot(offset, 1, 1, 10, at=offset) for offset in hour_offsets],
    )
    follow_examples(
        arrive(
            "interactions",
            [make_action(1, 1, "show", 20, at=offset) for offset in hour_offsets],
        ),
        snapshot_stream,
        output,
    )
    parts_read.clear()
    examples_df = follow_examples(
        arrive("interactions", [make_action(1, 1, "like", 20, at=30)]),
        snapshot_stream,
        output,
    )
    assert collect_sorted_tuples(examples_df, "snapshot_id", "label") == [
        (0, 0),
        (30, 1),
        (60, 0),
    ]
    state_dirs = parts_read["snapshots"] | parts_read["hourly_winners"]
    assert {path.rpartition("/")[2] for path in state_dirs} == {"hour=2024030204"}


@pytest.mark.parametrize(
    "every, built", [(None, [0, 0, 2, 3]), ("1 minute", [0, 1, 2, 3])]
)
def test_only_backfill_defers_examples_until_pass_is_full(
    spark, arrive, output, monkeypatch, every, built
):
    monkeypatch.setattr(streamed_examples, "HOURS_PER_PASS", 2)
    # Drop the trigger interval so the stream terminates on its own.
    monkeypatch.setattr(streamed_examples, "follow", lambda *args: follow(*args[:3]))
    keys = [(1, 1, 20), (1, 1, 20), (None, 1, 20), (1, None, 20), (1, 2, None)]
    action_batches = (
        [make_action(*key[:2], "like", key[2], at=offset) for key in keys]
        for offset in range(3)
    )
    snapshot_batches = (
        [make_snapshot(offset, *key[:2], 10, at=offset) for key in keys]
        for offset in range(3)
    )
    streams = arrive("interactions", *action_batches), arrive(
        "feature_snapshots", *snapshot_batches
    )
    actual = collect_sorted_tuples(
        follow_examples(*streams, output, every), "log_hour", "pair_key", "snapshot_id"
    )
    assert actual == [(builders.hour(offset), "1|1", offset) for offset in range(3)]
    versions = map(OutputFolder(spark, output).version, range(1, 5))
    assert [len(version.parts("examples")) for version in versions] == built


def test_streaming_scores_match_batch_scores(spark, arrive, model, output):
    rows = [make_snapshot(n, n + 1, n + 2, None, valid=n != 2) for n in range(6)]
    stream = arrive("feature_snapshots", rows[:3], rows[3:])
    with stopped(once_published=True):
        models.follow_snapshot_scores(stream, model, output)
    scores_df = models.follow_snapshot_scores(stream, model, output)
    valid_df = flatten(table(spark, "feature_snapshots", rows), "snapshot_id")
    batch_scores = dict(
        collect_sorted_tuples(
            create_scorer(model).score(valid_df, ["snapshot_id"]).drop("logit")
        )
    )
    assert scores_df.count() == 5
    assert dict(
        collect_sorted_tuples(scores_df, "snapshot_id", "probability")
    ) == pytest.approx(batch_scores, abs=1e-12)
    invalid_df = OutputFolder(spark, output).current().read("invalid")
    assert collect_sorted_tuples(invalid_df, "snapshot_id", "defect") == [
        (2, "no_song_info")
    ]


def test_online_training_scores_before_updating_and_resumes_after_restart(
    spark, arrive, model, tmp_path
):
    rows = [make_example(n, label=1, user_id=5) for n in range(3)]
    stream = arrive("examples", *([row] for row in rows))
    with stopped(after_versions=1):
        models.follow_with_training(stream, model, str(tmp_path / "stopped"))
    resumed_scores, uninterrupted_scores = (
        collect_sorted_tuples(
            models.follow_with_training(stream, model, str(tmp_path / name)),
            "example_id",
            "probability",
        )
        for name in ("stopped", "unbroken")
    )
    assert resumed_scores == uninterrupted_scores
    untrained_score = (
        create_scorer(model)
        .score(table(spark, "examples", rows), [])
        .first()
        .probability
    )
    assert resumed_scores[0][1] == pytest.approx(untrained_score)
    assert resumed_scores[0][1] < resumed_scores[1][1] < resumed_scores[2][1]


def test_streaming_snapshots_are_scored_without_caching(
    spark, arrive, model, output, monkeypatch
):
    stream = arrive(
        "feature_snapshots", [make_snapshot(n, 1, 2, 3, valid=n > 0) for n in range(3)]
    )
    persisted_dfs = []
    monkeypatch.setattr(type(stream), "persist", lambda df: persisted_dfs.append(df))
    scores_df = models.follow_snapshot_scores(stream, model, output)
    assert not persisted_dfs
    assert collect_sorted_tuples(scores_df, "snapshot_id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        OutputFolder(spark, output).current().read("invalid"), "snapshot_id"
    ) == [(0,)]
