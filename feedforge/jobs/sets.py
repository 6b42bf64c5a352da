"""Build and store point-in-time train and test sets."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from feedforge.hours import HourWindow, Run, format_hour
from feedforge.jobs.ingest import QUARANTINE, count_lines
from feedforge.operators import asof, examples, parsing
from feedforge.operators.labels import DEFAULT_RULE, LabelRule
from feedforge.runtime import cached, run_concurrently, dataframe_from_rows, spooled
from feedforge.schemas import ACTION_LOG, EXAMPLE_COLUMNS, FEATURE_LOG, SPLITS
from feedforge.sources.example_files import SETS_TABLE, write_splits
from feedforge.sources.log_files import read_flat_log, read_hourly_log, with_file_ranks
from feedforge.sources.outputs import OutputFolder, Version

logger = logging.getLogger(__name__)

RUNS_SCHEMA = (
    "test_hour STRING, split STRING, examples BIGINT, positives BIGINT, users BIGINT,"
    " last_snapshot_id BIGINT"
)
REPORT_SCHEMA = (
    "split STRING, first_hour STRING, last_hour STRING, hours_missing INT, examples BIGINT,"
    " positives BIGINT, users BIGINT"
)
_STORED_COLUMNS = ("split", examples.PAIR_KEY, *EXAMPLE_COLUMNS)


def build_from_logs(
    spark: SparkSession,
    action_log: str,
    feature_log: str,
    output: str,
    run: Run | None = None,
    *,
    single_file: bool = False,
    strict: bool = False,
    partitions: int | None = None,
    rule: LabelRule = DEFAULT_RULE,
) -> Version:
    """Build gzip CSV train and test sets from hourly gzip logs, quarantining invalid lines.

    Each log is a root directory or a path template, parsed in `partitions` tasks if specified. If
    `run` is omitted, the windows are derived from the current time. Empty hours are skipped and
    listed in the version's `notes`; use `build_report` for a summary of the run. The job fails if
    a log has no files at all.
    """
    run = run or Run.plan()
    _log_run_warnings(run)
    action_hours = sorted({*run.train.hours, *run.test.hours})
    action_lines = read_hourly_log(
        spark, action_log, ACTION_LOG, action_hours, partitions
    )
    feature_lines = read_hourly_log(
        spark, feature_log, FEATURE_LOG, run.snapshots.hours, partitions
    )
    with (
        _stage_parsed_logs(action_lines, feature_lines) as (parsed, actions, snapshots),
        OutputFolder(spark, output).publish(run=str(run)) as draft,
    ):
        line_counts = run_concurrently(spark, count_lines, list(parsed.values()))
        missing_hours = {
            name: [format_hour(hour) for hour in expected_hours if hour not in counts]
            for name, expected_hours, counts in zip(
                parsed, (action_hours, run.snapshots.hours), line_counts
            )
        }
        for name, hours in missing_hours.items():
            if hours:
                logger.warning("%s has no lines for %s", name, ", ".join(hours))
        if strict:
            parsing.refuse_any(parsing.rejected_by_log(parsed))
        draft.replace(QUARANTINE, parsing.rejected_by_log(parsed))
        with cached(
            examples.run_examples(actions, snapshots, [run], rule)
        ) as examples_df:
            write_splits(draft, examples.finish(examples_df), single_file)
            sizes = _compute_set_sizes(examples_df, [run])
        report = [
            _build_report_row(size, run.splits[size.split], missing_hours[ACTION_LOG])
            for size in sizes
        ]
        draft.notes.update(
            missing_hours=missing_hours, report=report, logs=[action_log, feature_log]
        )
    return draft


def build_report(version: Version) -> DataFrame:
    """Return the hour range, missing-hour count and size of each split from `build_from_logs`."""
    return dataframe_from_rows(version.spark, version.notes["report"], REPORT_SCHEMA)


def build_from_flat_logs(
    spark: SparkSession,
    action_path: str,
    feature_path: str,
    output: str,
    rule: LabelRule = DEFAULT_RULE,
) -> Version:
    """Publish one `examples` row per user-item pair from two plain log files and log a preview."""
    lines = read_flat_log(spark, action_path), read_flat_log(spark, feature_path)
    with (
        _stage_parsed_logs(*lines) as (parsed, actions, snapshots),
        OutputFolder(spark, output).publish() as draft,
    ):
        draft.replace(QUARANTINE, parsing.rejected_by_log(parsed))
        examples_df = examples.all_examples(
            actions, with_file_ranks(snapshots, "snapshot_id"), rule
        )
        draft.replace(
            "examples", examples_df.selectExpr(examples.PAIR_KEY, *EXAMPLE_COLUMNS)
        )
        first_row = draft.read("examples").first()
        draft.notes["preview"] = first_row.asDict() if first_row else None
    logger.info("preview: %s", draft.notes["preview"])
    return draft


def build_from_tables(
    actions: DataFrame,
    snapshots: DataFrame,
    output: str,
    run: Run,
    rule: LabelRule = DEFAULT_RULE,
) -> Version:
    """Publish a run's train and test sets, partitioned by split, and record `sizes` in `notes`."""
    _log_run_warnings(run)
    with (
        examples.finished_sets(actions, snapshots, [run], rule) as sets_df,
        OutputFolder(actions.sparkSession, output).publish(run=str(run)) as draft,
    ):
        draft.replace(
            SETS_TABLE, sets_df.selectExpr(*_STORED_COLUMNS), partition_by=["split"]
        )
        row_counts = dict(draft.read(SETS_TABLE).groupBy("split").count().collect())
        draft.notes["sizes"] = {split: row_counts.get(split, 0) for split in run.splits}
    logger.info("examples written: %s", draft.notes["sizes"])
    return draft


def export_as_csv(
    examples_df: DataFrame, output: str, single_file: bool = False
) -> Version:
    """Publish typed examples as gzip CSV for the trainer and record `sizes` in `notes`."""
    with OutputFolder(examples_df.sparkSession, output).publish() as draft:
        draft.notes["sizes"] = write_splits(draft, examples_df, single_file)
    logger.info("examples written: %s", draft.notes["sizes"])
    return draft


def backfill(
    actions: DataFrame,
    snapshots: DataFrame,
    output: str,
    first_test_hour: str,
    last_test_hour: str,
    runs_per_pass: int = 12,
    rule: LabelRule = DEFAULT_RULE,
) -> Version:
    """Backfill the pending hourly runs in a range of test hours.

    Each run gets its own partitions in `sets` and its own rows in the `runs` table. Each pass
    writes and commits `runs_per_pass` runs together. Adjacent runs share nearly all of their
    input, so one scan of the logs serves as many passes as fit in `asof.WINDOWS_PER_PAGE` windows.
    An interruption loses at most that scan and one pass.
    """
    folder = OutputFolder(actions.sparkSession, output)
    requested_runs = Run.hourly(first_test_hour, last_test_hour)
    pending_runs = [
        run for run in requested_runs if not folder.has_finished(run.test_hour)
    ]
    passes_per_scan = max(1, asof.WINDOWS_PER_PAGE // (len(SPLITS) * runs_per_pass))
    for runs in batched(pending_runs, passes_per_scan * runs_per_pass):
        with ExitStack() as stack:
            with cached(
                examples.shared_examples(actions, snapshots, runs, rule)
            ) as shared_df:
                final_df = examples.finish_shared(shared_df, runs, runs_per_pass)
                stack.enter_context(cached(final_df))
                # Computing sizes materializes `final_df`, so `shared_df` can be unpersisted before writing.
                sizes = _compute_set_sizes(examples.by_set(final_df, runs), runs)
            for pass_runs in batched(runs, runs_per_pass):
                examples_df = examples.by_set(
                    examples.held_by(final_df, runs, pass_runs), runs
                )
                _publish_runs(
                    folder, [run.test_hour for run in pass_runs], examples_df, sizes
                )
    return folder.current()


def _publish_runs(
    folder: OutputFolder,
    test_hours: Sequence[str],
    examples_df: DataFrame,
    sizes: Sequence[examples.SetSize],
) -> None:
    """Publish the train and test sets for `test_hours` together with their sizes."""
    output_df = examples_df.selectExpr("test_hour", *_STORED_COLUMNS)
    run_sizes = [size for size in sizes if size.test_hour in test_hours]
    with folder.publish(finishes=test_hours) as draft:
        draft.replace_partitions(
            SETS_TABLE, output_df, "test_hour", ["test_hour", "split"]
        )
        draft.append(
            "runs",
            dataframe_from_rows(folder.spark, run_sizes, RUNS_SCHEMA).coalesce(1),
        )


@contextmanager
def _stage_parsed_logs(
    action_lines: DataFrame, feature_lines: DataFrame
) -> Iterator[tuple]:
    """Yield the parsed logs keyed by name, the valid actions and the valid snapshots.

    The parsed logs are staged in shared storage, so they use no executor storage and losing an
    executor does not require decompressing and parsing its hours again.
    """
    lines_by_log = {ACTION_LOG: action_lines, FEATURE_LOG: feature_lines}
    tables = {
        name: parsing.parse_log(lines, name) for name, lines in lines_by_log.items()
    }
    with spooled(action_lines.sparkSession, tables) as parsed:
        actions, snapshots = parsed.values()
        yield parsed, parsing.accepted(actions), parsing.accepted_snapshots(snapshots)


def _log_run_warnings(run: Run) -> None:
    logger.info("building %s", run)
    for warning in run.warnings():
        logger.warning(warning)


def _compute_set_sizes(
    examples_df: DataFrame, runs: Sequence[Run]
) -> list[examples.SetSize]:
    sizes = examples.set_sizes(examples_df, runs)
    for size in sizes:
        logger.info("%s", size)
    return sizes


def _build_report_row(
    size: examples.SetSize, window: HourWindow, missing_hours: Sequence[str]
) -> list:
    hours = [format_hour(hour) for hour in window.hours]
    num_missing = len(set(hours) & set(missing_hours))
    return [
        size.split,
        hours[0],
        hours[-1],
        num_missing,
        size.examples,
        size.positives,
        size.users,
    ]
