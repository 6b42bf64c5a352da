"""Queries for each pipeline stage from parsed logs to train and test sets."""

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions.hashing import concat_key
from feedforge.hours import Run
from feedforge.jobs import ingest, sets, sliding
from feedforge.operators import asof, diagnostics, examples, labels, snapshots
from feedforge.plans.defaults import BACKFILL_HOURS, DEFAULT_RUN
from feedforge.runtime import new_scratch_path
from feedforge.schemas import PAIR_COLUMNS
from feedforge.sources.example_files import SETS_TABLE, example_csv_line_sql
from feedforge.sources.tables import read_parsed_logs, read_repartitioned, read_table


def label_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return every action that can be labelled, with its pair key and engagement label."""
    labelled_df = labels.label_actions(read_table(spark, table_dir, "interactions"))
    pair_key_expr = f"{concat_key(*PAIR_COLUMNS)} AS pair_key"
    return labelled_df.selectExpr(
        pair_key_expr, *PAIR_COLUMNS, "action", "event_ts", "play_ratio", "label"
    )


def winning_action_per_pair(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the highest-priority action for each user-item pair, which determines its label."""
    return labels.select_winners(
        labels.label_actions(read_table(spark, table_dir, "interactions"))
    )


def flatten_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flatten every valid snapshot into the 22 model features."""
    return snapshots.flatten(
        read_table(spark, table_dir, "feature_snapshots"), "snapshot_id"
    )


def latest_features_per_pair(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each pair's current serving features, taken from its latest snapshot."""
    return snapshots.get_latest_features(
        read_table(spark, table_dir, "feature_snapshots")
    )


def asof_snapshot_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """As-of join each pair's winning action to the latest snapshot strictly before it."""
    winners_df = winning_action_per_pair(spark, table_dir).drop("action")
    snapshots_df = read_table(spark, table_dir, "feature_snapshots")
    joined_df = asof.asof_join_winners(
        winners_df, snapshots_df.select(*PAIR_COLUMNS, "snapshot_id", "feature_ts")
    )
    return joined_df.select(*winners_df.columns, "snapshot_id", "feature_ts")


def asof_join_every_action(spark: SparkSession, table_dir: str) -> DataFrame:
    """As-of join every action to the user level and item like count last recorded before it."""
    actions_df, snapshots_df = read_parsed_logs(spark, table_dir)
    actions_df = actions_df.select(*PAIR_COLUMNS, "action", "event_ts")
    features_df = snapshots_df.select(
        *PAIR_COLUMNS,
        "snapshot_id",
        "feature_ts",
        "user_info.user_level",
        "item_info.like_num",
    )
    joined_df = asof.asof_join_all_actions(actions_df, features_df)
    return joined_df.select(
        *actions_df.columns, "snapshot_id", "feature_ts", "user_level", "like_num"
    )


def keep_users_with_positives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop the train examples of users who have no positive label in the train set."""
    examples_df = read_table(spark, table_dir, "examples").select(
        "example_id", "split", *PAIR_COLUMNS, "label"
    )
    return examples.keep_engaged_users(examples_df, "example_id")


def build_sets_from_tables(
    spark: SparkSession, table_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the point-in-time train and test sets for one run."""
    log_dfs = read_parsed_logs(spark, table_dir)
    return sets.build_from_tables(*log_dfs, new_scratch_path(spark, "sets"), run).read(
        SETS_TABLE
    )


def backfill_hourly_runs(
    spark: SparkSession, table_dir: str, test_hours: tuple[str, str] = BACKFILL_HOURS
) -> DataFrame:
    """Backfill the train and test sets for every hourly run in a range and report their sizes."""
    log_dfs = read_parsed_logs(spark, table_dir)
    return sets.backfill(
        *log_dfs, new_scratch_path(spark, "backfill"), *test_hours
    ).read("runs")


def slide_train_window(
    spark: SparkSession, table_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the inserts, updates and deletes from the previous hour's train set to this run's."""
    log_dfs = read_parsed_logs(spark, table_dir)
    output_path = new_scratch_path(spark, "sliding")
    sliding.update_train_set(*log_dfs, output_path, run.shifted(-1))
    changes_df = sliding.update_train_set(*log_dfs, output_path, run).read("changes")
    return changes_df.selectExpr(
        "pair_user_id AS user_id",
        "pair_item_id AS item_id",
        "change",
        "old_label",
        "old_snapshot_id",
        "label AS new_label",
        "snapshot_id AS new_snapshot_id",
    )


def write_example_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the examples as gzip CSV and return the line written for each."""
    examples_df = read_repartitioned(spark, table_dir, "examples")
    sets.export_as_csv(examples_df, new_scratch_path(spark, "csv"))
    return examples_df.selectExpr(
        "example_id", "split", f"{example_csv_line_sql()} AS line"
    )


def read_example_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed examples, filling empty fields with their defaults."""
    lines_df = read_repartitioned(spark, table_dir, "example_lines")
    return ingest.ingest_example_lines(
        lines_df, new_scratch_path(spark, "examples")
    ).read("examples")


def example_funnel(
    spark: SparkSession, table_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the rows remaining after each stage from parsed logs to train and test sets."""
    return diagnostics.compute_funnel(*read_parsed_logs(spark, table_dir), run)


def lost_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the labelled pairs that produce no example, with the reason each was dropped."""
    return diagnostics.find_dropped_pairs(*read_parsed_logs(spark, table_dir))


def snapshot_staleness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bucket labelled pairs by snapshot age, to assess whether the join needs a staleness limit."""
    age_bounds_seconds = (0, 10, 60, 600, 3_600, 21_600, 86_400)
    return diagnostics.measure_snapshot_staleness(
        *read_parsed_logs(spark, table_dir), age_bounds_seconds
    )


def hindsight_leakage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure the label leakage into the like count that the point-in-time join prevents."""
    return diagnostics.measure_feature_leakage(*read_parsed_logs(spark, table_dir))


def snapshot_lookback_sweep(
    spark: SparkSession, table_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how many more train examples a longer snapshot lookback window would recover."""
    log_dfs = read_parsed_logs(spark, table_dir)
    return diagnostics.sweep_lookback_hours(
        *log_dfs, run, extra_hours=(0, 1, 2, 4, 8, 12)
    )


def completion_threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure how label counts vary with the minimum play ratio for a positive label."""
    actions_df = read_table(spark, table_dir, "interactions")
    return diagnostics.sweep_completion_thresholds(actions_df, pcts=(5, 10, 20, 30, 50))


def late_label_flips(
    spark: SparkSession, table_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the negative train pairs whose label flips to positive in later log files."""
    return diagnostics.find_late_label_flips(
        read_table(spark, table_dir, "interactions"), run.train
    )
