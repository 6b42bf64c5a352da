"""Command-line interface. Run with `python -m feedforge <command>` or through `spark-submit`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.hours import TEST_HOURS, TRAIN_HOURS, Run
from feedforge.jobs import ingest, log_upkeep, models, serving, sets, sliding, winners
from feedforge.model.architecture import SIDES
from feedforge.model.settings import DEFAULT_SETTINGS, TrainingSettings
from feedforge.plans import examples, features, logs, scoring, training
from feedforge.runtime import build_session
from feedforge.schemas import ACTION_LOG, FEATURE_LOG
from feedforge.sources.example_files import read_example_lines
from feedforge.sources.log_files import read_hourly_log, stream_hourly_log
from feedforge.sources.outputs import OutputFolder, publish_table
from feedforge.sources.tables import read_table, stream_table
from feedforge.streaming import counters
from feedforge.streaming.examples import follow_examples
from feedforge.streaming.models import follow_snapshot_scores, follow_with_training
from feedforge.streaming.release import follow_engaged_users

MAX_DISPLAY_ROWS = 100

ARGUMENT_HELP = {
    "actions": "the action log: its root, or a path template with {day} and {hour}",
    "features": "the feature log, given in the same way",
    "tables": "a folder of <name>.parquet tables",
    "model": "the output folder of a training job, or a folder of model tables",
    "output": "the folder to publish in",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query_fn
        for module in (logs, examples, features, scoring, training)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def build_sets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build train and test sets as gzip CSV from hourly gzip logs."""
    options = {
        "single_file": args.single_file,
        "strict": args.strict,
        "partitions": args.partitions,
    }
    paths = (args.actions, args.features, args.output)
    return sets.build_report(sets.build_from_logs(spark, *paths, _run(args), **options))


def build_flat(spark: SparkSession, args: Namespace) -> None:
    """Build examples from two flat log files and preview one example."""
    sets.build_from_flat_logs(spark, args.actions, args.features, args.output)


def build_from_tables(spark: SparkSession, args: Namespace) -> None:
    """Build train and test sets from parsed logs."""
    sets.build_from_tables(
        *ingest.open_parsed_logs(spark, args.tables), args.output, _run(args)
    )


def slide(spark: SparkSession, args: Namespace) -> None:
    """Update a stored train set to cover a run's time window."""
    sliding.update_train_set(
        *ingest.open_parsed_logs(spark, args.tables), args.output, _run(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the incomplete hourly runs in a range of test hours."""
    parsed_logs = ingest.open_parsed_logs(spark, args.tables)
    hour_range = (args.first_hour, args.last_hour)
    return (
        sets.backfill(*parsed_logs, args.output, *hour_range)
        .read("runs")
        .orderBy("test_hour", "split")
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the examples table as gzip CSV."""
    sets.export_as_csv(
        read_table(spark, args.tables, "examples"), args.output, args.single_file
    )


def load_hours(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new hourly files into typed tables."""
    ingest.load_new_hours(spark, _get_log_roots(args), args.output)


def coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the hourly files that a run requires and flag the missing ones."""
    coverage_df = log_upkeep.compute_hourly_coverage(
        spark, _get_log_roots(args), _run(args).snapshots
    )
    return coverage_df.orderBy("log_name", "hour_text")


def rebalance(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a run's hourly files as a log of evenly sized files at <output>/lines."""
    lines_df = read_hourly_log(
        spark, args.log, args.log_name, _run(args).snapshots.hours
    )
    log_upkeep.rebalance_log(lines_df, args.output)


def upsert_winners(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet batch of actions into the stored winning actions, once per batch path."""
    winners.upsert_batch(spark.read.parquet(args.batch), args.batch, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on CSV examples, using the vocabularies in the tables folder."""
    architecture = models.fresh_architecture(spark, args.tables, args.sides)
    model = models.train_from_csv(
        spark, args.train_csv, architecture, args.output, _build_training_settings(args)
    )
    if args.test_csv:
        lines_df = read_example_lines(spark, args.test_csv)
        models.score_csv_lines(lines_df, model, f"{args.output}/test_scores")


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of examples."""
    models.score_table(spark, args.model, args.examples, args.output)


def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Build train and test sets from hourly logs, train a model and score the test set."""
    architecture = models.fresh_architecture(spark, args.tables, args.sides)
    log_roots = (args.actions, args.features)
    models.logs_to_scores(
        spark,
        *log_roots,
        architecture,
        args.output,
        _run(args),
        _build_training_settings(args),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Retrain the serving model on a run's datasets and promote the result if it is better."""
    initial_model = models.open_model(spark, args.model)
    paths = (args.actions, args.features, args.output)
    options = {"sets_output": args.sets_output, "partitions": args.partitions}
    serving.refresh_serving_model(
        initial_model, *paths, [_run(args)], _build_training_settings(args), **options
    )


def widen(spark: SparkSession, args: Namespace) -> None:
    """Add out-of-vocabulary buckets to a model and fit their weights on the train examples."""
    train_df = read_table(spark, args.tables, "examples").filter("split = 'train'")
    model = models.open_model(spark, args.model)
    models.widen_model(
        train_df, model, args.output, args.extra_buckets, _build_training_settings(args)
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over an hourly log or a folder of append-only tables."""
    job, input_names, needs_model = STREAMS[args.job]
    streams = [
        (stream_hourly_log if name in (ACTION_LOG, FEATURE_LOG) else stream_table)(
            spark, args.source, name
        )
        for name in input_names
    ]
    model_args = (
        [models.open_model(spark, args.model or args.source)] if needs_model else []
    )
    job(*streams, *model_args, args.output, every=args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    query_fn = discover_queries()[args.name]
    accepts_run = "run" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, args.tables, **({"run": _run(args)} if accepts_run else {})
    )
    return (
        publish_table(result_df, args.output, args.name) if args.output else result_df
    )


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of an output's current tables, or its stale folders with --stale."""
    output = OutputFolder(spark, args.output)
    current_version = output.current()
    active_folders = (
        folder
        for table in current_version.tables
        for folder in current_version.folders(table)
    )
    for folder in output.stale_folders() if args.stale else active_folders:
        print(folder)


def _get_log_roots(args: Namespace) -> dict[str, str]:
    return {ACTION_LOG: args.actions, FEATURE_LOG: args.features}


def _run(args: Namespace) -> Run:
    return Run.plan(
        **{name: getattr(args, name) for name in inspect.signature(Run.plan).parameters}
    )


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{f.name: getattr(args, f.name) for f in fields(TrainingSettings)}
    )


def _flag_option(description: str) -> dict:
    return {"action": "store_true", "help": description}


# Job name -> (streaming function, input logs or tables, whether it needs a model).
STREAMS = {
    "label-counts": (counters.follow_label_counts, [ACTION_LOG], False),
    "item-counters": (counters.follow_item_counters, [FEATURE_LOG], False),
    "winners": (counters.follow_winning_actions, ["interactions"], False),
    "examples": (follow_examples, ["interactions", "feature_snapshots"], False),
    "engaged-users": (follow_engaged_users, ["examples"], False),
    "scores": (follow_snapshot_scores, ["feature_snapshots"], True),
    "training": (follow_with_training, ["examples"], True),
}

WINDOW_OPTIONS = {
    "--end-hour": {"help": "last train hour, YYYYMMDDHH; by default from the clock"},
    "--hours": {"type": int, "default": TRAIN_HOURS},
    "--test-hour": {"help": "last test hour, YYYYMMDDHH; by default from the clock"},
    "--test-hours": {"type": int, "default": TEST_HOURS},
    "--extra-snapshot-hours": {"type": int, "default": 0},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "a time to use instead of the clock",
    },
    "--zone": {"default": "UTC", "help": "the time zone in which log files are named"},
}
TRAINING_OPTIONS = {
    "--epochs": {"type": int, "default": DEFAULT_SETTINGS.epochs},
    "--batch-size": {"type": int, "default": DEFAULT_SETTINGS.batch_size},
    "--shuffle": {"action": BooleanOptionalAction, "default": True},
    "--linear-rate": {"type": float, "default": DEFAULT_SETTINGS.linear_rate},
    "--network-rate": {"type": float, "default": DEFAULT_SETTINGS.network_rate},
    "--seed": {"type": int, "default": 0},
    "--shards": {"type": int, "help": "by default from the number of examples"},
    "--steps-per-round": {"type": int, "default": DEFAULT_SETTINGS.steps_per_round},
}
NEW_MODEL_OPTIONS = TRAINING_OPTIONS | {
    "--sides": {"choices": SIDES, "default": "joint"}
}
WIDEN_OPTIONS = TRAINING_OPTIONS | {"--extra-buckets": {"type": int, "default": 1}}
PARTITION_OPTIONS = {
    "--partitions": {"type": int, "help": "tasks that parse a log; by default by size"}
}
REFRESH_OPTIONS = (
    WINDOW_OPTIONS | TRAINING_OPTIONS | PARTITION_OPTIONS | {"--sets-output": {}}
)
SINGLE_FILE_OPTIONS = {"--single-file": _flag_option("write one file per split")}
STRICT_OPTIONS = {
    "--strict": _flag_option("fail on a bad line instead of quarantining it")
}
STREAMING_OPTIONS = {
    "--model": {},
    "--every": {"help": "keep running, such as '5 minutes'"},
}

# One (handler, positional arguments, options) entry per subcommand.
COMMANDS = (
    (
        build_sets,
        "actions features output",
        WINDOW_OPTIONS | SINGLE_FILE_OPTIONS | STRICT_OPTIONS | PARTITION_OPTIONS,
    ),
    (build_flat, "actions features output", {}),
    (build_from_tables, "tables output", WINDOW_OPTIONS),
    (slide, "tables output", WINDOW_OPTIONS),
    (backfill, "tables output first_hour last_hour", {}),
    (export_csv, "tables output", SINGLE_FILE_OPTIONS),
    (load_hours, "actions features output", {}),
    (coverage, "actions features", WINDOW_OPTIONS),
    (rebalance, "log output", WINDOW_OPTIONS | {"--log-name": {"default": ACTION_LOG}}),
    (upsert_winners, "batch output", {}),
    (train, "train_csv tables output", NEW_MODEL_OPTIONS | {"--test-csv": {}}),
    (score, "model examples output", {}),
    (end_to_end, "actions features tables output", WINDOW_OPTIONS | NEW_MODEL_OPTIONS),
    (refresh, "actions features model output", REFRESH_OPTIONS),
    (widen, "model tables output", WIDEN_OPTIONS),
    (follow, "job source output", STREAMING_OPTIONS),
    (query, "name tables", WINDOW_OPTIONS | {"--output": {}}),
    (
        folders,
        "output",
        {"--stale": _flag_option("list what a retention job may remove")},
    ),
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedforge")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = {"job": list(STREAMS), "name": sorted(discover_queries())}
    for handler, positionals, options in COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in positionals.split():
            subparser.add_argument(
                arg_name,
                help=ARGUMENT_HELP.get(arg_name),
                choices=choices.get(arg_name),
            )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedforge").setLevel(logging.INFO)
    report_df = args.handler(spark or build_session(), args)
    if report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=80)
