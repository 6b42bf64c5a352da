"""CLI tests using synthetic hourly action and feature logs."""

import pytest

from feedforge import cli
from feedforge.schemas import ACTION_LOG, FEATURE_LOG
from feedforge.sources.outputs import OutputFolder
from tests.builders import (
    make_action_line,
    make_feature_line,
    collect_sorted_tuples,
    write_hourly_log,
)

WINDOW_ARGS = ("--end-hour", "2024022922", "--hours", "1", "--test-hour", "2024022923")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def roots(tmp_path):
    action_root = tmp_path / "actions"
    feature_root = tmp_path / "features"
    for hour_offset in (0, 1):
        write_hourly_log(
            action_root, ACTION_LOG, hour_offset, [make_action_line(1, 1, "like", 20)]
        )
    write_hourly_log(feature_root, FEATURE_LOG, 0, [make_feature_line(1, 1, 10)])
    return action_root, feature_root


def test_build_sets_list_folders_and_train_end_to_end(
    spark, run, roots, tmp_path, small_table_dir
):
    assert "2024022922" in run(
        "build-sets", *roots, tmp_path / "sets", *WINDOW_ARGS, "--single-file"
    )
    sets_path = f"{tmp_path}/sets/sets"
    assert sets_path in run("folders", tmp_path / "sets").split()
    options = ("--epochs", 1, "--no-shuffle", "--test-csv", f"{sets_path}/split=test")
    run(
        "train",
        f"{sets_path}/split=train",
        small_table_dir,
        tmp_path / "model",
        *options,
    )
    scores_df = (
        OutputFolder(spark, tmp_path / "model" / "test_scores").current().read("scores")
    )
    assert collect_sorted_tuples(scores_df, "label") == [(1,)]


def test_build_from_tables_reads_load_hours_output(spark, run, roots, tmp_path, output):
    run("load-hours", *roots, tmp_path / "parsed")
    run("build-from-tables", tmp_path / "parsed", output, *WINDOW_ARGS)
    assert OutputFolder(spark, output).current().notes["sizes"] == {
        "train": 1,
        "test": 1,
    }


def test_follow_processes_all_available_input(spark, run, roots, output):
    run("follow", "label-counts", roots[0], output)
    assert (
        OutputFolder(spark, output).current().read("label_counts").first().positives
        == 2
    )


def test_named_query_accepts_window_arguments(run, small_table_dir):
    stdout = run(
        "query", "example_funnel", small_table_dir, "--now", "2024-02-21T15:30"
    )
    assert "matched_pairs" in stdout and "train" in stdout
