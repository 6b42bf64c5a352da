"""Tests for log reading and maintenance. All lines, including malformed ones, are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from feedforge.jobs import log_upkeep
from feedforge.schemas import ACTION_LOG, FEATURE_LOG
from feedforge.sources import log_files
from tests.builders import (
    make_feature_line,
    hour,
    table,
    collect_sorted_tuples,
    write_hourly_log,
)


@pytest.fixture
def roots(tmp_path):
    return {name: str(tmp_path / name) for name in (ACTION_LOG, FEATURE_LOG)}


def test_reads_only_files_for_requested_hours(spark, roots):
    for hour_offset in (0, 1, 3, 4):
        write_hourly_log(
            roots[ACTION_LOG], ACTION_LOG, hour_offset, [f"hour {hour_offset}"]
        )
    lines_df = log_files.read_hourly_log(
        spark, roots[ACTION_LOG], ACTION_LOG, map(hour, (1, 2, 3))
    )
    assert len(lines_df.inputFiles()) == 2
    assert collect_sorted_tuples(lines_df, "log_hour", "line") == [
        (hour(1), "hour 1"),
        (hour(3), "hour 3"),
    ]


@pytest.mark.parametrize("bytes_per_task", [200, 2**24])
def test_line_ids_are_unique_and_follow_log_order(
    spark, roots, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(log_files, "MAX_GZIP_BYTES_PER_TASK", bytes_per_task)
    lines_by_hour = [
        [f"{hour_offset} {n}" for n in range(30 * (hour_offset + 1))]
        for hour_offset in range(9)
    ]
    for hour_offset, lines in enumerate(lines_by_hour):
        write_hourly_log(roots[ACTION_LOG], ACTION_LOG, hour_offset, lines)
    rows = collect_sorted_tuples(
        log_files.read_hourly_log(spark, roots[ACTION_LOG], ACTION_LOG)
    )
    assert [line for _, _, line in rows] == sum(lines_by_hour, [])
    assert len({line_id for line_id, _, _ in rows}) == len(rows)


def test_path_template_matches_custom_names_and_multiple_files_per_hour(
    spark, tmp_path
):
    day_dir = tmp_path / "my logs+%41" / "20240229"
    day_dir.mkdir(parents=True)
    for name in (
        "clicks-2024022922-a",
        "clicks-2024022922-b",
        "clicks-2024022923-a",
        "other",
    ):
        (day_dir / f"{name}.gz").write_bytes(
            gzip.compress(f"{name} 1\n{name} 2\n".encode())
        )
    template = f"{day_dir.parent}/{{day}}/clicks-{{hour}}-*.gz"
    lines_df = log_files.read_hourly_log(
        spark, template, ACTION_LOG, [hour(0)], partitions=3
    )
    assert lines_df.rdd.getNumPartitions() == 3
    expected = [
        (hour(0), f"clicks-2024022922-{suffix} {n}") for suffix in "ab" for n in (1, 2)
    ]
    assert [row[1:] for row in collect_sorted_tuples(lines_df)] == expected


def test_rebalance_distributes_duplicate_lines_and_overwrites_only_input_hours(
    spark, output
):
    old_rows = [(n, hour(n % 2), "old") for n in range(40)]
    log_upkeep.rebalance_log(table(spark, ACTION_LOG, old_rows), output)
    new_rows = [(n * 20, hour(1), "" if n % 3 else "same") for n in range(4000)]
    sharded_df = log_upkeep.rebalance_log(table(spark, ACTION_LOG, new_rows), output)

    root = f"{output}/{log_upkeep.LINES_TABLE}"
    stored_rows = collect_sorted_tuples(
        log_files.read_hourly_log(spark, root, ACTION_LOG)
    )
    assert [row[1:] for row in stored_rows] == [(hour(0), "old")] * 20 + [
        row[1:] for row in new_rows
    ]
    files = sorted(Path(root).glob("*/hour=2024022923/*.gz"))
    shard_sizes = {
        shard: gzip.decompress(file.read_bytes()).count(b"\n")
        for shard, file in enumerate(files)
    }
    assert shard_sizes == Counter(
        shard for (shard,) in collect_sorted_tuples(sharded_df, "shard")
    )
    assert (
        set(shard_sizes) == set(range(20))
        and max(shard_sizes.values()) <= 1.5 * 200 + 20
    )
