import random

import pytest
from feedforge.operators.snapshots import flatten
from feedforge.sources.example_files import example_csv_line_sql
from tests.builders import hour, make_snapshot, table, collect_sorted_tuples


def make_log_tables(spark, actions, snapshots):
    return table(spark, "interactions", actions), table(
        spark, "feature_snapshots", snapshots
    )


def test_minimal_valid_snapshot_flattens_to_defaults(spark):
    flattened_df = flatten(
        table(spark, "feature_snapshots", [make_snapshot(0, 7, 42, 1)]), "1 AS label"
    )
    (line,) = flattened_df.selectExpr(example_csv_line_sql()).first()
    assert line == "1,7,,,0,0,0,False,42,,,0,,0,0,0,0,36,0,0,0,0,0"


def test_flatten_extracts_primary_language_and_first_genre(spark):
    cases = [("zh-Hant-TW", [5, 9]), ("-x", []), (" EN", [None, 3])]
    items = (
        {
            "sm_id": 1,
            "language": language,
            "recording": {"song_info": {"song_genres": genres}},
        }
        for language, genres in cases
    )
    rows = [
        (n, None, None, None, {"user_id": 1}, item, hour(0))
        for n, item in enumerate(items)
    ]
    flattened_df = flatten(table(spark, "feature_snapshots", rows), "snapshot_id")
    expected = [(0, "zh", 5), (1, "", 36), (2, " EN", 36)]
    assert (
        collect_sorted_tuples(flattened_df, "snapshot_id", "item_lang", "song_genres")
        == expected
    )
