"""Compare approximate query results with exact values."""

from bisect import bisect_left, bisect_right

import pytest

from feedforge.features import profiles
from feedforge.features.encoding import fill_defaults
from feedforge.features.layout import CROSSES, ID_FEATURES
from feedforge.operators import log_health, skew
from feedforge.plans import features
from feedforge.sources.tables import read_table
from tests.builders import (
    make_action,
    make_example,
    hour,
    make_synthetic_examples,
    table,
    collect_sorted_tuples,
)
from tests.measuring import stages_run

HASHED_FEATURES = {feature.name: feature for feature in (*ID_FEATURES, *CROSSES)}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def examples(spark, table_dir):
    return fill_defaults(read_table(spark, table_dir, "examples")).collect()


def test_distinct_key_estimates_are_within_five_percent(spark, table_dir, examples):
    estimates = collect_sorted_tuples(features.approx_distinct_keys(spark, table_dir))
    assert [name for name, _, _ in estimates] == sorted(HASHED_FEATURES)
    for name, buckets, estimate in estimates:
        values = {
            tuple(row[column] for column in HASHED_FEATURES[name].columns)
            for row in examples
        }
        assert (buckets, estimate) == (
            HASHED_FEATURES[name].buckets,
            approx_count(len(values)),
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, table_dir, examples):
    estimates = collect_sorted_tuples(
        features.approx_numeric_quantiles(spark, table_dir)
    )
    assert len(estimates) == 2 * 5 * 6
    for split, name, pct, row_count, estimate in estimates:
        values = sorted(row[name] for row in examples if row.split == split)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * row_count + 1
        assert row_count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance


def test_quantiles_preserve_integers_beyond_double_precision(spark):
    df = table(
        spark, "examples", [make_example(n, like_num=2**62 + 1) for n in range(3)]
    )
    assert collect_sorted_tuples(
        profiles.estimate_quantiles(df, ["like_num"], [50]), "estimate"
    ) == [(2**62 + 1,)]


def test_quantiles_distinguish_integers_that_round_to_same_double(spark):
    df = table(
        spark,
        "examples",
        [make_example(n, like_num=2**62 + n % 500) for n in range(1000)],
    )
    actual = collect_sorted_tuples(
        profiles.estimate_quantiles(df, ["like_num", "duration"], [1, 50, 99]),
        "estimate",
    )
    assert [value for (value,) in actual] == [
        0,
        0,
        0,
        2**62 + 4,
        2**62 + 249,
        2**62 + 494,
    ]


def test_empty_hours_count_toward_window_length(spark):
    rows = [
        make_action(user, 1, "show", 1, at=hour_offset)
        for user, hour_offset in [(1, 0), (2, 2), (3, 3), (None, 4)]
    ]
    cardinality_df = log_health.estimate_window_cardinality(
        table(spark, "interactions", rows), hours=3
    )
    assert collect_sorted_tuples(cardinality_df) == [
        (hour(0), 1, 1, 1, 1),
        (hour(2), 2, 2, 1, 2),
        (hour(3), 2, 2, 1, 2),
    ]


def test_finds_heavy_hitter_in_long_tail_and_ignores_nulls(spark):
    user_id_expr = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 2 = 1 THEN NULL ELSE id END AS user_id"
    )
    actions_df = spark.range(20_000, numPartitions=4).selectExpr(
        user_id_expr, "id AS item_id"
    )
    assert collect_sorted_tuples(
        log_health.find_heavy_hitters(actions_df, 0.03, 0.01)
    ) == [("user", "-1", 10_000, 400)]


def test_profiles_return_zeros_for_empty_input(spark):
    empty_df = table(spark, "examples", [])
    hashed_features = list(HASHED_FEATURES.values())
    assert (
        collect_sorted_tuples(
            profiles.estimate_cardinality(empty_df, hashed_features),
            "distinct_estimate",
        )
        == [(0,)] * 22
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            profiles.count_hash_collisions(empty_df, hashed_features)
        )
    ] == [(0,) * 5] * 22
    assert collect_sorted_tuples(
        profiles.compute_split_overlap(empty_df, {"user": ["user_id"]})
    ) == [("user", 0, 0, 0, 0, 0)]


def test_collision_counting_scales_task_count_without_changing_results(
    spark, monkeypatch
):
    df = table(spark, "examples", make_synthetic_examples(200))
    hashed_features = [*ID_FEATURES, CROSSES[0]]
    expected = collect_sorted_tuples(
        profiles.count_hash_collisions(df, hashed_features)
    )
    monkeypatch.setattr(profiles, "VALUES_PER_TASK", 100)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with stages_run(spark) as stages:
        assert (
            collect_sorted_tuples(profiles.count_hash_collisions(df, hashed_features))
            == expected
        )
    assert max(stage.tasks for stage in stages) >= 12
