"""Check named queries on a small synthetic dataset against hand-computed results."""

import hashlib
import math

import pyarrow.parquet as pq
import pytest
from feedforge.plans import examples, features, scoring
from tests.builders import (
    VOCABULARIES,
    make_action,
    make_example,
    hour,
    make_snapshot,
    table,
    collect_sorted_tuples,
)

# Unix timestamp of the start of hour 0.
T = 1709244000
# With these vocabularies there are 83 indicators. The linear input has 23 slots before the crosses.
INDICATOR_SLOTS = 850_023
VECTOR_SLOTS = 850_106
GRADE_A = 16
NETWORK_WIDTH = 156


def hash_bucket(key: object, buckets: int) -> int:
    return int(hashlib.md5(str(key).encode()).hexdigest()[:15], 16) % buckets


def sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


COLLIDING_SONG_ID = next(
    song
    for song in range(1, 10**6)
    if hash_bucket(song, 20_000) == hash_bucket(0, 20_000)
)
TABLES = {
    "interactions": [
        make_action(1, 1, "like", T + 3700, at=1),
        make_action(1, 2, "duration", T + 3700, played=8.0, at=1),
        make_action(1, 2, "like", T + 3800, at=3),
        make_action(1, 3, "show", T + 3700, at=1),
        make_action(2, 1, "show", T + 3700, at=1),
        make_action(2, 2, "show", T + 7300, at=1),
    ],
    "feature_snapshots": [
        make_snapshot(1, 1, 1, T + 3695, at=1),
        make_snapshot(5, 1, 1, T + 3700, at=1),
        make_snapshot(2, 1, 2, T + 100, at=0),
        make_snapshot(3, 1, 3, T + 3600, valid=False, at=1),
        make_snapshot(4, 2, 1, T + 3800, at=1, payload_user=9),
    ],
    "examples": [
        make_example(1, "train", 1, user_id=1, grade="A", like_num=3),
        make_example(2, "train", 0, user_id=2, grade="odd", song_id=COLLIDING_SONG_ID),
        make_example(3, "test", 1, user_id=1, item_id=7, grade="A"),
    ],
    "vocabularies": VOCABULARIES.items(),
    "model_embeddings": [
        ("user_id", hash_bucket(1, 200_000), [2.0] + [0.0] * 15, [0.0] * 15 + [4.0])
    ],
    "model_linear": [(-1, -1.0), (GRADE_A, 0.5), (VECTOR_SLOTS, 0.25)],
    # Each layer's first unit passes through `like_num`, the network's third input.
    "model_layers": [
        (
            layer,
            unit,
            0.0,
            [float(unit == 0 and n == 2 * (layer == 1)) for n in range(num_inputs)],
        )
        for layer, (num_units, num_inputs) in enumerate(
            [(256, NETWORK_WIDTH), (128, 256), (64, 128), (1, 64)], 1
        )
        for unit in range(num_units)
    ],
    "action_log": [
        (
            1,
            hour(0),
            'x {"action": 1, "action": "a", "a/~": {"": null, "l": [{"in": 1}]}} {',
        ),
        (2, hour(0), "{}"),
        (3, hour(0), '{"action": NaN}'),
        (4, hour(1), "plain"),
    ],
    "feature_log": [
        (1, hour(0), '{"UserInfo": {"age": "3", "age": 3.5, "Age": true}}')
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
    return lambda query, *args: query(spark, str(data_dir), *args)


def test_latest_features_per_pair(run):
    actual = collect_sorted_tuples(
        run(examples.latest_features_per_pair),
        "pair_user_id",
        "item_id",
        "user_id",
        "like_num",
    )
    assert actual == [(1, 1, 1, 5), (1, 2, 1, 2), (2, 1, 9, 4)]


def test_snapshot_staleness(run):
    staleness_bins = collect_sorted_tuples(
        run(examples.snapshot_staleness).filter("pairs > 0")
    )
    assert staleness_bins == [(0, 1, 1), (60, 1, 0), (3600, 1, 1)]


def test_hindsight_leakage(run):
    assert collect_sorted_tuples(run(examples.hindsight_leakage)) == [
        (0, 1, 0, None),
        (1, 2, 1, 4.0),
    ]


def test_lost_pairs(run):
    assert collect_sorted_tuples(
        run(examples.lost_pairs), "user_id", "item_id", "reason", "snapshot_id"
    ) == [
        (1, 3, "no_song_info", 3),
        (2, 1, "no_earlier_snapshot", None),
        (2, 2, "no_snapshot", None),
    ]


def test_completion_threshold_sweep(run):
    sweep = collect_sorted_tuples(run(examples.completion_threshold_sweep))
    assert sweep[:2] == [(5, 6, 3, 5, 2, 1), (10, 6, 2, 5, 2, 1)]


def test_vocabulary_coverage(run):
    assert collect_sorted_tuples(
        run(features.vocabulary_coverage).filter("feature = 'grade'")
    ) == [
        ("test", "grade", 1, 0, 0, 0, None, 2),
        ("train", "grade", 1, 0, 1, 1, "odd", 2),
    ]


def test_feature_value_profile(run):
    assert collect_sorted_tuples(
        run(features.feature_value_profile).filter("feature = 'grade'")
    ) == [
        ("grade", "A", 1, 0.5, 1, 1, 1, 1),
        ("grade", "odd", 1, 0.5, 0, 0, 0, None),
    ]


def test_hash_collisions(run):
    actual = collect_sorted_tuples(
        run(features.hash_collisions).filter("feature IN ('song_id', 'user_id')")
    )
    assert actual == [("song_id", 2, 1, 2, 3, 2), ("user_id", 2, 2, 0, 0, 1)]


def test_train_test_overlap(run):
    actual = collect_sorted_tuples(
        run(features.train_test_overlap).filter("kind IN ('pair', 'user_id')")
    )
    assert actual == [("pair", 2, 1, 0, 1, 1), ("user_id", 2, 1, 1, 1, 0)]


def test_embedding_lookup(run):
    user_embeddings_df = run(scoring.embedding_lookup).filter("feature = 'user_id'")
    actual_df = user_embeddings_df.selectExpr(
        "example_id", "found", "linear_vector[0]", "network_vector[15]"
    )
    assert collect_sorted_tuples(actual_df) == [
        (1, True, 2, 4),
        (2, False, 0, 0),
        (3, True, 2, 4),
    ]


def test_linear_and_network_inputs(run):
    active_indicators = [5, 9, 15, 27, 30, 39, 46]
    linear_row, network_row = (
        run(query).filter("example_id = 1").first()
        for query in (scoring.linear_input, scoring.network_input)
    )
    assert linear_row.slots[:5] == [0, 6, GRADE_A, 19, 23 + hash_bucket("0|0", 50_000)]
    assert linear_row.slots[21:] == [
        *(INDICATOR_SLOTS + index for index in active_indicators),
        VECTOR_SLOTS,
    ]
    assert linear_row.slot_values == [1] * 28 + [2]
    nonzero_values = {
        2: 3,
        **{5 + index: 1 for index in active_indicators},
        5 + 83 + 15: 4,
    }
    assert network_row.features == [
        nonzero_values.get(index, 0) for index in range(NETWORK_WIDTH)
    ]


def test_top_items_per_user(run):
    assert collect_sorted_tuples(run(scoring.top_items_per_user)) == [
        (1, 1, 1, 5, pytest.approx(sigmoid(4.5))),
        (1, 2, 2, 2, pytest.approx(sigmoid(1.5))),
        (2, 1, 1, 4, pytest.approx(sigmoid(3))),
    ]


def test_feature_ablation(run):
    for feature, *metrics in collect_sorted_tuples(run(scoring.feature_ablation)):
        ablated_score = sigmoid(-0.5 if feature in ("grade", "user_id") else 0)
        assert metrics == pytest.approx(
            [math.log(2), -math.log(ablated_score), 0.5 - ablated_score]
        )
