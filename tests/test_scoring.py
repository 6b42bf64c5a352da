from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from feedforge.features.encoding import encode
from feedforge.model import inputs, scoring, vectors
from feedforge.model.stored import ModelShapeError, StoredModel
from feedforge.operators import skew
from feedforge.plans import scoring as queries
from feedforge.schemas import FEATURES
from tests.builders import (
    make_example,
    make_synthetic_examples,
    table,
    collect_sorted_tuples,
)
from tests.dense_model import ARCHITECTURE, reference_logit, make_random_parameters
from tests.measuring import stages_run

EXAMPLE_ROWS = [
    *make_synthetic_examples(40),
    make_example(
        100, like_num=2**32 - 1, user_id=2**63 - 1, item_id=-5, user_country="日本|x"
    ),
    make_example(101, report_num=-(2**62), pub_id=None, song_genres=37, song_src=-1),
]


@pytest.fixture(scope="module")
def model(spark):
    return StoredModel.from_weights(spark, ARCHITECTURE, make_random_parameters())


def assert_scores_match_dense_model(scored_df):
    actual = np.array(
        collect_sorted_tuples(scored_df, "example_id", "logit", "probability")
    )
    expected = [reference_logit(row, make_random_parameters()) for row in EXAMPLE_ROWS]
    np.testing.assert_allclose(actual[:, 1], expected, rtol=1e-12, atol=1e-12)
    assert ((0 <= actual[:, 2]) & (actual[:, 2] <= 1)).all()


def test_small_model_uses_broadcast_scorer(spark, model):
    scorer = scoring.create_scorer(model)
    assert isinstance(scorer, scoring.BroadcastScorer)
    assert_scores_match_dense_model(
        scorer.score(table(spark, "examples", EXAMPLE_ROWS), ["example_id"])
    )


def test_duplicate_examples_get_identical_scores_across_partitions(spark, model):
    duplicated_df = table(spark, "examples", EXAMPLE_ROWS * 37).repartition(3)
    assert scoring.create_scorer(model).score(
        duplicated_df, ["example_id"]
    ).distinct().count() == len(EXAMPLE_ROWS)


def test_model_above_broadcast_limits_uses_join_scorer(spark, model, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_PARAMETERS", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    scorer = scoring.create_scorer(model)
    assert isinstance(scorer, scoring.JoinScorer)
    assert_scores_match_dense_model(
        scorer.score(table(spark, "examples", EXAMPLE_ROWS), ["example_id"])
    )


def test_linear_logits_fill_nulls_and_return_one_row_per_id(spark, model):
    def collect_logits(rows):
        encoded_df = encode(
            table(spark, "examples", rows), ARCHITECTURE.layout, ["example_id"]
        )
        return collect_sorted_tuples(
            inputs.compute_linear_logits(encoded_df, model, "example_id")
        )

    rows = [
        make_example(None),
        make_example(1),
        make_example(2, **dict.fromkeys(FEATURES)),
        *[make_example(3)] * 2,
    ]
    null_id, baseline, null_features, duplicated = collect_logits(rows)
    assert null_id[1:] == baseline[1:] == null_features[1:]
    assert duplicated[2] == pytest.approx(2 * baseline[2])
    assert collect_logits([]) == []


@pytest.mark.parametrize("left_out, slots", [("linear_blocks", 29), ("crosses", 17)])
def test_layout_allows_empty_linear_blocks_or_crosses(spark, left_out, slots):
    layout = replace(ARCHITECTURE.layout, **{left_out: []})
    encoded_df = encode(table(spark, "examples", EXAMPLE_ROWS[:1]), layout, []).select(
        "slots"
    )
    assert encoded_df.dtypes == [("slots", "array<int>")]
    (actual_slots,) = encoded_df.first()
    assert len(actual_slots) == slots
    assert actual_slots[-1] == layout.first_embedding_slot - layout.indicators[-1].width


def test_sharded_lookup_scorer_matches_dense_model(spark, model, monkeypatch):
    monkeypatch.setattr(scoring, "LOOK_UP_ROWS", 9)
    monkeypatch.setattr(vectors, "VECTORS_PER_SUM", 2)
    scorer = scoring.ShardedLookupScorer(ARCHITECTURE, model.to_blocks(depth=3))
    assert_scores_match_dense_model(
        scorer.score(table(spark, "examples", EXAMPLE_ROWS), ["example_id"])
    )
    assert scorer.score(table(spark, "examples", []), ["example_id"]).isEmpty()


@pytest.mark.parametrize(
    "part, damage",
    [
        ("layers", lambda df: df.filter("unit != 3")),
        (
            "layers",
            lambda df: df.selectExpr(
                "layer", "unit", "bias", "slice(weights, 1, 8) weights"
            ),
        ),
        ("linear", lambda df: df.selectExpr("slot * 2 AS slot", "weight")),
        ("embeddings", lambda df: df.union(df.limit(1))),
        ("embeddings", lambda df: df.replace("song_id", "album_id")),
    ],
)
def test_rejects_model_tables_that_do_not_match_layout(model, part, damage):
    with pytest.raises(ModelShapeError, match=f"model_{part}"):
        scoring.create_scorer(replace(model, **{part: damage(getattr(model, part))}))


@pytest.mark.parametrize(
    "query, tables",
    [
        (queries.embedding_lookup, ""),
        (queries.embedding_coverage, ""),
        (queries.linear_input, "vocabularies"),
        (queries.network_input, "vocabularies"),
        (queries.linear_logits, "vocabularies model_linear"),
        (queries.network_logits, "vocabularies model_layers"),
    ],
)
def test_query_requires_only_its_input_tables(
    spark, small_table_dir, tmp_path, query, tables
):
    for name in ["examples", "model_embeddings", *tables.split()]:
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(small_table_dir, f"{name}.parquet")
        )
    assert query(spark, str(tmp_path)).first() is not None


def test_sharded_lookup_scorer_does_not_shuffle_optimizer_state(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LOOK_UP_ROWS", 3)
    full_state = np.random.default_rng(0).random((3, ARCHITECTURE.size), np.float32)
    max_shuffle_bytes = []
    for state in (full_state[:1], full_state):
        blocks_df = spark.createDataFrame(
            pa.table(vectors.to_blocks(vectors.to_sparse(state)))
        )
        with stages_run(spark) as stages:
            scoring.ShardedLookupScorer(ARCHITECTURE, blocks_df).score(
                table(spark, "examples", EXAMPLE_ROWS), []
            ).collect()
        max_shuffle_bytes.append(max(stage.shuffled_bytes for stage in stages))
    assert max_shuffle_bytes[1] < 1.5 * max_shuffle_bytes[0]
