"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from feedforge.features.encoding import encode
from feedforge.features.vocabularies import read_layout
from feedforge.operators.ordering import top_n_per_key
from feedforge.plans import examples as example_plans
from feedforge.plans import scoring as scoring_plans
from feedforge.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a query's plan as if no input were small enough to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 2000,
    }

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


def test_lost_pairs_prunes_unused_payload_columns(spark, table_dir, plan_of):
    plan = plan_of(example_plans.lost_pairs(spark, table_dir))
    assert not re.search(r"ReadSchema: [^\n]*(country|language|like_num)", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, table_dir, plan_of):
    df = read_table(spark, table_dir, "examples")
    plan = plan_of(top_n_per_key(df, "user_id", "like_num DESC", 10, "rank"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_encoder_codegen_stays_under_jit_method_size_limit(spark, table_dir, plan_of):
    encoded_df = encode(
        read_table(spark, table_dir, "examples"), read_layout(spark, table_dir), []
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(encoded_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_linear_logits_codegen_stays_under_jit_method_size_limit(
    spark, table_dir, plan_of
):
    plan = plan_of(scoring_plans.linear_logits(spark, table_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_hashes_are_not_inlined_into_interpreted_functions(spark, table_dir, plan_of):
    encoded_df = encode(
        read_table(spark, table_dir, "examples"), read_layout(spark, table_dir), []
    )
    plan = plan_of(encoded_df.select("slots"))
    assert plan.count("md5(") == 17
    assert not any(
        "md5(" in call_args
        for call_args in re.findall(r"zip_with\(.*?lambdafunction", plan)
    )
