import pytest

from feedforge.operators.skew import SALT_COLUMN, HotKeys, salted_join
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(60_000, numPartitions=8).selectExpr("id", key_expr)


def test_only_dominant_key_is_hot(skewed):
    assert collect_sorted_tuples(HotKeys.find(skewed, ["key"]).table, "key") == [(7,)]


def test_uniform_and_empty_inputs_have_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(60_000), ["id"])
    assert not HotKeys.find(spark.range(0), ["id"])


@pytest.mark.parametrize("row_id", ["id", None])
def test_salted_groups_are_smaller_than_half_an_average_partition(skewed, row_id):
    salted_df = HotKeys.find(skewed, ["key"]).scatter(skewed, row_id)
    max_group_size = max(
        row["count"] for row in salted_df.groupBy("key", SALT_COLUMN).count().collect()
    )
    assert max_group_size < 60_000 / 4 / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 8])
def test_salted_join_matches_unsalted_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 100).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS tag"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == unsalted_df.selectExpr(*checksum_exprs).first()
    )
