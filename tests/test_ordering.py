import numpy as np

from feedforge.operators import ordering
from feedforge.plans import features
from tests.builders import collect_sorted_tuples


def test_row_numbers_are_contiguous_with_skewed_keys(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        f"IF(id % 9 = 0, -id, id + {2**60}) AS key"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df, count = ordering.add_row_numbers(df, ["key"], "rank")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert count == 5000
    assert [rank for _, rank in collect_sorted_tuples(numbered_df)] == list(range(5000))


def test_shuffle_depends_on_seed_not_input_order(spark):
    df = spark.range(500)
    positions = collect_sorted_tuples(ordering.shuffle_rows(df, "id", seed=1))
    assert positions == collect_sorted_tuples(
        ordering.shuffle_rows(df.repartition(3), "id", seed=1)
    )
    assert positions != collect_sorted_tuples(ordering.shuffle_rows(df, "id", seed=2))


def test_shuffled_order_is_uncorrelated_with_ids(spark, table_dir):
    shuffled_pdf = features.shuffle_examples(spark, table_dir).toArrow().to_pandas()
    assert sorted(shuffled_pdf.place) == list(range(len(shuffled_pdf)))
    correlation = shuffled_pdf.rank().corr().place
    assert abs(correlation.example_id) < 0.1 and abs(correlation.user_id) < 0.1
    assert (
        np.mean(shuffled_pdf.sort_values("example_id").place.diff().abs() == 1) < 0.01
    )


def test_batches_span_epochs_and_keep_final_partial_batch(spark):
    batches_df = ordering.assign_batches(
        spark.range(10, 40, 10), ["id"], epochs=2, batch_size=4
    )
    assert collect_sorted_tuples(batches_df) == [
        (0, 10, 0, 0),
        (0, 20, 0, 1),
        (0, 30, 0, 2),
        (1, 10, 0, 3),
        (1, 20, 1, 0),
        (1, 30, 1, 1),
    ]


def test_empty_input_produces_no_batches(spark):
    assert (
        ordering.assign_batches(spark.range(0), ["id"], epochs=2, batch_size=4).count()
        == 0
    )
