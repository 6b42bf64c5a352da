from feedforge.llm.frames import salted_left_join, top_k_by_count, deduplicate_by_doc_id
from feedforge.llm.linking import connected_components
from feedforge.runtime import materialize
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import make_documents


def test_salted_join_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(6000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    key_counts = materialize(
        skewed_df.groupBy("key").count().toDF("key", "n_rows"), "groups"
    ).hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = salted_left_join(skewed_df, key_counts, "key").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assert joined.filter("n_rows = IF(key = 0, 3000, 1)").count() == 6000
        assert joined.filter("key = 0").select("task").distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_top_k_by_count_never_exceeds_limit(spark):
    counts = spark.range(100).selectExpr("IF(id < 5, 1000 * (id + 1), 2) AS n")
    assert [top_k_by_count(counts, limit).count() for limit in (0, 3, 99, 100)] == [
        0,
        3,
        5,
        100,
    ]


def test_deduplicate_keeps_one_row_per_doc_id(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    )
    assert collect_sorted_tuples(deduplicate_by_doc_id(docs), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_long_shuffled_chain_forms_one_connected_component(spark):
    endpoints = "id * 37 % 101", "(id + 1) * 37 % 101"
    edges = spark.range(100).selectExpr(
        "greatest({}, {}) AS node".format(*endpoints),
        "least({}, {}) AS parent".format(*endpoints),
    )
    assert collect_sorted_tuples(connected_components(edges)) == [
        (node, 0) for node in range(1, 101)
    ]
