"""Profiling statistics over the examples table, used to tune the feature layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from feedforge.features.encoding import cast_to_string, unpivot, fill_defaults
from feedforge.features.layout import CrossFeature, EmbeddingFeature
from feedforge.features.vocabularies import unpivot_terms
from feedforge.functions.hashing import md5_hash
from feedforge.functions.sketches import (
    SKETCHES_PER_MERGE,
    distinct_sketch,
    limit_sketch_partitions,
)
from feedforge.operators.skew import HotKeys
from feedforge.operators.totals import aggregate_with_zero_fill
from feedforge.runtime import checkpoint, compute_task_count
from feedforge.schemas import SPLITS

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Approximate limit on the values aggregated per task, which bounds its hash table size.
VALUES_PER_TASK = 2**22
_MAX_EXACT_DOUBLE_INT = 2**53


def estimate_cardinality(
    examples: DataFrame, hashed_features: Sequence[EmbeddingFeature | CrossFeature]
) -> DataFrame:
    """Return each feature's estimated cardinality and bucket count. Only sketches are shuffled."""
    sketches = [
        expr(f"{distinct_sketch(*feature.columns)} AS {feature.name}")
        for feature in hashed_features
    ]
    structs_sql = ", ".join(
        f"struct('{feature.name}' AS feature, {feature.buckets} AS buckets,"
        f" hll_sketch_estimate(hll_union_agg({feature.name})) AS distinct_estimate)"
        for feature in hashed_features
    )
    return (
        fill_defaults(examples)
        .selectExpr("*", f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merge")
        .groupBy("merge")
        .agg(*sketches)
        .selectExpr(f"array({structs_sql}) AS report")
        .selectExpr("inline(report)")
    )


def count_hash_collisions(
    examples: DataFrame, hashed_features: Sequence[EmbeddingFeature | CrossFeature]
) -> DataFrame:
    """Count the values of each hashed feature that collide in a bucket under the MD5 hash.

    Values are aggregated first, so MD5 runs once per distinct value. Most values of a cross are
    rare, so they are repartitioned with a partition count sized to the data, and only hot keys
    are pre-aggregated before the shuffle.
    """
    row_specs = (
        {
            "feature": f"'{feature.name}'",
            "buckets": feature.buckets,
            "left_value": cast_to_string(feature.columns[0]),
            "right_value": cast_to_string(
                feature.columns[1] if isinstance(feature, CrossFeature) else "NULL"
            ),
        }
        for feature in hashed_features
    )
    values_df = unpivot(examples, [], row_specs)
    keyed_df = values_df.selectExpr(
        "*", "xxhash64(feature, left_value, right_value) AS _key"
    )
    hot_keys = HotKeys.find(keyed_df, ["_key"])
    group_cols = values_df.columns
    num_partitions = compute_task_count(
        examples.sparkSession, examples.count() * len(hashed_features), VALUES_PER_TASK
    )
    non_skewed_df = (
        hot_keys.without(keyed_df).select(*group_cols) if hot_keys else values_df
    )
    counts_df = (
        non_skewed_df.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .count()
    )
    if hot_keys:
        counts_df = counts_df.union(
            hot_keys.only(keyed_df).groupBy(*group_cols).count()
        )
    hash_sql = md5_hash("concat_ws('|', left_value, right_value)")
    bucket_stats_df = counts_df.groupBy(
        "feature", expr(f"pmod({hash_sql}, buckets) AS bucket")
    ).agg(expr("count(*) AS held"), expr("sum(count) AS holders"))
    return aggregate_with_zero_fill(
        bucket_stats_df,
        "feature STRING",
        [feature.name for feature in hashed_features],
        distinct_values="sum(held)",
        used_buckets="count(*)",
        colliding_values="sum(IF(held > 1, held, 0))",
        colliding_rows="sum(IF(held > 1, holders, 0))",
        max_bucket_values="max(held)",
    )


def estimate_quantiles(
    examples: DataFrame, feature_names: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per numeric feature and split. Every estimate is an observed value."""
    fractions_sql = ", ".join(f"{pct}D / 100" for pct in pcts)
    structs_sql = ", ".join(
        f"struct('{name}' AS feature,"
        f" percentile_approx(double({name}), array({fractions_sql}), {QUANTILE_ACCURACY}) AS quantiles)"
        for name in feature_names
    )
    estimates_df = checkpoint(
        limit_sketch_partitions(fill_defaults(examples))
        .groupBy("split")
        .agg(expr("count(*) AS row_count"), expr(f"array({structs_sql}) AS features"))
        .selectExpr("split", "row_count", "inline(features)")
        .selectExpr("*", "posexplode(quantiles) AS (place, rounded)")
        .selectExpr(
            "split",
            "feature",
            f"array({', '.join(map(str, pcts))})[place] AS pct",
            "row_count",
            "rounded",
        )
    )
    exceeds_double_precision = F.abs("rounded") >= _MAX_EXACT_DOUBLE_INT
    large_estimates_df = estimates_df.filter(exceeds_double_precision)
    result_df = estimates_df.filter(~exceeds_double_precision).withColumn(
        "estimate", col("rounded").cast("bigint")
    )
    if not large_estimates_df.isEmpty():
        result_df = result_df.unionByName(
            _resolve_large_int_quantiles(examples, feature_names, large_estimates_df)
        )
    return result_df.drop("rounded")


def _resolve_large_int_quantiles(
    examples: DataFrame, feature_names: Sequence[str], large_estimates_df: DataFrame
) -> DataFrame:
    """Among the integers that round to each double estimate, select the one at the target rank.

    There are at most 2,048 candidates. All smaller values are counted in a single null group.
    """
    values_df = unpivot(
        examples,
        ["split"],
        ({"feature": f"'{name}'", "value": name} for name in feature_names),
    )
    cumulative_count_sql = (
        "sum(count) OVER (PARTITION BY split, feature, pct ORDER BY value NULLS FIRST)"
    )
    return (
        values_df.join(broadcast(large_estimates_df), ["split", "feature"])
        .filter("double(value) <= rounded")
        .groupBy(
            *large_estimates_df.columns,
            expr("IF(double(value) = rounded, value, NULL) AS value"),
        )
        .count()
        .selectExpr("*", f"{cumulative_count_sql} >= row_count * pct / 100 AS reached")
        .groupBy(*large_estimates_df.columns)
        .agg(
            expr("coalesce(min(value) FILTER (WHERE reached), max(value)) AS estimate")
        )
    )


def compute_split_overlap(
    examples: DataFrame, id_cols_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute train/test overlap and cold-start counts for each kind of one- or two-column ID."""
    row_specs = (
        {
            "kind": f"'{kind}'",
            "id": columns[0],
            "second_id": columns[1] if columns[1:] else "0L",
        }
        for kind, columns in id_cols_by_kind.items()
    )
    id_counts_df = (
        unpivot(examples, ["split"], row_specs)
        .groupBy("kind", "id", "second_id")
        .agg(*(expr(f"count_if(split = '{split}') AS in_{split}") for split in SPLITS))
    )
    return aggregate_with_zero_fill(
        id_counts_df,
        "kind STRING",
        list(id_cols_by_kind),
        train_values="count_if(in_train > 0)",
        test_values="count_if(in_test > 0)",
        shared_values="count_if(in_train > 0 AND in_test > 0)",
        test_rows="sum(in_test)",
        cold_rows="sum(IF(in_train = 0, in_test, 0))",
    )


def profile_feature_values(
    examples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the row count, row share and engagement rate of each feature value per split."""
    split_sizes = examples.selectExpr(
        *(f"count_if(split = '{split}')" for split in SPLITS)
    ).first()
    agg_exprs = []
    for split, split_size in zip(SPLITS, split_sizes):
        row_count_sql = f"count_if(split = '{split}')"
        agg_exprs += [
            f"{row_count_sql} AS {split}_rows",
            f"try_divide({row_count_sql}, {split_size}) AS {split}_share",
            f"avg(label) FILTER (WHERE split = '{split}') AS {split}_rate",
        ]
    terms_df = unpivot_terms(
        examples.filter(col("split").isin(*SPLITS)), feature_names, ["split", "label"]
    )
    return terms_df.groupBy("feature", "term").agg(*map(expr, agg_exprs))
