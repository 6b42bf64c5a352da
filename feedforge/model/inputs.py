"""Build model inputs and linear logits by joining examples to the model tables.

These functions support models of any size. A table is broadcast if the layout guarantees that it
is small enough; otherwise it uses a shuffle join with salting for hot buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.features.encoding import MISSING_INDEX, hash_ids, active_indices_sql
from feedforge.features.layout import EmbeddingFeature, FeatureLayout, with_offsets
from feedforge.model.stored import StoredModel
from feedforge.operators.skew import BROADCAST_ROW_BYTES, join_lookup_table
from feedforge.operators.totals import aggregate_with_zero_fill

BIAS_SLOT = -1


def _feature_filter_sql(feature: EmbeddingFeature) -> str:
    return f"feature = '{feature.name}' AND hash_bucket BETWEEN 0 AND {feature.buckets - 1}"


def _zero_vector_sql(width: int | str) -> str:
    return f"array_repeat(0F, {width})"


def lookup_embeddings(
    examples: DataFrame,
    embeddings: DataFrame,
    features: Sequence[EmbeddingFeature],
    hash_name: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return the hash bucket, a `found` flag and both embeddings per example and ID feature."""
    hashed_ids = hash_ids(examples, features, keep_cols, hash_name)
    lookup_df = embeddings.filter(" OR ".join(map(_feature_filter_sql, features)))
    max_bytes = sum(f.buckets * (BROADCAST_ROW_BYTES + 8 * f.width) for f in features)
    width_cases = " ".join(
        f"WHEN '{feature.name}' THEN {feature.width}" for feature in features
    )
    zeros = _zero_vector_sql(f"CASE feature {width_cases} END")
    return join_lookup_table(
        hashed_ids, lookup_df, ["feature", "hash_bucket"], max_bytes
    ).selectExpr(
        *keep_cols,
        "feature",
        "hash_bucket",
        "linear_vector IS NOT NULL AS found",
        f"coalesce(linear_vector, {zeros}) AS linear_vector",
        f"coalesce(network_vector, {zeros}) AS network_vector",
    )


def compute_embedding_coverage(
    examples: DataFrame,
    embeddings: DataFrame,
    features: Sequence[EmbeddingFeature],
    hash_name: str,
) -> DataFrame:
    """Count stored, used and covered buckets, and total and covered examples, per ID feature."""
    join_keys = ["feature", "hash_bucket"]
    bucket_counts = (
        hash_ids(examples, features, [], hash_name).groupBy(*join_keys).count()
    )
    return aggregate_with_zero_fill(
        bucket_counts.join(
            embeddings.selectExpr(*join_keys, "true AS stored"), join_keys, "full"
        ),
        "feature STRING",
        [feature.name for feature in features],
        stored_buckets="count(stored)",
        used_buckets="count(count)",
        covered_buckets="count(count) FILTER (WHERE stored)",
        examples="sum(count)",
        covered_examples="sum(count) FILTER (WHERE stored)",
    )


def add_embedding_vectors(
    encoded: DataFrame, embeddings: DataFrame, layout: FeatureLayout, vector_col: str
) -> DataFrame:
    """Add a `vectors` column that concatenates the `vector_col` embeddings of all ID features."""
    features = layout.embedded
    keyed = encoded.selectExpr(
        "*", *(f"buckets[{i}] AS _bucket_{i}" for i in range(len(features)))
    )
    joined = keyed
    for i, feature in enumerate(features):
        lookup_df = embeddings.filter(_feature_filter_sql(feature)).selectExpr(
            f"hash_bucket AS _bucket_{i}", f"{vector_col} AS _vector_{i}"
        )
        max_bytes = feature.buckets * (BROADCAST_ROW_BYTES + 4 * feature.width)
        joined = join_lookup_table(
            joined, lookup_df, [f"_bucket_{i}"], max_bytes, sample=keyed
        )
    parts = ", ".join(
        f"coalesce(_vector_{i}, {_zero_vector_sql(f.width)})"
        for i, f in enumerate(features)
    )
    return joined.selectExpr(*encoded.columns, f"concat({parts}) AS vectors")


def build_linear_input(
    encoded: DataFrame,
    embeddings: DataFrame,
    layout: FeatureLayout,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Build the sparse linear input: nonzero `slots` in ascending order and their `slot_values`."""
    vector_slots = f"sequence({layout.first_embedding_slot}, {layout.linear_width - 1})"
    return (
        add_embedding_vectors(encoded, embeddings, layout, "linear_vector")
        .selectExpr(*keep_cols, f"{active_indices_sql('slots')} AS ones", "vectors")
        .selectExpr(
            *keep_cols,
            f"ones || filter({vector_slots}, (slot, place) -> vectors[place] != 0) AS slots",
            "array_repeat(1F, size(ones)) || array_remove(vectors, 0F) AS slot_values",
        )
    )


def build_network_input(
    encoded: DataFrame,
    embeddings: DataFrame,
    layout: FeatureLayout,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Build the dense network input `features` from numeric values, indicators and embeddings."""
    blocks = with_offsets(layout.indicators)
    spans = ", ".join(
        f"struct({start} AS start, {block.width} AS width)" for block, start in blocks
    )
    left_pad = _zero_vector_sql("one - span.start")
    right_pad = _zero_vector_sql("span.start + span.width - 1 - one")
    one_hot = f"IF(one = {MISSING_INDEX}, {_zero_vector_sql('span.width')}, concat({left_pad}, array(1F), {right_pad}))"
    indicators = (
        f"flatten(zip_with(indicators, array({spans}), (one, span) -> {one_hot}))"
    )
    features = (
        f"concat(CAST(numbers AS ARRAY<FLOAT>), {indicators}, vectors) AS features"
    )
    return add_embedding_vectors(
        encoded, embeddings, layout, "network_vector"
    ).selectExpr(*keep_cols, features)


def compute_linear_logits(
    encoded: DataFrame, model: StoredModel, row_id_col: str
) -> DataFrame:
    """Compute each row's `linear_logit` and the feature crosses' contribution, `cross_logit`.

    The bias and embedding weights are the same for all rows, so they are inlined as literals and
    only the sparse slot weights are joined.
    """
    layout = model.architecture.layout
    embedding_start = layout.first_embedding_slot
    dense_filter = f"slot = {BIAS_SLOT} OR slot BETWEEN {embedding_start} AND {layout.linear_width - 1}"
    dense_terms = [
        (
            f"{weight!r}D"
            if slot == BIAS_SLOT
            else f"{weight!r}D * vectors[{slot - embedding_start}]"
        )
        for slot, weight in sorted(model.linear.filter(dense_filter).collect())
    ]
    # Unlike a cast, `transform` lets Spark split the long sum in the same projection into small
    # methods. Fused with the joins by codegen, it would be too large for the JVM to compile.
    active_slots = (
        f"transform({active_indices_sql('slots')}, slot -> bigint(slot)) AS ones"
    )
    slots_df = (
        add_embedding_vectors(encoded, model.embeddings, layout, "linear_vector")
        .selectExpr(
            row_id_col, active_slots, f"{' + '.join(dense_terms) or '0D'} AS dense_part"
        )
        .selectExpr(row_id_col, "dense_part", "explode_outer(ones) AS slot")
    )
    weights_df = model.linear.filter(f"slot BETWEEN 0 AND {embedding_start - 1}")
    is_cross = (
        f"slot >= {layout.first_cross_slot} AND slot < {layout.first_indicator_slot}"
    )
    return (
        join_lookup_table(
            slots_df, weights_df, ["slot"], embedding_start * BROADCAST_ROW_BYTES
        )
        .groupBy(row_id_col)
        .agg(
            expr("first(dense_part) + coalesce(sum(weight), 0) AS linear_logit"),
            expr(f"coalesce(sum(weight) FILTER (WHERE {is_cross}), 0) AS cross_logit"),
        )
    )
