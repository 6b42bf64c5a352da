"""Encoders that map example columns to indices and hash buckets, running entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from feedforge.features.layout import (
    CategoricalFeature,
    CrossFeature,
    EmbeddingFeature,
    FeatureLayout,
    with_offsets,
)
from feedforge.functions.hashing import bucket_of
from feedforge.functions.literals import string_array_literal
from feedforge.operators.skew import BROADCAST_ROW_BYTES, join_lookup_table
from feedforge.runtime import dataframe_from_arrow
from feedforge.schemas import FEATURE_TYPES, FEATURES, default_value_sql

# Sentinel in the encoded arrays for a one-hot block with no active index.
MISSING_INDEX = -1
ENCODED_COLUMNS = ("numbers", "indicators", "slots", "buckets")
# Divisor that scales the logarithm of a typical counter to about 1.
LOG_SCALE = 4
# Vocabularies up to this size are inlined as array literals. Larger ones use a lookup join.
MAX_INLINE_TERMS = 256


def fill_defaults(examples: DataFrame) -> DataFrame:
    """Cast each feature to its declared type and replace nulls with 0, or '' for strings."""
    return examples.selectExpr(
        *(
            (
                f"coalesce(CAST({name} AS {FEATURE_TYPES[name]}), {default_value_sql(name)}) AS {name}"
                if name in FEATURE_TYPES
                else name
            )
            for name in examples.columns
        )
    )


def cast_to_string(name: str) -> str:
    return f"CAST({name} AS STRING)"


def unpivot(
    examples: DataFrame, keep_cols: Sequence[str], row_specs: Iterable[Mapping]
) -> DataFrame:
    """Return one row per example and row spec. Each spec maps new column names to SQL."""
    struct_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return fill_defaults(examples).selectExpr(
        *keep_cols, f"inline(array({structs_sql}))"
    )


def add_category_indices(
    examples: DataFrame, features: Iterable[CategoricalFeature]
) -> DataFrame:
    """Fill defaults and add a `_<name>` column per feature with its category index, or null.

    Non-empty out-of-vocabulary (OOV) values are hashed into the feature's OOV buckets, if any.
    """
    df, index_exprs = fill_defaults(examples), []
    for name, feature in {feature.name: feature for feature in features}.items():
        if feature.terms is None:
            index_sql = f"IF({name} >= 0 AND {name} < {feature.width}, {name}, NULL)"
        elif len(feature.terms) <= MAX_INLINE_TERMS:
            position_sql = f"array_position({string_array_literal(feature.terms)}, {cast_to_string(name)})"
            index_sql = f"int(nullif({position_sql}, 0) - 1)"
        else:
            index_sql = f"_listed_{name}"
            vocab_table = pa.table(
                {
                    "_term": feature.terms,
                    index_sql: pa.array(range(len(feature.terms)), "int32"),
                }
            )
            size_bytes = vocab_table.nbytes + len(vocab_table) * BROADCAST_ROW_BYTES
            keyed_df = df.selectExpr("*", f"{cast_to_string(name)} AS _term")
            vocab_df = dataframe_from_arrow(df.sparkSession, vocab_table)
            df = join_lookup_table(keyed_df, vocab_df, ["_term"], size_bytes).drop(
                "_term"
            )
        if feature.extra_buckets:
            index_sql = f"coalesce({index_sql}, {_oov_index_sql(feature, feature.extra_buckets)})"
        index_exprs.append(f"{index_sql} AS _{name}")
    return df.selectExpr(*examples.columns, *index_exprs)


def _oov_index_sql(feature: CategoricalFeature, num_buckets: int) -> str:
    term_sql = cast_to_string(feature.name)
    return f"IF({term_sql} = '', NULL, {len(feature.terms)} + {bucket_of([term_sql], num_buckets)})"


def oov_count_sql(layout: FeatureLayout) -> str:
    """Return SQL that counts an encoded example's `indicators` that fall in OOV buckets."""
    oov_offsets = (
        offset + feature.width - feature.extra_buckets
        for feature, offset in with_offsets(layout.indicators)
    )
    return " + ".join(
        f"int(indicators[{i}] >= {oov_offset})"
        for i, oov_offset in enumerate(oov_offsets)
    )


def index_features(
    examples: DataFrame,
    features: Sequence[CategoricalFeature],
    keep_cols: Sequence[str],
    fallback: int | None,
) -> DataFrame:
    """Return a `<name>_index` column per feature and an `out_of_range` count of unindexed values.

    Unindexed values get `fallback`. If it is None, the job fails with an error naming the feature.
    """

    def fallback_sql(name: str) -> str:
        error_sql = f"raise_error(concat('{name} is out of range: ', {name}))"
        return error_sql if fallback is None else str(fallback)

    names = [feature.name for feature in features]
    index_exprs = [
        f"coalesce(_{name}, {fallback_sql(name)}) AS {name}_index" for name in names
    ]
    null_count_sql = " + ".join(f"IF(_{name} IS NULL, 1, 0)" for name in names)
    return add_category_indices(examples, features).selectExpr(
        *keep_cols, *index_exprs, f"{null_count_sql} AS out_of_range"
    )


def index_with_oov_buckets(
    examples: DataFrame,
    features: Sequence[CategoricalFeature],
    keep_cols: Sequence[str],
    num_oov_buckets: int,
) -> DataFrame:
    """Return one row per example and feature, hashing OOV terms to buckets after the vocabulary.

    The empty string counts as missing rather than OOV and gets `MISSING_INDEX`.
    """
    row_specs = (
        {
            "feature": f"'{feature.name}'",
            "term": cast_to_string(feature.name),
            "listed_index": f"_{feature.name}",
            "spare_index": (
                _oov_index_sql(feature, num_oov_buckets)
                if num_oov_buckets
                else str(MISSING_INDEX)
            ),
        }
        for feature in features
    )
    final_index_sql = (
        f"coalesce(listed_index, spare_index, {MISSING_INDEX}) AS final_index"
    )
    terms_df = unpivot(add_category_indices(examples, features), keep_cols, row_specs)
    return terms_df.selectExpr(
        *keep_cols, "feature", "term", "listed_index", final_index_sql
    )


def hash_ids(
    examples: DataFrame,
    id_features: Sequence[EmbeddingFeature],
    keep_cols: Sequence[str],
    hash_name: str = "xxhash64",
) -> DataFrame:
    """Return one row per example and ID feature, with `feature`, `id` and `hash_bucket`."""
    row_specs = (
        {
            "feature": f"'{feature.name}'",
            "id": feature.name,
            "hash_bucket": bucket_of(feature.columns, feature.buckets, hash_name),
        }
        for feature in id_features
    )
    return unpivot(examples, keep_cols, row_specs)


def hash_crosses(
    examples: DataFrame,
    crosses: Sequence[CrossFeature],
    keep_cols: Sequence[str],
    hash_name: str = "xxhash64",
) -> DataFrame:
    """Return one row per example and cross: `cross_name`, both string values and `hash_bucket`."""
    row_specs = (
        {
            "cross_name": f"'{cross.name}'",
            "left_value": cast_to_string(cross.left),
            "right_value": cast_to_string(cross.right),
            "hash_bucket": bucket_of(cross.columns, cross.buckets, hash_name),
        }
        for cross in crosses
    )
    return unpivot(examples, keep_cols, row_specs)


def active_indices_sql(encoded_column: str) -> str:
    """Return SQL for the active indices in `indicators` or `slots`, in ascending order."""
    return f"array_remove({encoded_column}, {MISSING_INDEX})"


def encode(
    examples: DataFrame, layout: FeatureLayout, keep_cols: Sequence[str]
) -> DataFrame:
    """Encode the linear and network inputs compactly as four fixed-length arrays.

    `numbers` holds the network's numeric features. `indicators` has one index per one-hot block,
    and `slots` one per block and cross of the linear input; inactive entries are `MISSING_INDEX`.
    `buckets` has one hash bucket per embedded ID.
    """
    hashed_features = [*layout.embedded, *layout.crosses]
    return _assemble_feature_arrays(
        examples,
        layout,
        keep_cols,
        {f.name: _hash_bucket_sql(f, layout) for f in hashed_features},
    )


def encode_ablations(
    encoded_df: DataFrame, layout: FeatureLayout, keep_cols: Sequence[str]
) -> DataFrame:
    """Re-encode each example once per `feature`, with that feature set to its default.

    `encoded_df` holds both the raw features and their encoding, so only the hash buckets that
    depend on the ablated feature are recomputed.
    """
    existing_bucket_exprs = {
        feature.name: f"buckets[{i}]" for i, feature in enumerate(layout.embedded)
    }
    cross_offsets = with_offsets(layout.crosses, layout.first_cross_slot)
    for i, (cross, offset) in enumerate(cross_offsets, len(layout.linear_blocks)):
        existing_bucket_exprs[cross.name] = f"slots[{i}] - {offset}"
    bucket_exprs = {}
    for hashed_feature in [*layout.embedded, *layout.crosses]:
        needs_rehash = (
            f"array_contains({string_array_literal(hashed_feature.columns)}, feature)"
        )
        bucket_exprs[hashed_feature.name] = (
            f"IF({needs_rehash}, {_hash_bucket_sql(hashed_feature, layout)}, {existing_bucket_exprs[hashed_feature.name]})"
        )
    ablated_exprs = [
        f"IF(feature = '{name}', NULL, {name}) AS {name}" for name in FEATURES
    ]
    ablated_df = encoded_df.selectExpr(
        "*", f"explode({string_array_literal(FEATURES)}) AS feature"
    ).selectExpr(*keep_cols, "feature", "slots", "buckets", *ablated_exprs)
    return _assemble_feature_arrays(
        ablated_df, layout, [*keep_cols, "feature"], bucket_exprs
    )


def _hash_bucket_sql(
    feature: EmbeddingFeature | CrossFeature, layout: FeatureLayout
) -> str:
    return bucket_of(feature.columns, feature.buckets, layout.hash_name)


def _assemble_feature_arrays(
    examples: DataFrame,
    layout: FeatureLayout,
    keep_cols: Sequence[str],
    bucket_exprs: Mapping[str, str],
) -> DataFrame:
    """Build the four encoded arrays, given the hash bucket SQL for each ID and cross.

    The categorical indices are deliberately wrapped in `zip_with`. Without it, whole-stage codegen
    would fuse the hashes into one method that is too large to JIT-compile and runs three times
    slower. The hashes stay outside because Spark interprets higher-order function arguments.
    """
    categorical_features = [*layout.linear_blocks, *layout.indicators]

    def offset_indices_sql(
        features: Sequence[CategoricalFeature], base_offset: int = 0
    ) -> str:
        indices_sql = ", ".join(f"_{feature.name}" for feature in features)
        offsets_sql = ", ".join(
            str(offset) for _, offset in with_offsets(features, base_offset)
        )
        position_sql = f"int(nvl(start + i, {MISSING_INDEX}))"
        return f"zip_with(array({indices_sql}), array({offsets_sql}), (i, start) -> {position_sql})"

    cross_slots_sql = ", ".join(
        f"nvl({offset} + {bucket_exprs[cross.name]}, {MISSING_INDEX})"
        for cross, offset in with_offsets(layout.crosses, layout.first_cross_slot)
    )
    indicator_slots_sql = offset_indices_sql(
        layout.indicators, layout.first_indicator_slot
    )
    numeric_sql = f"CAST(array({', '.join(layout.numbers)}) AS ARRAY<DOUBLE>)"
    if layout.log_numbers:
        numeric_sql = (
            f"transform({numeric_sql}, x -> signum(x) * log1p(abs(x)) / {LOG_SCALE})"
        )
    return add_category_indices(examples, categorical_features).selectExpr(
        *keep_cols,
        f"{numeric_sql} AS numbers",
        f"{offset_indices_sql(layout.indicators)} AS indicators",
        f"concat({offset_indices_sql(layout.linear_blocks)}, array({cross_slots_sql}), {indicator_slots_sql}) AS slots",
        f"array({', '.join(bucket_exprs[feature.name] for feature in layout.embedded)}) AS buckets",
    )
