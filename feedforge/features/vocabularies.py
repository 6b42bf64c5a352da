"""Load vocabularies, measure their coverage, and extend them with new terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from feedforge.features.encoding import cast_to_string, unpivot
from feedforge.features.layout import (
    VOCABULARY_FEATURE_NAMES,
    CategoricalFeature,
    FeatureLayout,
    build_engagement_layout,
)
from feedforge.operators.ordering import add_row_numbers
from feedforge.runtime import checkpoint, dataframe_from_rows
from feedforge.sources.tables import read_table


def load_layout(vocabularies: DataFrame) -> FeatureLayout:
    """Build the engagement layout from a `(feature, terms)` vocabulary table."""
    vocab_df = vocabularies.filter(
        col("feature").isin(*VOCABULARY_FEATURE_NAMES)
    ).select("feature", "terms")
    return build_engagement_layout(dict(vocab_df.collect()))


def read_layout(spark: SparkSession, table_dir: str) -> FeatureLayout:
    return load_layout(read_table(spark, table_dir, "vocabularies"))


def unpivot_terms(
    examples: DataFrame, feature_names: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per example and `feature`, with the value as the string column `term`."""
    return unpivot(
        examples,
        keep_cols,
        (
            {"feature": f"'{name}'", "term": cast_to_string(name)}
            for name in feature_names
        ),
    )


def coverage(examples: DataFrame, features: Sequence[CategoricalFeature]) -> DataFrame:
    """Report vocabulary coverage and out-of-vocabulary values per split and feature."""
    spark = examples.sparkSession
    known_terms_df = dataframe_from_rows(
        spark,
        (
            (feature.name, str(term), True)
            for feature in features
            for term in (
                range(feature.width) if feature.terms is None else feature.terms
            )
        ),
        "feature STRING, term STRING, known BOOLEAN",
    )
    widths_sql = ", ".join(f"'{feature.name}', {feature.width}" for feature in features)
    terms_df = unpivot_terms(
        examples, [feature.name for feature in features], ["split"]
    )
    is_oov = "known IS NULL AND term != ''"
    return (
        terms_df.groupBy("split", "feature", "term")
        .count()
        .join(known_terms_df, ["feature", "term"], "left")
        .groupBy("split", "feature")
        .agg(
            expr("sum(IF(known, count, 0)) AS known_rows"),
            expr("sum(IF(term = '', count, 0)) AS empty_rows"),
            expr(f"sum(IF({is_oov}, count, 0)) AS unknown_rows"),
            expr(f"count_if({is_oov}) AS unknown_values"),
            expr(
                f"min_by(term, struct(-count, term)) FILTER (WHERE {is_oov}) AS top_unknown"
            ),
            expr(
                f"CAST(map({widths_sql})[feature] - count(known) AS INT) AS unused_positions"
            ),
        )
    )


def extend(vocabularies: DataFrame, examples: DataFrame) -> DataFrame:
    """Return all existing and observed terms with their `term_index`, `train_rows` and `is_new`.

    Existing terms keep their index, so trained models remain valid. New terms are appended in
    code point order.
    """
    vocab_df = vocabularies.filter(col("feature").isin(*VOCABULARY_FEATURE_NAMES))
    existing_df = vocab_df.selectExpr(
        "feature", "posexplode(terms) AS (term_index, term)"
    )
    observed_df = (
        unpivot_terms(examples, VOCABULARY_FEATURE_NAMES)
        .filter("term != ''")
        .groupBy("feature", "term")
        .count()
    )
    terms_df = existing_df.join(observed_df, ["feature", "term"], "full").selectExpr(
        "*", "term_index IS NULL AS is_new"
    )
    sort_cols = ["feature", "is_new", "term_index", "term"]
    ranked_df, _ = add_row_numbers(checkpoint(terms_df), sort_cols, "rank")
    offsets_df = ranked_df.groupBy("feature").agg(expr("min(rank) AS start"))
    return ranked_df.join(broadcast(offsets_df), "feature").selectExpr(
        "feature",
        "term",
        "CAST(rank - start AS INT) AS term_index",
        "coalesce(count, 0) AS train_rows",
        "is_new",
    )


def collect_term_lists(terms_df: DataFrame) -> DataFrame:
    """Aggregate the output of `extend` into a `(feature, terms)` table with one row per feature."""
    sorted_terms_sql = (
        "sort_array(collect_list(struct(term_index, term))).term AS terms"
    )
    return terms_df.groupBy("feature").agg(expr(sorted_terms_sql))
