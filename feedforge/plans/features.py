"""Queries that encode the examples, order them for training, and profile their features."""

from pyspark.sql import DataFrame, SparkSession

from feedforge.features import encoding, profiles, vocabularies
from feedforge.features.layout import (
    INTEGER_CODED_FEATURES,
    CROSSES,
    ID_FEATURES,
    INDICATOR_NAMES,
    NUMERIC_FEATURE_NAMES,
)
from feedforge.model.settings import DEFAULT_SETTINGS
from feedforge.operators import ordering
from feedforge.runtime import new_scratch_path
from feedforge.schemas import PAIR_COLUMNS
from feedforge.sources.outputs import publish_table
from feedforge.sources.tables import read_repartitioned, read_table

_ID_COLUMNS = ["example_id"]


def _examples(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "examples")


def _read_train_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    return _examples(spark, table_dir).filter("split = 'train'")


def hash_id_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hash each example's five ID features into buckets."""
    return encoding.hash_ids(_examples(spark, table_dir), ID_FEATURES, _ID_COLUMNS)


def feature_crosses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hash each example's 17 user-item feature crosses into buckets."""
    return encoding.hash_crosses(
        read_repartitioned(spark, table_dir, "examples"), CROSSES, _ID_COLUMNS
    )


def vocabulary_indices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Map each vocabulary feature's value to its index, or to -1 if it is out of vocabulary."""
    vocabulary_features = vocabularies.read_layout(spark, table_dir).listed_features
    indexed_df = encoding.index_features(
        _examples(spark, table_dir), vocabulary_features, _ID_COLUMNS, fallback=-1
    )
    return indexed_df.drop("out_of_range")


def oov_bucket_indices(
    spark: SparkSession, table_dir: str, extra_buckets: int = 3
) -> DataFrame:
    """Return vocabulary indices, assigning out-of-vocabulary (OOV) values to shared buckets."""
    vocabulary_features = vocabularies.read_layout(spark, table_dir).listed_features
    return encoding.index_with_oov_buckets(
        _examples(spark, table_dir), vocabulary_features, _ID_COLUMNS, extra_buckets
    )


def identity_indices(
    spark: SparkSession, table_dir: str, fallback: int | None = -1
) -> DataFrame:
    """Use the values of the six integer-coded features directly as indices.

    If `fallback` is None, an out-of-range value fails the job.
    """
    return encoding.index_features(
        _examples(spark, table_dir), INTEGER_CODED_FEATURES, _ID_COLUMNS, fallback
    )


def indicator_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each example's active indices after one-hot encoding the 12 categorical features."""
    layout = vocabularies.read_layout(spark, table_dir)
    encoded_df = encoding.encode(_examples(spark, table_dir), layout, _ID_COLUMNS)
    return encoded_df.selectExpr(
        *_ID_COLUMNS, f"{encoding.active_indices_sql('indicators')} AS positions"
    )


def shuffle_examples(spark: SparkSession, table_dir: str, seed: int = 0) -> DataFrame:
    """Shuffle the train examples deterministically so that a user's rows are not clustered."""
    train_df = _read_train_examples(spark, table_dir).select(
        "example_id", "user_id", "label"
    )
    return ordering.shuffle_rows(train_df, "example_id", seed)


def epoch_batches(
    spark: SparkSession, table_dir: str, batch_size: int = 5120
) -> DataFrame:
    """Assign each train example to a batch in each epoch, without shuffling."""
    train_df = _read_train_examples(spark, table_dir).select("example_id", "label")
    return ordering.assign_batches(
        train_df, _ID_COLUMNS, DEFAULT_SETTINGS.epochs, batch_size
    )


def approx_distinct_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the cardinality of each hashed feature and cross, to help choose bucket counts."""
    return profiles.estimate_cardinality(
        _examples(spark, table_dir), [*ID_FEATURES, *CROSSES]
    )


def hash_collisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return exact MD5 bucket collision counts for the ID features and crosses."""
    examples_df = read_repartitioned(spark, table_dir, "examples")
    return profiles.count_hash_collisions(examples_df, [*ID_FEATURES, *CROSSES])


def approx_numeric_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate quantiles of the five numeric features per split, to detect outliers and drift."""
    return profiles.estimate_quantiles(
        _examples(spark, table_dir), NUMERIC_FEATURE_NAMES, (1, 25, 50, 75, 90, 99)
    )


def train_test_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the test IDs and pairs seen in training, and the cold-start rows with unseen ones."""
    columns_by_kind = {feature.name: feature.columns for feature in ID_FEATURES} | {
        "pair": PAIR_COLUMNS
    }
    return profiles.compute_split_overlap(_examples(spark, table_dir), columns_by_kind)


def feature_value_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each categorical value's frequency and engagement rate between train and test."""
    return profiles.profile_feature_values(_examples(spark, table_dir), INDICATOR_NAMES)


def vocabulary_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report out-of-vocabulary and out-of-range counts for each categorical feature."""
    layout = vocabularies.read_layout(spark, table_dir)
    return vocabularies.coverage(_examples(spark, table_dir), layout.indicators)


def rebuild_vocabularies(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the vocabularies with new terms from the train set and publish them to `output`."""
    vocabularies_df = read_table(spark, table_dir, "vocabularies")
    terms_df = vocabularies.extend(
        vocabularies_df, _read_train_examples(spark, table_dir)
    )
    output = output or new_scratch_path(spark, "vocabularies")
    publish_table(vocabularies.collect_term_lists(terms_df), output, "vocabularies")
    return terms_df
