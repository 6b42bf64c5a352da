"""Queries for scoring with the stored model and evaluating it."""

from pyspark.sql import DataFrame, SparkSession

from feedforge.features.encoding import encode
from feedforge.features.layout import ID_FEATURES, DEFAULT_HASH_NAME, FeatureLayout
from feedforge.features.vocabularies import read_layout
from feedforge.jobs import models
from feedforge.model import inputs, scoring
from feedforge.model.stored import StoredModel
from feedforge.operators import metrics
from feedforge.runtime import checkpoint, new_scratch_path
from feedforge.sources.tables import read_repartitioned, read_table, table_path

SEGMENT_COLUMNS = ("user_country", "item_lang")


def _examples(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_repartitioned(spark, table_dir, "examples")


def _load_scorer(spark: SparkSession, table_dir: str) -> scoring.Scorer:
    return scoring.create_scorer(StoredModel.from_tables(spark, table_dir))


def _load_and_score_examples(
    spark: SparkSession, table_dir: str, *keep: str
) -> DataFrame:
    return _load_scorer(spark, table_dir).score(
        _examples(spark, table_dir), ["split", "label", *keep]
    )


def _load_embedding_inputs(
    spark: SparkSession, table_dir: str
) -> tuple[DataFrame, DataFrame, FeatureLayout]:
    """Return the encoded examples, the stored embeddings and their shared feature layout."""
    layout = read_layout(spark, table_dir)
    encoded_df = encode(_examples(spark, table_dir), layout, ["example_id", "label"])
    return encoded_df, read_table(spark, table_dir, "model_embeddings"), layout


def embedding_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Look up the stored embeddings for each example's five ID features."""
    tables = _examples(spark, table_dir), read_table(
        spark, table_dir, "model_embeddings"
    )
    return inputs.lookup_embeddings(
        *tables, ID_FEATURES, DEFAULT_HASH_NAME, ["example_id"]
    )


def embedding_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the examples' IDs that have a stored embedding, an indicator of model staleness."""
    tables = _examples(spark, table_dir), read_table(
        spark, table_dir, "model_embeddings"
    )
    return inputs.compute_embedding_coverage(*tables, ID_FEATURES, DEFAULT_HASH_NAME)


def linear_input(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build each example's sparse input to the linear component."""
    return inputs.build_linear_input(
        *_load_embedding_inputs(spark, table_dir), ["example_id", "label"]
    )


def network_input(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build each example's dense input to the network."""
    return inputs.build_network_input(
        *_load_embedding_inputs(spark, table_dir), ["example_id", "label"]
    )


def linear_logits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each example's linear logit and the contribution of feature crosses to it."""
    model = StoredModel.from_tables(spark, table_dir, "linear")
    encoded_df = encode(
        _examples(spark, table_dir), model.architecture.layout, ["example_id"]
    )
    return inputs.compute_linear_logits(encoded_df, model, "example_id")


def network_logits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the network's logit for each example."""
    scorer = scoring.create_scorer(StoredModel.from_tables(spark, table_dir, "network"))
    scored_df = scorer.score(_examples(spark, table_dir), ["example_id"])
    return scored_df.selectExpr("example_id", "logit AS network_logit")


def score_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the engagement probability of each example."""
    input_path = table_path(table_dir, "examples")
    output_path = new_scratch_path(spark, "scores")
    return models.score_table(spark, table_dir, input_path, output_path).read(
        models.SCORES
    )


def top_items_per_user(
    spark: SparkSession, table_dir: str, limit: int = 10
) -> DataFrame:
    """Return each user's highest-scoring items among that user's logged candidates."""
    snapshots_df = read_table(spark, table_dir, "feature_snapshots")
    return scoring.recommend(snapshots_df, _load_scorer(spark, table_dir), limit)


def evaluate_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute AUC, log loss and accuracy per split: overall, by country and by language."""
    return metrics.quality_by_segment(
        _load_and_score_examples(spark, table_dir, *SEGMENT_COLUMNS), SEGMENT_COLUMNS
    )


def per_user_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute AUC and ranking metrics per split and user."""
    scored_df = checkpoint(
        _load_and_score_examples(spark, table_dir, "user_id", "example_id").drop(
            "probability"
        )
    )
    return metrics.ranking_quality(scored_df, ["split", "user_id"], "example_id")


def calibration_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed engagement rates in ten bins."""
    return metrics.calibration(_load_and_score_examples(spark, table_dir), ["split"])


def feature_ablation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure how test set performance degrades when each feature in turn is treated as missing."""
    test_df = _examples(spark, table_dir).filter("split = 'test'")
    return scoring.ablate_features(test_df, _load_scorer(spark, table_dir))
