"""Scoring examples with a model, in double precision."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from feedforge.features.encoding import ENCODED_COLUMNS, encode, encode_ablations
from feedforge.functions.probability import log_loss, sigmoid
from feedforge.model import inputs, kernels, vectors
from feedforge.model.architecture import MAX_BROADCAST_PARAMETERS, Architecture
from feedforge.model.shards import Reach, requests_of
from feedforge.model.stored import StoredModel
from feedforge.operators.ordering import top_per_key
from feedforge.operators.snapshots import current_features
from feedforge.runtime import checkpoint, tasks_for
from feedforge.schemas import FEATURES

# Rows per matrix product: few enough for the activations to stay in the processor's cache.
CHUNK_ROWS = 480
# Up to about this many examples share one look-up of the weights that they read.
LOOK_UP_ROWS = 2**17


class Scorer(ABC):
    """A model made ready to score any number of DataFrames.

    In a `with` block, it frees its broadcast at the end. Its DataFrames can't be computed after.
    """

    architecture: Architecture
    _shared: Broadcast | None = None

    def __enter__(self) -> Scorer:
        return self

    def __exit__(self, *failure) -> None:
        if self._shared:
            self._shared.destroy()

    def score(self, examples: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The `keep` columns, `logit` and `probability` of every example."""
        encoded = encode(examples, self.architecture.layout, keep)
        return self.score_encoded(encoded).select(*keep, "logit", "probability")

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add `logit` and `probability` to examples that are already encoded."""
        probability = f"{sigmoid('logit')} AS probability"
        return self._with_logit(encoded).selectExpr(
            *encoded.columns, "logit", probability
        )

    @abstractmethod
    def _with_logit(self, encoded: DataFrame) -> DataFrame: ...


class BroadcastScorer(Scorer):
    """Sends the whole model to every executor, so that the examples are never shuffled."""

    def __init__(self, model: StoredModel):
        self.architecture = model.architecture
        self._shared = model.layers.sparkSession.sparkContext.broadcast(
            model.collect_weights()
        )

    def _with_logit(self, encoded: DataFrame) -> DataFrame:
        shape, shared = self.architecture, self._shared

        def logits(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            (values,) = vectors.dense(shared.value, shape.size)
            weights = kernels.Weights(
                shape, values, values[shape.layer_starts[0] :].astype(float)
            )
            for chunk in chunks:
                batches = kernels.batches_of(
                    [pa.RecordBatch.from_struct_array(chunk)], CHUNK_ROWS
                )
                yield pa.array(
                    np.concatenate([_logits(weights, batch) for batch in batches])
                )

        needed = [
            name for name in ENCODED_COLUMNS if name != "slots" or shape.has_linear
        ]
        return encoded.withColumn("logit", arrow_udf(logits, "double")(struct(*needed)))


def _logits(weights: kernels.Weights, batch: kernels.Batch) -> np.ndarray:
    """Fills a short batch up, as a matrix product rounds its leftover rows differently.

    Examples with equal features so get exactly equal scores, wherever they stand.
    """
    filled = {
        name: np.resize(rows, (CHUNK_ROWS, rows.shape[1]))
        for name, rows in batch.items()
    }
    return weights.forward(filled)[0][: len(batch["buckets"])]


class JoinScorer(Scorer):
    """Joins the examples to the embeddings and linear weights, and broadcasts only the layers."""

    def __init__(self, model: StoredModel):
        self.architecture = model.architecture
        self._model = model
        layers = kernels.split_layers(model.architecture, model.collect_layers())
        self._shared = model.layers.sparkSession.sparkContext.broadcast(layers)

    def _with_logit(self, encoded: DataFrame) -> DataFrame:
        layers = self._shared

        def network(*columns: pa.Array) -> pa.Array:
            activations = kernels.network_activations(
                layers.value, *map(kernels.to_numpy, columns)
            )
            return pa.array(activations[-1][:, 0])

        logit = col("linear_logit")
        if self.architecture.has_network:
            logit += arrow_udf(network, "double")("numbers", "indicators", "vectors")
        return join_model(encoded, self._model).withColumn("logit", logit)


def join_model(
    encoded: DataFrame, model: StoredModel, partitions: int | None = None
) -> DataFrame:
    """Add all that the layers have no part in: `linear_logit` and, for a network, its `vectors`.

    The examples are dealt into `partitions`, if given, before the vectors widen them.
    """
    shape = model.architecture
    rows = _numbered(encoded)
    joined = rows.repartition(partitions, "_row") if partitions else rows
    if shape.has_network:
        joined = inputs.with_vectors(
            joined, model.embeddings, shape.layout, "network_vector"
        )
    if shape.has_linear:
        return joined.join(inputs.linear_logits(rows, model, "_row"), "_row")
    return joined.withColumn("linear_logit", lit(0.0))


class LookUpScorer(Scorer):
    """Sends each shard of the examples the places that it reads of a vector in blocks.

    This suits weights that are still being trained: nothing is converted, collected or broadcast.
    """

    def __init__(self, architecture: Architecture, blocks: DataFrame):
        self.architecture = architecture
        self._blocks = blocks

    def _with_logit(self, encoded: DataFrame) -> DataFrame:
        shape = self.architecture
        rows = _numbered(encoded)

        def score(examples: pa.Table, blocks: pa.Table) -> pa.Table:
            batch = kernels.to_batch(examples.select(ENCODED_COLUMNS))
            reach = Reach.of(batch, shape)
            weights = kernels.Weights(
                reach.narrowed, reach.values(blocks, 1)[0].astype(float)
            )
            columns = reach.renumbered(batch).items()
            logits = [
                _logits(
                    weights,
                    {name: own[first : first + CHUNK_ROWS] for name, own in columns},
                )
                for first in range(0, len(examples), CHUNK_ROWS)
            ]
            return examples.append_column("logit", pa.array(np.concatenate(logits)))

        count = tasks_for(rows.sparkSession, rows.count(), LOOK_UP_ROWS)
        dealt = rows.selectExpr("*", f"int(pmod(xxhash64(_row), {count})) AS shard")
        dealt = dealt.repartitionById(count, "shard")
        requests = requests_of(dealt, shape, "shard")
        reached = vectors.look_up(self._blocks, requests, count, np.float32, depth=1)
        return (
            dealt.groupBy("shard")
            .cogroup(reached.repartitionById(count, "shard").groupBy("shard"))
            .applyInArrow(
                score, dealt.withColumn("logit", lit(None).cast("double")).schema
            )
        )


def _numbered(rows: DataFrame) -> DataFrame:
    return checkpoint(rows.selectExpr("*", "monotonically_increasing_id() AS _row"))


def scorer_for(model: StoredModel) -> Scorer:
    """Check a model against its layout, and choose how to score by its size."""
    fits = model.architecture.size <= MAX_BROADCAST_PARAMETERS
    return BroadcastScorer(model) if fits else JoinScorer(model)


def compare_scores(
    examples: DataFrame, old: Scorer, new: Scorer, keep: Sequence[str]
) -> DataFrame:
    """The `keep` columns, `old_logit` and `old_probability`, and then the new scorer's result."""
    renamed = {"logit": "old_logit", "probability": "old_probability"}
    before = old.score(examples, list(dict.fromkeys([*keep, *FEATURES])))
    return new.score(before.withColumnsRenamed(renamed), [*keep, *renamed.values()])


def recommend(snapshots: DataFrame, scorer: Scorer, limit: int) -> DataFrame:
    """Each user's `limit` best items. An item is a candidate if its latest snapshot is valid."""
    keep = ["pair_user_id", "pair_item_id", "snapshot_id"]
    scored = scorer.score(current_features(snapshots), keep).withColumnsRenamed(
        {"pair_user_id": "user_id", "pair_item_id": "item_id"}
    )
    best = top_per_key(scored, "user_id", "logit DESC, item_id", limit, "item_rank")
    return best.select("user_id", "item_rank", "item_id", "snapshot_id", "probability")


def ablate_features(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Per feature, the loss and the mean change of probability if it took its default."""
    layout = scorer.architecture.layout
    scored = scorer.score_encoded(encode(examples, layout, ["label", *FEATURES]))
    # A decimal sum is exact, so the same rows give the very same base loss for every feature.
    base_loss = f"CAST({log_loss()} AS DECIMAL(28, 16)) AS base_loss"
    base = scored.selectExpr("*", "probability AS base_probability", base_loss)
    variants = encode_ablations(
        base, layout, ["label", "base_probability", "base_loss"]
    )
    return (
        scorer.score_encoded(variants)
        .groupBy("feature")
        .agg(
            expr("double(sum(base_loss)) / count(*) AS base_log_loss"),
            expr(f"avg({log_loss()}) AS log_loss"),
            expr("avg(abs(probability - base_probability)) AS mean_shift"),
        )
    )
