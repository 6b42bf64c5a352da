"""A language model that mixes hashed-context bit predictors and scores texts in bits per byte.

1. Spark counts the byte n-grams in the training texts and aggregates the counts into the hashed
   slots of the predictors, with one predictor per context length.
2. Gated mixing weights and an adaptive probability map are trained online on a held-out fold. The
   predictors used in this step exclude that fold; otherwise long contexts would appear more
   reliable than they are. The final predictors use counts from all texts.
3. Scoring processes each text bit by bit while adapting the weights to that text. Texts are scored
   independently, so scores do not depend on partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from feedforge.llm import arrays, bit_prediction
from feedforge.llm.frames import (
    pack_passthrough_columns,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.runtime import broadcast, materialize

# The table of one-byte slots is sized by the number of distinct n-grams, rounded up to whole pages.
SLOTS_PER_GRAM = 48
PAGE_SLOTS = 2**18
MAX_SLOTS = 2**28
# One fold is held out to tune the mixer. Folds are assigned by text hash, so duplicates share a fold.
NUM_FOLDS = 8
TUNING_GRAMS_PER_TASK = 2**16
TUNING_PASSES = 3
MERGE_GRAMS = 2**20


@dataclass(frozen=True)
class MixingModel:
    """The predictors' slot `table` and the `parameters` that mix and calibrate their predictions."""

    table: np.ndarray
    parameters: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_slots: int = MAX_SLOTS) -> "MixingModel":
        """Fit the model on all texts, including duplicates. Empty input yields a uniform model.

        The table is broadcast, so `max_slots` caps its size in bytes. A corpus that needs more
        slots is still counted in full, but with more hash collisions between contexts.
        """
        ngram_counts = materialize(count_ngrams(docs), "grams")
        num_ngrams, num_tuning = ngram_counts.selectExpr(
            "count(*)", "count_if(n_tuning > 0)"
        ).first()
        num_pages = max(
            1,
            min(-(-num_ngrams * SLOTS_PER_GRAM // PAGE_SLOTS), max_slots // PAGE_SLOTS),
        )
        table, table_without_fold = _build_slot_tables(ngram_counts, num_pages)
        return cls(
            table,
            _tune_parameters(
                ngram_counts.filter("n_tuning > 0"), num_tuning, table_without_fold
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the log10 probability of each text) and `bits_per_byte` columns.

        Null, empty and blank texts are scored as just the end marker. Identical texts get
        identical scores.
        """
        scored = docs.select(
            pack_passthrough_columns(docs.columns),
            self.scores(docs.sparkSession).alias("found"),
        )
        return unpack_passthrough_columns(
            scored.select("row", "found.*"), "score", "bits_per_byte"
        )

    def scores(self, spark: SparkSession) -> Column:
        """Return a struct of `score` and `bits_per_byte` to compute in one pass with other columns."""
        broadcast_model = spark.sparkContext.broadcast((self.table, self.parameters))

        def score_texts(texts: pa.Array) -> pa.Array:
            bits, lengths = bit_prediction.compute_code_lengths(
                texts, *broadcast_model.value
            )
            return arrays.struct_array(
                score=-bits * np.log10(2), bits_per_byte=bits / lengths
            )

        return arrays.text_udf(score_texts, "score DOUBLE, bits_per_byte DOUBLE")(
            sanitize_text()
        )


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Count each distinct `gram` across all texts (`n`) and in the tuning fold (`n_tuning`)."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("gram", use_threads=False)
        sums = grouped.aggregate([("n", "sum"), ("n_tuning", "sum")])
        return sums.rename_columns({"n_sum": "n", "n_tuning_sum": "n_tuning"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch_counts in chain.from_iterable(map(_count_batch_ngrams, batches)):
            partial_counts.append(batch_counts)
            if sum(map(len, partial_counts)) > MERGE_GRAMS:
                yield from merge_counts(partial_counts).to_batches()
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts).to_batches()

    texts = docs.select(sanitize_text().alias("text"))
    texts = texts.withColumn("tuning", xxhash64("text") % NUM_FOLDS == 0)
    counts = texts.mapInArrow(count_partition, "gram LONG, n LONG, n_tuning LONG")
    return counts.groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("n_tuning").alias("n_tuning")
    )


def _count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for is_tuning in (False, True):
        for chunk in arrays.split_batches(
            [batch.filter(pc.equal(batch["tuning"], is_tuning))]
        ):
            ngrams, counts = np.unique(
                bit_prediction.extract_ngrams(chunk["text"])[0], return_counts=True
            )
            yield pa.table(
                {"gram": ngrams, "n": counts, "n_tuning": counts * is_tuning}
            )


def _build_slot_tables(ngram_counts: DataFrame, num_pages: int) -> np.ndarray:
    """Build two slot state tables: one from all texts and one excluding the tuning fold."""
    table_size = num_pages * PAGE_SLOTS

    def scatter_to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch["gram"].to_numpy()
            bits, nodes = bit_prediction.extract_bits(ngrams)
            slots = [
                bit_prediction.compute_slot_indices(ngrams, nodes, order, table_size)
                for order in range(bit_prediction.NUM_ORDERS)
            ]
            cells, inverse_indices = np.unique(
                2 * np.stack(slots) + bits, return_inverse=True
            )
            page_ids, lengths = np.unique(cells // (2 * PAGE_SLOTS), return_counts=True)
            columns = {"cells": (cells % (2 * PAGE_SLOTS)).astype(np.int32)}
            for name in ("n", "n_tuning"):
                counts = np.broadcast_to(
                    batch[name].to_numpy()[:, None], inverse_indices.shape
                )
                columns[name] = np.bincount(inverse_indices.ravel(), counts.ravel())
            list_columns = {
                name: arrays.list_array(column, lengths)
                for name, column in columns.items()
            }
            yield pa.record_batch({"page": page_ids, **list_columns})

    def aggregate_page(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * PAGE_SLOTS))
        for batch in batches:
            cells, n, n_tuning = (
                batch[name].flatten().to_numpy() for name in ("cells", "n", "n_tuning")
            )
            counts += [
                np.bincount(cells, weights, 2 * PAGE_SLOTS)
                for weights in (n, n - n_tuning)
            ]
        states = bit_prediction.quantize_counts(counts[:, 0::2], counts[:, 1::2])
        yield pa.record_batch({"page": [key[0].as_py()], "states": [states.tobytes()]})

    schema = "page LONG, cells ARRAY<INT>, n ARRAY<DOUBLE>, n_tuning ARRAY<DOUBLE>"
    counts_by_page = ngram_counts.mapInArrow(scatter_to_pages, schema).groupBy("page")
    tables = np.full(
        (2, num_pages, PAGE_SLOTS),
        bit_prediction.quantize_counts(np.zeros(1), np.zeros(1)),
    )
    for page, states in counts_by_page.applyInArrow(
        aggregate_page, "page LONG, states BINARY"
    ).collect():
        tables[:, page] = np.frombuffer(states, np.uint8).reshape(2, -1)
    return tables.reshape(2, table_size)


def _tune_parameters(
    ngram_counts: DataFrame, num_ngrams: int, table: np.ndarray
) -> np.ndarray:
    """Train online on shards of the tuning n-grams in parallel and average the parameters."""
    if not num_ngrams:
        return bit_prediction.initial_parameters()
    with broadcast(ngram_counts.sparkSession, table) as broadcast_table:

        def train_shard(rows: pa.Table) -> pa.Table:
            ngrams = rows["gram"].to_numpy()
            counts = rows["n_tuning"].to_numpy()
            parameters = bit_prediction.train_online(
                ngrams, counts, broadcast_table.value, TUNING_PASSES
            )
            return pa.table({"place": np.arange(len(parameters)), "value": parameters})

        shard_id = pmod(xxhash64("gram"), lit(-(-num_ngrams // TUNING_GRAMS_PER_TASK)))
        shards = ngram_counts.withColumn("shard", shard_id).groupBy("shard")
        means = (
            shards.applyInArrow(train_shard, "place LONG, value FLOAT")
            .groupBy("place")
            .avg("value")
        )
        return np.array([value for _, value in sorted(means.collect())], np.float32)
