"""An exact, smoothed unigram model of the corpus, used as a baseline for richer language models.

The vocabulary is a table of any size. A bounded number of its most frequent words are broadcast
and scored map-side. The remaining words are scored through a join, where none is a hot key.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, length, monotonically_increasing_id

from feedforge.llm import arrays
from feedforge.llm.frames import (
    pack_passthrough_columns,
    top_k_by_count,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.runtime import materialize

MAX_BROADCAST_WORDS = 2**19
MAX_BROADCAST_WORD_BYTES = 64
# Words are counted and looked up once per slice, so larger slices reduce repeated work.
COUNTING_SLICE_BYTES = 16 * 2**20
SCORING_SLICE_BYTES = 4 * 2**20
_PARTIAL_SCORE_SCHEMA = "n_tokens LONG, n_known LONG, log_counts DOUBLE, rare ARRAY<STRUCT<word BINARY, times LONG>>"


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct `word`, as bytes with A-Z lowercased, and its count `n`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, limit=COUNTING_SLICE_BYTES):
            counts = pc.list_flatten(_tokenize_words(batch["text"])).value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_batches, "word BINARY, n LONG"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def score_unigrams(
    docs: DataFrame,
    training_docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    smoothing: float = 0.1,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    **extra_columns: Column,
) -> DataFrame:
    """Return `passthrough_columns` plus `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    Tokens are a text's words plus an end-of-text token, so a null or empty text has one token. The
    score sums log10((c + s) / (N + s * (V + 1))) over them, where s is the smoothing, c is the
    token's count, and N and V are the total and distinct token counts of `training_docs`. Duplicate
    rows are each counted and scored. With no training rows, no token is known and all scores are 0.

    `extra_columns` are computed in the same pass, so their UDFs share its Python worker.
    """
    vocabulary = materialize(count_words(training_docs), "vocabulary")
    n_end_tokens = training_docs.count()
    vocab_size, n_words = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    log_total = math.log10(
        n_words + n_end_tokens + smoothing * (vocab_size + bool(n_end_tokens) + 1)
    )
    short_words = vocabulary.filter(length("word") <= MAX_BROADCAST_WORD_BYTES)
    frequent_words = (
        top_k_by_count(short_words, broadcast_words).toArrow().combine_chunks()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        return _score_frequent_words(
            texts, broadcast_vocab.value, n_end_tokens, smoothing
        )

    score_udf = arrays.text_udf(
        compute_partial_scores, _PARTIAL_SCORE_SCHEMA, SCORING_SLICE_BYTES
    )
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    partial_scores = docs.select(
        pack_passthrough_columns(passthrough_columns),
        *aliased_columns,
        score_udf(sanitize_text()).alias("part"),
    ).select(
        "row", *extra_columns, "part.*", monotonically_increasing_id().alias("row_id")
    )
    partial_scores = materialize(partial_scores, "unigram-scores")
    rare_scores = (
        partial_scores.select("row_id", inline("rare"))
        .join(vocabulary, "word", "left")
        .groupBy("row_id")
        .agg(
            expr("sum(IF(n > 0, times, 0)) AS rare_known"),
            expr(
                f"sum(times * log10(coalesce(n, 0) + {smoothing}D)) AS rare_log_counts"
            ),
        )
    )
    scores = partial_scores.join(rare_scores, "row_id", "left").selectExpr(
        "row",
        *extra_columns,
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        f"{n_words + n_end_tokens}L AS train_tokens",
        f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * {log_total}D AS base_score",
    )
    return unpack_passthrough_columns(
        scores, "n_tokens", "n_known", "train_tokens", "base_score", *extra_columns
    )


def _tokenize_words(texts: pa.Array) -> pa.ChunkedArray:
    return pa.chunked_array(
        arrays.split_words(texts[text_slice])
        for text_slice in arrays.slice_texts(texts)
    )


def _score_frequent_words(
    texts: pa.Array, frequent_words: pa.Table, n_end_tokens: int, smoothing: float
) -> pa.Array:
    """Score each text's end-of-text token and frequent words, and list its rare words for the join."""
    words = _tokenize_words(texts).combine_chunks()
    lengths = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    matched_counts = frequent_words["n"].take(
        pc.index_in(encoded.dictionary, frequent_words["word"])
    )
    doc_indices, codes, term_counts = arrays.count_pairs(
        arrays.lengths_to_segment_ids(lengths), encoded.indices.to_numpy()
    )
    train_counts = matched_counts.fill_null(0).to_numpy()
    word_log_counts = np.where(train_counts > 0, np.log10(train_counts + smoothing), 0)
    is_rare = train_counts[codes] == 0
    n_rare = np.bincount(doc_indices[is_rare], term_counts[is_rare], len(texts)).astype(
        np.int64
    )
    log_counts = np.bincount(
        doc_indices, term_counts * word_log_counts[codes], len(texts)
    )
    return arrays.struct_array(
        n_tokens=lengths.astype(np.int64) + 1,
        n_known=lengths - n_rare + bool(n_end_tokens),
        log_counts=log_counts + math.log10(n_end_tokens + smoothing),
        rare=arrays.list_array(
            arrays.struct_array(
                word=encoded.dictionary.take(codes[is_rare]), times=term_counts[is_rare]
            ),
            np.bincount(doc_indices[is_rare], minlength=len(texts)),
        ),
    )
