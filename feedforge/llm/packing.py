"""Packing documents into training sequences in the order of a Hilbert curve.

Each document's tokens are hashed into a vector, which is projected at random to a few dimensions.
The curve runs through that space so that neighbours on it are close, and documents are laid end to
end along it. Related documents thus tend to share a sequence, and only the last one needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftright,
    sort_array,
    struct,
)

from feedforge.llm import arrays
from feedforge.llm.frames import sanitize_text
from feedforge.llm.tokenizing import Encoder, read_vocabulary
from feedforge.runtime import ROW_BITS, materialize

HASHED_FEATURES = 1024
KEY_BITS = 60
PIECE_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG,"
    " hilbert_key LONG, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cut all documents into pieces, which fill each sequence from `offset` 0 without gaps.

    A piece holds `length` ids from `start` of its document, as little-endian 32-bit `ids`. Each
    document ends in `end_id`, so a null or empty text is that id alone. A long one spans as many
    sequences as it needs. Equal keys are ordered by `doc_id`. Every row is packed, also one that
    is repeated or has a null id. `tokenizer_file` is read once, where the job is submitted.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequences need a length, and the curve 2 to {KEY_BITS} dimensions"
        )
    vocabulary = read_vocabulary(tokenizer_file)
    id_type = np.promote_types(vocabulary["id_type"], np.min_scalar_type(end_id))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    projection = np.random.default_rng(seed).standard_normal(
        (HASHED_FEATURES, dimensions)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(**shared.value)
        for batch in arrays.split_batches(batches):
            ids, lengths = encoder.encode(batch["text"])
            ended = np.insert(
                ids.astype(id_type, copy=False), np.cumsum(lengths), end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": lengths + 1,
                    "hilbert_key": compute_hilbert_keys(
                        _project_to_unit_cube(ids, lengths, projection)
                    ),
                    "ids": arrays.binary_array(
                        ended, arrays.lengths_to_offsets(lengths + 1) * ended.itemsize
                    ),
                }
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids"):
            yield _split_into_pieces(batch, id_type, sequence_length)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    tokens = texts.mapInArrow(
        tokenize, "doc_id LONG, doc_tokens LONG, hilbert_key LONG, ids BINARY"
    )
    tokens = materialize(
        tokens.withColumn("row_id", monotonically_increasing_id()), "tokens"
    )
    return tokens.join(_compute_token_offsets(tokens), "row_id").mapInArrow(
        cut, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """One row per sequence: its `doc_ids`, the pieces' `lengths`, and its padded `ids`.

    A sequence whose length is a power of two is left as it is.
    """
    ordered = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        ordered.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda head, piece: concat(head, piece))
    width = expr(f"int(4 * IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(ids, width, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def compute_hilbert_keys(points: np.ndarray, key_bits: int = KEY_BITS) -> np.ndarray:
    """The place on the Hilbert curve of each point of the unit cube (Skilling, 2004)."""
    bits = key_bits // points.shape[1]
    axes = np.minimum(points.T * 2**bits, 2**bits - 1).astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = 2**level - 1
        for axis in axes:
            high = axis >> level & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_unit_cube(
    ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Unit vectors project to standard normals, which a sigmoid spreads over the unit cube."""
    vocabulary = np.arange(int(ids.max(initial=0)) + 1)
    features = (arrays.mix64(vocabulary) % HASHED_FEATURES).astype(np.uint16)
    cells = np.repeat(np.arange(len(lengths)) * HASHED_FEATURES, lengths)
    cells += features[ids]
    counts = np.bincount(cells, minlength=len(lengths) * HASHED_FEATURES)
    vectors = np.sqrt(
        counts.reshape(len(lengths), -1) / np.maximum(lengths, 1)[:, None]
    )
    return 1 / (1 + np.exp(-1.7 * vectors @ projection))


def _compute_token_offsets(tokens: DataFrame) -> DataFrame:
    """The number of tokens before each `row_id` on the curve. The ids stay out of this sort.

    Each range of the sort keeps its own running total, and the ranges' totals give their bases.
    Range bounds are sampled anew whenever a sort is computed, so its result is stored.
    """
    ordered = tokens.orderBy("hilbert_key", "doc_id", "row_id").select(
        "row_id", "doc_tokens", monotonically_increasing_id().alias("rank")
    )
    ranked = materialize(ordered, "curve").withColumn(
        "part", shiftright("rank", ROW_BITS)
    )
    size = col("doc_tokens")
    parts = ranked.groupBy("part").agg(F.sum(size).alias("doc_tokens"))
    bases = parts.select(
        "part", (F.sum(size).over(Window.orderBy("part")) - size).alias("base")
    )
    within = F.sum(size).over(Window.partitionBy("part").orderBy("rank")) - size
    return ranked.join(broadcast(bases), "part").select(
        "row_id", (col("base") + within).alias("position")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, length: int
) -> pa.RecordBatch:
    begins = batch["position"].to_numpy()
    sizes = batch["doc_tokens"].to_numpy()
    spans = (begins + sizes - 1) // length - begins // length + 1
    docs = arrays.lengths_to_segment_ids(spans)
    sequences = arrays.concat_ranges(begins // length, spans)
    starts = np.maximum(begins[docs], sequences * length)
    lengths = np.minimum((begins + sizes)[docs], (sequences + 1) * length) - starts
    ids = arrays.get_binary_buffers(batch["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(docs),
            "start": starts - begins[docs],
            "length": lengths,
            "doc_tokens": sizes[docs],
            "sequence_id": sequences,
            "offset": starts % length,
            "hilbert_key": batch["hilbert_key"].take(docs),
            "ids": arrays.binary_array(ids, 4 * arrays.lengths_to_offsets(lengths)),
        }
    )
