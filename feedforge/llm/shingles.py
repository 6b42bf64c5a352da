"""Word shingling and corpus-wide ranking of shingles by ascending document frequency.

A shingle is a 64-bit hash of its words. There are about as many shingles as words, so they are
shuffled in packed form, with one row per bucket instead of one row per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from feedforge.llm import arrays
from feedforge.llm.frames import top_k_by_count
from feedforge.runtime import get_shuffle_partitions, materialize

BUCKET_SHINGLES = 2**20
# Maximum packed rows per batch of shingles. With more buckets, a relay stage repartitions them.
MAX_FAN_OUT = 4096
# Approximate size of a relay group, measured in buckets.
RELAY_BUCKETS = 4
# Shingles in at least this many documents are ranked using a size-limited broadcast lookup.
COMMON_DOCUMENTS = 500
MAX_COMMON_SHINGLES = 2**20
_COMMON_CLASS = 127
# Number of hash bits that identify a shingle within its bucket.
_BUCKET_BITS = 48
_PACKED_TYPE = "STRUCT<base LONG, width LONG, bytes BINARY>"
_BUCKETED_SCHEMA = f"bucket LONG, doc_ids {_PACKED_TYPE}, items {_PACKED_TYPE}"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Fewer than `width` words form one shingle."""
    words = arrays.Words.of(texts)
    offsets = arrays.lengths_to_offsets(words.lengths + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.lengths)] = words.hashes()[
        words.codes
    ]
    hashes = padded[: len(padded) - width + 1]
    for step in range(1, width):
        hashes = arrays.mix64(hashes) + padded[step : step + len(hashes)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = hashes[arrays.concat_ranges(offsets[:-1], counts)].view(np.int64)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in pairwise(arrays.lengths_to_offsets(counts))
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def summarize_shingle_sets(
    texts: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's `n_shingles` and shingle set `digest`, plus the common shingles.

    Each empty set gets a unique digest. Common shingles are sorted by ascending frequency. They
    are counted only in batches where they repeat, which undercounts by at most one document per
    batch.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            documents = arrays.struct_array(
                doc_id=batch["doc_id"],
                n_shingles=pa.array(map(len, sets), pa.int64()),
                digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            )
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            repeats = arrays.struct_array(
                shingle=shingles[counts > 1], n=counts[counts > 1]
            )
            list_columns = [
                arrays.list_array(rows, [len(rows)]) for rows in (documents, repeats)
            ]
            yield pa.record_batch(list_columns, ["documents", "repeats"])

    schema = (
        "documents ARRAY<STRUCT<doc_id LONG, n_shingles LONG, digest BINARY>>,"
        " repeats ARRAY<STRUCT<shingle LONG, n LONG>>"
    )
    zipped = texts.mapInArrow(summarize_batches, schema).selectExpr(
        "inline(arrays_zip(documents, repeats))"
    )
    summaries = materialize(zipped, "shingle-sets")
    documents = summaries.filter("documents.doc_id IS NOT NULL").select("documents.*")
    repeats = summaries.filter("repeats.n IS NOT NULL").select("repeats.*")
    counts = repeats.groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = materialize(
        counts.filter(col("n") >= COMMON_DOCUMENTS), "common-shingles"
    )
    common_shingles = (
        top_k_by_count(frequent, MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("n")["shingle"]
        .to_numpy()
    )
    digest = expr("IF(n_shingles > 0, digest, binary(concat('empty ', doc_id)))")
    return documents.withColumn("digest", digest), common_shingles


def rank_shingles(
    texts: DataFrame,
    width: int,
    total_shingles: int,
    common_shingles: np.ndarray,
    target_docs: DataFrame,
) -> DataFrame:
    """Return the `target_docs` that share shingles with others, with those shingles' sorted `ranks`.

    A rank identifies one shingle, and rarer shingles have lower ranks. Shingles are hash-partitioned
    into buckets of bounded size, based on `total_shingles`, and counted there. `common_shingles`
    would skew the buckets and need no counting, so they are partitioned by document instead.
    """
    spark = texts.sparkSession
    buckets = get_shuffle_partitions(spark) + total_shingles // BUCKET_SHINGLES
    router = _BucketRouter(buckets, span=-(-buckets // MAX_FAN_OUT))
    hash_mask = 2**_BUCKET_BITS - 1
    common_lookup = spark.sparkContext.broadcast(
        (np.sort(common_shingles & hash_mask), np.argsort(common_shingles & hash_mask))
    )
    # A rank stores the frequency class in its high bits and a unique id in the bits below this shift.
    class_shift = (4 * buckets * max(BUCKET_SHINGLES, MAX_COMMON_SHINGLES)).bit_length()

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
            keys = np.where(
                _lookup_common_shingles(shingles & hash_mask, *common_lookup.value)
                >= 0,
                doc_ids,
                shingles,
            )
            yield router.pack(keys, doc_ids, shingles & hash_mask)

    def rank_bucket(rows: pa.Table) -> pa.Table:
        doc_ids, shingles = _unpack_bucket(rows)
        distinct, codes, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        frequency_classes = np.minimum(4 * np.log2(counts), _COMMON_CLASS - 1).astype(
            np.int64
        )
        shingle_ids = np.cumsum(counts > 1) * buckets + rows["bucket"][0].as_py()
        count_ranks = np.where(
            counts > 1, frequency_classes << class_shift | shingle_ids, -1
        )
        common_indices = _lookup_common_shingles(distinct, *common_lookup.value)
        ranks = np.where(
            common_indices >= 0,
            _COMMON_CLASS << class_shift | common_indices,
            count_ranks,
        )[codes]
        doc_ids = doc_ids[ranks >= 0]
        ranks = ranks[ranks >= 0]
        return pa.table(router.pack(doc_ids, doc_ids, ranks))

    def collect_ranks(rows: pa.Table, documents: pa.Table) -> pa.Table:
        doc_ids, ranks = _unpack_bucket(rows)
        doc_indices = pc.index_in(doc_ids, documents["doc_id"]).fill_null(-1).to_numpy()
        doc_indices, ranks = doc_indices[doc_indices >= 0], ranks[doc_indices >= 0]
        matched_indices, lengths = np.unique(doc_indices, return_counts=True)
        sorted_ranks = arrays.list_array(
            ranks[np.lexsort((ranks, doc_indices))], lengths
        )
        return documents.take(matched_indices).append_column("ranks", sorted_ranks)

    @arrow_udf("LONG")
    def assign_bucket(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_hash_to_buckets(doc_ids.to_numpy(), buckets), pa.int64())

    ranked = router.deliver(
        texts.mapInArrow(partition_shingles, router.schema)
    ).applyInArrow(rank_bucket, router.schema)
    by_document = router.deliver(materialize(ranked, "shared-shingles"))
    bucketed_docs = target_docs.withColumn("bucket", assign_bucket("doc_id"))
    schema = f"{bucketed_docs.schema.toNullable().toDDL()}, ranks ARRAY<LONG>"
    return (
        by_document.cogroup(bucketed_docs.groupBy("bucket"))
        .applyInArrow(collect_ranks, schema)
        .drop("bucket")
    )


@dataclass(frozen=True)
class _BucketRouter:
    """Shuffles (document, item) pairs into `buckets` hash buckets as packed rows.

    Splitting a batch directly into millions of buckets would produce one row per pair, so each row
    holds the pairs of `span` adjacent buckets. When `span` exceeds 1, a relay stage merges these
    rows from many tasks and repartitions them into the final buckets.
    """

    buckets: int
    span: int

    @property
    def schema(self) -> str:
        return (
            _BUCKETED_SCHEMA
            if self.span == 1
            else f"{_BUCKETED_SCHEMA}, within {_PACKED_TYPE}"
        )

    def pack(
        self, keys: np.ndarray, doc_ids: np.ndarray, items: np.ndarray
    ) -> pa.RecordBatch:
        bucket_ids = _hash_to_buckets(keys, self.buckets)
        if self.span == 1:
            return _pack_buckets(bucket_ids, doc_ids=doc_ids, items=items)
        span_ids, span_offsets = np.divmod(bucket_ids, self.span)
        return _pack_buckets(
            span_ids, doc_ids=doc_ids, items=items, within=span_offsets.astype(np.int64)
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        if self.span > 1:
            relay_id = spark_partition_id() % -(-self.span // RELAY_BUCKETS)
            relay_groups = packed.withColumn("relay", relay_id).groupBy(
                "bucket", "relay"
            )
            packed = relay_groups.applyInArrow(
                lambda rows: self._cut_again(rows), _BUCKETED_SCHEMA
            )
        return packed.groupBy("bucket")

    def _cut_again(self, rows: pa.Table) -> pa.Table:
        doc_ids, items = _unpack_bucket(rows)
        bucket_ids = rows["bucket"][0].as_py() * self.span + _unpack(
            rows["within"].combine_chunks()
        )
        return pa.table(_pack_buckets(bucket_ids, doc_ids=doc_ids, items=items))


def _lookup_common_shingles(
    shingles: np.ndarray, sorted_common: np.ndarray, common_indices: np.ndarray
) -> np.ndarray:
    """Return each shingle's entry in `common_indices`, or -1 if it is not in `sorted_common`."""
    if not len(sorted_common):
        return np.full(len(shingles), -1)
    positions = np.minimum(
        np.searchsorted(sorted_common, shingles), len(sorted_common) - 1
    )
    return np.where(sorted_common[positions] == shingles, common_indices[positions], -1)


def _hash_to_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (arrays.mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    distinct_buckets, lengths = np.unique(
        bucket_ids.astype(np.int64), return_counts=True
    )
    packed = {name: _pack(values[order], lengths) for name, values in columns.items()}
    return pa.record_batch({"bucket": distinct_buckets, **packed})


def _unpack_bucket(rows: pa.Table) -> list[np.ndarray]:
    return [_unpack(rows[name].combine_chunks()) for name in ("doc_ids", "items")]


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
    """Frame-of-reference encode integer runs as deltas from the minimum, at minimal byte width."""
    base = values.min(initial=2**63 - 1)
    deltas = (values - base).astype("<u8")
    width = -(-int(deltas.max(initial=1)).bit_length() // 8)
    data = deltas.view(np.uint8).reshape(-1, 8)[:, :width].flatten()
    return arrays.struct_array(
        base=np.full(len(lengths), base),
        width=np.full(len(lengths), width),
        bytes=arrays.binary_array(data, width * arrays.lengths_to_offsets(lengths)),
    )


def _unpack(runs: pa.StructArray) -> np.ndarray:
    data, offsets = arrays.get_binary_buffers(runs.field("bytes"))
    lengths = np.diff(offsets) // runs.field("width").to_numpy()
    bases, widths = (
        np.repeat(runs.field(name).to_numpy(), lengths) for name in ("base", "width")
    )
    raw_values = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)[
        np.cumsum(widths) - widths
    ]
    unused_bits = (64 - 8 * widths).view(np.uint64)
    return bases + (raw_values << unused_bits >> unused_bits).view(np.int64)
