"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Each term adds its weight to, or subtracts it from, each of 64 bit positions according to its hash.
Similar texts get fingerprints with a small Hamming distance.

If fingerprints are split into b blocks, two within Hamming distance r match on at least b - r
blocks. Each combination of b - r blocks defines a table that groups fingerprints by those blocks.
Only fingerprints in the same group are compared, and no pair within the radius is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
)

from feedforge.llm import arrays
from feedforge.llm.frames import salted_left_join, deduplicate_by_doc_id, sanitize_text
from feedforge.llm.linking import Links, Matches, group_duplicates
from feedforge.runtime import materialize

FINGERPRINT_BITS = 64
MAX_WEIGHT_BYTES = 12
TILE_FINGERPRINTS = 512
PAIR_BATCH_SIZE = 2**19
_VOTE_BATCH_SIZE = 2**14


def fingerprint(column: str = "text") -> Column:
    """Return the 64-bit SimHash fingerprint of a text column, computed independently per row.

    Text is split into terms on ASCII punctuation and whitespace, with A-Z lowercased. A term's
    weight grows with its log count and with its length, a proxy for rarity. A tied bit is set to
    0, so a null text or one without terms has fingerprint 0.
    """
    return arrays.text_udf(_compute_fingerprints, "LONG")(sanitize_text(column))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_similar(docs: DataFrame, radius: int = 3, blocks: int = 6) -> Matches:
    """Fingerprint the documents and link those within Hamming distance `radius`.

    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the
    maximum text. Texts without terms are treated as duplicates of each other.
    """
    texts = deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    )
    fingerprints = materialize(
        texts.select("doc_id", fingerprint().alias("fingerprint")), "fingerprints"
    )
    return match_within_radius(fingerprints, radius, blocks)


def match_within_radius(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> Matches:
    """Link all rows of a materialized table whose `fingerprint` differs in at most `radius` bits.

    More `blocks` mean more tables and smaller groups. The default, 20 tables with keys of about 32
    bits, suits billions of documents. A group of any size is compared in tiles of bounded size.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    block_bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(block_bounds)]
    masks = np.array(
        list(map(sum, combinations(block_masks, blocks - radius))), np.uint64
    )
    duplicate_groups = group_duplicates(fingerprints, "fingerprint")
    # Masking out the other blocks gives the same groups as permuting the key blocks to the front.
    entries = duplicate_groups.select(
        struct("representative", "n_rows", "fingerprint").alias("entry"),
        explode(lit(masks.view(np.int64).tolist()).cast("array<long>")).alias("mask"),
    ).withColumn("group", expr("xxhash64(mask, entry.fingerprint & mask)"))
    group_sizes = entries.groupBy("group").agg(count("*").alias("n_rows"))
    chunks = (
        salted_left_join(
            entries,
            materialize(group_sizes.filter("n_rows > 1"), "block-groups"),
            "group",
        )
        .filter("n_rows > 1")
        .withColumn(
            "piece", expr(f"pmod(xxhash64(entry), ceil(n_rows / {TILE_FINGERPRINTS}))")
        )
        .groupBy("group", "mask", "piece", "n_rows")
        .agg(collect_list("entry").alias("entries"))
    )
    last_chunk_expr = f"ceil(n_rows / {TILE_FINGERPRINTS}) - 1"
    left_chunks = chunks.selectExpr(
        "group",
        "mask",
        "piece AS i",
        f"explode(sequence(piece, {last_chunk_expr})) AS j",
        "entries AS left",
    )
    right_chunks = chunks.selectExpr(
        "group",
        "mask",
        "explode(sequence(0, piece)) AS i",
        "piece AS j",
        "entries AS right",
    )
    tiles = left_chunks.join(right_chunks, ["group", "mask", "i", "j"]).selectExpr(
        "mask", "i = j AS diagonal", "left", "right"
    )
    find_links = partial(_find_links, masks=masks, radius=radius)
    return Matches(fingerprints, duplicate_groups, "fingerprint", tiles, find_links)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    terms = arrays.Words.of(texts, arrays.NOT_ALPHANUMERIC)
    doc_indices, codes, term_counts = arrays.count_pairs(
        arrays.lengths_to_segment_ids(terms.lengths), terms.codes
    )
    length_weights = np.minimum(
        pc.binary_length(terms.distinct).to_numpy(), MAX_WEIGHT_BYTES
    )
    weights = (arrays.log_scale_counts(term_counts) * length_weights[codes]).astype(
        np.float32
    )
    hashes = terms.hashes()[codes]
    set_bit_weights = np.zeros((len(texts), FINGERPRINT_BITS))
    doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    batch_bounds = np.union1d(
        doc_starts, [*range(0, len(doc_indices), _VOTE_BATCH_SIZE), len(doc_indices)]
    )
    for start, end in pairwise(batch_bounds):
        bits = np.unpackbits(hashes[start:end].view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        set_bit_weights[doc_indices[start]] += weights[start:end] @ bits.astype(
            np.float32
        )
    majority_bits = (
        2 * set_bit_weights > np.bincount(doc_indices, weights, len(texts))[:, None]
    )
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _find_links(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[Links]:
    """Yield pairs within `radius`. A pair that matches in several tables is emitted by the first."""
    heights, widths = (
        tiles[side].value_lengths().to_numpy() for side in ("left", "right")
    )
    for tile_slice in arrays.slice_by_weight(heights * widths, PAIR_BATCH_SIZE):
        left_entries, right_entries = (
            tiles[side][tile_slice].flatten() for side in ("left", "right")
        )
        ids, duplicate_counts, fingerprints = (
            v.to_numpy()
            for v in pa.concat_arrays([left_entries, right_entries]).flatten()
        )
        tile_ids = arrays.lengths_to_segment_ids(heights[tile_slice])
        left = arrays.lengths_to_segment_ids(widths[tile_slice][tile_ids])
        right = len(left_entries) + arrays.concat_ranges(
            arrays.lengths_to_offsets(widths[tile_slice])[tile_ids],
            widths[tile_slice][tile_ids],
        )
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        within_radius = np.bitwise_count(diff_bits) <= radius
        left = left[within_radius]
        right = right[within_radius]
        diff_bits = diff_bits[within_radius]
        first_mask = np.zeros_like(diff_bits)
        for mask in masks[::-1]:
            first_mask[diff_bits & mask == 0] = mask
        is_diagonal = tiles["diagonal"][tile_slice].to_numpy(zero_copy_only=False)[
            tile_ids[left]
        ]
        keep = (
            first_mask.view(np.int64)
            == tiles["mask"][tile_slice].to_numpy()[tile_ids[left]]
        )
        keep &= ~is_diagonal | (ids[left] < ids[right])
        yield Links(
            ids,
            duplicate_counts,
            left[keep],
            right[keep],
            1 - np.bitwise_count(diff_bits[keep]) / FINGERPRINT_BITS,
        )
