"""Exact document self-join on the Jaccard similarity of word shingles.

Implements PPJoin+ (Xiao et al., 2008). With shingles sorted by ascending frequency, two similar
sets must share one of their first few shingles, the *prefix*. A document whose prefix shingles
appear in no other document is pruned immediately, which eliminates most of a corpus.

The remaining documents are grouped into bounded-size blocks that co-locate likely matches. Spark
joins the blocks on their prefix shingles. Within each block pair, candidates that share a prefix
shingle go through the length, positional and suffix filters and are then verified once. This
spreads a large near-duplicate group over many tasks without shuffling its pairs or a set per pair.

When only clusters are needed, such a group is first compared with its most typical member, the
*hub*. Members similar enough to the hub form a *core*, whose links are inferred without pairwise
comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    struct,
)

from feedforge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from feedforge.llm.frames import (
    pack_passthrough_columns,
    salted_left_join,
    deduplicate_by_doc_id,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.llm.linking import Links, Matches, group_duplicates
from feedforge.llm.shingles import summarize_shingle_sets, rank_shingles
from feedforge.runtime import materialize

BLOCK_SHINGLES = 2**17
BLOCK_DOCUMENTS = 512
SUFFIX_PARTS = 8


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> Matches:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words forms
    a single shingle. A text with no words matches nothing, including other empty texts. The
    threshold is inclusive. Rows with a null `doc_id` are dropped, and rows that share a `doc_id`
    are deduplicated, keeping the lexicographically greatest text.
    """
    return _run_similarity_search(docs, width, _to_fraction(threshold), core=None)


def jaccard_clusters(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles`, `component_id` and optionally `n_links`.

    Documents are matched as in `jaccard_join`. Jaccard distance is a metric, so all sets within
    half the maximum distance of a hub match each other. If `count_links` is false, a core includes
    every set that matches the hub.
    """
    min_similarity = _to_fraction(threshold)
    clusters = _run_similarity_search(
        docs,
        width,
        min_similarity,
        (1 + min_similarity) / 2 if count_links else min_similarity,
    ).classes()
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each near-duplicate cluster.

    Rows with a null id or no words are never clustered with other documents and are retained.
    """
    clusters = jaccard_clusters(docs, width, threshold, count_links=False)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    keyed_docs = deduplicate_by_doc_id(docs).select(
        "doc_id", pack_passthrough_columns(docs.columns)
    )
    deduplicated = unpack_passthrough_columns(
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _run_similarity_search(
    docs: DataFrame, width: int, least: Fraction, core: Fraction | None
) -> Matches:
    if width < 1 or not 0 < least <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    texts = deduplicate_by_doc_id(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
    )
    members, common_shingles = summarize_shingle_sets(texts, width)
    duplicate_groups = group_duplicates(members, "digest", "n_shingles")
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    representatives = duplicate_groups.selectExpr(
        "representative AS doc_id", "n_rows AS copies", "n_shingles AS size"
    )
    ranked = rank_shingles(
        texts, width, total_shingles, common_shingles, representatives
    )
    sets = ranked.filter(
        f"size(ranks) * {least.denominator}L >= size * {least.numerator}"
    )
    blocked_sets = _assign_blocks(sets, core)
    tiles = _tiles(blocked_sets, least)
    find_links = partial(_find_links, least=least)
    return Matches(
        members,
        duplicate_groups,
        "digest",
        tiles,
        find_links,
        core and _build_core_links(blocked_sets),
    )


def _assign_blocks(sets: DataFrame, core: Fraction | None) -> DataFrame:
    """Assign each set to a block keyed by (`unit`, `piece`), where a unit has `pieces` blocks.

    Sets are bucketed by MinHash, which affects only performance. If a bucket spans multiple blocks,
    the sets with similarity >= `core` to its hub form one unit, with the hub's id in `hub`. Every
    other block is its own unit.
    """
    min_hash = expr("array_min(transform(ranks, rank -> xxhash64(rank)))")
    bucketed = materialize(sets.withColumn("home", min_hash), "ranked-shingles")
    in_core = "false"
    if core:
        numerator, denominator = core.as_integer_ratio()
        overlap = (
            f"size(array_intersect(ranks, typical.ranks)) * {numerator + denominator}L"
        )
        in_core = f"doc_id = typical.doc_id OR {overlap} >= (size + typical.size) * {numerator}"
    return (
        salted_left_join(bucketed, _find_oversized_buckets(bucketed), "home")
        .selectExpr(
            "*",
            f"IF({in_core}, typical.doc_id, NULL) AS hub",
            "pmod(xxhash64(doc_id), coalesce(blocks, 1)) AS block",
        )
        .selectExpr(
            *sets.columns,
            "hub",
            "xxhash64(home, IF(hub IS NULL, block, -1)) AS unit",
            "coalesce(IF(hub IS NULL, NULL, block), 0) AS piece",
            "IF(hub IS NULL, 1, blocks) AS pieces",
        )
    )


def _find_oversized_buckets(sets: DataFrame) -> DataFrame:
    """Return each MinHash bucket (`home`) that spans multiple `blocks`, with its hub (`typical`).

    Among the sets of the bucket's most common size, the hub is the one with the fewest unique
    shingles, then the one whose rarest shared shingle is most frequent.
    """
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    hub_candidate = expr("max(struct(size(ranks), ranks[0], doc_id)).doc_id AS doc_id")
    size_counts = sets.groupBy("home", "size").agg(count("*").alias("n"), hub_candidate)
    buckets = size_counts.groupBy("home").agg(
        F.sum("n").alias("n_rows"),
        ceil(F.sum(block_fraction * col("n"))).alias("blocks"),
        expr("max(struct(n, doc_id)).doc_id AS doc_id"),
    )
    set_lookup = sets.select(
        "doc_id", struct("doc_id", "size", "ranks").alias("typical")
    )
    oversized = materialize(buckets.filter("blocks > 1"), "crowded-homes").join(
        set_lookup, "doc_id"
    )
    return materialize(oversized.drop("doc_id"), "hubs")


def _build_core_links(sets: DataFrame) -> DataFrame:
    """Connect each core member to its hub and count the other members' documents as its links."""
    members = sets.filter("hub IS NOT NULL").select("doc_id", "copies", "hub")
    cores = members.groupBy("hub").agg(
        count("*").alias("n_rows"), F.sum("copies").alias("total")
    )
    return salted_left_join(members, materialize(cores, "cores"), "hub").selectExpr(
        "stack(2, greatest(doc_id, hub), least(doc_id, hub), 0L, doc_id, doc_id, total - copies)"
    )


def _tiles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Build a tile for each non-core block and each block pair of units passing the prefix filter.

    A set's `reach` at a shingle is the size of the largest set it can still match if that is their
    first common shingle. It combines the length and positional filters into a single bound.
    """
    numerator = least.numerator
    denominator = least.denominator
    prefix = f"slice(ranks, 1, int(size(ranks) - (size * {numerator} - 1) DIV {denominator}))"
    postings = (
        sets.selectExpr("*", "size(ranks) AS shared", f"{prefix} AS prefix")
        .selectExpr(
            "unit", "pieces", "size", "shared", "posexplode(prefix) AS (place, rank)"
        )
        .groupBy("rank", "unit", "pieces")
        .agg(
            F.min("size").alias("size"),
            expr(
                f"max((shared - place) * {numerator + denominator}L DIV {numerator} - size) AS reach"
            ),
        )
    )
    candidate_pairs = (
        postings.alias("a")
        .join(postings.alias("b"), "rank")
        .filter("a.unit < b.unit AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.unit", "a.pieces", "b.unit AS other", "b.pieces AS other_pieces")
        .distinct()
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr("*", "explode(sequence(0, other_pieces - 1)) AS other_piece")
    )
    # No filter (not even a null-key check) is pushed below this, so its three uses share a shuffle.
    blocks = sets.groupBy("unit", "piece").agg(
        collect_list(struct("doc_id", "copies", "size", "ranks", "hub")).alias("probes")
    )
    other_blocks = blocks.selectExpr(
        "unit AS other", "piece AS other_piece", "probes AS partners"
    )
    block_pairs = candidate_pairs.join(blocks, ["unit", "piece"]).join(
        other_blocks, ["other", "other_piece"]
    )
    cross_block_tiles = block_pairs.select("probes", "partners")
    self_join_tiles = blocks.filter(
        "probes[0].hub IS NULL AND size(probes) > 1"
    ).select("probes")
    return cross_block_tiles.unionByName(self_join_tiles, allowMissingColumns=True)


def _find_links(tiles: pa.RecordBatch, least: Fraction) -> Iterator[Links]:
    for probes, partners in zip(tiles["probes"], tiles["partners"]):
        if partners.is_valid:
            tile = _Tile(
                pa.concat_arrays([probes.values, partners.values]), len(probes), least
            )
        else:
            tile = _Tile(probes.values, 0, least)
        right, similarity = zip(*map(tile.matches, range(len(probes))))
        left = lengths_to_segment_ids(list(map(len, right)))
        yield Links(
            tile.ids,
            tile.copies,
            left,
            np.concatenate(right),
            np.concatenate(similarity),
        )


class _Tile:
    """Flattened shingle sets, with an inverted prefix index of the sets from `index_start` on."""

    def __init__(self, sets: pa.StructArray, index_start: int, least: Fraction):
        self.top = least.numerator
        self.bottom = least.denominator
        self.ids, self.copies, self.sizes = (
            field.to_numpy() for field in sets.flatten()[:3]
        )
        ranks = sets.field("ranks")
        lengths = ranks.value_lengths().to_numpy()
        unique_ranks, self.codes = np.unique(
            ranks.flatten().to_numpy(), return_inverse=True
        )
        self.offsets = lengths_to_offsets(lengths)
        self.owners = lengths_to_segment_ids(lengths)
        self.ordered = self.owners << 32 | self.codes
        self.remaining = self.offsets[self.owners + 1] - np.arange(len(self.codes))
        self.in_prefix = (
            self.remaining * self.bottom >= self.sizes[self.owners] * self.top
        )
        indexed = np.flatnonzero(self.in_prefix & (self.owners >= index_start))
        self.index = indexed[np.argsort(self.codes[indexed], kind="stable")]
        self.postings = lengths_to_offsets(
            np.bincount(self.codes[indexed], minlength=len(unique_ranks))
        )

    def matches(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the sets after `probe` that match it."""
        candidates, probe_pos, candidate_pos = self._first_common(probe)
        probe_size = self.sizes[probe]
        candidate_sizes = self.sizes[candidates]
        min_overlap = -(
            -(probe_size + candidate_sizes) * self.top // (self.top + self.bottom)
        )
        length_mask = (
            np.minimum(probe_size, candidate_sizes) * self.bottom
            >= np.maximum(probe_size, candidate_sizes) * self.top
        )
        position_mask = (
            np.minimum(self.remaining[probe_pos], self.remaining[candidate_pos])
            >= min_overlap
        )
        selected = np.flatnonzero(length_mask & position_mask)
        if not len(selected):
            return selected, np.zeros(0)
        selected = selected[
            self._suffix_bound(probe, probe_pos[selected], candidate_pos[selected])
            >= min_overlap[selected]
        ]
        overlap = self._overlap(probe, candidate_pos[selected])
        is_match = overlap >= min_overlap[selected]
        return (
            candidates[selected][is_match],
            (overlap / (probe_size + candidate_sizes[selected] - overlap))[is_match],
        )

    def _first_common(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return later sets sharing a prefix shingle, and the first such position on each side."""
        start, end = self.offsets[probe : probe + 2]
        prefix = self.codes[start:end][self.in_prefix[start:end]]
        posting_counts = self.postings[prefix + 1] - self.postings[prefix]
        entries = self.index[concat_ranges(self.postings[prefix], posting_counts)]
        first_pos = np.full(len(self.ids), len(self.codes))
        np.minimum.at(first_pos, self.owners[entries], entries)
        candidates = (
            probe + 1 + np.flatnonzero(first_pos[probe + 1 :] < len(self.codes))
        )
        return (
            candidates,
            start + np.searchsorted(prefix, self.codes[first_pos[candidates]]),
            first_pos[candidates],
        )

    def _suffix_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap: split both suffixes at the same pivots and sum the shorter parts."""
        start, end = self.offsets[probe : probe + 2]
        probe_splits = (
            start + np.arange(SUFFIX_PARTS + 1) * (end - start) // SUFFIX_PARTS
        )
        pivots = np.append(self.codes[probe_splits[:-1]], self.codes[end - 1] + 1)
        candidate_splits = np.searchsorted(
            self.ordered, self.owners[candidate_pos, None] << 32 | pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_pos[:, None]))
        return np.minimum(
            probe_part_sizes,
            np.diff(np.maximum(candidate_splits, candidate_pos[:, None])),
        ).sum(axis=1)

    def _overlap(self, probe: int, candidate_pos: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self.postings), bool)
        in_probe[self.codes[self.offsets[probe] : self.offsets[probe + 1]]] = True
        lengths = self.remaining[candidate_pos]
        is_shared = in_probe[self.codes[concat_ranges(candidate_pos, lengths)]]
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
