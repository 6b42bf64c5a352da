"""Cluster linked documents into connected components. Shared by both similarity searches.

A search first collapses each group of exact duplicates to one representative. It then partitions
the comparisons into *tiles*, bounded-size rows, so that each pair of representatives is evaluated
in only one tile. A `LinkFinder` computes the links for a batch of tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from feedforge.llm.frames import salted_left_join
from feedforge.runtime import materialize


class Links(NamedTuple):
    """Links between representatives. `left` and `right` are indices into `ids` and `copies`."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


LinkFinder = Callable[[pa.RecordBatch], Iterator[Links]]


def group_duplicates(members: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys`, returning the smallest `doc_id` as `representative` and the `n_rows`."""
    aggregations = F.min("doc_id").alias("representative"), count("*").alias("n_rows")
    return materialize(members.groupBy(*keys).agg(*aggregations), "copies")


@dataclass(frozen=True)
class Matches:
    """The result of a similarity search, available as pairs and membership, or as clusters.

    `settled` summarizes links inferred without a tile, using the same schema as the tile summaries.
    """

    members: DataFrame
    copies: DataFrame
    copy_key: str
    tiles: DataFrame
    find_links: LinkFinder
    settled: DataFrame | None = None

    def membership(self) -> DataFrame:
        """Map each `doc_id` to the `representative` of its exact-duplicate group."""
        duplicate_groups = self.copies.select(self.copy_key, "representative", "n_rows")
        joined = salted_left_join(self.members, duplicate_groups, self.copy_key)
        return joined.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return the tiles' representative pairs (`doc_id` < `other_id`) with their `similarity`."""
        find_links = self.find_links

        def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for links in find_links(batch):
                    min_ids, max_ids = np.sort(
                        [links.ids[links.left], links.ids[links.right]], axis=0
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": min_ids,
                            "other_id": max_ids,
                            "similarity": links.similarity,
                        }
                    )

        return self.tiles.mapInArrow(
            emit_pairs, "doc_id LONG, other_id LONG, similarity DOUBLE"
        )

    def classes(self) -> DataFrame:
        """Return the members with `component_id` (the smallest id in the component) and `n_links`.

        Exact duplicates count as links. Pairs are never shuffled: each tile emits only a link count
        and the smallest reachable id for each of its documents.
        """
        find_links = self.find_links

        def summarize_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(_summarize_links, find_links(batch))

        summaries = self.tiles.mapInArrow(
            summarize_tiles, "node LONG, parent LONG, n LONG"
        )
        summaries = materialize(
            summaries if self.settled is None else summaries.union(self.settled),
            "links",
        )
        roots = connected_components(
            summaries.filter("parent < node").select("node", "parent")
        )
        link_stats = (
            summaries.drop("parent")
            .unionByName(roots, allowMissingColumns=True)
            .groupBy(col("node").alias("representative"))
            .agg(F.min("parent").alias("root"), F.sum("n").alias("n"))
        )
        groups = self.copies.join(link_stats, "representative", "left").selectExpr(
            self.copy_key,
            "n_rows",
            "coalesce(root, representative) AS component_id",
            "coalesce(n, 0) + n_rows - 1 AS n_links",
        )
        return salted_left_join(
            self.members, materialize(groups, "classes"), self.copy_key
        ).drop("n_rows")


def _summarize_links(links: Links) -> pa.RecordBatch:
    nodes, node_indices = np.unique(links.ids, return_inverse=True)
    left = node_indices[links.left]
    right = node_indices[links.right]
    counts = np.zeros(len(nodes), np.int64)
    np.add.at(counts, left, links.copies[links.right])
    np.add.at(counts, right, links.copies[links.left])
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "parent": nodes[root], "n": counts}).filter(
        counts > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest id, given materialized `parent` < `node` edges.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. The number of iterations is polylogarithmic in the component size.
    """
    while not _is_star_forest(edges):
        grandparents = _compute_min_parents(edges).withColumnRenamed("node", "parent")
        large_star = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        small_star = large_star.join(
            _compute_min_parents(large_star), "node"
        ).selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        edges = materialize(small_star.distinct(), "components")
    return edges


def _compute_min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node.

    The result is materialized because Spark only splits a skewed join on a high-degree node when no
    aggregation is adjacent to the join.
    """
    return materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "parents"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    node_roles = endpoints.groupBy("id").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS inner_node")
    )
    return node_roles.filter("inner_node").isEmpty()
