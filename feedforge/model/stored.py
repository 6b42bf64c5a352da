"""Model storage as three tables: embeddings, linear weights and layers.

Buckets and slots without a row are treated as zero. Slot -1 holds the bias.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedforge.features.vocabularies import read_layout
from feedforge.model import vectors
from feedforge.model.architecture import Architecture, require_broadcastable
from feedforge.model.kernels import split_layers
from feedforge.runtime import (
    dataframe_from_arrow,
    checkpoint,
    run_concurrently,
    dataframe_from_rows,
)
from feedforge.schemas import TABLE_SCHEMAS
from feedforge.sources.outputs import DraftVersion, Version
from feedforge.sources.tables import read_table

MODEL_TABLES = ("model_embeddings", "model_linear", "model_layers")

_ROW_FRAGMENT_SCHEMA = "key STRING, first BIGINT, row BIGINT, entries ARRAY<FLOAT>"


class ModelShapeError(ValueError):
    """Raised when a model's tables don't match its feature layout."""


class _MatrixSpec(NamedTuple):
    """Offset and shape of a matrix in the parameter vector, stored as table rows under `key`."""

    key: str | int
    first: int
    height: int
    width: int


@dataclass(frozen=True)
class StoredModel:
    architecture: Architecture
    embeddings: DataFrame
    linear: DataFrame
    layers: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, table_dir: str, sides: str = "joint"
    ) -> StoredModel:
        """Load a model that has no saved configuration.

        Uses the engagement layout with the vocabularies in `table_dir`. If `sides` selects a
        single side, the other side's table is not required.
        """
        unused_table = {"linear": "model_layers", "network": "model_linear"}.get(sides)
        tables = [
            (
                dataframe_from_rows(spark, [], TABLE_SCHEMAS[name])
                if name == unused_table
                else read_table(spark, table_dir, name)
            )
            for name in MODEL_TABLES
        ]
        return cls(Architecture(read_layout(spark, table_dir), sides), *tables)

    @classmethod
    def load(cls, version: Version) -> StoredModel:
        tables = [version.read(table) for table in MODEL_TABLES]
        return cls(Architecture.from_dict(version.notes["architecture"]), *tables)

    def save(self, draft: DraftVersion) -> None:
        """Write the tables and feature configuration to `draft`, so they are committed together."""
        tables = dict(zip(MODEL_TABLES, (self.embeddings, self.linear, self.layers)))
        run_concurrently(
            draft.spark, lambda table: draft.replace(table, tables[table]), MODEL_TABLES
        )
        draft.notes["architecture"] = self.architecture.to_dict()

    def parameter_rows(self) -> DataFrame:
        """Union all three tables into one schema: `kind`, `name`, `position` and `weights`.

        The position is a bucket, a slot or a unit. A unit's bias is appended to its weights.
        """
        projections = [
            (
                self.embeddings,
                "'linear_embedding'",
                "feature",
                "hash_bucket",
                "linear_vector",
            ),
            (
                self.embeddings,
                "'network_embedding'",
                "feature",
                "hash_bucket",
                "network_vector",
            ),
            (
                self.linear,
                "'linear'",
                "IF(slot < 0, 'bias', 'weight')",
                "slot",
                "array(weight)",
            ),
            (
                self.layers,
                "'layer'",
                "'layer_' || layer",
                "unit",
                "weights || array(bias)",
            ),
        ]
        combined = reduce(
            DataFrame.union,
            (table.selectExpr(*columns) for table, *columns in projections),
        )
        return combined.toDF("kind", "name", "position", "weights")

    def check_shapes(self) -> None:
        """Validate that every row maps to a unique offset in the model and no unit is missing."""
        counts = [expr("count(*)"), expr("count(DISTINCT start)")]
        self._check_counts(self._placed_rows.groupBy("source").agg(*counts).collect())

    def collect_weights(self) -> vectors.SparseVector:
        """Collect the tables into one sparse vector, with the same validation as `check_shapes`.

        Raises `ValueError` if the model is too large to broadcast.
        """
        require_broadcastable(self.architecture.size, "the model")
        if self._placed_rows.count() > self.architecture.size:
            raise ModelShapeError(
                "the model's tables have more rows than it has parameters"
            )
        rows = self._placed_rows.toArrow()
        counts = rows.group_by("source").aggregate(
            [([], "count_all"), ("start", "count_distinct")]
        )
        self._check_counts(
            (row["source"], row["count_all"], row["start_count_distinct"])
            for row in counts.to_pylist()
        )
        return _to_sparse_vector(
            rows["start"].to_numpy(), rows["entries"].combine_chunks()
        )

    def collect_layers(self) -> np.ndarray:
        """Collect the layer parameters as a flat array. Validating first bounds its size."""
        self.check_shapes()
        units = self.layers.orderBy("layer", "unit").collect()
        return np.array(
            [value for unit in units for value in (*unit.weights, unit.bias)]
        )

    def to_blocks(self, depth: int) -> DataFrame:
        """Validate the tables and convert them to a block-partitioned vector of any size.

        The weights fill the first of its `depth` rows; the remaining rows are zero.
        """
        self.check_shapes()

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.sort_by("start")
                indices, values = _to_sparse_vector(
                    rows["start"].to_numpy(), rows["entries"]
                )
                yield vectors.to_blocks(
                    (indices, np.pad(values, [(0, depth - 1), (0, 0)]))
                )

        partial_blocks = self._placed_rows.mapInArrow(
            split_into_blocks, vectors.BLOCK_SCHEMA
        )
        return vectors.sum_vectors(partial_blocks, 1, depth, np.float32)

    @classmethod
    def from_blocks(cls, architecture: Architecture, blocks: DataFrame) -> StoredModel:
        """Build the model tables from the first row of a block-partitioned vector.

        All-zero rows are dropped from every table except the layers.
        """
        linear = _extract_row_fragments(
            blocks, _linear_matrix_specs(architecture)
        ).selectExpr("row - 1 AS slot", "entries[0] AS weight")
        offsets = architecture.linear_vectors_start, architecture.network_vectors_start
        embeddings = (
            _extract_row_fragments(
                blocks,
                [
                    spec
                    for offset in offsets
                    for spec in _embedding_matrix_specs(architecture, offset)
                ],
            )
            .groupBy(col("key").alias("feature"), expr("int(row) AS hash_bucket"))
            .agg(
                expr(f"{_sum_fragments_sql(f'first < {offsets[1]}')} AS linear_vector"),
                expr(
                    f"{_sum_fragments_sql(f'first >= {offsets[1]}')} AS network_vector"
                ),
            )
        )
        zero_rows = [
            (str(m.key), m.first, m.height, [0.0] * m.width)
            for m in _layer_matrix_specs(architecture)
        ]
        zeros_df = dataframe_from_rows(
            blocks.sparkSession, zero_rows, _ROW_FRAGMENT_SCHEMA
        )
        layers = (
            _extract_row_fragments(blocks, _layer_matrix_specs(architecture))
            .union(zeros_df.withColumn("row", expr("explode(sequence(0, row - 1))")))
            .groupBy(expr("int(key) AS layer"), expr("int(row) AS unit"))
            .agg(expr(f"{_sum_fragments_sql('true')} AS entries"))
            .selectExpr(
                "layer",
                "unit",
                "element_at(entries, -1) AS bias",
                "slice(entries, 1, size(entries) - 1) AS weights",
            )
        )
        return cls(architecture, embeddings, linear, layers)

    @classmethod
    def from_weights(
        cls, spark: SparkSession, architecture: Architecture, values: np.ndarray
    ) -> StoredModel:
        """Build the model tables from a flat parameter vector."""
        blocks = pa.table(
            vectors.to_blocks(vectors.to_sparse(values.astype(np.float32)[None]))
        )
        model = cls.from_blocks(architecture, dataframe_from_arrow(spark, blocks))
        return cls(
            architecture,
            *map(checkpoint, (model.embeddings, model.linear, model.layers)),
        )

    def _check_counts(self, counts: Iterable) -> None:
        """Validate (table name, row count, distinct offset count) tuples against the layout."""
        num_units = 0
        for table, num_rows, num_offsets in counts:
            if num_rows != num_offsets:
                raise ModelShapeError(
                    f"{table} has rows that repeat or don't fit the layout"
                )
            if table == "model_layers":
                num_units = num_rows
        if num_units != sum(height for height, _ in self.architecture.layer_shapes):
            raise ModelShapeError("model_layers lacks some of its units")

    @cached_property
    def _placed_rows(self) -> DataFrame:
        """Each row's `entries` and `start` offset in the flat vector (null for invalid rows)."""
        architecture = self.architecture

        def add_offsets(
            df: DataFrame,
            source: str,
            key_expr: str,
            row_expr: str,
            entries_expr: str,
            specs: list[_MatrixSpec],
        ) -> DataFrame:
            when_clauses = "".join(
                f" WHEN key = {m.key!r} AND row >= 0 AND row < {m.height}"
                f" AND size(entries) = {m.width} THEN {m.first}L + row * {m.width}L"
                for m in specs
            )
            start_expr = f"CASE WHEN entries IS NULL THEN bigint(NULL){when_clauses} END AS start"
            projected = df.selectExpr(
                f"{key_expr} AS key", f"{row_expr} AS row", f"{entries_expr} AS entries"
            )
            return projected.selectExpr(f"'{source}' AS source", start_expr, "entries")

        def add_embedding_offsets(vector_col: str, offset: int) -> DataFrame:
            embedding_args = (
                "feature",
                "hash_bucket",
                vector_col,
                _embedding_matrix_specs(architecture, offset),
            )
            return add_offsets(self.embeddings, "model_embeddings", *embedding_args)

        layer_args = (
            "layer",
            "unit",
            "weights || array(bias)",
            _layer_matrix_specs(architecture),
        )
        dfs = [add_offsets(self.layers, "model_layers", *layer_args)]
        if architecture.has_linear:
            linear_args = (
                "0",
                "slot + 1",
                "array(weight)",
                _linear_matrix_specs(architecture),
            )
            dfs.append(add_offsets(self.linear, "model_linear", *linear_args))
            dfs.append(
                add_embedding_offsets(
                    "linear_vector", architecture.linear_vectors_start
                )
            )
        if architecture.has_network:
            dfs.append(
                add_embedding_offsets(
                    "network_vector", architecture.network_vectors_start
                )
            )
        return reduce(DataFrame.union, dfs)


def build_layer_table(
    spark: SparkSession, architecture: Architecture, values: np.ndarray
) -> DataFrame:
    """Convert the layer section of a parameter vector to a table with one row per unit."""
    units = (
        (layer_number, unit, row[-1], row[:-1])
        for layer_number, matrix in enumerate(
            split_layers(architecture, values.astype(np.float32)), 1
        )
        for unit, row in enumerate(matrix)
    )
    return dataframe_from_rows(spark, units, TABLE_SCHEMAS["model_layers"])


def _linear_matrix_specs(architecture: Architecture) -> list[_MatrixSpec]:
    return [_MatrixSpec(0, 0, architecture.linear_vectors_start, 1)]


def _embedding_matrix_specs(
    architecture: Architecture, offset: int
) -> list[_MatrixSpec]:
    tables = zip(architecture.layout.embedded, architecture.table_starts)
    return [
        _MatrixSpec(f.name, offset + start, f.buckets, f.width) for f, start in tables
    ]


def _layer_matrix_specs(architecture: Architecture) -> list[_MatrixSpec]:
    layers = enumerate(zip(architecture.layer_starts, architecture.layer_shapes), 1)
    return [
        _MatrixSpec(layer_number, offset, *shape)
        for layer_number, (offset, shape) in layers
    ]


def _to_sparse_vector(
    starts: np.ndarray, entries: pa.ListArray
) -> vectors.SparseVector:
    lengths = entries.value_lengths().to_numpy()
    values = entries.flatten().to_numpy()
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(len(values)), values[None]


def _extract_row_fragments(
    blocks: DataFrame, specs: Sequence[_MatrixSpec]
) -> DataFrame:
    """Extract nonzero matrix rows. A row spanning blocks yields fragments that must be summed."""

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoded_blocks = (
            block
            for batch in batches
            for block in vectors.from_blocks(batch, np.float32)
        )
        for indices, (weights, *_) in decoded_blocks:
            for key, offset, height, width in specs:
                mask = (
                    (indices >= offset)
                    & (indices < offset + height * width)
                    & (weights != 0)
                )
                if mask.any():
                    rows, inverse = np.unique(
                        (indices[mask] - offset) // width, return_inverse=True
                    )
                    entries = np.zeros((len(rows), width), np.float32)
                    entries[inverse, (indices[mask] - offset) % width] = weights[mask]
                    entry_lists = pa.ListArray.from_arrays(
                        np.arange(len(rows) + 1) * width, entries.ravel()
                    )
                    key_columns = [
                        pa.repeat(value, len(rows)) for value in (str(key), offset)
                    ]
                    yield pa.record_batch(
                        [*key_columns, rows, entry_lists],
                        ["key", "first", "row", "entries"],
                    )

    bounds = [
        bound for m in specs for bound in (m.first, m.first + m.height * m.width)
    ] or [-1]
    in_range = col("block").between(
        min(bounds) // vectors.BLOCK_SIZE, max(bounds) // vectors.BLOCK_SIZE
    )
    return blocks.filter(in_range).mapInArrow(
        split_into_fragments, _ROW_FRAGMENT_SCHEMA
    )


def _sum_fragments_sql(condition: str) -> str:
    """Return SQL for the element-wise sum of a group's row fragments that match `condition`."""
    fragments = f"collect_list(entries) FILTER (WHERE {condition})"
    merge_lambda = "(total, piece) -> zip_with(total, piece, (a, b) -> a + b)"
    return (
        f"aggregate({fragments}, array_repeat(0F, max(size(entries))), {merge_lambda})"
    )
