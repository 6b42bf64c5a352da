"""NumPy kernels that run the model on batches of encoded examples inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedforge.features.layout import with_offsets
from feedforge.model.architecture import Architecture

Batch = dict[str, np.ndarray]

FTRL_INITIAL_ACCUMULATOR = 0.1
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# For indicators active in at most this fraction of a batch, a lookup is cheaper than a matmul.
RARE_SHARE = 0.1


class RowSelection(NamedTuple):
    """A `span` of a flat vector, optionally limited to the row indices in `numbers`.

    Each row has `width` values and is copied as a single item, which is several times faster
    than element-wise indexing.
    """

    span: slice
    numbers: np.ndarray | None = None
    width: int = 1

    @property
    def size(self) -> int:
        is_full_span = self.numbers is None
        return (
            self.span.stop - self.span.start
            if is_full_span
            else len(self.numbers) * self.width
        )

    @property
    def places(self) -> np.ndarray | slice:
        if self.numbers is None:
            return self.span
        row_starts = self.span.start + self.numbers.astype(np.int64) * self.width
        return (row_starts[:, None] + np.arange(self.width)).ravel()

    def read(self, vector: np.ndarray) -> np.ndarray:
        """Return the selected values as a flat array. A full span is returned as a view."""
        if self.numbers is None:
            return vector[self.span]
        return self._items(vector[self.span]).take(self.numbers).view(vector.dtype)

    def write(self, vector: np.ndarray, values: np.ndarray) -> None:
        if self.numbers is None:
            vector[self.span] = values
        else:
            self._items(vector[self.span]).put(self.numbers, self._items(values))

    def _items(self, values: np.ndarray) -> np.ndarray:
        return values.view(f"V{self.width * values.itemsize}")


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a 1-D array, or to a 2-D array if it holds equal-length lists."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_batch(table: pa.Table) -> Batch:
    return {name: to_numpy(table[name].combine_chunks()) for name in table.column_names}


def rebatch(arrow_batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Batch]:
    """Regroup a partition into batches of `size` rows. Only the last batch may be smaller."""
    buffer = None
    for arrow_batch in arrow_batches:
        buffer = (
            arrow_batch if buffer is None else pa.concat_batches([buffer, arrow_batch])
        )
        while len(buffer) >= size:
            yield {name: to_numpy(buffer[name][:size]) for name in buffer.column_names}
            buffer = buffer[size:]
    if buffer:
        yield {name: to_numpy(buffer[name]) for name in buffer.column_names}


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_ftrl_update(
    gradient: np.ndarray, accumulator: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Accumulate squared gradients in place and return the unregularised FTRL weight update.

    This is a gradient step with a per-coordinate learning rate (McMahan et al., "Ad Click
    Prediction", KDD 2013).
    """
    accumulator += gradient * gradient
    return -learning_rate * gradient / np.sqrt(FTRL_INITIAL_ACCUMULATOR + accumulator)


def compute_adam_update(
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    learning_rate: float,
    step: int,
) -> np.ndarray:
    """Update both moments in place and return the Adam weight update (Kingma and Ba, ICLR 2015)."""
    beta1, beta2 = ADAM_DECAYS
    buffer = gradient - first_moment
    buffer *= 1 - beta1
    first_moment += buffer
    np.square(gradient, out=buffer)
    buffer -= second_moment
    buffer *= 1 - beta2
    second_moment += buffer
    denominator = np.sqrt(
        np.divide(second_moment, 1 - beta2**step, out=buffer), out=buffer
    )
    denominator += ADAM_EPSILON
    return np.divide(
        -learning_rate / (1 - beta1**step) * first_moment, denominator, out=buffer
    )


def forward_pass(
    layers: Sequence[np.ndarray],
    numbers: np.ndarray,
    indicators: np.ndarray,
    embeddings: np.ndarray,
    added: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return the dense network input and each layer's output. The last is a column of logits.

    `added` is the contribution of any additional inputs to the first layer's pre-activations.
    """
    inputs = np.zeros((len(numbers), layers[0].shape[1] - 1), layers[0].dtype)
    rows, blocks = np.nonzero(indicators >= 0)
    inputs[:, : numbers.shape[1]] = numbers
    inputs[rows, numbers.shape[1] + indicators[rows, blocks]] = 1
    inputs[:, inputs.shape[1] - embeddings.shape[1] :] = embeddings
    activations = [inputs]
    for layer in layers:
        output = activations[-1] @ layer[:, :-1].T
        output += layer[:, -1].copy()
        if added is not None and layer is layers[0]:
            output += added
        activations.append(
            output if layer is layers[-1] else np.maximum(output, 0, out=output)
        )
    return activations


def network_gradients(
    layers: Sequence[np.ndarray], activations: Sequence[np.ndarray], errors: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Backpropagate the summed loss. Return layer gradients and per-row first-layer deltas."""
    gradients, delta = [], errors[:, None]
    for depth in reversed(range(len(layers))):
        gradients.insert(
            0, np.column_stack([delta.T @ activations[depth], delta.sum(axis=0)])
        )
        if depth:
            delta = delta @ layers[depth][:, :-1]
            delta *= activations[depth] > 0
    return gradients, delta


def split_layers(
    architecture: Architecture, layer_values: np.ndarray
) -> list[np.ndarray]:
    """Split the layer section of a parameter vector into one matrix view per layer."""
    starts = architecture.layer_starts
    segments = np.split(layer_values, [start - starts[0] for start in starts[1:-1]])
    return [
        segment.reshape(shape)
        for segment, shape in zip(segments, architecture.layer_shapes)
    ]


def select_embedding_rows(
    architecture: Architecture, offset: int, buckets: Iterable[np.ndarray]
) -> list[RowSelection]:
    """Select the rows for each ID feature's buckets from the embeddings starting at `offset`."""
    spans = (
        slice(offset + start, offset + end)
        for start, end in pairwise(architecture.table_starts)
    )
    return [
        RowSelection(span, ids, f.width)
        for span, ids, f in zip(spans, buckets, architecture.layout.embedded)
    ]


def distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and inverse indices without sorting. Values must be below `bound`."""
    lookup = np.empty(bound, np.int32)
    positions = np.arange(len(values), dtype=np.int32)
    lookup.put(values, positions)
    unique_values = values.compress(lookup.take(values) == positions)
    lookup.put(unique_values, positions[: len(unique_values)])
    return unique_values, lookup.take(values)


def scatter_add_rows(
    matrix: np.ndarray,
    source_rows: np.ndarray,
    target_rows: np.ndarray,
    num_targets: int,
) -> np.ndarray:
    """Sum `matrix[source_rows]` into `num_targets` output rows, grouped by `target_rows`.

    Output rows are ranked by their number of terms, so each pass adds to a contiguous prefix.
    """
    term_counts = np.bincount(target_rows, minlength=num_targets)
    ranks = np.empty(num_targets, int)
    ranks[np.argsort(-term_counts)] = np.arange(num_targets)
    order = np.argsort(
        target_rows.astype(np.min_scalar_type(num_targets)), kind="stable"
    )
    pass_indices = np.arange(len(order)) - (
        np.cumsum(term_counts) - term_counts
    ).repeat(term_counts)
    rows_by_pass = np.empty((term_counts.max(initial=0), num_targets), int)
    rows_by_pass[pass_indices, ranks.repeat(term_counts)] = source_rows[order]
    sums = np.zeros((num_targets, matrix.shape[1]), matrix.dtype)
    for pass_rows, length in zip(rows_by_pass, np.bincount(pass_indices).tolist()):
        sums[:length] += matrix.take(pass_rows[:length], axis=0)
    return sums.take(ranks, axis=0)


def oov_bucket_weight_mask(architecture: Architecture) -> np.ndarray:
    """Return a mask selecting the linear and network weights of out-of-vocabulary buckets."""

    def get_oov_indices(blocks: Sequence, offset: int) -> list[int]:
        block_ends = (
            (start + block.width, block)
            for block, start in with_offsets(blocks, offset)
        )
        return [
            index
            for end, block in block_ends
            for index in range(end - block.extra_buckets, end)
        ]

    layout = architecture.layout
    mask = Weights(architecture, np.zeros(architecture.size, bool))
    mask.slot_weights[get_oov_indices(layout.linear_blocks, 0)] = True
    mask.slot_weights[
        get_oov_indices(layout.indicators, layout.first_indicator_slot)
    ] = True
    for layer in mask.layers[:1]:
        layer[:, get_oov_indices(layout.indicators, len(layout.numbers))] = True
    return mask.values


class Weights:
    """A model's flat parameter vector.

    If given, `layer_values` overrides the vector's layer section and sets the compute precision.
    """

    def __init__(
        self,
        architecture: Architecture,
        values: np.ndarray,
        layer_values: np.ndarray | None = None,
    ):
        if layer_values is None:
            layer_values = values[architecture.layer_starts[0] :]
        self.architecture = architecture
        self.values = values
        self.precision = layer_values.dtype
        self.layers = split_layers(architecture, layer_values)
        self.slot_weights = values[1 : architecture.linear_vectors_start]
        self.vector_weights = self.slot_weights[
            architecture.layout.first_embedding_slot :
        ]
        self._linear_start = architecture.linear_vectors_start
        self._network_start = architecture.network_vectors_start
        self._layer_span = slice(architecture.layer_starts[0], architecture.size)

    def forward(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the logits, linear embeddings and network activations for a batch."""
        (logits, linear_embeddings), activations = self._linear_side(batch), []
        if self.architecture.has_network:
            embeddings = self._vectors(self._network_start, batch["buckets"])
            activations = forward_pass(
                self.layers, batch["numbers"], batch["indicators"], embeddings
            )
            logits += activations[-1][:, 0]
        return logits, linear_embeddings, activations

    def row_gradients(
        self, batch: Batch
    ) -> Iterator[tuple[str, RowSelection, np.ndarray]]:
        """Yield the gradient of the summed log loss as (side, distinct rows, values) tuples."""
        architecture = self.architecture
        layout = self.architecture.layout
        logits, linear_embeddings = self._linear_side(batch)
        if architecture.has_network:
            embeddings = self._vectors(self._network_start, batch["buckets"])
            network_pass = _ForwardBackwardPass(
                self.layers, batch["numbers"], batch["indicators"], embeddings
            )
            logits += network_pass.activations[-1][:, 0]
        errors = (sigmoid(logits) - batch["label"]).astype(self.precision)
        if architecture.has_linear:
            is_active = batch["slots"] >= 0
            slots, slot_inverse = distinct(
                batch["slots"][is_active], len(self.slot_weights)
            )
            error_sums = np.bincount(slot_inverse, errors.repeat(is_active.sum(axis=1)))
            yield "linear", RowSelection(slice(0, 1)), errors.sum(keepdims=True)
            yield "linear", RowSelection(
                slice(1, self._linear_start), slots
            ), error_sums
        if not architecture.has_network:
            return
        bounds = (feature.buckets for feature in layout.embedded)
        buckets, inverses = zip(*map(distinct, batch["buckets"].T, bounds))
        offsets = accumulate((feature.width for feature in layout.embedded), initial=0)
        feature_slices = [slice(*span) for span in pairwise(offsets)]
        if architecture.has_linear:
            start = self._linear_start
            yield "linear", RowSelection(
                slice(start - embeddings.shape[1], start)
            ), errors @ linear_embeddings
            for rows, inverse, dims in zip(
                select_embedding_rows(architecture, start, buckets),
                inverses,
                feature_slices,
            ):
                error_sums = np.bincount(inverse, errors).astype(self.precision)
                yield "linear", rows, np.outer(
                    error_sums, self.vector_weights[dims]
                ).ravel()
        layer_gradients, embedding_gradients = network_pass.gradients(errors)
        if not layout.log_numbers:
            # Freeze the weights of unscaled counters: one update would shift a logit by thousands.
            layer_gradients[0][:, : len(layout.numbers)] = 0
        selections = select_embedding_rows(architecture, self._network_start, buckets)
        for rows, inverse, dims in zip(selections, inverses, feature_slices):
            flat_indices = inverse * rows.width + np.arange(rows.width)[:, None]
            yield "network", rows, np.bincount(
                flat_indices.ravel(), embedding_gradients[dims].ravel()
            )
        flat_gradients = np.concatenate(
            [gradient.ravel() for gradient in layer_gradients]
        )
        yield "network", RowSelection(self._layer_span), flat_gradients

    def gradients(
        self, batch: Batch
    ) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Yield `row_gradients` with each row selection converted to parameter vector indices."""
        return (
            (side, rows.places, values)
            for side, rows, values in self.row_gradients(batch)
        )

    def bucket_gradients(
        self, batch: Batch, trainable_mask: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield `gradients` restricted to the mask from `oov_bucket_weight_mask`.

        Examples with no out-of-vocabulary bucket contribute exactly zero, so they are skipped.
        """
        slots = batch["slots"]
        has_oov = (trainable_mask[1 + slots] & (slots >= 0)).any(axis=1)
        oov_batch = {name: column[has_oov] for name, column in batch.items()}
        for side, indices, gradient in self.gradients(oov_batch):
            selected = np.flatnonzero(trainable_mask[indices])
            trainable_indices = (
                indices.start + selected
                if isinstance(indices, slice)
                else indices[selected]
            )
            yield side, trainable_indices, gradient[selected]

    def _linear_side(self, batch: Batch) -> tuple[np.ndarray, np.ndarray | None]:
        logits = np.zeros(len(batch["buckets"]), self.precision)
        if not self.architecture.has_linear:
            return logits, None
        slots = batch["slots"]
        embeddings = self._vectors(self._linear_start, batch["buckets"])
        logits += self.slot_weights.take(slots).sum(
            axis=1, where=slots >= 0, dtype=self.precision
        )
        logits += self.values[0] + (embeddings * self.vector_weights).sum(axis=1)
        return logits, embeddings

    def _vectors(self, offset: int, buckets: np.ndarray) -> np.ndarray:
        selections = select_embedding_rows(self.architecture, offset, buckets.T)
        embeddings = [
            rows.read(self.values).reshape(-1, rows.width) for rows in selections
        ]
        return np.concatenate(embeddings, axis=1, dtype=self.precision)


class _ForwardBackwardPass:
    """Forward and backward pass through the network for one training batch.

    Most inputs are sparse indicators that are active in few examples. These are excluded from the
    matrix multiplications, and their weights are scatter-added to just those examples.
    """

    def __init__(
        self,
        layers: Sequence[np.ndarray],
        numbers: np.ndarray,
        indicators: np.ndarray,
        embeddings: np.ndarray,
    ):
        input_weights = layers[0].T.copy()
        indicator_start = numbers.shape[1]
        self._width = len(input_weights)
        indicator_end = len(input_weights) - 1 - embeddings.shape[1]
        counts = np.bincount(
            indicators.ravel() + 1, minlength=1 + indicator_end - indicator_start
        )[1:]
        is_common = counts > RARE_SHARE * len(indicators)
        common_indicators = np.append(
            np.where(is_common, np.cumsum(is_common) - 1, -1), -1
        ).take(indicators)
        rare_indices = np.flatnonzero((common_indicators < 0) & (indicators >= 0))
        self._examples = rare_indices // indicators.shape[1]
        self._rare = indicator_start + indicators.take(rare_indices)
        self._dense = np.r_[
            :indicator_start,
            indicator_start + np.flatnonzero(is_common),
            indicator_end : self._width,
        ]
        self._layers = [input_weights.take(self._dense, axis=0).T, *layers[1:]]
        self._vector_weights = input_weights[indicator_end:-1]
        rare_contribution = scatter_add_rows(
            input_weights, self._rare, self._examples, len(indicators)
        )
        self.activations = forward_pass(
            self._layers, numbers, common_indicators, embeddings, rare_contribution
        )

    def gradients(self, errors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each layer's full gradient and the embedding gradients, one column per example."""
        (dense_gradient, *later_gradients), delta = network_gradients(
            self._layers, self.activations, errors
        )
        first_layer_gradient = scatter_add_rows(
            delta, self._examples, self._rare, self._width
        )
        first_layer_gradient[self._dense] = dense_gradient.T
        return [
            first_layer_gradient.T,
            *later_gradients,
        ], self._vector_weights @ delta.T
