import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from feedforge.features.encoding import encode
from feedforge.model import kernels, vectors
from feedforge.model.scoring import create_scorer
from feedforge.model.stored import StoredModel
from tests import dense_model
from tests.builders import (
    make_example,
    make_synthetic_examples,
    make_small_architecture,
    table,
    collect_sorted_tuples,
)
from tests.measuring import shuffled_bytes


@pytest.fixture(scope="module")
def planted(spark):
    return table(spark, "examples", make_synthetic_examples(2000))


def parameters(model: StoredModel) -> list[tuple]:
    return collect_sorted_tuples(model.parameter_rows())


def test_gradients_match_finite_differences(spark):
    architecture = dense_model.ARCHITECTURE
    rows = make_synthetic_examples(6)
    values = dense_model.make_random_parameters().astype(float)
    encoded_table = encode(
        table(spark, "examples", rows), architecture.layout, ["label"]
    ).toArrow()
    (batch,) = kernels.rebatch(encoded_table.to_batches(), len(rows))
    gradient = np.zeros(architecture.size)
    weights = kernels.Weights(architecture, values)
    for _, indices, partial_gradient in weights.gradients(batch):
        gradient[indices] += partial_gradient

    frozen_mask = np.zeros(architecture.size, bool)
    kernels.split_layers(architecture, frozen_mask[architecture.layer_starts[0] :])[0][
        :, :5
    ] = True
    assert not gradient[frozen_mask].any()
    nonzero_indices = np.flatnonzero(gradient)
    zero_indices = np.flatnonzero((gradient == 0) & ~frozen_mask)
    for index in [*nonzero_indices[::3], *zero_indices[::40]]:
        assert gradient[index] == pytest.approx(
            dense_model.numerical_gradient(rows, values, index), abs=1e-6
        )


@pytest.mark.parametrize("vectors_per_sum", [2, 128])
def test_sums_partition_vectors_across_block_boundaries(
    spark, monkeypatch, vectors_per_sum
):
    monkeypatch.setattr(vectors, "VECTORS_PER_SUM", vectors_per_sum)
    size = 2 * vectors.BLOCK_SIZE + 3

    def aggregate_partition(batches):
        matrix = np.zeros((2, size))
        for batch in batches:
            np.add.at(matrix.T, batch["id"].to_numpy() * 7919 % size, [1, 0.5])
        return vectors.to_sparse(matrix)

    df = spark.range(300_000, numPartitions=3).union(spark.range(1, numPartitions=2))
    total = vectors.sum_over_partitions(np.zeros((2, size)), df, 5, aggregate_partition)
    counts = np.bincount(np.append(np.arange(300_000) * 7919 % size, 0))
    np.testing.assert_array_equal(total, [counts, counts / 2])


def test_tables_and_blocks_round_trip_across_block_boundaries(spark, monkeypatch):
    values = dense_model.make_random_parameters()
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 101)
    model = StoredModel.from_weights(spark, dense_model.ARCHITECTURE, values)
    restored_model = StoredModel.from_blocks(
        model.architecture, model.to_blocks(depth=3)
    )
    np.testing.assert_array_equal(
        vectors.to_dense(restored_model.collect_weights(), len(values)), [values]
    )


def collect_flat_weights(model: StoredModel) -> np.ndarray:
    return vectors.to_dense(model.collect_weights(), model.architecture.size)[0]


def test_bfloat16_block_is_compact_and_preserves_dynamic_range():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(3, 60_000)) * [[1], [1e-25], [1e25]]
    values[:, ::10] = 0
    block = vectors.to_bfloat16_block(2, values.astype(np.float32))
    ((indices, decoded),) = vectors.from_blocks(block, np.float32)
    assert indices[0] == 2 * vectors.BLOCK_SIZE and not decoded[:, 60_000:].any()
    np.testing.assert_allclose(decoded[:, :60_000], values, rtol=2**-8)
    assert block.nbytes < 1.6 * values.size


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("share", [0, 0.3, 0.95, 1])
def test_packed_block_is_lossless_and_smaller_than_raw_values(dtype, share):
    rng = np.random.default_rng(0)
    size = vectors.BLOCK_SIZE
    values = (rng.normal(size=(3, size)) * [[1], [1e-25], [1e25]]).astype(dtype)
    values[:, rng.random(size // 16).repeat(16) >= share] = 0
    block = vectors.to_packed_block(1, values)
    decoded = np.zeros((3, 2 * size), dtype)
    for indices, chunk in vectors.from_blocks(block, dtype):
        vectors.add(decoded, indices, chunk)
    np.testing.assert_array_equal(decoded, np.pad(values, [(0, 0), (size, 0)]))
    payload_bytes = sum(len(payload) for payload in block["payload"].to_pylist())
    assert payload_bytes <= 0.95 * values.itemsize * np.count_nonzero(values)


@pytest.mark.parametrize(
    "sides, most", [("linear", 0.6), ("network", 0.6), ("joint", 1)]
)
def test_optimizer_state_covers_only_trainable_components(planted, sides, most):
    architecture = make_small_architecture(sides)
    batch = kernels.to_batch(encode(planted, architecture.layout, ["label"]).toArrow())
    trainable_mask = np.zeros(architecture.size, bool)
    trainable_mask[architecture.learned_span] = True
    gradients = kernels.Weights(
        architecture, np.full(architecture.size, 0.01)
    ).gradients(batch)
    assert (
        all(trainable_mask[indices].all() for _, indices, _ in gradients)
        and trainable_mask.mean() <= most
    )


@pytest.mark.parametrize("grades", [["A", "new", "B", "other"], ["A", "B"]])
def test_oov_bucket_gradients_match_full_batch_gradient(spark, grades):
    architecture = make_small_architecture()
    architecture = replace(
        architecture, layout=architecture.layout.with_extra_buckets(1)
    )
    rows = [
        make_example(n, label=1, grade=grade, song_src=2)
        for n, grade in enumerate(grades)
    ]
    encoded_df = encode(table(spark, "examples", rows), architecture.layout, ["label"])
    batch = kernels.to_batch(encoded_df.toArrow())
    oov_mask = kernels.oov_bucket_weight_mask(architecture)
    weights = kernels.Weights(
        architecture, np.random.default_rng(0).normal(0, 0.1, architecture.size)
    )
    full_gradient, oov_gradient = np.zeros((2, architecture.size))
    for _, indices, partial_gradient in weights.gradients(batch):
        full_gradient[indices] += partial_gradient
    for _, indices, partial_gradient in weights.bucket_gradients(batch, oov_mask):
        assert oov_mask[indices].all()
        oov_gradient[indices] += partial_gradient
    np.testing.assert_allclose(oov_gradient, full_gradient * oov_mask, atol=1e-14)
    assert oov_gradient.any() == ("new" in grades)


def test_rare_indicator_gradients_are_computed_without_dense_matmul(monkeypatch):
    architecture = make_small_architecture("network")
    rng = np.random.default_rng(0)
    layout = architecture.layout
    input_widths = []
    original_network_gradients = kernels.network_gradients
    indicators = np.full((200, len(layout.indicators)), -1)
    indicators[:, 0], indicators[:, 1] = 0, 1 + np.arange(200) % 20
    indicators[::3, 2] = rng.integers(21, layout.indicator_width, 67)
    batch = {
        "label": rng.integers(0, 2, 200),
        "numbers": rng.normal(size=(200, len(layout.numbers))),
        "indicators": indicators,
        "buckets": rng.integers(0, 5, (200, len(layout.embedded))),
    }

    def network_gradients_spy(layers, activations, errors):
        input_widths.append(activations[0].shape[1])
        return original_network_gradients(layers, activations, errors)

    monkeypatch.setattr(kernels, "network_gradients", network_gradients_spy)
    weights = kernels.Weights(architecture, rng.normal(0, 0.1, architecture.size))
    *_, (_, _, actual) = weights.gradients(batch)
    logits, _, activations = weights.forward(batch)
    expected, _ = original_network_gradients(
        weights.layers, activations, kernels.sigmoid(logits) - batch["label"]
    )
    np.testing.assert_allclose(
        actual, np.concatenate(expected, None), rtol=0, atol=1e-12
    )
    assert input_widths == [layout.network_width - layout.indicator_width + 1]
