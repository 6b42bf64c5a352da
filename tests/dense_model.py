"""A slow, simple reference implementation of the model on dense inputs, used to verify the real one."""

import hashlib

import numpy as np

from feedforge.model.architecture import Architecture
from feedforge.schemas import FEATURES, is_string_column
from tests.builders import make_small_layout

ARCHITECTURE = Architecture(make_small_layout(), "joint", (16, 8))


def make_random_parameters(seed: int = 0) -> np.ndarray:
    """Generate parameters for `ARCHITECTURE`.

    Some linear weights and the first embedding buckets are zeroed, so they have no stored row.
    """
    rng = np.random.default_rng(seed)
    params = rng.normal(0, 0.1, ARCHITECTURE.size).astype(np.float32)
    params[5 : ARCHITECTURE.linear_vectors_start : 3] = 0
    for start in (
        ARCHITECTURE.linear_vectors_start,
        ARCHITECTURE.network_vectors_start,
    ):
        params[start : start + 60] = 0
    return params


def _hash_bucket(num_buckets: int, *values) -> int:
    return (
        int(hashlib.md5("|".join(map(str, values)).encode()).hexdigest()[:15], 16)
        % num_buckets
    )


def reference_logit(row: tuple, params: np.ndarray) -> float:
    """Compute the logit of one example row under `ARCHITECTURE`."""
    layout, params = ARCHITECTURE.layout, params.astype(float)
    features = {
        name: value or ("" if is_string_column(name) else 0)
        for name, value in zip(FEATURES, row[3:])
    }

    def one_hot(blocks) -> list[bool]:
        return [
            str(features[b.name]) == str(term)
            for b in blocks
            for term in b.terms or range(b.width)
        ]

    def lookup_embeddings(start: int) -> list[float]:
        embeddings = []
        for feature in layout.embedded:
            offset = (
                start
                + _hash_bucket(feature.buckets, features[feature.name]) * feature.width
            )
            embeddings.extend(params[offset : offset + feature.width])
            start += feature.buckets * feature.width
        return embeddings

    crosses = [
        np.arange(cross.buckets)
        == _hash_bucket(cross.buckets, features[cross.left], features[cross.right])
        for cross in layout.crosses
    ]
    indicators = one_hot(layout.indicators)
    linear_vectors = lookup_embeddings(ARCHITECTURE.linear_vectors_start)
    linear_inputs = np.concatenate(
        [[1], one_hot(layout.linear_blocks), *crosses, indicators, linear_vectors]
    )
    activations = [
        *(features[n] for n in layout.numbers),
        *indicators,
        *lookup_embeddings(ARCHITECTURE.network_vectors_start),
    ]
    for start, shape in zip(ARCHITECTURE.layer_starts, ARCHITECTURE.layer_shapes):
        output = params[start : start + shape[0] * shape[1]].reshape(shape) @ np.append(
            activations, 1
        )
        activations = np.maximum(output, 0)
    return linear_inputs @ params[: len(linear_inputs)] + output[0]


def reference_total_loss(rows: list[tuple], params: np.ndarray) -> float:
    return sum(
        np.logaddexp(0, reference_logit(row, params) * (1 - 2 * row[2])) for row in rows
    )


def numerical_gradient(rows: list[tuple], params: np.ndarray, index: int) -> float:
    """Estimate the derivative of the total loss with respect to one parameter by central differences."""
    delta = np.zeros(len(params))
    delta[index] = 1e-6
    return (
        reference_total_loss(rows, params + delta)
        - reference_total_loss(rows, params - delta)
    ) / 2e-6
