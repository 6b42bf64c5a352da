"""Add out-of-vocabulary buckets to a trained model."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from feedforge.features.layout import CategoricalFeature, with_offsets
from feedforge.model.stored import StoredModel


def with_extra_buckets(model: StoredModel, num_buckets: int) -> StoredModel:
    """Return the model with `num_buckets` buckets appended to each vocabulary feature's blocks.

    The new weights are zero in both the linear model and the network, and existing weights shift
    to their new positions, so scores are unchanged.
    """
    if num_buckets < 1:
        raise ValueError("at least one bucket must be added")
    layout = model.architecture.layout
    insertion_slots = _vocabulary_end_offsets(
        layout.linear_blocks, 0
    ) + _vocabulary_end_offsets(layout.indicators, layout.first_indicator_slot)
    shift_sql = " + ".join(
        f"IF(slot >= {slot}, {num_buckets}, 0)" for slot in insertion_slots
    )
    boundaries = [
        0,
        *_vocabulary_end_offsets(layout.indicators, len(layout.numbers)),
        layout.network_width,
    ]
    weight_slices = (
        f"slice(weights, {start + 1}, {end - start})"
        for start, end in pairwise(boundaries)
    )
    padded_weights_sql = f" || array_repeat(0F, {num_buckets}) || ".join(weight_slices)
    return StoredModel(
        replace(model.architecture, layout=layout.with_extra_buckets(num_buckets)),
        model.embeddings,
        model.linear.selectExpr(f"slot + {shift_sql} AS slot", "weight"),
        model.layers.selectExpr(
            "layer",
            "unit",
            "bias",
            f"IF(layer = 1, {padded_weights_sql}, weights) AS weights",
        ),
    )


def _vocabulary_end_offsets(
    features: Sequence[CategoricalFeature], base_offset: int
) -> list[int]:
    feature_offsets = with_offsets(features, base_offset)
    return [
        start + feature.width
        for feature, start in feature_offsets
        if feature.terms is not None
    ]
