"""Model architecture and the offsets of its parameters in a flat parameter vector.

The vector holds the bias, the linear weights, the linear embeddings, the network embeddings,
and then the layers. Its size depends only on the configuration, never on the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from feedforge.features.layout import FeatureLayout

SIDES = ("joint", "linear", "network")
# Size limit for broadcasting a full model: 128 MB of weights.
MAX_BROADCAST_PARAMETERS = 32_000_000


@dataclass(frozen=True)
class Architecture:
    """A linear model and a ReLU network with summed logits, or either alone, as set by `sides`."""

    layout: FeatureLayout
    sides: str = "joint"
    hidden_units: Sequence[int] = (256, 128, 64)

    def __post_init__(self) -> None:
        if self.sides not in SIDES:
            raise ValueError(f"sides must be one of {SIDES}, not {self.sides!r}")

    @property
    def has_linear(self) -> bool:
        return self.sides != "network"

    @property
    def has_network(self) -> bool:
        return self.sides != "linear"

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """Matrix shape of each layer. Each row holds one unit's weights followed by its bias."""
        widths = (
            [self.layout.network_width, *self.hidden_units, 1]
            if self.has_network
            else []
        )
        return [(units, inputs + 1) for inputs, units in zip(widths, widths[1:])]

    @property
    def table_starts(self) -> list[int]:
        """Start offset of each table within one side's embeddings, followed by the end offset."""
        return list(
            accumulate((f.buckets * f.width for f in self.layout.embedded), initial=0)
        )

    @property
    def linear_vectors_start(self) -> int:
        return 1 + self.layout.linear_width

    @property
    def network_vectors_start(self) -> int:
        return self.linear_vectors_start + self.table_starts[-1]

    @property
    def layer_starts(self) -> list[int]:
        """Start offset of each layer, followed by the end offset of the parameter vector."""
        sizes = (units * columns for units, columns in self.layer_shapes)
        return list(
            accumulate(
                sizes, initial=self.network_vectors_start + self.table_starts[-1]
            )
        )

    @property
    def size(self) -> int:
        return self.layer_starts[-1]

    @property
    def read_span(self) -> slice:
        """Slice of the parameter vector used to compute logits."""
        boundary = self.network_vectors_start
        return slice(
            0 if self.has_linear else boundary,
            self.size if self.has_network else boundary,
        )

    @property
    def learned_span(self) -> slice:
        """Slice of trainable parameters. A linear-only model keeps its embeddings frozen."""
        return (
            self.read_span if self.has_network else slice(0, self.linear_vectors_start)
        )

    def to_dict(self) -> dict:
        layout = self.layout.to_dict()
        return {
            "layout": layout,
            "sides": self.sides,
            "hidden_units": list(self.hidden_units),
        }

    @classmethod
    def from_dict(cls, config: Mapping) -> Architecture:
        layout = FeatureLayout.from_dict(config["layout"])
        return cls(layout, config["sides"], tuple(config["hidden_units"]))


def require_broadcastable(size: int, description: str) -> None:
    if size > MAX_BROADCAST_PARAMETERS:
        raise ValueError(
            f"{description} has {size:,} values; at most {MAX_BROADCAST_PARAMETERS:,} fit"
        )
