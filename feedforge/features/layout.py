"""Feature definitions, their encodings, and their offsets in the model's two input vectors.

The *linear input* is sparse: a few one-hot blocks, the hashed crosses, all indicators, then the
embeddings. The *network input* is dense: the numeric features, all indicators, then the embeddings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

# Hash function used when a model's tables do not include feature settings.
DEFAULT_HASH_NAME = "md5"


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot feature, indexed by position in `terms`, or by its integer value if there are none.

    The last `extra_buckets` indices of its `width` are shared by out-of-vocabulary (OOV) values.
    """

    name: str
    width: int
    terms: Sequence[str] | None = None
    extra_buckets: int = 0

    @classmethod
    def listed(cls, name: str, terms: Sequence[str]) -> CategoricalFeature:
        return cls(name, len(terms), list(terms))


@dataclass(frozen=True)
class EmbeddingFeature:
    """An ID feature hashed into `buckets`, each with a learned embedding of dimension `width`."""

    name: str
    buckets: int
    width: int

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.name,)


@dataclass(frozen=True)
class CrossFeature:
    """A hashed cross of two raw features, which lets the linear model learn their interaction."""

    left: str
    right: str
    buckets: int = 50_000

    @property
    def name(self) -> str:
        return f"{self.left}_x_{self.right}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.left, self.right)

    @property
    def width(self) -> int:
        return self.buckets


def with_offsets(features: Sequence, start: int = 0) -> list[tuple]:
    """Pair each feature with its start offset in the concatenated vector."""
    return list(
        zip(
            features, accumulate((feature.width for feature in features), initial=start)
        )
    )


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature settings, saved with the model because its weights depend on them.

    `hash_name` is a key of `functions.hashing.HASH_FUNCTIONS`. With `log_numbers`, the network's
    numeric features are log-scaled so that large counters don't dominate the indicators.
    """

    numbers: Sequence[str]
    indicators: Sequence[CategoricalFeature]
    linear_blocks: Sequence[CategoricalFeature]
    crosses: Sequence[CrossFeature]
    embedded: Sequence[EmbeddingFeature]
    hash_name: str = DEFAULT_HASH_NAME
    log_numbers: bool = False

    @property
    def indicator_width(self) -> int:
        return sum(feature.width for feature in self.indicators)

    @property
    def embedding_width(self) -> int:
        return sum(feature.width for feature in self.embedded)

    @property
    def network_width(self) -> int:
        return len(self.numbers) + self.indicator_width + self.embedding_width

    @property
    def first_cross_slot(self) -> int:
        return sum(feature.width for feature in self.linear_blocks)

    @property
    def first_indicator_slot(self) -> int:
        return self.first_cross_slot + sum(cross.width for cross in self.crosses)

    @property
    def first_embedding_slot(self) -> int:
        return self.first_indicator_slot + self.indicator_width

    @property
    def linear_width(self) -> int:
        return self.first_embedding_slot + self.embedding_width

    @property
    def listed_features(self) -> list[CategoricalFeature]:
        return [feature for feature in self.indicators if feature.terms is not None]

    def with_extra_buckets(self, num_buckets: int) -> FeatureLayout:
        """Return a copy with `num_buckets` more OOV buckets for each feature with a vocabulary."""

        def add_oov_buckets(feature: CategoricalFeature) -> CategoricalFeature:
            num_added = 0 if feature.terms is None else num_buckets
            return replace(
                feature,
                width=feature.width + num_added,
                extra_buckets=feature.extra_buckets + num_added,
            )

        return replace(
            self,
            indicators=list(map(add_oov_buckets, self.indicators)),
            linear_blocks=list(map(add_oov_buckets, self.linear_blocks)),
        )

    def for_fresh_model(self) -> FeatureLayout:
        """Return a copy with the best settings for training from scratch, with no saved weights."""
        return replace(self, hash_name="xxhash64", log_numbers=True)

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, config: Mapping) -> FeatureLayout:
        feature_classes = {
            "indicators": CategoricalFeature,
            "linear_blocks": CategoricalFeature,
            "crosses": CrossFeature,
            "embedded": EmbeddingFeature,
        }
        features = {
            key: [feature_cls(**fields) for fields in config[key]]
            for key, feature_cls in feature_classes.items()
        }
        return cls(**{**config, **features})


# Feature definitions for the engagement model: sizes, crosses and one-hot block order.
NUMERIC_FEATURE_NAMES = (
    "report_num",
    "share_num",
    "like_num",
    "comment_num",
    "duration",
)
ID_FEATURES = (
    EmbeddingFeature("user_id", 200_000, 16),
    EmbeddingFeature("item_id", 100_000, 16),
    EmbeddingFeature("pub_id", 100_000, 16),
    EmbeddingFeature("song_id", 20_000, 10),
    EmbeddingFeature("artist_id", 20_000, 10),
)
INTEGER_CODED_FEATURES = (
    CategoricalFeature("user_level", 8),
    CategoricalFeature("user_gender", 4),
    CategoricalFeature("user_age", 6),
    CategoricalFeature("media_type", 9),
    CategoricalFeature("recall_level", 4),
    CategoricalFeature("song_genres", 37),
)
VOCABULARY_FEATURE_NAMES = (
    "user_country",
    "user_province",
    "has_profile",
    "item_lang",
    "grade",
    "song_src",
)
INDICATOR_NAMES = (
    "user_country",
    "user_province",
    "user_gender",
    "user_age",
    "user_level",
    "has_profile",
    "item_lang",
    "grade",
    "media_type",
    "recall_level",
    "song_src",
    "song_genres",
)
LINEAR_BLOCK_NAMES = ("user_age", "user_level", "has_profile", "grade", "recall_level")
CROSS_FEATURE_MAP = {
    "user_gender": ("item_id", "song_id", "artist_id", "pub_id"),
    "user_age": ("item_id", "song_id", "artist_id", "pub_id"),
    "user_country": ("item_id", "song_id", "artist_id"),
    "user_province": ("item_id",),
    "user_id": ("item_lang", "pub_id", "song_id", "artist_id", "song_genres"),
}
CROSSES = tuple(
    CrossFeature(left, right)
    for left, right_names in CROSS_FEATURE_MAP.items()
    for right in right_names
)


def build_engagement_layout(vocabularies: Mapping[str, Sequence[str]]) -> FeatureLayout:
    """Build the engagement model's layout from a mapping of feature name to vocabulary."""
    missing = [name for name in VOCABULARY_FEATURE_NAMES if name not in vocabularies]
    if missing:
        raise ValueError(f"no vocabulary for {', '.join(missing)}")
    features_by_name = {feature.name: feature for feature in INTEGER_CODED_FEATURES}
    features_by_name |= {
        name: CategoricalFeature.listed(name, vocabularies[name])
        for name in VOCABULARY_FEATURE_NAMES
    }
    return FeatureLayout(
        numbers=list(NUMERIC_FEATURE_NAMES),
        indicators=[features_by_name[name] for name in INDICATOR_NAMES],
        linear_blocks=[features_by_name[name] for name in LINEAR_BLOCK_NAMES],
        crosses=list(CROSSES),
        embedded=list(ID_FEATURES),
    )
