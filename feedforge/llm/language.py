"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector derived from a hash of its code point. An n-gram vector is
the element-wise product of its letter vectors, each rotated by its position. A text vector is the
sum of its n-gram vectors, and a language prototype is the sum of its text vectors. Each text is
assigned the language with the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    percentile,
    sort_array,
    struct,
)

from feedforge.llm import arrays
from feedforge.llm.frames import (
    pack_passthrough_columns,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.runtime import dataframe_from_rows

UNDETERMINED_LANGUAGE = "und"
DIMENSIONS = 2048
NGRAM_SIZE = 3
# Caps the size of the prototype broadcast. The limit exceeds the number of written languages.
MAX_LANGUAGES = 8192
# Fallback threshold for languages with too few labelled texts to calibrate their own.
MIN_SCORE = 0.1
# Texts are bucketed into length bands by distinct n-gram count, with two bands per doubling.
NUM_LENGTH_BANDS = 64
MIN_BAND_TEXTS = 5
# Scores more than this many interquartile ranges below Q1 are outliers (Tukey, 1977).
OUTLIER_FENCE_FACTOR = 3

_CODE_POINT_BITS = 21
_VECTOR_BATCH_SIZE = 512
# N-grams found in at least 1/N of the rows are added to all rows in a single matrix product.
_DENSE_THRESHOLD = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted `languages`, one `prototypes` row per language, and the `labelled` training texts."""

    languages: list[str]
    prototypes: np.ndarray
    labelled: DataFrame | None = None

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageProfiles":
        """Fit prototypes on all texts with a `lang` and at least one letter, including duplicates.

        All sums are integers, so the result does not depend on partitioning.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64")

        def sum_vectors_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches):
                labels = batch["lang"].dictionary_encode()
                text_indices, codes, weights, ngrams = _extract_weighted_ngrams(
                    batch["text"]
                )
                label_indices = labels.indices.to_numpy()[text_indices]
                n_labels = len(labels.dictionary)
                sums = _sum_ngram_vectors(
                    n_labels, label_indices, codes, weights, ngrams, dimensions
                ).astype(np.int64)
                vectors = arrays.list_array(sums.ravel(), np.full(n_labels, dimensions))
                yield pa.record_batch({"lang": labels.dictionary, "vector": vectors})

        labelled = docs.select(
            col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
        )
        labelled = labelled.filter(col("lang").isNotNull())
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, so it can't name languages"
            )
        sums = (
            labelled.mapInArrow(
                sum_vectors_by_language, "lang STRING, vector ARRAY<LONG>"
            )
            .selectExpr("lang", "posexplode(vector) AS (axis, value)")
            .groupBy("lang", "axis")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("axis", "value")))["value"])
        )
        vectors_by_lang = {
            lang: vector for lang, vector in sorted(sums.collect()) if any(vector)
        }
        prototypes = np.array(list(vectors_by_lang.values()), float).reshape(
            -1, dimensions
        )
        return cls(list(vectors_by_lang), prototypes, labelled)

    @cached_property
    def thresholds(self) -> list[tuple[str, list[float], list[float]]]:
        """Score and margin thresholds for each language and length band.

        Calibrated on first access from the labelled texts that are classified correctly. If their
        language were missing from the model, their scores would drop by their margin. Both
        thresholds allow for half of that drop, and the score threshold is lowered further when
        scores vary widely.
        """
        calibrated = {language: {} for language in self.languages}
        if self.labelled is not None:
            correct_predictions = self._identified(self.labelled, ["lang"]).filter(
                "row.lang = lang_pred"
            )
            band_stats = correct_predictions.groupBy("lang_pred", "band").agg(
                count("*").alias("n"),
                # Round to limit the distinct values that an exact percentile keeps in memory.
                percentile(F.round("score", 3), [0.25, 0.5, 0.75]),
                F.median(F.round("margin", 3)),
            )
            eligible_bands = band_stats.filter(col("n") >= MIN_BAND_TEXTS).collect()
            for language, band, _, (q1, median, q3), margin in eligible_bands:
                score = min(median - margin / 2, q1 - OUTLIER_FENCE_FACTOR * (q3 - q1))
                calibrated[language][band] = score, margin / 2
        return [
            (language, *_fill_missing_thresholds(bands))
            for language, bands in calibrated.items()
        ]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its cosine `score` from 0 to 1, and its `margin` over the runner-up.

        Predictions use only the text column. Null texts and texts without letters get `und` with
        score 0, as do all texts if the model has no languages. Ties are broken alphabetically.
        """
        return unpack_passthrough_columns(
            self._identified(docs, docs.columns), "lang_pred", "score", "margin"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float | None = None,
    ) -> DataFrame:
        """Filter to rows in `languages` (default: all fitted languages), leaving them unchanged.

        A text must reach `min_score` if given. Otherwise it must reach one of the two `thresholds`
        for its language and length, and content in a second fitted language counts towards its
        score. If the model has no languages and none are requested, only texts without letters are
        dropped.
        """
        if not self.languages and languages is None:
            return docs.filter(sanitize_text().rlike(r"\p{L}"))
        language_filter = col("lang_pred").isin(
            self.languages if languages is None else languages
        )
        predictions = self._identified(docs, docs.columns).filter(language_filter)
        if min_score is not None:
            return unpack_passthrough_columns(
                predictions.filter(col("score") >= min_score)
            )
        schema = "lang_pred STRING, scores ARRAY<DOUBLE>, margins ARRAY<DOUBLE>"
        thresholds_df = broadcast(
            dataframe_from_rows(docs.sparkSession, self.thresholds, schema)
        )
        # Closely related languages have near-zero margins, so the margin threshold alone is too weak.
        margin_filter = "margin >= greatest(margins[band], scores[band] / 2)"
        accepted = predictions.join(thresholds_df, "lang_pred").filter(
            f"blend >= scores[band] OR {margin_filter}"
        )
        return unpack_passthrough_columns(accepted)

    def _identified(self, docs: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        unit_prototypes = self.prototypes / np.linalg.norm(
            self.prototypes, axis=1, keepdims=True
        )
        prototypes_bc = docs.sparkSession.sparkContext.broadcast(unit_prototypes)

        def score_texts(texts: pa.Array) -> pa.Array:
            entries = _extract_weighted_ngrams(texts)
            vectors = _sum_ngram_vectors(
                len(texts), *entries, prototypes_bc.value.shape[1]
            )
            bands = arrays.log_scale_counts(
                np.bincount(entries[0], minlength=len(texts)) ** 2
            )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            cosines = vectors @ prototypes_bc.value.T / np.maximum(norms, 1)
            # Append a sentinel column for `und` that outranks the cosines only for zero vectors.
            best_indices = np.hstack([cosines, np.where(norms > 0, -2, 2)]).argmax(
                axis=1
            )
            second_score, top_score = np.sort(
                np.pad(cosines.clip(0, 1), [(0, 0), (0, 2)])
            )[:, -2:].T
            mixture_score = (
                _best_mixture_cosine(cosines, prototypes_bc.value)
                if len(prototypes_bc.value) > 1
                else top_score
            )
            return arrays.struct_array(
                lang_pred=labels[best_indices],
                score=top_score,
                margin=top_score - second_score,
                blend=mixture_score,
                band=bands,
            )

        schema = "lang_pred STRING, score DOUBLE, margin DOUBLE, blend DOUBLE, band INT"
        score_udf = arrays.text_udf(score_texts, schema)
        predictions = docs.select(
            pack_passthrough_columns(passthrough_columns),
            score_udf(sanitize_text()).alias("found"),
        )
        return predictions.select("row", "found.*")


def vectorize_texts(texts: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    return _sum_ngram_vectors(len(texts), *_extract_weighted_ngrams(texts), dimensions)


def packed_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return bit-packed letter vectors. A set bit encodes -1, so XOR acts as multiplication."""
    return arrays.mix64(code_points[:, None] << 32 | np.arange(dimensions // 64)).view(
        np.uint8
    )


def _best_mixture_cosine(
    cosines: np.ndarray, unit_prototypes: np.ndarray
) -> np.ndarray:
    """Return each text's highest cosine similarity to any mixture of its two nearest prototypes."""
    nearest = np.argsort(cosines)[:, -2:]
    second_score, top_score = np.take_along_axis(cosines, nearest, axis=1).clip(0, 1).T
    prototype_cosine = np.vecdot(
        unit_prototypes[nearest[:, 0]], unit_prototypes[nearest[:, 1]]
    )
    orthogonal_component = (second_score - prototype_cosine * top_score).clip(
        0
    ) / np.sqrt(np.maximum(1 - prototype_cosine**2, 1e-9))
    return np.hypot(top_score, orthogonal_component)


def _fill_missing_thresholds(
    calibrated: dict[int, tuple[float, float]],
) -> list[list[float]]:
    """Fill each missing band from the nearest calibrated one, scaled down if that band is longer.

    As texts get shorter, cosine similarity falls at most roughly with the square root of the n-gram
    count.
    """
    if not calibrated:
        return [[MIN_SCORE] * NUM_LENGTH_BANDS] * 2
    nearest = [
        min(calibrated, key=lambda b: (abs(b - band), b))
        for band in range(NUM_LENGTH_BANDS)
    ]
    scale = 2 ** (np.minimum(np.arange(NUM_LENGTH_BANDS) - nearest, 0) / 4)
    return (np.transpose([calibrated[b] for b in nearest]) * scale).tolist()


def _extract_weighted_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, code, weight) n-gram entries per text, and the n-gram for each code.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """
    padded = [f" {text}\0" for text in texts.to_pylist()]
    end_offsets = np.cumsum(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else 32
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    letter_id_lookup = np.zeros(
        unique_code_points[-1] + 1, np.min_scalar_type(len(alphabet) ** NGRAM_SIZE)
    )
    letter_id_lookup[unique_code_points] = alphabet_indices
    letter_ids = letter_id_lookup[code_points]
    keep_mask = (letter_ids > 0) | (np.roll(letter_ids, 1) > 0)
    keep_mask[end_offsets - list(map(len, padded))] = True
    lengths = np.add.reduceat(keep_mask, np.append(0, end_offsets[:-1]), dtype=np.int64)
    letter_ids = np.pad(letter_ids[keep_mask], (0, NGRAM_SIZE))
    ngrams = letter_ids[:-NGRAM_SIZE]
    for offset in range(1, NGRAM_SIZE):
        ngrams = ngrams * len(alphabet) + letter_ids[offset : offset + len(ngrams)]
    counts = np.maximum(lengths - NGRAM_SIZE + 1, 0)
    in_bounds = np.repeat(
        np.tile([True, False], len(texts)), np.c_[counts, lengths - counts].ravel()
    )
    encoded = pa.array(ngrams[in_bounds]).dictionary_encode()
    rows, codes, frequencies = arrays.count_pairs(
        arrays.lengths_to_segment_ids(counts), encoded.indices.to_numpy()
    )
    ngram_letter_ids = np.unravel_index(
        encoded.dictionary.to_numpy(), [len(alphabet)] * NGRAM_SIZE
    )
    return (
        rows,
        codes,
        arrays.log_scale_counts(frequencies),
        alphabet[np.stack(ngram_letter_ids, axis=1)],
    )


def _sum_ngram_vectors(
    n_rows: int,
    rows: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    ngrams: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of n-gram vectors for each of `n_rows` rows.

    This is a sparse matrix product computed in small dense chunks. Frequent n-grams are batched
    across all rows, and the remaining entries are split into runs that each span few rows.
    """
    is_frequent = np.bincount(codes, minlength=len(ngrams)) * _DENSE_THRESHOLD >= n_rows
    chunk_ids = np.where(is_frequent, np.cumsum(is_frequent) // _VECTOR_BATCH_SIZE, -1)[
        codes
    ]
    sparse_entries = np.flatnonzero(chunk_ids < 0)
    chunks = [
        np.flatnonzero(chunk_ids == chunk_id)
        for chunk_id in range(chunk_ids.max(initial=-1) + 1)
    ]
    chunks += np.split(
        sparse_entries,
        range(_VECTOR_BATCH_SIZE, len(sparse_entries), _VECTOR_BATCH_SIZE),
    )
    negative_weights = np.zeros((n_rows, dimensions))
    for entries in chunks:
        chunk_rows, row_indices = _factorize(rows[entries], n_rows)
        chunk_codes, code_indices = _factorize(codes[entries], len(ngrams))
        shape = len(chunk_rows), len(chunk_codes)
        matrix = np.bincount(
            row_indices * shape[1] + code_indices, weights[entries], shape[0] * shape[1]
        )
        packed_vectors = np.zeros((len(chunk_codes), dimensions // 8), np.uint8)
        for code_points in ngrams[chunk_codes].T:
            packed_vectors = np.roll(packed_vectors, 1, axis=1) ^ packed_letter_vectors(
                code_points, dimensions
            )
        bits = np.unpackbits(packed_vectors, axis=1).astype(np.float32)
        negative_weights[chunk_rows] += matrix.reshape(shape).astype(np.float32) @ bits
    return np.bincount(rows, weights, n_rows)[:, None] - 2 * negative_weights


def _factorize(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and their inverse indices. All values must be below `limit`."""
    present = np.bincount(values, minlength=limit) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[values]
