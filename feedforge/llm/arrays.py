"""Helpers for processing text batches as flat NumPy arrays inside corpus operators' Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
# Approximate amount of text a task processes at once. Bounds the size of intermediate arrays.
SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text length, so slices of short texts also stay small.
ROW_BYTES = 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def count_pairs(
    segment_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (segment ID, code) pairs and their counts."""
    pairs, counts = np.unique(segment_ids << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def log_scale_counts(counts: np.ndarray) -> np.ndarray:
    """Return 1 + floor(log2(count)) as integer weights, so repetition cannot dominate."""
    return np.frexp(counts)[1]


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of `get_binary_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below `limit`."""
    slice_ids = lengths_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def release_memory() -> None:
    """Return freed memory to the OS so reused workers do not stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_texts(batch[column], limit))
    release_memory()


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF that applies `func` to one slice of texts at a time.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it twice per row.
    """

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice]) for row_slice in slice_texts(texts, limit)]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type).asNondeterministic()


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> pa.ListArray:
    """Split each text into words on the ASCII `separators`, lowercasing A-Z."""
    data, offsets = get_binary_buffers(texts)
    translation_table = bytes(
        32 if byte in separators else byte for byte in range(256)
    ).lower()
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    padded = np.insert(normalized, offsets, 32)
    word_mask = padded != 32
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = binary_array(padded[word_mask], lengths_to_offsets(ends - starts))
    return list_array(
        words, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    )


class Words(NamedTuple):
    """Dictionary-encoded words: `lengths` counts words per text, and `codes` indexes `distinct`."""

    lengths: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        words = split_words(texts, separators)
        encoded = words.flatten().dictionary_encode()
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        return cls(lengths, encoded.indices.to_numpy(), encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
