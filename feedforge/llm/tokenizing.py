"""Batch tokenization using a byte-level BPE tokenizer file from the `tokenizers` package.

Such a tokenizer never merges across pre-token boundaries. Texts are therefore split into fragments
at guaranteed boundaries, and each distinct fragment is encoded once.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feedforge.llm.arrays import binary_array, get_binary_buffers

# The regex that the byte-level pre-tokenizer uses to split text.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_FRAGMENTS = 500_000
MAX_CACHED_LENGTH = 64

_END_OF_LATIN = "\u0250"
_ALPHANUMERIC, _OTHER_ASCII, _NO_SPACE = 1, 2, 4
# Two-byte UTF-8 characters from U+00C0 up (lead byte 0xC3 to 0xDF) are never whitespace.
_BYTE_CLASSES = bytes(
    (_ALPHANUMERIC if bytes([byte]).isalnum() else _OTHER_ASCII if byte < 0x80 else 0)
    | (_NO_SPACE if 0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xDF else 0)
    for byte in range(256)
)


def read_vocabulary(path: str) -> dict:
    """Load a tokenizer file and return `Encoder` arguments as plain values that can be broadcast."""
    source = Path(path).read_text(encoding="utf-8")
    spec = json.loads(source)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or spec["normalizer"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids of {path} are not in the order of its merges")
    # The byte-level alphabet maps printable bytes to themselves and the rest to U+0100 and up.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 32
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
    )
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added
    }
    id_type = "<u2" if max(*ranks.values(), *added.values()) < 2**16 else "<u4"
    return {"source": source, "ranks": ranks, "added": list(added), "id_type": id_type}


class Encoder:
    """A much faster batch equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Short Latin fragments use `tiktoken` with the same merges, which is faster per call. All other
    fragments, and whole texts that contain an added token, fall back to `tokenizers`.
    """

    def __init__(
        self, source: str, ranks: dict[bytes, int], added: list[str], id_type: str
    ):
        self._source = source
        self._ranks = ranks
        self._added = added
        self._id_type = np.dtype(id_type)
        self._known: dict[str, bytes] = {}

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = get_binary_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
        # A boundary at a text's last byte may have been inferred from the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = binary_array(data, fragment_offsets).dictionary_encode()
        if len(self._known) > MAX_CACHED_FRAGMENTS:
            self._known.clear()
        distinct_fragments = fragments.dictionary.view(pa.string()).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._known.get
        encoded = [
            get_cached(fragment) or self._encode_new(fragment)
            for fragment in distinct_fragments
        ]
        ids, id_offsets = get_binary_buffers(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        lengths = (
            np.diff(id_offsets[np.searchsorted(fragment_offsets, offsets)])
            // self._id_type.itemsize
        )
        return ids.view(self._id_type), lengths

    def _encode_new(self, fragment: str) -> bytes:
        is_short = len(fragment) <= MAX_CACHED_LENGTH
        is_latin = fragment.isascii() or max(fragment) < _END_OF_LATIN
        if is_short and is_latin and not self._spells(fragment):
            ids = self._quick.encode_ordinary(fragment)
        else:
            ids = self._general.encode(fragment, add_special_tokens=False).ids
        encoded = np.array(ids, self._id_type).tobytes()
        if is_short:
            self._known[fragment] = encoded
        return encoded

    def _spells(self, fragment: str) -> bool:
        return any(map(fragment.__contains__, self._added))


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to `len(data)`, where a pre-token is guaranteed to start.

    One starts where an ASCII letter or digit is followed by other ASCII, at a space or line feed
    that ends a run of whitespace, and after such a line feed.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    next_is_non_space = byte_classes[1:] & _NO_SPACE != 0
    is_final_line_feed = next_is_non_space & (data[:-1] == 10)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_final_line_feed | (
        byte_classes[:-1] & _ALPHANUMERIC != 0
    ) & (byte_classes[1:] & _OTHER_ASCII != 0)
    is_boundary[:-2] |= is_final_line_feed | next_is_non_space & (data[:-1] == 32)
    return is_boundary
