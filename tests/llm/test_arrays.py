import mmap
import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.llm import arrays


@given(st.lists(st.text("aZ é\t\n\v\0\u00a0.", max_size=12), min_size=1))
@settings(deadline=None, database=None)
def test_split_words_matches_regex(texts):
    actual = arrays.split_words(pa.array(["cut off", *texts])[1:]).to_pylist()
    assert actual == [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]


def test_slice_by_weight_covers_all_rows_with_at_most_one_heavy_row_per_slice():
    assert arrays.slice_by_weight(np.array([1, 1, 9, 1, 1, 1]), 3) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert arrays.slice_by_weight(np.array([], int), 3) == []


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators can't be trimmed"
)
def test_split_batches_releases_freed_memory_after_last_batch():
    def get_rss_mb() -> float:
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 2**20
        )

    blocks = [np.ones(2**16, np.uint8) for _ in range(2000)]
    # Retain scattered blocks so that the allocator cannot trim the heap automatically.
    blocks = blocks[99::100]
    rss_before = get_rss_mb()
    assert len(list(arrays.split_batches([pa.record_batch({"text": ["one"]})]))) == 1
    assert get_rss_mb() < rss_before - 60
