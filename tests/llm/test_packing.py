from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedforge.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
)
from feedforge.llm.queries import resolve_tokenizer_path
from feedforge.llm.tokenizing import Encoder, read_vocabulary
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"as'.1é漢😀 \n\t\r\x1c\x85\xa0\u2003\u3000",
    "ll",
    "the",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(**read_vocabulary(resolve_tokenizer_path()))


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_encoder_matches_reference_tokenizer(encoder, tokenize, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths))[:-1]
    ]
    assert actual == list(map(tokenize, texts))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells / 2**bits, dimensions * bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_documents_are_packed_contiguously_in_hilbert_order(spark, tokenize):
    texts = [*EDGE_CASE_TEXTS, *(random_text(n * n, n) for n in range(30))]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (None, "no id"), (3, "one")])
    )
    packed = pack_documents(docs, resolve_tokenizer_path(), sequence_length=64)
    position, reassembled = 0, []
    for chunk in packed.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 64) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= 64 - chunk.offset
        if chunk.start == 0:
            reassembled.append((chunk, []))
        assert chunk.start == len(reassembled[-1][1])
        reassembled[-1][1].extend(np.frombuffer(chunk.ids, "<u4"))
        position += chunk.length
    assert len(reassembled) == len(texts) + 2
    assert all(
        a.hilbert_key <= b.hilbert_key for (a, _), (b, _) in pairwise(reassembled)
    )
    for first_chunk, ids in reassembled:
        assert ids == [
            *tokenize(
                "no id" if first_chunk.doc_id is None else texts[first_chunk.doc_id]
            ),
            0,
        ]
        assert first_chunk.doc_tokens == len(ids)
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(
        pack_documents(docs.coalesce(1), resolve_tokenizer_path(), 64)
    )


def test_hilbert_order_groups_similar_documents(spark):
    languages = list(SYLLABLES)
    docs = make_documents(
        spark, [random_text(200, n, languages[n % 3]) for n in range(150)]
    )
    ordered_docs = collect_sorted_tuples(
        pack_documents(docs, resolve_tokenizer_path()).filter("start = 0"),
        "hilbert_key",
        "doc_id",
    )
    assert sum(a % 3 != b % 3 for (_, a), (_, b) in pairwise(ordered_docs)) < 25


@pytest.mark.parametrize(
    "count, last", [(0, None), (11, [7, 7, 7, 1, 1, 1, 1, 1]), (12, [7] * 4)]
)
def test_only_last_sequence_is_padded(spark, count, last):
    chunks = pack_documents(
        make_documents(spark, [None] * count), resolve_tokenizer_path(), 8, end_id=7
    )
    rows = assemble_sequences(chunks, 8, pad_id=1).orderBy("sequence_id").collect()
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert actual == ([[7] * 8, last] if last else [])
