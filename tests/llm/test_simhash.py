import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from feedforge.llm import simhash
from feedforge.runtime import dataframe_from_rows
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str) -> int:
    votes = [0] * 64
    for term, count in Counter(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ).items():
        weight, term_hash = count.bit_length() * min(
            len(term), 12
        ), xxhash.xxh3_64_intdigest(term)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd",
        random_text(300),
        " ".join(map(str, range(40_000))),
    ]
    actual = make_documents(spark, texts).select("doc_id", simhash.fingerprint())
    assert collect_sorted_tuples(actual) == [
        (doc_id, reference_simhash(text or "")) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("radius, blocks, tile", [(3, 6, 512), (5, 6, 8), (0, 1, 512)])
def test_pairs_within_hamming_radius_match_brute_force(
    spark, monkeypatch, radius, blocks, tile
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", tile)
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(rng.choice(fingerprints[:30]) ^ flip_mask)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
        if (x ^ y).bit_count() <= radius
    ]
    fingerprints_df = dataframe_from_rows(
        spark, enumerate(map(signed, fingerprints)), "doc_id LONG, fingerprint LONG"
    )
    matches = simhash.match_within_radius(fingerprints_df, radius, blocks)

    canonical_ids = {fingerprints.index(value) for value in fingerprints}
    assert collect_sorted_tuples(matches.pairs(), "doc_id", "other_id") == [
        edge for edge in edges if {*edge} <= canonical_ids
    ]
    roots = reference_connected_components(range(len(fingerprints)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [(doc_id, root, degrees[doc_id]) for doc_id, root in roots.items()]
    assert (
        collect_sorted_tuples(matches.classes(), "doc_id", "component_id", "n_links")
        == expected
    )


def test_finds_near_duplicates_among_edge_case_rows(spark):
    text = random_text(3000)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text.upper()}, x"),
        (3, random_text(300, 1)),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, (None, text)]))
    clusters = simhash.find_similar(docs).classes()
    assert collect_sorted_tuples(clusters, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert simhash.find_similar(docs.limit(0)).pairs().isEmpty()
