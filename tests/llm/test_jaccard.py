import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from feedforge.llm import jaccard, shingles
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
    random_words,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def make_near_duplicate_texts() -> list[str]:
    """Generate slightly edited copies of earlier texts, so matches form chains and clusters."""
    rng = random.Random(1)
    texts = [random_words(size, size) for size in (2, 8, 30, 60, 150)]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
        texts.append(words)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "width, threshold, block", [(3, "0.9", 4), (5, "0.8", 512), (1, "0.5", 16)]
)
def test_pairs_and_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, block
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(shingles, "COMMON_DOCUMENTS", 5 * block)
    texts = make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(threshold) * len(set_a | set_b)
    }
    matches = jaccard.jaccard_join(
        make_documents(spark, texts), width, float(threshold)
    )

    canonical_ids = [
        shingle_sets.index(doc_set) if doc_set else doc_id
        for doc_id, doc_set in enumerate(shingle_sets)
    ]
    assert collect_sorted_tuples(matches.membership()) == list(enumerate(canonical_ids))
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert (
        collect_sorted_tuples(matches.pairs()) == expected_pairs
        and len(expected_pairs) > 50
    )

    roots = reference_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (doc_id, len(doc_set), roots[doc_id], degrees[doc_id])
        for doc_id, doc_set in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_tuples(
            matches.classes(), "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )
    hub_clusters = jaccard.jaccard_clusters(
        make_documents(spark, texts), width, float(threshold)
    )
    assert collect_sorted_tuples(hub_clusters) == expected


def test_pairs_match_brute_force_with_relay_buckets(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 32)
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 16)
    monkeypatch.setattr(shingles, "COMMON_DOCUMENTS", 40)
    texts = make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, 3) for text in texts]
    assert sum(map(len, shingle_sets)) > 32 * 16 * shingles.RELAY_BUCKETS
    canonical_docs = [
        (doc_id, doc_set)
        for doc_id, doc_set in enumerate(shingle_sets)
        if doc_set and shingle_sets.index(doc_set) == doc_id
    ]
    assert collect_sorted_tuples(
        jaccard.jaccard_join(make_documents(spark, texts), 3, 0.9).pairs()
    ) == [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(canonical_docs, 2)
        if 10 * len(set_a & set_b) >= 9 * len(set_a | set_b)
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_large_cluster_is_resolved_via_hub_without_comparing_all_pairs(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 16)
    captured_tiles = []
    original_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    # The first text matches only the second, which also matches all 300 near-duplicates.
    texts = [
        random_text(140),
        random_text(170),
        *(f"{random_text(200)} w{n}" for n in range(300)),
    ]
    clusters = jaccard.jaccard_clusters(
        make_documents(spark, texts), count_links=count_links
    )
    assert collect_sorted_tuples(clusters, "component_id") == [(0,)] * len(texts)
    if count_links:
        assert [n for _, n in collect_sorted_tuples(clusters, "doc_id", "n_links")] == [
            1,
            301,
        ] + [300] * 300
    assert captured_tiles[0].count() < 3 * len(texts) / 16


def test_similarity_threshold_is_inclusive(spark):
    letters = list("abcdefghijklmnopqrstuvwxyz")
    texts = [
        " ".join(part)
        for part in (letters[:12], letters[:11], letters[15:], letters[16:])
    ]
    assert collect_sorted_tuples(
        jaccard.jaccard_join(make_documents(spark, texts), 3, 0.9).pairs()
    ) == [(0, 1, 0.9)]


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(50_000)
    rows = [
        (-5, long_text),
        (2**62, f"{long_text} more"),
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (-5,),
        (1,),
        (3,),
        (4,),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert jaccard.jaccard_join(make_documents(spark, [])).classes().isEmpty()
