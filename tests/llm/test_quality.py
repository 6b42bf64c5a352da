import random
import re
from collections import Counter

import numpy as np
import pytest

from feedforge.llm import quality
from feedforge.runtime import dataframe_from_rows
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    uses_python_workers,
    with_conflicting_columns,
)


def reference_quality_signals(text: str) -> tuple:
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(quality.SYMBOL_PATTERN, text))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "A ", "#\n", "a\r\n"], [9, 2, 1, 1], k=n))
        for n in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *noisy_texts, f"{random_text(60_000)} {random_text(9)}"]
    evaluated = quality.evaluate_documents(make_documents(spark, texts))
    assert not uses_python_workers(evaluated)
    expected = [
        (doc_id, *reference_quality_signals(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(evaluated, "doc_id", *quality.SIGNAL_COLUMNS) == expected
    )


def test_each_rule_enforces_its_threshold(spark):
    passage = random_text(15, 1)
    cases = {
        random_text(19): ["too_short"],
        random_text(20): [],
        f"{passage} {random_text(70, 2)} {passage}": [],
        f"{passage} {random_text(69, 2)} {passage}": ["repeated_words"],
        random_text(40).replace(" ", " | "): ["symbols"],
        f"{random_text(40)}\n" + "menu\n" * 4: ["repeated_lines"],
        " ".join("abcdefghijklmnopqrstuvwxyz"): ["word_length"],
    }
    results = collect_by_id(quality.evaluate_documents(make_documents(spark, cases)))
    assert [results[doc_id].failed_rules for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(row.kept == (not row.failed_rules) for row in results.values())


def test_filter_drops_low_quality_host_but_not_host_with_small_sample(spark):
    hosts = {"spam": (5, 95), "small": (1, 3), None: (1, 50)}
    hosts |= {f"h{n}": (45, 5) for n in range(20)}
    doc_specs = [
        (host, n < n_good)
        for host, (n_good, n_bad) in hosts.items()
        for n in range(n_good + n_bad)
    ]
    rows = [
        (n, random_text(30 if is_good else 3, n), "aa", host)
        for n, (host, is_good) in enumerate(doc_specs)
    ]
    filtered = quality.filter_by_quality(make_documents(spark, rows))
    expected = {host: n_good for host, (n_good, _) in hosts.items() if host != "spam"}
    assert dict(filtered.groupBy("source").count().collect()) == expected


def test_estimate_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(sizes, rng.binomial(sizes, rng.beta(2, 8, len(sizes))))
    mean, strength = quality.estimate_beta_prior(
        dataframe_from_rows(spark, counts, "n_rows LONG, n_failed LONG")
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_domain_from_url(spark):
    urls = dataframe_from_rows(
        spark, [["http://WWW.Example.com:80/a"], ["not a url"], [None]], "url STRING"
    )
    assert collect_sorted_tuples(urls.select(quality.extract_domain("url"))) == [
        (None,),
        (None,),
        ("example.com",),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, random_text(30)),
        (1, random_text(30)),
        (None, random_text(30), None, None),
        (2, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert collect_sorted_tuples(
        quality.filter_by_quality(docs)
    ) == collect_sorted_tuples(docs.filter("text IS NOT NULL"))
    assert quality.evaluate_documents(docs.limit(0)).isEmpty()
