import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.llm.license_templates import TEMPLATES
from feedforge.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

TEMPLATE_PATTERNS = {
    "a b <<beginOptional>> c <<beginOptional>> a <<endOptional>> <<endOptional>> b": "ab(ca?)?b",
    'c <<var;name="x";match=".+">> c': "c.{1,3}c",
    '<<var;name="x";match="a|b b">> c <<var;name="y";match=".*">> a': "(a|bb)c.{0,3}a",
    "<<beginOptional>> c <<endOptional>> a a <<beginOptional>> a <<endOptional>>": "c?aaa?",
}
# The copyright holder is fictional.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 * conditions and the following disclaimer in the documentation and/or other materials provided with
 * the distribution.
 * 3. Neither the name of Example Widgets, Inc. nor the names of its contributors may be used to
 * endorse or promote products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""


@given(st.lists(st.text("abcz", max_size=25), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_automaton_matches_equivalent_regexes(texts):
    automaton = TemplateAutomaton(
        [("label", markup) for markup in TEMPLATE_PATTERNS], max_replaced_words=3
    )
    for text, result in zip(
        texts, automaton.scan(pa.array(map(", ".join, texts))).to_pylist()
    ):
        expected = [
            (start, template_index, match.end())
            for start in range(len(text))
            for template_index, pattern in enumerate(TEMPLATE_PATTERNS.values())
            if (match := re.compile(pattern).match(text, start))
        ]
        assert [
            (m["start"], m["template"], m["end"]) for m in result["matches"]
        ] == expected


@pytest.mark.parametrize(
    "text, labels",
    [
        (BSD_LICENSE_TEXT, {"bsd-3-clause"}),
        (BSD_LICENSE_TEXT.replace("must retain", "may retain"), set()),
        (
            re.sub(r"3\. Neither.*permission", "", BSD_LICENSE_TEXT, flags=re.DOTALL),
            {"bsd-2-clause"},
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        ("Distributed under the terms of the MIT licence", {"mit"}),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved!",
            {"cc-by-nc", "all-rights-reserved"},
        ),
        ("under the mit licenses of apache license version 20", set()),
    ],
)
def test_required_text_determines_license_labels(text, labels):
    (result,) = TemplateAutomaton(TEMPLATES, 20).scan(pa.array([text])).to_pylist()
    assert {match["label"] for match in result["matches"]} == labels


@pytest.mark.parametrize("count", [1, 20, 21, 5000])
def test_matches_copyright_holder_list_of_any_length(count):
    bsd_3_clause = re.sub(
        "Example Widgets, Inc|THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
        random_text(count),
        BSD_LICENSE_TEXT,
    )
    bsd_2_clause = re.sub(r"3\. Neither.*permission", "", bsd_3_clause, flags=re.DOTALL)
    results = (
        TemplateAutomaton(TEMPLATES)
        .scan(pa.array([bsd_2_clause, bsd_3_clause]))
        .to_pylist()
    )
    labels = [[match["label"] for match in result["matches"]] for result in results]
    assert labels == [["bsd-2-clause"], ["bsd-3-clause"]]


def test_long_wildcard_does_not_match_past_end_of_license(spark):
    text = BSD_LICENSE_TEXT.replace("THE COPYRIGHT HOLDERS", random_text(30))
    results = collect_by_id(
        scan_licenses(
            make_documents(spark, [text, f"{text} {random_text(99)} as is {text}"])
        )
    )
    (single_match,) = results[0].matches
    assert [match.end - match.start for match in results[1].matches] == [
        single_match.end
    ] * 2


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "one",
        "a b <<beginOptional>> c",
        "a b <<endOptional>>",
        'a <<var;match="[0-9]+">> b',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([("label", markup)], 20)


def test_handles_edge_case_rows(spark):
    texts = [f"{random_text(100_000)} CC-BY-NC", "cc by nc", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (None, "cc by"), (None, "cc by")])
    )
    scanned = scan_licenses(docs)
    results = collect_by_id(scanned)
    assert scanned.count() == len(texts) + 2
    assert [tuple(match) for match in results[0].matches] == [
        ("cc-by-nc", 2, 100_000, 100_003)
    ]
    assert {doc_id for doc_id, row in results.items() if row.matches} == {0, 1}
    assert (results[1].coverage, results[2].coverage, results[2].n_words) == (1, 0, 0)
    assert scan_licenses(docs.limit(0)).isEmpty()
