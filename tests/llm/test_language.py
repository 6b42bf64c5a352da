import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm.language import (
    LanguageProfiles,
    packed_letter_vectors,
    vectorize_texts,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


def labelled(spark, start_id: int, count: int, length: int):
    labels = ((n, LANGUAGES[n % 3]) for n in range(start_id, start_id + count))
    return make_documents(
        spark, [(n, random_text(length, n, lang), lang) for n, lang in labels]
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.fit(labelled(spark, 0, 30, 100))


def reference_hypervector(text: str, dimensions: int) -> np.ndarray:
    letters = "".join(letter.lower()[0] if letter.isalpha() else " " for letter in text)
    letters = re.sub(" +", " ", f" {letters} ")
    total = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        signs = 1.0 - 2 * np.unpackbits(
            packed_letter_vectors(np.array([*map(ord, trigram)]), dimensions), axis=1
        )
        total += (
            count.bit_length() * np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]
        )
    return total


def test_vectorize_texts_matches_reference_implementation():
    cjk_text = "".join(chr(0x4E00 + n * n % 3001) for n in range(2000))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        cjk_text,
        *(random_text(40, n, LANGUAGES[n % 3]) for n in range(40)),
    ]
    expected = [reference_hypervector(text, 128) for text in texts]
    np.testing.assert_array_equal(vectorize_texts(pa.array(texts), 128), expected)
    for text, vector in list(zip(texts, expected))[:8]:
        np.testing.assert_array_equal(vectorize_texts(pa.array([text]), 128), [vector])


def test_short_held_out_texts_are_identified(spark, profiles):
    rows = profiles.identify(labelled(spark, 100, 90, 4)).collect()
    assert all(
        row.lang_pred == row.lang and 0 < row.margin <= row.score <= 1 for row in rows
    )


def test_fit_ignores_partitioning_and_uninformative_rows(spark, profiles):
    uninformative_docs = make_documents(
        spark, [(None, random_text(9), None), (7, None, "aa"), (8, "123", "digits")]
    )
    refitted = LanguageProfiles.fit(
        with_conflicting_columns(
            labelled(spark, 0, 30, 100).union(uninformative_docs).coalesce(1)
        )
    )
    assert refitted.languages == LANGUAGES
    np.testing.assert_array_equal(refitted.prototypes, profiles.prototypes)


def test_filter_keeps_known_languages_unchanged(spark, profiles):
    texts = [
        random_text(50),
        random_text(50_000, 1, "cc"),
        "αυτό είναι ένα άλλο κείμενο",
        "1 2",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (0, random_text(50))])
    )
    assert collect_sorted_tuples(
        profiles.keep_identified(docs)
    ) == collect_sorted_tuples(docs.filter("doc_id < 2"))
    assert collect_sorted_tuples(profiles.keep_identified(docs, ["cc"]), "doc_id") == [
        (1,)
    ]


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_short_texts(
    spark, profiles
):
    # The related language and the gibberish are synthetic test data.
    rng = random.Random(0)
    syllables = "ka lo mi ve du ri an os".split()
    related_text = " ".join("".join(rng.choices(syllables, k=3)) for _ in range(300))
    gibberish = " ".join(
        "".join(rng.choices(ascii_lowercase, k=5)) for _ in range(3000)
    )
    unknown_docs = make_documents(
        spark, [(0, related_text, "aa"), (1, related_text, None), (2, gibberish, None)]
    )
    assert profiles.keep_identified(unknown_docs, min_score=0.1).count() == 3
    clean_docs = labelled(spark, 100, 60, 3).union(labelled(spark, 200, 60, 200))
    docs = clean_docs.union(unknown_docs)
    for model in (profiles, LanguageProfiles.fit(docs)):
        assert collect_sorted_tuples(
            model.keep_identified(docs)
        ) == collect_sorted_tuples(clean_docs)


def test_filter_keeps_texts_mixing_two_known_languages(spark, profiles):
    docs = make_documents(
        spark, [f"{random_text(n, n)} {random_text(n, n, 'bb')}" for n in (3, 30, 300)]
    )
    assert collect_sorted_tuples(
        profiles.keep_identified(docs)
    ) == collect_sorted_tuples(docs)


def test_texts_without_letters_are_undetermined(spark, profiles):
    predictions = collect_by_id(
        profiles.identify(
            with_conflicting_columns(make_documents(spark, [*EDGE_CASE_TEXTS, "x"]))
        )
    )
    undetermined = {
        doc_id: row.score
        for doc_id, row in predictions.items()
        if row.lang_pred == "und"
    }
    assert undetermined == {0: 0, 1: 0, 2: 0, 5: 0}


def test_handles_empty_training_set_and_tied_scores(spark):
    docs = make_documents(spark, ["abc", "123"])
    empty_profiles = LanguageProfiles.fit(make_documents(spark, []))
    assert (
        collect_sorted_tuples(empty_profiles.identify(docs), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(empty_profiles.keep_identified(docs), "text") == [
        ("abc",)
    ]
    tied_profiles = LanguageProfiles.fit(
        make_documents(spark, [(0, "abc", "z"), (1, "abc", "y")])
    )
    assert collect_sorted_tuples(tied_profiles.identify(docs), "lang_pred") == [
        ("und",),
        ("y",),
    ]
    assert tied_profiles.identify(docs.limit(0)).isEmpty()
