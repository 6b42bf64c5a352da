import json
import math

import pytest

from feedforge.features import encoding, vocabularies
from feedforge.features.layout import (
    INTEGER_CODED_FEATURES,
    CategoricalFeature,
    FeatureLayout,
    build_engagement_layout,
)
from feedforge.plans import features
from tests.builders import (
    VOCABULARIES,
    make_example,
    make_small_layout,
    table,
    collect_sorted_tuples,
)

ID_COLUMNS = ["example_id"]


def make_examples_with_feature(spark, name, values):
    return table(
        spark, "examples", [make_example(n, **{name: v}) for n, v in enumerate(values)]
    )


def test_engagement_layout_widths_and_json_round_trip(spark, table_dir):
    layout = vocabularies.read_layout(spark, table_dir)
    assert (layout.indicator_width, layout.network_width, layout.linear_width) == (
        331,
        404,
        850_425,
    )
    assert FeatureLayout.from_dict(json.loads(json.dumps(layout.to_dict()))) == layout


def test_missing_vocabulary_error_names_the_feature():
    with pytest.raises(ValueError, match="grade"):
        build_engagement_layout(
            {name: terms for name, terms in VOCABULARIES.items() if name != "grade"}
        )


@pytest.mark.parametrize(
    "name, indices",
    [
        (
            "user_country",
            {"NA": 0, "it's ${odd}\\": 2, "fr": -1, "FR ": -1, "": -1, None: -1},
        ),
        ("song_src", {-1: 0, 2: 2, 10: 1, 1: -1, None: -1}),
    ],
)
def test_indexing_uses_exact_match_and_vocabulary_order(spark, name, indices):
    df = make_examples_with_feature(spark, name, indices)
    indexed_df = encoding.index_features(
        df, make_small_layout().listed_features, ID_COLUMNS, fallback=-1
    )
    assert collect_sorted_tuples(indexed_df, *ID_COLUMNS, f"{name}_index") == list(
        enumerate(indices.values())
    )


def test_out_of_range_code_uses_fallback_or_raises(spark):
    df = make_examples_with_feature(spark, "user_age", [5, None, 6, -1])
    indexed_df = encoding.index_features(
        df, INTEGER_CODED_FEATURES, ID_COLUMNS, fallback=0
    )
    expected = [(0, 5, 0), (1, 0, 0), (2, 0, 1), (3, 0, 1)]
    assert (
        collect_sorted_tuples(indexed_df, *ID_COLUMNS, "user_age_index", "out_of_range")
        == expected
    )
    with pytest.raises(Exception, match="user_age is out of range"):
        encoding.index_features(
            df, INTEGER_CODED_FEATURES, ID_COLUMNS, fallback=None
        ).collect()


@pytest.mark.parametrize("extra_buckets, spare_places", [(3, {2, 3, 4}), (0, {-1})])
def test_unknown_terms_hash_into_oov_buckets(spark, extra_buckets, spare_places):
    df = make_examples_with_feature(
        spark, "grade", ["B", "", None, *(f"new {n % 40}" for n in range(80))]
    )
    grade = CategoricalFeature.listed("grade", ["A", "B"])
    indexed_df = encoding.index_with_oov_buckets(df, [grade], ID_COLUMNS, extra_buckets)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            indexed_df, *ID_COLUMNS, "term", "listed_index", "final_index"
        )
    ]
    assert actual[:3] == [("B", 1, 1), ("", None, -1), ("", None, -1)]
    assert actual[3:43] == actual[43:]
    assert {final_index for _, _, final_index in actual[3:]} == spare_places


def test_oov_buckets_preserve_in_vocabulary_indices(spark, table_dir):
    oov_df = features.oov_bucket_indices(spark, table_dir).filter(
        "feature = 'user_country'"
    )
    baseline_df = features.vocabulary_indices(spark, table_dir).select(
        *ID_COLUMNS, "user_country_index"
    )
    assert collect_sorted_tuples(
        oov_df.selectExpr(*ID_COLUMNS, "IF(final_index < 151, final_index, -1)")
    ) == collect_sorted_tuples(baseline_df)


@pytest.mark.parametrize(
    "query, hashed",
    [
        (features.hash_id_buckets, features.ID_FEATURES),
        (features.feature_crosses, features.CROSSES),
    ],
)
def test_hash_buckets_are_deterministic_and_evenly_distributed(
    spark, table_dir, query, hashed
):
    distinct_rows = collect_sorted_tuples(
        query(spark, table_dir).drop(*ID_COLUMNS).distinct()
    )
    assert len({row[:-1] for row in distinct_rows}) == len(distinct_rows)
    for feature in hashed:
        buckets = [row[-1] for row in distinct_rows if row[0] == feature.name]
        assert 0 <= min(buckets) and max(buckets) < feature.buckets
        assert (
            len(set(buckets))
            >= 0.95 * feature.buckets * -math.expm1(-len(buckets) / feature.buckets) - 2
        )


def test_extend_preserves_existing_indices_and_sorts_new_terms(spark):
    vocabularies_df = table(spark, "vocabularies", VOCABULARIES.items())
    terms_df = vocabularies.extend(
        vocabularies_df,
        make_examples_with_feature(spark, "grade", ["é", "a", "C", "", None, "Z"]),
    )
    rebuilt = dict(vocabularies.collect_term_lists(terms_df).collect())
    assert rebuilt["grade"] == ["A", "B", "C", "Z", "a", "é"]
    assert rebuilt["song_src"] == ["-1", "10", "2", "0"]


def test_large_vocabulary_is_rebuilt_and_indexes_examples(spark):
    province_expr = "format_string('p%06d', example_id) AS user_province"
    template_df = table(spark, "examples", [make_example(0)]).drop(
        "example_id", "user_province"
    )
    exploded_df = template_df.selectExpr(
        "explode(sequence(0L, 199999L)) AS example_id", "*"
    )
    examples_df = exploded_df.selectExpr("*", province_expr)
    terms_df = vocabularies.extend(
        table(spark, "vocabularies", VOCABULARIES.items()), examples_df
    )
    layout = vocabularies.load_layout(vocabularies.collect_term_lists(terms_df))
    indexed_df = encoding.index_features(
        examples_df, layout.listed_features, ID_COLUMNS, fallback=-1
    )
    assert indexed_df.filter("user_province_index = example_id + 2").count() == 200_000
    encoded_df = encoding.encode(
        make_examples_with_feature(spark, "user_province", ["p199999", "new"]),
        layout,
        ID_COLUMNS,
    )
    assert [
        row[1][1]
        for row in collect_sorted_tuples(encoded_df, *ID_COLUMNS, "indicators")
    ] == [3 + 2 + 199_999, -1]
