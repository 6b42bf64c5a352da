"""Tests for the corpus queries and pipeline against the provided input tables."""

import zlib

import pytest

import corpus_pipeline
from feedforge.llm import queries, queries_sql
from feedforge.runtime import materialize
from tests.builders import collect_sorted_tuples
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    uses_python_workers,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "query, sql, columns",
    [
        (queries.quality_verdicts, queries_sql.QUALITY_SIGNALS, 7),
        (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES, 5),
        (queries.license_findings, queries_sql.LICENSE_MENTIONS, 6),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES, 4),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, table_dir, query, sql, columns):
    result = query(spark, table_dir)
    assert_matches_sql(result.select(result.columns[:columns]), sql, table_dir)


def test_language_model_scores(spark, table_dir):
    scores = materialize(queries.language_model_scores(spark, table_dir), "scores")
    ids = collect_sorted_tuples(queries.read_documents(spark, table_dir), "doc_id")
    held_out = [doc_id for (doc_id,) in ids if zlib.crc32(b"%d" % doc_id) % 10 == 0]
    sql = f"WITH held_out_ids AS (SELECT unnest({held_out})) FROM ({queries_sql.UNIGRAM_SCORES})"
    assert_matches_sql(scores.drop("score", "bits_per_byte"), sql, table_dir)
    assert (
        scores.filter("held_out").selectExpr("median(bits_per_byte)").first()[0] < 2.6
    )


def test_language_id_is_accurate_on_held_out_documents(spark, table_dir):
    predictions = queries.identify_languages(spark, table_dir).filter("held_out")
    joined = predictions.join(queries.read_documents(spark, table_dir), "doc_id")
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


@pytest.mark.parametrize("query", [queries.shard_documents, queries.mixture_schedule])
def test_native_queries_assign_slot_to_every_document(spark, table_dir, query):
    result = query(spark, table_dir)
    assert collect_sorted_tuples(result, "doc_id") == collect_sorted_tuples(
        queries.read_documents(spark, table_dir), "doc_id"
    )
    assert result.filter("slot IS NULL").isEmpty() and not uses_python_workers(result)


def test_each_pipeline_stage_drops_expected_documents(spark):
    clean_rows = [
        (n, random_text(800, n), "aa", "hot" if n < 64 else f"s{n % 4}")
        for n in range(100)
    ]
    low_quality_rows = [
        (100 + n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 99])
    ]
    numeric_row = (200, " ".join(map(str, range(100, 200))), None)
    duplicate_rows = [
        clean_rows[70],
        (300, clean_rows[71][1].upper()),
        (301, f"{clean_rows[72][1]} and more"),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*clean_rows, *low_quality_rows, numeric_row, *duplicate_rows]
        )
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["quality_rules"] == sorted([*range(100), 70, 200, 300, 301])
    assert ids_by_stage["language_id"] == sorted([*range(100), 70, 300, 301])
    assert ids_by_stage["near_duplicates"] == list(range(100))
    assert sum(doc_id < 64 for doc_id in ids_by_stage["mixing"]) == pytest.approx(
        (64 * 20) ** 0.5, abs=4
    )
    assert (
        set(range(64, 100))
        <= set(ids_by_stage["mixing"])
        == set(ids_by_stage["packing"])
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
