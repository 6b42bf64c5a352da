"""Builders for small, synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from feedforge.runtime import dataframe_from_rows

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "aa": "ka lo mi ru te sa no pi",
    "bb": "sch ein ung ber ach tz ö keit",
    "cc": "да ро ни ск ов ли же мы",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÀB Àb\u00a0x\u2003y 😀 漢字 \0 İ",
    "12 34 !!",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row found n count size score kept slot block name host words stream start part row_id _salt"
    " _ways n_rows digest key content payload position component_id a.b`c"
).split()


def random_words(count: int, seed: int = 0, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: int = 0, lang: str = "aa") -> str:
    return " ".join(random_words(count, seed, lang))


def make_documents(spark, rows) -> DataFrame:
    """Build documents from texts (ID = index) or tuples of the leading `DOCUMENT_SCHEMA` columns."""
    partial_rows = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    full_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in partial_rows]
    return dataframe_from_rows(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    edge_case_columns = lit(None).alias("untyped"), create_map(lit("a"), lit(1)).alias(
        "a map"
    )
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS),
        *edge_case_columns,
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def reference_connected_components(node_ids, edges) -> dict[int, int]:
    labels = {node: node for node in node_ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
