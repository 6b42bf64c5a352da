"""Helpers to compare a DataFrame with a DuckDB query over the same tables and to compute AUC."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, table_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _mask_floats(value):
    if isinstance(value, dict):
        return [_mask_floats(item) for item in value.values()]
    if isinstance(value, list):
        return len(value)
    return None if isinstance(value, float) else value


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return repr(_mask_floats(row)), [
            v for v in row.values() if isinstance(v, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, table_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, table_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(map(_is_close, left.values(), right.values())), f"{left} != {right}"


def reference_auc(df: DataFrame, score_column: str = "probability") -> float:
    """Compute AUC with the rank-sum formula, independently of the library's implementation."""
    scores = df.select("label", score_column).toArrow().to_pandas()
    positive_ranks = scores[score_column].rank()[scores.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )


def grade_baseline_auc(examples: DataFrame) -> float:
    """Return the test AUC of a baseline that ranks by each grade's positive rate in the train set."""
    filled_df = examples.fillna("")
    rates_df = (
        filled_df.where("split = 'train'")
        .groupBy("grade")
        .avg("label")
        .toDF("grade", "rate")
    )
    return reference_auc(
        filled_df.where("split = 'test'").join(rates_df, "grade"), "rate"
    )
