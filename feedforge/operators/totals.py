"""Zero-filled aggregations for reports with a fixed set of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedforge.runtime import dataframe_from_rows


def aggregate_with_zero_fill(
    df: DataFrame, key_schema: str, expected_keys: Sequence, **aggregations: str
) -> DataFrame:
    """Return one row of named aggregates for each of `expected_keys`.

    `key_schema` defines the grouping column as 'name TYPE'. Keys with no input rows, which a plain
    aggregation would omit, get 0 for every aggregate.
    """
    expected_df = dataframe_from_rows(
        df.sparkSession, ([value] for value in expected_keys), key_schema
    )
    (key_column,) = expected_df.columns
    aggregated_df = df.groupBy(key_column).agg(
        *(expr(f"{sql} AS {alias}") for alias, sql in aggregations.items())
    )
    zero_fill_exprs = [f"coalesce({alias}, 0) AS {alias}" for alias in aggregations]
    return expected_df.join(broadcast(aggregated_df), key_column, "left").selectExpr(
        key_column, *zero_fill_exprs
    )
