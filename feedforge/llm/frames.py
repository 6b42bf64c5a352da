"""DataFrame helpers for the corpus operators. All run in the JVM, without Python UDFs."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    inline,
    lit,
    log2,
    make_valid_utf8,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from feedforge.operators.skew import SPLITS_PER_TASK
from feedforge.runtime import get_shuffle_partitions


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def pack_passthrough_columns(columns: Sequence[str]) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with internal columns."""
    return struct(*("`{}`".format(name.replace("`", "``")) for name in columns)).alias(
        "row"
    )


def unpack_passthrough_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Unpack the `row` struct and append `added_columns`, replacing fields with the same name."""
    added_names = {name.lower() for name in added_columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *added_columns
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from configuration-derived rows, embedded as a literal in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def salted_left_join(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join `df` to `groups`, salting skewed join keys.

    `groups` must be materialized, with one row per `key` and that key's row count in `n_rows`.
    Keys with more than `1 / num_splits` of all rows are salted. Fewer than `num_splits` keys can
    be that large, which bounds the size of the only broadcast table.
    """
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 1
    num_salts = ceil(col("n_rows") / total_rows * num_splits).cast("int")
    hot_keys = groups.select(key, num_salts.alias("_ways")).filter("_ways > 1")
    salted_df = df.join(broadcast(hot_keys), key, "left").withColumn(
        "_salt", expr("pmod(spark_partition_id(), coalesce(_ways, 1))")
    )
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_groups, [key, "_salt"], "left").drop(
        "_ways", "_salt"
    )


def top_k_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `n` from a materialized table, without sorting it."""
    histogram = (
        counts.groupBy(floor(4 * log2("n"))).agg(F.min("n"), count("*")).collect()
    )
    predicate = lit(False)
    for _, min_count, bin_size in sorted(histogram, reverse=True):
        limit -= bin_size
        if limit < 0:
            break
        predicate = col("n") >= min_count
    return counts.filter(predicate)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null `doc_id` rows and deduplicate by ID, keeping the lexicographically greatest text.

    The IDs are checked for duplicates first, so texts are shuffled only when duplicates exist.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return valid_df
    max_text_row = max_by(
        pack_passthrough_columns(docs.columns), sanitize_text()
    ).alias("row")
    return unpack_passthrough_columns(valid_df.groupBy("doc_id").agg(max_text_row))
