"""Read and write examples as headerless CSV: the label followed by the 22 features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from feedforge.functions import csv_fields
from feedforge.schemas import (
    EXAMPLE_COLUMNS,
    EXAMPLE_SCHEMA,
    EXAMPLE_TYPES,
    SPLITS,
    default_value_sql,
    is_string_column,
)
from feedforge.sources import filesystem
from feedforge.sources.log_files import FLAT_LINE_ID_SQL, read_flat_log
from feedforge.sources.outputs import DraftVersion, Version, is_published_text

SETS_TABLE = "sets"


def example_csv_line_sql() -> str:
    """Return a SQL expression that serializes an example as a CSV line."""
    field_exprs = (
        (
            csv_fields.write_text(name)
            if is_string_column(name)
            else csv_fields.format_integer(name)
        )
        for name in EXAMPLE_COLUMNS
    )
    return f"concat_ws(',', {', '.join(field_exprs)})"


def write_splits(
    draft: DraftVersion, examples_df: DataFrame, single_file: bool = False
) -> dict[str, int]:
    """Write examples as gzip CSV partitioned by split, and return the row count of each split.

    Once published, `<output>/sets/split=train` and `split=test` both exist, even if empty.
    Set `single_file` for consumers that need one file per split; each is then written by one task.
    """
    lines_df = examples_df.selectExpr(f"{example_csv_line_sql()} AS line", "split")
    if single_file:
        lines_df = lines_df.repartition("split")
    observation = Observation()
    count_exprs = [expr(f"count_if(split = '{split}') AS {split}") for split in SPLITS]
    draft.replace(
        SETS_TABLE,
        lines_df.observe(observation, *count_exprs),
        partition_by=["split"],
        as_text=True,
    )
    (table_dir,) = draft.folders(SETS_TABLE)
    for split in SPLITS:
        filesystem.write_text(draft.spark, f"{table_dir}/split={split}/_SUCCESS", "")
    return {split: observation.get.get(split, 0) for split in SPLITS}


def read_splits(version: Version) -> DataFrame:
    """Read `split` and the example columns from `write_splits` output, filling nulls with defaults.

    These files are trusted: a malformed record fails the read, and quoted text may span lines.
    """
    (table_dir,) = version.folders(SETS_TABLE)
    fill_exprs = [
        f"coalesce({name}, {default_value_sql(name)}) AS {name}"
        for name in EXAMPLE_COLUMNS
    ]
    df = _read_csv_failfast(version.spark, table_dir, f"{EXAMPLE_SCHEMA}, split STRING")
    return df.selectExpr("split", *fill_exprs)


def read_example_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each record of plain or gzip CSV files as `line_id` and `line`.

    Multiline records are only supported in `write_splits` output. Other files are read line by
    line so that an unbalanced quote cannot corrupt subsequent records.
    """
    if not is_published_text(spark, path.rpartition("/split=")[0] or path):
        return read_flat_log(spark, path)
    df = _read_csv_failfast(spark, path, EXAMPLE_SCHEMA)
    return df.selectExpr(
        f"{FLAT_LINE_ID_SQL} AS line_id", f"{example_csv_line_sql()} AS line"
    )


def _read_csv_failfast(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(
        path,
        schema=schema,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )


def parse_example_lines(lines_df: DataFrame) -> DataFrame:
    """Validate untrusted CSV lines and add the typed example columns.

    `reason` is null for a valid line, and otherwise 'bad_quotes', 'field_count',
    'bad_integer' or 'bad_label'. Only rejected rows keep their `line`.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    typed_exprs = []
    for index, (name, data_type) in enumerate(EXAMPLE_TYPES.items()):
        field_expr = f"get(fields, {index})"
        value_expr = (
            field_expr
            if is_string_column(name)
            else csv_fields.parse_integer(field_expr, data_type)
        )
        typed_exprs.append(f"{value_expr} AS {name}")
    has_bad_integer = " OR ".join(
        f"{name} IS NULL" for name in EXAMPLE_COLUMNS if not is_string_column(name)
    )
    reason_expr = f"""CASE
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN size(fields) != {len(EXAMPLE_COLUMNS)} THEN 'field_count'
        WHEN {has_bad_integer} THEN 'bad_integer'
        WHEN label NOT IN (0, 1) THEN 'bad_label'
    END"""
    # Wrap both expressions in explode(array(...)) so that each is evaluated once per line:
    # predicate pushdown cannot inline a generator into a downstream filter.
    return (
        lines_df.selectExpr(
            "*", f"explode(array({csv_fields.split_fields('line')})) AS fields"
        )
        .selectExpr("*", *typed_exprs)
        .selectExpr("*", f"explode(array({reason_expr})) AS reason")
        .selectExpr(
            *passthrough_columns,
            *EXAMPLE_COLUMNS,
            "IF(reason IS NULL, NULL, line) AS line",
            "reason",
        )
    )
