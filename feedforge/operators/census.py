"""Profile the JSON fields and types in raw logs to detect schema drift that parsing would hide."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, StructType

from feedforge.operators.parsing import LOG_FIELDS
from feedforge.runtime import materialize

_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "string",
    float: "number",
    bool: "boolean",
}
_FIELD_COUNTS_SCHEMA = (
    "log_hour TIMESTAMP_NTZ, path STRING, json_type STRING, line_count BIGINT"
)


def profile_json_fields(lines: DataFrame, log_name: str) -> DataFrame:
    """Compute the line count and share per `log_hour`, `path` and `json_type`.

    `is_declared` indicates whether the path is in the parser's schema. A path is a JSON pointer to
    a top-level or nested key; lists are not traversed. Shares are relative to the hour's lines that
    contain a strictly valid JSON object. For duplicate keys the last value is used. Spark's variant
    type rejects such objects, so each batch is decoded and counted in Python.
    """
    partial_counts = lines.select("log_hour", "line").mapInArrow(
        _count_fields, _FIELD_COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("log_hour", "path", "json_type").sum("line_count")
    totals = materialize(totals.toDF(*partial_counts.columns), "census")
    valid_line_counts = totals.filter("path = ''").selectExpr(
        "log_hour", "line_count AS readable"
    )
    declared_schema = StructType.fromDDL(
        ", ".join(f"`{f.key}` {f.kind}" for f in LOG_FIELDS[log_name])
    )
    return (
        totals.filter("path != ''")
        .join(valid_line_counts, "log_hour")
        .select(
            lit(log_name).alias("log_name"),
            *partial_counts.columns,
            expr("line_count / readable AS line_share"),
            col("path")
            .isin(list(_iter_schema_paths(declared_schema)))
            .alias("is_declared"),
        )
    )


def _iter_schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    yield path
    for field in data_type.fields if isinstance(data_type, StructType) else ():
        yield from _iter_schema_paths(field.dataType, f"{path}/{field.name}")


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # `int` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    for batch in batches:
        counts = Counter()
        for hour, line in zip(*batch.to_pydict().values()):
            try:
                record, _ = decoder.raw_decode(line, (line or "").index("{"))
            except (ValueError, RecursionError):
                continue
            counts.update((hour, *field) for field in _iter_json_fields(record))
        if counts:
            hours, paths, value_types = zip(*counts)
            yield pa.record_batch(
                {
                    "log_hour": pa.array(hours, batch["log_hour"].type),
                    "path": [path.encode(errors="replace").decode() for path in paths],
                    "json_type": [
                        _JSON_TYPES.get(value_type, "null")
                        for value_type in value_types
                    ],
                    "line_count": list(counts.values()),
                }
            )


def _iter_json_fields(record: dict) -> Iterator[tuple[str, type]]:
    """Yield the path and type of the root object and each nested field."""
    stack = [("", record)]
    while stack:
        path, value = stack.pop()
        yield path, type(value)
        for key, child in value.items() if isinstance(value, dict) else ():
            stack.append((f"{path}/{key.replace('~', '~0').replace('/', '~1')}", child))
