"""Read raw logs as DataFrames of lines.

An hourly log is specified by a root directory or a path template. Under a root, each hour is stored
as `dt=YYYYMMDD/YYYYMMDDHH-<log name>.log.gz` or as the files in `dt=YYYYMMDD/hour=YYYYMMDDHH`. A
template such as `/logs/{day}/clicks-{hour}-*.gz` defines a custom layout. Within an hour, the
gzip files are ordered by path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from feedforge.functions.times import hour_from_text, hours_since_epoch
from feedforge.hours import format_hour, parse_hour
from feedforge.runtime import ROW_BITS, dataframe_from_rows, repartition_small_scan
from feedforge.sources import filesystem

# Gzip is not splittable, so lines are repartitioned when a file is too large for one task.
# The target size per task is the input size per core, clamped to these bounds.
MIN_GZIP_BYTES_PER_TASK = 2**20
MAX_GZIP_BYTES_PER_TASK = 16 * 2**20

FLAT_LINE_ID_SQL = (
    "named_struct('file', _metadata.file_name, 'block', _metadata.file_block_start,"
    " 'row', monotonically_increasing_id())"
)

# Number of low bits of a line ID that hold the file offset and row index.
# The upper bits hold the hour.
_HOUR_SHIFT = 43
_SCHEME_AND_HOST_PATTERN = "^[^/]*:(//[^/]*)?"
_WILDCARD_PATTERNS = {
    "{day}": "[0-9]{8}",
    "{hour}": "([0-9]{10})",
    "*": "[^/]*?",
    "?": "[^/]",
}
_HOUR_GLOB = "[0-9]" * 10
_FILE_HOUR_SQL = hour_from_text("left(_metadata.file_name, 10)")


class LogFile(NamedTuple):
    hour: datetime
    path: str
    size: int


def hourly_path(log_name: str, hour: datetime) -> str:
    """Return the path of an hourly file relative to the log root."""
    return f"dt={hour:%Y%m%d}/{format_hour(hour)}-{log_name}.log.gz"


def find_log_files(
    spark: SparkSession,
    log: str,
    log_name: str,
    hours: Iterable[datetime] | None = None,
) -> list[LogFile]:
    """Find the log files for `hours` (default: all), listing only the relevant days."""
    requested_hours = None if hours is None else set(hours)
    day_glob = (
        "[0-9]" * 8
        if requested_hours is None
        else "{" + ",".join({f"{h:%Y%m%d}" for h in requested_hours}) + "}"
    )
    globs = {"{day}": day_glob, "{hour}": f"{day_glob}[0-9][0-9]"}
    layouts = f"{{hour}}-{log_name}.log.gz", "hour={hour}/*"
    templates = (
        [log]
        if "{hour}" in log
        else [f"{log}/dt={{day}}/{layout}" for layout in layouts]
    )
    files = []
    for template in templates:
        head, *parts = re.split(r"(\{day\}|\{hour\}|[*?])", template)
        base_dir, _, prefix = head.rpartition("/")
        glob_pattern = prefix + "".join(globs.get(part, part) for part in parts)
        path_regex = "".join(
            _WILDCARD_PATTERNS.get(part, re.escape(part))
            for part in ["/", prefix, *parts]
        )
        for entry in filesystem.find(spark, base_dir or ".", glob_pattern):
            if entry.name.endswith(".gz") and (
                match := re.search(f"{path_regex}$", entry.path)
            ):
                files.append(LogFile(parse_hour(match[1]), *entry))
    return sorted(
        file
        for file in files
        if requested_hours is None or file.hour in requested_hours
    )


def require_log(spark: SparkSession, log: str, log_name: str) -> None:
    """Raise if the log has no files for any hour, which usually means its path is wrong."""
    if not find_log_files(spark, log, log_name):
        raise FileNotFoundError(f"{log} holds no hourly files of {log_name}")


def with_line_ids(lines: DataFrame, file_offset: str = "0") -> DataFrame:
    """Add a `line_id` to a scan of hourly files. IDs are unique and in log order, but have gaps."""
    row_index = f"monotonically_increasing_id() & {2**ROW_BITS - 1}"
    line_id = f"shiftleft({hours_since_epoch()}, {_HOUR_SHIFT}) + {file_offset} + ({row_index})"
    return lines.selectExpr(f"{line_id} AS line_id", "log_hour", "line")


def read_log_files(
    spark: SparkSession, files: Sequence[LogFile], partitions: int | None = None
) -> DataFrame:
    """Read `line_id`, `log_hour` and `line` from hourly files into `partitions` partitions.

    By default, repartition only if a file is too large for one task. Pass 0 to never repartition.
    """
    file_metadata = []
    for hour, hour_files in groupby(sorted(files), attrgetter("hour")):
        paths = [re.sub(_SCHEME_AND_HOST_PATTERN, "", file.path) for file in hour_files]
        file_metadata += [
            (path, hour, i * 2**_HOUR_SHIFT // len(paths))
            for i, path in enumerate(paths)
        ]
    raw_df = spark.read.text([file.path for file in files])
    if all(
        not offset and path.rpartition("/")[2].startswith(format_hour(h))
        for path, h, offset in file_metadata
    ):
        lines = with_line_ids(
            raw_df.selectExpr(f"{_FILE_HOUR_SQL} AS log_hour", "value AS line")
        )
    else:
        metadata_df = dataframe_from_rows(
            spark,
            file_metadata,
            "path STRING, log_hour TIMESTAMP_NTZ, file_offset BIGINT",
        )
        encoded_path = (
            f"regexp_replace(_metadata.file_path, '{_SCHEME_AND_HOST_PATTERN}', '')"
        )
        with_path_df = raw_df.selectExpr(
            f"url_decode(replace({encoded_path}, '+', '%2B')) AS path", "value AS line"
        )
        offset_expr = (
            "coalesce(file_offset, raise_error(concat('no hour is known for ', path)))"
        )
        lines = with_line_ids(
            with_path_df.join(broadcast(metadata_df), "path", "left"), offset_expr
        )
    if partitions is None:
        sizes = [file.size for file in files]
        bytes_per_core = sum(sizes) / spark.sparkContext.defaultParallelism
        bytes_per_task = min(
            max(bytes_per_core, MIN_GZIP_BYTES_PER_TASK), MAX_GZIP_BYTES_PER_TASK
        )
        partitions = (
            math.ceil(sum(sizes) / bytes_per_task)
            if max(sizes, default=0) > bytes_per_task
            else 0
        )
    return lines.repartition(partitions, "line_id") if partitions else lines


def read_hourly_log(
    spark: SparkSession,
    log: str,
    log_name: str,
    hours: Iterable[datetime] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read the lines for `hours`, skipping missing hours. Fails if the log has no files at all."""
    files = find_log_files(spark, log, log_name, hours)
    if not files:
        require_log(spark, log, log_name)
    return read_log_files(spark, files, partitions)


def read_flat_log(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id` and `line` from a text file or a directory of part files ordered by name.

    The ID is a struct that sorts in log order regardless of how the input is partitioned.
    """
    lines = spark.read.text(path).selectExpr(
        f"{FLAT_LINE_ID_SQL} AS line_id", "value AS line"
    )
    return repartition_small_scan(lines, "line_id")


def with_file_ranks(df: DataFrame, id_column: str) -> DataFrame:
    """Replace the file name in each line ID of a materialized flat log with the file's rank.

    This preserves sort order and reduces shuffle size. The broadcast lookup table has one name per
    file, so it is smaller than Spark's own file listing for the log.
    """
    file_name_col = col(id_column)["file"]
    file_names = sorted(
        name for (name,) in df.select(file_name_col).distinct().collect()
    )
    ranks_df = dataframe_from_rows(
        df.sparkSession, enumerate(file_names), "_rank INT, _name STRING"
    )
    ranked_df = df.join(broadcast(ranks_df), file_name_col == col("_name"))
    compact_id = col(id_column).withField("file", col("_rank"))
    return ranked_df.withColumn(id_column, compact_id).drop(*ranks_df.columns)


def stream_hourly_log(
    spark: SparkSession, root: str, log_name: str, files_per_batch: int = 24
) -> DataFrame:
    """Stream `log_hour` and `line` from hourly files as they arrive."""
    path_glob = f"{root}/dt=*/{_HOUR_GLOB}-{log_name}.log.gz"
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path_glob
    )
    return lines.selectExpr(f"{_FILE_HOUR_SQL} AS log_hour", "value AS line")
