"""Spark session setup and execution helpers shared by jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import feedforge
from feedforge.sources import filesystem

# Pickle this package by value so that executors only need third-party dependencies installed.
cloudpickle.register_pickle_by_value(feedforge)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BYTES_PER_PARTITION = 4 * 2**20
# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
# The upper bits hold the partition ID.
ROW_BITS = 33

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str = "feedforge") -> SparkSession:
    """Get or create the CLI's session. The master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a Parquet table in the shared directory and return a scan of it.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    Upstream shuffle files are deleted immediately, since they are no longer needed.
    """
    return _materialize_to(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def spooled(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Materialize tables concurrently in a new scratch directory that is deleted on exit."""
    spool_dir = new_scratch_path(spark, "spool")
    writes = [(df, f"{spool_dir}/{index}") for index, df in enumerate(tables.values())]
    try:
        yield dict(
            zip(
                tables,
                run_concurrently(spark, lambda args: _materialize_to(*args), writes),
            )
        )
    finally:
        filesystem.remove(spark, spool_dir)


def _materialize_to(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which queries delete their shuffle files on completion.

    Otherwise, Spark retains the files until garbage collection runs on the driver.
    """
    return _enable_unless_set(spark, _SHUFFLE_CLEANUP_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _enable_unless_set(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable `setting` unless the session already configures it.

    Usage is reference-counted across threads, so it stays enabled until the last context exits.
    """
    key = spark, setting
    with _SETTINGS_LOCK:
        is_managed = key in _SETTING_REF_COUNTS or spark.conf.get(setting, None) is None
        if is_managed:
            spark.conf.set(setting, True)
            _SETTING_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _SETTINGS_LOCK:
                _SETTING_REF_COUNTS[key] -= 1
                if not _SETTING_REF_COUNTS[key]:
                    del _SETTING_REF_COUNTS[key]
                    spark.conf.unset(setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block.

    Partitions are sized adaptively unless the session configures otherwise. By default Spark
    caches every shuffle partition, however small, and each would later be written as a file.
    """
    with _enable_unless_set(rows.sparkSession, _ADAPTIVE_CACHE_SETTING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` for the duration of a `with` block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small scan before expensive per-row work. No-op if it has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, id_column)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def compute_task_count(spark: SparkSession, rows: int, max_rows: int) -> int:
    """Return enough tasks to cap each at about `max_rows` rows, or more to use idle cores."""
    min_tasks = rows / max_rows
    return max(
        1,
        math.ceil(min_tasks),
        min(spark.sparkContext.defaultParallelism, math.ceil(16 * min_tasks)),
    )


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def dataframe_from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame from an Arrow table, coalescing partitions based on its size."""
    return spark.createDataFrame(table).coalesce(
        1 + table.nbytes // ARROW_BYTES_PER_PARTITION
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Sequence, at_once: int = 4
) -> list:
    """Call `func` on each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
