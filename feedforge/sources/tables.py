"""Readers for Parquet tables stored at `<table_dir>/<name>.parquet`, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from feedforge.runtime import repartition_small_scan
from feedforge.schemas import TABLE_SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_repartitioned(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to use all cores. Its first column must be a row ID."""
    df = read_table(spark, table_dir, name)
    return repartition_small_scan(df, df.columns[0])


def read_parsed_logs(
    spark: SparkSession, table_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the parsed actions and feature snapshots."""
    actions = read_table(spark, table_dir, "interactions")
    return actions, read_table(spark, table_dir, "feature_snapshots")


def stream_table(
    spark: SparkSession, table_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an append-only table directory as a stream, oldest file first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(table_dir, name)
    )
