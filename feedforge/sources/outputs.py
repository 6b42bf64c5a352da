"""Versioned output folders whose tables are updated atomically.

Spark's overwrite mode deletes the old files first, so a failed job leaves nothing readable.
Instead, a job writes to new folders, `<root>/<table>/version=<tag>`, and then commits a manifest to
`<root>/_versions` that lists the folders making up each table. Readers use the latest manifest.
An output folder supports one writer at a time, and no run deletes data written by another.

Gzip text output is for external tools, which do not read manifests. It is staged in `<root>/_<table>`
and, once published, swapped with the previous version at the stable path `<root>/<table>`.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedforge.runtime import cached, dataframe_from_rows
from feedforge.sources import filesystem

# Default number of hash buckets for a keyed table. The table's first upsert can override it.
NUM_KEY_BUCKETS = 16
BUCKET_COLUMN = "key_bucket"
# Maximum appended parts per table in one manifest. The rest are chained through an older manifest.
PARTS_PER_LIST = 64

# Marker file in a stable path. It records the versioned path to move the folder to when replaced.
_ORIGIN_MARKER = "_origin"

CombineFn = Callable[[DataFrame], DataFrame]


class Version:
    """A snapshot of an output folder's tables, with job metadata in `notes`.

    A table consists of named parts, each either a partition or the output of a single write.
    """

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def parts(self, table: str) -> dict[str, str]:
        """Map each part name to its folder, relative to the table directory."""
        if table not in self.tables:
            raise FileNotFoundError(f"{self.root} has no published table {table!r}")
        entries = [self.tables[table]]
        while parent_version := entries[0].get("continues"):
            entries.insert(
                0,
                OutputFolder(self.spark, self.root)
                .version(parent_version)
                .tables[table],
            )
        return {
            name: folder for entry in entries for name, folder in entry["parts"].items()
        }

    def folders(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return a table's data folders, optionally limited to the given parts."""
        all_parts = self.parts(table)
        selected = (
            all_parts.values()
            if parts is None
            else [all_parts[n] for n in parts if n in all_parts]
        )
        if self.tables[table]["format"] != "text":
            return [f"{self.root}/{table}/{folder}" for folder in selected]
        paths = (self._text_places(table, folder) for folder in selected)
        return [
            versioned if filesystem.exists(self.spark, versioned) else stable
            for versioned, stable in paths
        ]

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a Parquet table, optionally limited to the given parts."""
        folders = self.folders(table, parts)
        schema = StructType.fromJson(self.tables[table]["schema"])
        if not folders:
            return dataframe_from_rows(self.spark, [], schema).drop(BUCKET_COLUMN)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*folders).select(*schema.names).drop(BUCKET_COLUMN)

    def _text_places(self, table: str, folder: str) -> tuple[str, str]:
        """Return the versioned path and the stable path of a text part."""
        partition = folder.split("/")[1:]
        return f"{self.root}/_{table}/{folder}", "/".join(
            [self.root, table, *partition]
        )

    def _unsettled(self) -> Iterator[tuple[str, str, str]]:
        """Yield (table, versioned path, stable path) for this version's text parts still in staging."""
        for table, entry in self.tables.items():
            for folder in entry["parts"].values() if entry["format"] == "text" else ():
                versioned_path, stable_path = self._text_places(table, folder)
                if folder.startswith(
                    _version_prefix(self.number)
                ) and filesystem.exists(self.spark, versioned_path):
                    yield table, versioned_path, stable_path


class DraftVersion(Version):
    """An uncommitted version, initialized with the tables and notes of the previous one."""

    def declare(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df` if it does not exist."""
        empty_entry = {
            "parts": {},
            "format": "parquet",
            "schema": template_df.schema.jsonValue(),
        }
        self.tables.setdefault(table, empty_entry)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        as_text: bool = False,
    ) -> None:
        """Overwrite the table with `df` as Parquet, or as gzip text (one column) if `as_text` is set."""
        folder = self._write(table, df, partition_by, as_text)
        self.tables[table].update(parts={folder: folder}, continues=None)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        folder = self._write(table, df, partition_by)
        entry = self.tables[table]
        if len(entry["parts"]) >= PARTS_PER_LIST:
            draft_parts = [
                name
                for name in entry["parts"]
                if name.startswith(_version_prefix(self.number))
            ]
            entry.update(
                parts=dict(zip(draft_parts, draft_parts)), continues=self.number - 1
            )
        entry["parts"][folder] = folder

    def bucket_of(
        self, table: str, keys: Sequence[str], buckets: int = NUM_KEY_BUCKETS
    ) -> str:
        """Return the SQL expression for a row's hash bucket. The table must already be declared."""
        num_buckets = self.tables[table].setdefault("buckets", buckets)
        return f"pmod(xxhash64({', '.join(keys)}), {num_buckets}) AS {BUCKET_COLUMN}"

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        combine: CombineFn,
        buckets: int = NUM_KEY_BUCKETS,
    ) -> None:
        """Upsert `df` into a keyed table, using `combine` to reduce each key's rows to one."""
        self.declare(table, df)
        self.merge(table, df, self.bucket_of(table, keys, buckets), combine)

    def extend(self, table: str, df: DataFrame, partition_expr: str) -> list[str]:
        """Append `df` to its partitions without a shuffle and return their names.

        `df` is scanned only once. The written folders identify the affected partitions, whose
        existing rows are then copied alongside the new files.
        """
        self.declare(table, df)
        previous_tables = {table: deepcopy(self.tables[table])}
        previous = Version(
            self.spark, self.root, self.number, previous_tables, self.notes
        )
        (column,), existing_parts = df.selectExpr(
            partition_expr
        ).columns, previous.parts(table)
        self.replace_partitions(
            table, df.selectExpr("*", partition_expr), column, [column]
        )
        written_parts = dict(self.parts(table).items() - existing_parts.items())
        if overlapping := sorted(written_parts.keys() & existing_parts.keys()):
            path = self._place(
                table, written_parts[overlapping[0]].split("/")[0], as_text=False
            )
            existing_df = previous.read(table, overlapping).selectExpr(
                *df.columns, partition_expr
            )
            existing_df.write.parquet(path, mode="append", partitionBy=column)
        return sorted(written_parts)

    def merge(
        self, table: str, df: DataFrame, partition_expr: str, combine: CombineFn
    ) -> list[str]:
        """Merge `df` into the affected partitions using `combine` and return their names."""
        self.declare(table, df)
        with cached(df):
            return self.rewrite(
                table,
                df,
                partition_expr,
                lambda existing_df: combine(existing_df.select(*df.columns).union(df)),
            )

    def rewrite(
        self, table: str, keys_df: DataFrame, partition_expr: str, update: CombineFn
    ) -> list[str]:
        """Apply `update` to the partitions that `keys_df` maps to and return their names.

        `partition_expr` is an aliased SQL expression for a row's partition. No other partition is
        read or written.
        """
        (column,), names = keys_df.selectExpr(
            partition_expr
        ).columns, list_partition_names(keys_df, partition_expr)
        updated_df = (
            update(self.read(table, names))
            .selectExpr("*", partition_expr)
            .hint("rebalance", column)
        )
        self.replace_partitions(table, updated_df, column, [column], covered=names)
        return names

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        key: str,
        partition_by: Sequence[str],
        covered: Iterable[str] = (),
        as_text: bool = False,
    ) -> None:
        """Overwrite only the partitions present in `df` or listed in `covered`.

        Each value of the partition column `key` is a part of the table, named after that value.
        """
        folder = self._write(table, df, partition_by, as_text)
        parts = self.tables[table]["parts"]
        for name in covered:
            parts.pop(name, None)
        pattern = "/".join(
            f"{column}=*" for column in partition_by[: partition_by.index(key) + 1]
        )
        for entry in filesystem.find(
            self.spark, self._place(table, folder, as_text), pattern
        ):
            parts[entry.name.partition("=")[2]] = entry.path[
                entry.path.rindex(folder) :
            ]

    def _place(self, table: str, folder: str, as_text: bool) -> str:
        return (
            self._text_places(table, folder)[0]
            if as_text
            else f"{self.root}/{table}/{folder}"
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        as_text: bool = False,
    ) -> str:
        folder = f"{_version_prefix(self.number)}{uuid.uuid4().hex[:8]}"
        file_format = "text" if as_text else "parquet"
        options = {"compression": "gzip"} if as_text else {}
        writer = (
            df.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        writer.save(self._place(table, folder, as_text))
        entry = self.tables.setdefault(table, {"parts": {}})
        entry.update(format=file_format, schema=df.schema.jsonValue())
        return folder


class OutputFolder:
    """The root directory where a single job publishes its versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""

        def is_unpublished(number: int) -> bool:
            return not filesystem.exists(self.spark, self._listing_path(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )
        return (
            self.version(number)
            if number
            else Version(self.spark, self.root, 0, {}, {})
        )

    def version(self, number: int) -> Version:
        manifest = json.loads(
            filesystem.read_text(self.spark, self._listing_path(number))
        )
        return Version(
            self.spark, self.root, number, manifest["tables"], manifest["notes"]
        )

    def has_finished(self, work_id: str) -> bool:
        """Return whether any published version lists `work_id` in `finishes`.

        A marker file points to that version, which avoids scanning the history. The marker is
        written before the commit, so it must be verified against the manifest.
        """
        marker_path = self._marker_path(work_id)
        if not filesystem.exists(self.spark, marker_path):
            return False
        number = int(filesystem.read_text(self.spark, marker_path) or 0)
        is_published = filesystem.exists(self.spark, self._listing_path(number))
        return is_published and work_id in self.version(number).notes.get(
            "finishes", ()
        )

    @contextmanager
    def publish(self, finishes: Sequence[str] = (), **notes) -> Iterator[DraftVersion]:
        """Yield a draft version and commit it only if the `with` block succeeds.

        `finishes` lists idempotency keys for work that must not be repeated, such as a batch or an hour.
        """
        previous = self.current()
        self._settle(previous)
        if finishes:
            notes["finishes"] = list(finishes)
        draft = DraftVersion(
            self.spark,
            self.root,
            previous.number + 1,
            previous.tables,
            previous.notes | notes,
        )
        yield draft
        for _, _, stable_path in draft._unsettled():
            if filesystem.exists(self.spark, stable_path) and not is_published_text(
                self.spark, stable_path
            ):
                raise FileExistsError(
                    f"{stable_path} was not written by this job, so it is not replaced"
                )
        for work_id in finishes:
            filesystem.write_text(
                self.spark, self._marker_path(work_id), str(draft.number)
            )
        manifest = json.dumps({"tables": draft.tables, "notes": draft.notes})
        filesystem.create_text(self.spark, self._listing_path(draft.number), manifest)
        self._settle(draft)

    def stale_folders(self) -> list[str]:
        """List folders the current version does not reference, including those of a running job."""
        current = self.current()
        referenced = {
            part.split("/")[0]
            for table in current.tables
            for part in current.parts(table).values()
        }
        version_folders = filesystem.find(self.spark, self.root, "*/version=*")
        return [entry.path for entry in version_folders if entry.name not in referenced]

    def _listing_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def _marker_path(self, work_id: str) -> str:
        return f"{self.root}/_finished/{hashlib.sha256(work_id.encode()).hexdigest()}"

    def _settle(self, version: Version) -> None:
        """Move a published version's text parts to their stable paths. Safe to rerun if interrupted."""
        for table, versioned_path, stable_path in version._unsettled():
            filesystem.write_text(
                self.spark,
                f"{versioned_path}/{_ORIGIN_MARKER}",
                versioned_path.removeprefix(self.root),
            )
            if not filesystem.exists(self.spark, stable_path):
                filesystem.rename(self.spark, versioned_path, stable_path)
                continue
            origin = filesystem.read_text(self.spark, f"{stable_path}/{_ORIGIN_MARKER}")
            if not origin.startswith(f"/_{table}/version=") or ".." in origin:
                raise FileExistsError(
                    f"{stable_path} was not written by this job, so it is not replaced"
                )
            filesystem.rename(self.spark, stable_path, self.root + origin)
            filesystem.rename(self.spark, versioned_path, stable_path)
            self._return_foreign_files(self.root + origin, stable_path)

    def _return_foreign_files(self, archived_path: str, stable_path: str) -> None:
        """Move files that other tools added to a replaced folder back to the stable path."""
        for entry in filesystem.find(self.spark, archived_path, "*"):
            target = f"{stable_path}/{entry.name}"
            if entry.name.startswith("part-"):
                continue
            if not filesystem.exists(self.spark, target):
                filesystem.rename(self.spark, entry.path, target)
            elif "=" in entry.name:
                self._return_foreign_files(entry.path, target)


def list_partition_names(df: DataFrame, partition_expr: str) -> list[str]:
    """Return the distinct values of the SQL expression `partition_expr` in `df` as sorted strings."""
    return sorted(
        str(name) for (name,) in df.selectExpr(partition_expr).distinct().collect()
    )


def is_published_text(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{_ORIGIN_MARKER}")


def publish_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Overwrite one table in an output folder and read it back."""
    with OutputFolder(df.sparkSession, root).publish() as draft:
        draft.replace(table, df)
    return draft.read(table)


def _version_prefix(number: int) -> str:
    return f"version={number:06d}_"
