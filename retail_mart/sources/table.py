"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed job leaves readers with no data. Instead,
every write goes to a new folder and is then committed with a small version file that lists the
table's folders:

    dw/fact_sales/version-0000000007.json
    dw/fact_sales/data/5f0c.../part_month=2022-09-01/part-....parquet

Files are never modified or deleted in place. Each table supports one writer at a time.
"""

import json
import time
from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, rank
from pyspark.sql.types import StructType

from retail_mart.functions.timestamps import is_date_in, month_of
from retail_mart.operators.frames import create_empty_df
from retail_mart.operators.joins import is_small, skew_safe_join, semi_join
from retail_mart.schemas import BIGINT, BOOLEAN
from retail_mart.session import compressed_writer
from retail_mart.sources.changes import (
    MAX_FILES_PER_TASK,
    bucket_count,
    hash_bucket,
    select_folders_to_compact,
)
from retail_mart.sources.files import Folder, literal_path

# Columns with this prefix are stored, but only read when an explicit schema includes them.
HIDDEN_PREFIX = "_hidden_"

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_MONTH_COLUMN = "part_month"
_BUCKET_COLUMN = "part_bucket"
_VERSION_FILE_GLOB = "version-*.json"
_DRAFT_FILE = "_draft.json"


class TableNotFoundError(LookupError):
    """The table has never been written."""


@dataclass(frozen=True)
class Version:
    """Manifest of one table version. Version 0 represents a table that has never been written.

    `changes` maps change folders to their row counts. Their rows override the rows in `folders` with
    the same `key`. `notes` holds writer-defined metadata, such as the last batch applied. `buckets`
    holds the bucket count of each change folder for which it can't be derived from the row count.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    changes: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table at `path`, optionally partitioned by the month of the `monthly_by` column.

    Extra keyword arguments to the write methods are stored in the new version's `notes`.
    """

    def __init__(self, spark: SparkSession, path: str, monthly_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.monthly_by = monthly_by
        self._last_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version (the current one by default), or version 0 if it doesn't exist."""
        file_name = _version_file_name(number or self._current_number())
        if not self.folder.exists(file_name):
            return Version()
        return Version(**json.loads(self.folder.read_text(file_name)))

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self,
        schema: StructType | None = None,
        months: Collection[date] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the result.

        With a `schema`, missing columns are null and a table that was never written reads as empty.
        `matching` holds a subset of the key columns and filters rows to those values. The filter is
        applied at the scan, so other rows are not shuffled and other buckets are pruned.
        """
        version = self.version()
        if schema is None and version.schema is None:
            raise TableNotFoundError(f"No table has been written to {self.folder.path}")
        schema = schema or StructType.fromJson(version.schema)
        folders = [
            name
            for name in version.folders
            if months is None or _parse_partition_month(name) in months
        ]
        base_df = _filter_by_keys(self.scan(folders, schema), matching)
        if not version.changes:
            return base_df
        changes_df = self._latest_changes(version, schema, matching)
        changed_keys = changes_df.select(version.key)
        if version.folders and matching is None:
            raw_keys = self.scan(self._folders_to_open(version, None), schema).select(
                version.key
            )
            changed_keys = broadcast(raw_keys) if is_small(raw_keys) else changed_keys
        unchanged_df = skew_safe_join(
            base_df, changed_keys, version.key, "anti", nulls_match=True
        )
        if months is not None:
            changes_df = changes_df.filter(
                is_date_in(month_of(self.monthly_by), months)
            )
        return unchanged_df.unionByName(
            changes_df.filter(~col(DELETED_COLUMN)).select(schema.names)
        )

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._publish(Version(), schema, {})

    def new_folder(self) -> str:
        """Return a unique path within the table for staging Parquet files before `attach`."""
        return f"{self.folder.path}/data/{uuid4().hex}"

    def attach(self, paths: Sequence[str], schema: StructType, **notes) -> None:
        """Replace the table's data with the Parquet files at these full paths, without copying."""
        folders = [self._name_of(path) for path in paths]
        self._publish(Version(self.version().number, folders=folders), schema, notes)

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        regroup: bool = True,
        **notes,
    ) -> None:
        """Overwrite all rows and notes. `audit` receives the staged rows and may raise to abort.

        If `regroup` is false, rows are not shuffled by month and each task writes a file per month.
        """
        base_number = self.version().number
        staged = Version(
            base_number,
            rows.schema.jsonValue(),
            self._write(rows, regroup),
            notes=notes,
        )
        if audit:
            for write_dir in _get_write_dirs(staged.folders):
                self.folder.create_text(
                    f"{write_dir}/{_DRAFT_FILE}", json.dumps(asdict(staged))
                )
            audit(self.scan(staged.folders, rows.schema))
        self._publish(staged, rows.schema, notes)

    def finish_replace(self, audit: Callable[[DataFrame], None], **notes) -> bool:
        """Audit and commit an audited `replace` that was interrupted after writing all its files.

        It must have started from the current version with the same notes. Returns whether such a
        write was found.
        """
        base_number = self.version().number
        for write_id in self.folder.names("data/*"):
            if not self.folder.exists(draft_file := f"data/{write_id}/{_DRAFT_FILE}"):
                continue
            staged = Version(**json.loads(self.folder.read_text(draft_file)))
            is_match = (staged.number, staged.notes) == (base_number, notes)
            if is_match and all(map(self.folder.exists, staged.folders)):
                schema = StructType.fromJson(staged.schema)
                audit(self.scan(staged.folders, schema))
                self._publish(staged, schema, notes)
                return True
        return False

    def append(self, rows: DataFrame, **notes) -> None:
        version = self._without_changes()
        folders = version.folders + self._write(rows)
        self._publish(replace(version, folders=folders), rows.schema, notes)

    def replace_months(
        self, rows: DataFrame, months: Collection[date], regroup: bool = True, **notes
    ) -> None:
        """Overwrite the given month partitions with `rows`. A month with no new rows is cleared."""
        version = self._without_changes()
        retained_folders = [
            name
            for name in version.folders
            if _parse_partition_month(name) not in months
        ]
        folders = retained_folders + self._write(rows, regroup)
        self._publish(replace(version, folders=folders), rows.schema, notes)

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], expected_rows: int = 0, **notes
    ) -> None:
        """Replace the stored rows for each key in `rows`, without rewriting the base data.

        A row whose optional `DELETED_COLUMN` is true is a tombstone: it also replaces the stored
        rows, but is never returned. If `expected_rows` is high enough, a large batch is written
        directly to its buckets. Otherwise it is written once to be counted and again to be bucketed.
        """
        version = self.version()
        schema = rows.drop(DELETED_COLUMN).schema
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        versioned_df = rows.withColumn(
            _VERSION_COLUMN, lit(version.number + 1).cast(BIGINT)
        )
        staged = self._with_changes(
            replace(version, key=list(key_cols)), versioned_df, expected_rows
        )
        while folders_to_compact := select_folders_to_compact(staged.changes):
            remaining = dict(staged.changes)
            to_merge = {name: remaining.pop(name) for name in folders_to_compact}
            merged_df = self._latest_changes(replace(staged, changes=to_merge), schema)
            staged = self._with_changes(
                replace(staged, changes=remaining), merged_df, sum(to_merge.values())
            )
        self._publish(staged, schema, notes)

    def compact(self) -> Version:
        """Rewrite a table fragmented by upserts or appends to speed up reads."""
        version = self.version()
        if version.changes or len(_get_write_dirs(version.folders)) > 1:
            self.replace(self.read(), **version.notes)
        return self.version()

    def months_changed_since(self, version_number: int) -> set[date]:
        """Return the months whose partitions differ between the given version and the current one."""
        previous = self.version(version_number)
        current = self._without_changes()
        return {
            _parse_partition_month(name)
            for name in set(previous.folders) ^ set(current.folders)
        }

    def unused_folders(self, min_age: timedelta) -> list[str]:
        """Return the folders that have been neither current nor modified for at least `min_age`.

        If `min_age` exceeds the longest job runtime, no reader or writer can still need them.
        """
        cutoff = time.time() - min_age.total_seconds()
        recent_files = self.folder.names(_VERSION_FILE_GLOB)[
            len(self.superseded_versions(min_age)) :
        ]
        versions = [
            Version(**json.loads(self.folder.read_text(name))) for name in recent_files
        ]
        referenced = {
            name
            for version in versions
            for name in (*version.folders, *version.changes)
        }
        unused = []
        for write_id in self.folder.names("data/*"):
            name = f"data/{write_id}"
            if name not in referenced and self.folder.last_change(name) <= cutoff:
                partitions = {
                    f"{name}/{partition}"
                    for partition in self.folder.names(f"{name}/*=*")
                }
                unused += partitions - referenced if partitions & referenced else [name]
        return sorted(self.paths(unused))

    def superseded_versions(self, min_age: timedelta) -> list[str]:
        """Return the version files that were superseded at least `min_age` ago."""
        cutoff = time.time() - min_age.total_seconds()
        version_files = self.folder.names(_VERSION_FILE_GLOB)
        cutoff_index = bisect_right(version_files, cutoff, key=self.folder.last_change)
        return self.paths(version_files[: max(cutoff_index - 1, 0)])

    def paths(self, folders: Sequence[str]) -> list[str]:
        """Resolve a version's folders to full paths. External ones are already fully qualified."""
        return [
            name if ":" in name else f"{self.folder.path}/{name}" for name in folders
        ]

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, whether or not a version references them."""
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(literal_path, self.paths(folders))
        )

    def _without_changes(self) -> Version:
        version = self.version()
        return self.compact() if version.changes else version

    def _current_number(self) -> int:
        """Return the current version number. Lists version files once, then probes for newer ones."""
        if not self.folder.exists(_version_file_name(self._last_seen)):
            latest_file = self.folder.last_name(
                _VERSION_FILE_GLOB
            ) or _version_file_name(0)
            self._last_seen = int(
                latest_file.removeprefix("version-").removesuffix(".json")
            )
        number = self._last_seen
        while self.folder.exists(_version_file_name(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _latest_changes(
        self, version: Version, schema: StructType, matching: DataFrame | None = None
    ) -> DataFrame:
        folders = self._folders_to_open(version, matching)
        change_schema = (
            StructType(list(schema))
            .add(DELETED_COLUMN, BOOLEAN)
            .add(_VERSION_COLUMN, BIGINT)
        )
        changes_df = _filter_by_keys(self.scan(folders, change_schema), matching)
        if len(version.changes) == 1:
            return changes_df
        version_rank = rank().over(
            Window.partitionBy(*version.key).orderBy(desc(_VERSION_COLUMN))
        )
        return (
            changes_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )

    def _folders_to_open(
        self, version: Version, matching: DataFrame | None
    ) -> list[str]:
        bucket_key = version.key[0]
        bucket_counts = {
            name: bucket_count(row_count) for name, row_count in version.changes.items()
        }
        bucket_counts |= version.buckets
        bucket_ids = range(max(bucket_counts.values()))
        if (
            len(bucket_ids) > 1
            and matching is not None
            and bucket_key in matching.columns
        ):
            bucket_ids = [
                bucket
                for (bucket,) in matching.select(hash_bucket(bucket_key))
                .distinct()
                .collect()
            ]
        folders = [name for name, buckets in bucket_counts.items() if buckets == 1]
        for name in bucket_counts.keys() - folders:
            partitions = {
                f"{_BUCKET_COLUMN}={bucket % bucket_counts[name]}"
                for bucket in bucket_ids
            }
            folders += [
                f"{name}/{partition}"
                for partition in partitions & {*self.folder.names(f"{name}/*=*")}
            ]
        return folders

    def _with_changes(
        self, staged: Version, rows: DataFrame, expected_rows: int
    ) -> Version:
        """Write `rows` and return the staged version with them added as its latest change folder."""
        buckets = bucket_count(expected_rows)
        name = self._write_buckets(
            rows, staged.key[0], buckets, buckets > MAX_FILES_PER_TASK
        )
        written_df = self.scan([name], rows.schema).drop(_BUCKET_COLUMN)
        row_count = written_df.count()
        if bucket_count(row_count) > buckets:
            buckets = bucket_count(row_count)
            name = self._write_buckets(written_df, staged.key[0], buckets, regroup=True)
        changes = staged.changes | ({name: row_count} if row_count else {})
        bucket_overrides = staged.buckets | (
            {name: buckets} if buckets != bucket_count(row_count) else {}
        )
        active_overrides = {
            folder: count
            for folder, count in bucket_overrides.items()
            if folder in changes
        }
        return replace(staged, changes=changes, buckets=active_overrides)

    def _write_buckets(
        self, rows: DataFrame, bucket_key: str, buckets: int, regroup: bool
    ) -> str:
        if buckets == 1:
            return self._write_folder(rows)
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, hash_bucket(bucket_key, buckets))
        if regroup:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        return self._write_folder(bucketed_df, partitionBy=_BUCKET_COLUMN)

    def _write(self, rows: DataFrame, regroup: bool = True) -> list[str]:
        if not self.monthly_by:
            return [self._write_folder(rows)]
        partitioned_df = rows.withColumn(_MONTH_COLUMN, month_of(self.monthly_by))
        if regroup:
            # Rebalancing produces few files per month but still spreads a large month across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _MONTH_COLUMN)
        name = self._write_folder(partitioned_df, partitionBy=_MONTH_COLUMN)
        return [
            f"{name}/{partition}"
            for partition in self.folder.names(f"{name}/{_MONTH_COLUMN}=*")
        ]

    def _write_folder(self, rows: DataFrame, **options) -> str:
        path = self.new_folder()
        compressed_writer(rows).parquet(path, **options)
        return self._name_of(path)

    def _name_of(self, path: str) -> str:
        """Make a path under the table root relative to it, so that the table can be relocated."""
        return path.removeprefix(f"{self.folder.path}/")

    def _publish(self, staged: Version, schema: StructType, notes: dict) -> None:
        next_number = staged.number + 1
        notes = staged.notes | notes
        visible_schema = StructType(
            [column for column in schema if not column.name.startswith(HIDDEN_PREFIX)]
        )
        version = replace(
            staged, number=next_number, schema=visible_schema.jsonValue(), notes=notes
        )
        self.folder.create_text(
            _version_file_name(next_number), json.dumps(asdict(version))
        )


def _filter_by_keys(rows: DataFrame, matching: DataFrame | None) -> DataFrame:
    return rows if matching is None else semi_join(rows, matching, *matching.columns)


def _get_write_dirs(folders: Sequence[str]) -> set[str]:
    return {name.partition(f"/{_MONTH_COLUMN}=")[0] for name in folders}


def _version_file_name(number: int) -> str:
    return f"version-{number:010d}.json"


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(f"/{_MONTH_COLUMN}=")[2])
