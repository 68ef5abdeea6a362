"""Read the landing folder, where the storefront delivers its CSV exports.

    <landing>/2022-10-01/orders-000017.csv

Each dated folder holds one nightly drop. Files in the landing root form an undated drop, treated
as the oldest. An export may also be a folder of part files, each with its own header, and both
levels may use Hive-style partition naming: `drop_date=.../file_name=...`.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from retail_mart import schemas
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.timestamps import is_date_in
from retail_mart.operators.frames import union_all
from retail_mart.operators.joins import skew_safe_join
from retail_mart.schemas import DATE, TEXT
from retail_mart.sources import csv_files
from retail_mart.sources.files import Folder, literal_path


def build_routes(template: str) -> dict[str, str]:
    """Map each raw table to its file name pattern, replacing `{source}` with e.g. `orders`.

    Patterns are case-sensitive, and `*` matches any text.
    """
    return {
        table: template.replace("{source}", table.removeprefix("raw_"))
        for table in schemas.RAW
    }


FILE_NAME_TEMPLATE = "{source}-*.csv"
ROUTES = build_routes(FILE_NAME_TEMPLATE)

# Files up to this size are read whole by a single task. Larger or compressed files are read line
# by line, which produces the same records.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"

# Columns stored for a rejected record: enough to fix and re-ingest it.
QUARANTINE_SCHEMA = schemas.columns(
    drop_date=DATE, file_name=TEXT, header_line=TEXT, record_text=TEXT, reason=TEXT
)


@dataclass(frozen=True)
class Export:
    """Metadata for one table's files in a single drop."""

    table: str
    drop_date: date | None
    files: int
    total_bytes: int
    modified_millis: int
    has_small_files: bool
    has_large_files: bool


class LandingFolder:
    """Reader for the exports in a landing folder, optionally limited to the files in `only`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        routes: Mapping[str, str] = ROUTES,
        only: Sequence[str] | None = None,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.routes = routes
        self._paths = [literal_path(input_path) for input_path in only or [self.path]]
        self._whole_file_bytes = whole_file_bytes

    @cached_property
    def exports(self) -> list[Export]:
        """One export per table and drop, oldest first, built from the file listing only."""
        logical_file_path = regexp_replace(
            "_metadata.file_path", r"(/part=[^/]*?)\d+/[^/]*\z", "$1"
        )
        target_tables = array(
            *(when(self.feeds(table), table) for table in self.routes)
        )
        export_stats = (
            self._files.select("*", "_metadata", explode(target_tables).alias("target"))
            .filter(all_not_null("target"))
            .groupBy("target", self._drop_of_file)
            .agg(
                count_distinct(logical_file_path),
                F.sum("length"),
                unix_millis(F.max("modificationTime")),
                bool_or(self._is_small),
                bool_or(~self._is_small),
            )
        )
        exports = [Export(*row) for row in export_stats.collect()]
        return sorted(exports, key=lambda export: export.drop_date or date.min)

    @cached_property
    def nights(self) -> list[date]:
        """All drop dates, oldest first, including drops whose files match no route."""
        rows = self._files.select(self._drop_of_file).distinct().collect()
        return sorted(drop_date for (drop_date,) in rows if drop_date)

    def up_to(self, as_of_date: date) -> "LandingFolder":
        """Return a snapshot of the folder that excludes drops after `as_of_date`."""
        snapshot = copy(self)
        snapshot.nights = [
            drop_date for drop_date in self.nights if drop_date <= as_of_date
        ]
        snapshot.exports = [
            export
            for export in self.exports
            if (export.drop_date or date.min) <= as_of_date
        ]
        return snapshot

    def exports_of(self, table: str) -> list[Export]:
        return [export for export in self.exports if export.table == table]

    def read(self, exports: Sequence[Export]) -> DataFrame:
        """Read exports of a single table, returning its columns plus those of `QUARANTINE_SCHEMA`.

        Filter with `is_accepted` and `is_rejected` to separate valid and invalid records.
        """
        (table,) = {export.table for export in exports}
        drop_dates = [export.drop_date for export in exports]
        # Predicates on file metadata prune the listing, so other files are never opened.
        file_filter = self.feeds(table) & is_date_in(self._drop_of_file, drop_dates)

        dfs = []
        if any(export.has_small_files for export in exports):
            files = self._files.filter(file_filter & self._is_small)
            dfs.append(
                csv_files.parse_whole_files(files, schemas.SOURCES[table], self._origin)
            )
        if any(export.has_large_files for export in exports):
            lines = self._open("text", lineSep="\n").filter(
                file_filter & ~self._is_small
            )
            dfs.append(
                csv_files.parse_split_files(lines, schemas.SOURCES[table], self._origin)
            )
        return union_all(dfs)

    def feeds(self, table: str) -> Column:
        """Return a file source predicate that is true if the row's file is routed to `table`."""
        return self._name_of_file.rlike(_globs_to_regex([self.routes[table]]))

    @cached_property
    def _name_of_file(self) -> Column:
        return self._file_name("_metadata.file_path")

    @cached_property
    def _drop_of_file(self) -> Column:
        return self._drop_date("_metadata.file_path")

    @cached_property
    def _origin(self) -> dict[str, Column]:
        return {
            "drop_date": self._drop_date("path"),
            "file_name": self._file_name("path"),
        }

    @cached_property
    def _is_small(self) -> Column:
        is_within_limit = col("_metadata.file_size") <= self._whole_file_bytes
        return is_within_limit & ~col("_metadata.file_name").rlike(
            COMPRESSED_FILE_PATTERN
        )

    @cached_property
    def _files(self) -> DataFrame:
        """One row per file. Listed once, so that all tables are loaded from the same listing."""
        return self._open("binaryFile")

    def _open(self, file_format: str, **options) -> DataFrame:
        return self.spark.read.load(
            self._paths, file_format, recursiveFileLookup=True, **options
        )

    def _drop_date(self, path_col: str) -> Column:
        return self._layout_part(path_col, 1).try_cast("date")

    def _file_name(self, path_col: str) -> Column:
        """Extract the file name. Spark URL-encodes paths, so partition values are encoded twice."""
        partition_value = self._layout_part(path_col, 2)
        plain_name = self._layout_part(path_col, 3)
        return _percent_decode(concat(_percent_decode(partition_value), plain_name))

    def _layout_part(self, path_col: str, group: int) -> Column:
        """Extract a path component, skipping the landing root by depth as its spelling may vary."""
        depth = re.sub(r"^[^/]*(//[^/]*)?", "", self.path).rstrip("/").count("/")
        root_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}"
        layout_pattern = (
            root_pattern
            + r"(?:/(?:drop_date=)?(\d{4}-\d\d-\d\d))?/(?:file_name=([^/]+)|([^/]+))"
        )
        return regexp_extract(path_col, layout_pattern, group)


def is_accepted() -> Column:
    return isnull("reason")


def is_rejected() -> Column:
    return isnotnull("reason")


def filter_routed_records(
    archive_df: DataFrame, routes: Mapping[str, str]
) -> DataFrame:
    """Return the archived records whose file name matches any route."""
    return archive_df.filter(col("file_name").rlike(_globs_to_regex(routes.values())))


def restore_archive(
    archive_df: DataFrame, path: str, part_bytes: int = MAX_WHOLE_FILE_BYTES // 4
) -> None:
    """Write archived records with the `schemas.LANDING_RECORDS` schema to a landing folder.

    Large files are split into parts, each with a header, so no single task writes the whole file.
    """
    file_key = ["drop_date", "file_name", "header_line"]
    num_parts = ceil(F.sum(octet_length("record_text") + 1) / part_bytes).alias("parts")
    files = (
        archive_df.groupBy(*file_key)
        .agg(num_parts)
        .withColumn("header", md5("header_line"))
    )

    partition_cols = ["drop_date", "file_name", "part"]
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("record_id")) == 1
    )
    text = concat_ws("\n", when(is_first, col("header_line")), "record_text")
    (
        skew_safe_join(archive_df, files, file_key)
        .withColumn(
            "part", concat_ws("-", "header", pmod(xxhash64("record_id"), "parts"))
        )
        .withColumn("value", text)
        .sortWithinPartitions(*partition_cols, "record_id")
        .select(*partition_cols, "value")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(path)
    )


def _globs_to_regex(patterns: Iterable[str]) -> str:
    """Build an anchored regex that matches any of the glob patterns."""
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return rf"(?s)\A(?:{alternatives})\z"


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
