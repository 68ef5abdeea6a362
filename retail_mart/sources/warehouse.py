"""Warehouse storage layout: one directory per layer, with one subdirectory per table."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from retail_mart import schemas, scratch
from retail_mart.sources.files import Folder
from retail_mart.sources.table import Table

log = logging.getLogger(__name__)

# Maps a table name prefix to its layer.
LAYERS = {
    "raw": "raw",
    "stg": "staging",
    "dim": "dw",
    "fact": "dw",
    "history": "dw",
    "agg": "reporting",
    "live": "live",
    "rejected": "quarantine",
}

# Tables partitioned by month, mapped to the column the month is derived from.
MONTH_PARTITION_COLUMNS = {"fact_sales": "time_id"}


def get_layer(table_name: str) -> str:
    return LAYERS.get(table_name.partition("_")[0], "raw")


class Warehouse:
    """A warehouse stored in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch.new_folder(spark, "warehouse"))

    def prepare(self) -> None:
        """Create missing layers, failing fast if Spark is down or the path is not writable."""
        root = Folder(self.spark, self.path)
        for layer in sorted(set(LAYERS.values())):
            root.make(layer)
        database, now = self.spark.sql(
            "SELECT current_database(), current_timestamp()"
        ).first()
        log.info(
            "Reached %s at %s; the session's database is %s", root.path, now, database
        )

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{get_layer(name)}/{name}",
            MONTH_PARTITION_COLUMNS.get(name),
        )

    def table_folders(self) -> list[str]:
        """List table directory names, including tables whose first write has not finished."""
        layer_glob = "{" + ",".join(set(LAYERS.values())) + "}"
        return sorted(Folder(self.spark, self.path).names(f"{layer_glob}/*"))

    def table_names(self) -> list[str]:
        return [name for name in self.table_folders() if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def attach_raw(self, data_dir: str, names: Iterable[str] = schemas.SOURCES) -> None:
        """Register existing `<data_dir>/<name>.parquet` extracts as raw tables without copying."""
        extracts = Folder(self.spark, data_dir)
        for name in names:
            if extracts.exists(f"{name}.parquet"):
                self.table(name).attach(
                    [f"{extracts.path}/{name}.parquet"], schemas.SOURCES[name]
                )
