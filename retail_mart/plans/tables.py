"""Table lookup by name, backed by either a warehouse or raw extracts."""

from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from retail_mart import schemas, scratch
from retail_mart.concurrency import run_concurrently
from retail_mart.operators.skew import HotKeys, get_task_limits
from retail_mart.plans import direct, star
from retail_mart.plans.recipes import derive_table
from retail_mart.sources import landing
from retail_mart.sources.files import literal_path
from retail_mart.sources.warehouse import Warehouse

# Per-session cache of hot keys, keyed by location, table versions and settings.
# Hot keys only affect query plans, so results stay correct if extracts are overwritten in place.
_HOT_KEYS_CACHE: WeakKeyDictionary[SparkSession, dict[tuple, HotKeys]] = (
    WeakKeyDictionary()
)


class Tables:
    """Resolve tables by name, reading from `location` if stored or deriving from upstream tables.

    `location` is a directory of extracts named like `raw_orders.parquet`, or a warehouse. Queries
    against a refreshed warehouse scan its stored fact table instead of rebuilding it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, location)
        self._folders = set(self._warehouse.table_folders())
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def hot_keys(self) -> HotKeys:
        """Return the fact table's hot keys, computed once per version of its source tables."""
        is_stored = self._is_stored("fact_sales")
        lines_table, orders_table = (
            ["fact_sales"] * 2 if is_stored else ["raw_order_items", "raw_orders"]
        )
        versions = [
            self._warehouse.table(name).version().number
            for name in (lines_table, orders_table)
        ]
        cache_key = (self._warehouse.path, *versions, *get_task_limits(self.spark))
        cache = _HOT_KEYS_CACHE.setdefault(self.spark, {})
        if cache_key not in cache:
            cache[cache_key] = direct.find_line_hot_keys(
                self[lines_table], customer_id=self[orders_table]
            )
        return cache[cache_key]

    def fact_with_dimension_values(self) -> DataFrame:
        """Return the fact table with states and category taken from the dimensions."""
        if not self._is_stored("fact_sales"):
            return direct.fact_with_dimension_values(self, self.hot_keys())
        names = ["fact_sales", "dim_customer", "dim_seller", "dim_product"]
        return star.with_dimension_values(
            *(self[name] for name in names), self.hot_keys()
        )

    def working_copy(self, *names: str) -> Warehouse:
        """Create a scratch warehouse containing the raw tables and the named tables.

        Raw extracts are attached in place; only the other tables are written.
        """
        warehouse = Warehouse.in_scratch(self.spark)
        to_write = {
            name: self[name] for name in [*filter(self._is_stored, schemas.RAW), *names]
        }
        warehouse.attach_raw(self._warehouse.path, schemas.RAW.keys() - to_write.keys())
        run_concurrently(
            self.spark,
            lambda name: warehouse.table(name).replace(to_write[name]),
            to_write,
        )
        return warehouse

    def restored_landing(
        self, routes: Mapping[str, str] = landing.ROUTES, all_files: bool = False
    ) -> landing.LandingFolder:
        """Restore the `landing_records` archive as CSV files in the shared scratch directory.

        Files that are not routed to a table are skipped unless `all_files` is set.
        """
        path = scratch.new_folder(self.spark, "landing")
        archive = self["landing_records"]
        landing.restore_archive(
            archive if all_files else landing.filter_routed_records(archive, routes),
            path,
        )
        return landing.LandingFolder(self.spark, path, routes)

    def _is_stored(self, name: str) -> bool:
        return name in self._folders and self._warehouse.table(name).exists()

    def _open(self, name: str) -> DataFrame:
        if self._is_stored(name):
            return self._warehouse.read(name)
        if name in schemas.SOURCES:
            extract_path = literal_path(f"{self._warehouse.path}/{name}.parquet")
            return self.spark.read.schema(schemas.SOURCES[name]).parquet(extract_path)
        if name == "fact_sales":
            return direct.sales_fact(self, self.hot_keys())
        if name == "dim_time":
            return star.time_dimension(direct.stage_delivered_orders(self))
        return derive_table(self.spark, name, self.__getitem__)
