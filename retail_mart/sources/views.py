"""Register warehouse tables as catalog views, so SQL can query `dw.fact_sales` or `raw.orders`."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from retail_mart import scratch
from retail_mart.operators.frames import empty_relation_sql
from retail_mart.sources.files import Folder, literal_path
from retail_mart.sources.table import Table
from retail_mart.sources.warehouse import Warehouse, get_layer

# Overrides for raw tables whose view uses the full name of the storefront export.
_VIEW_NAMES = {"raw_category_translation": "product_category_name_translation"}


def get_view_name(table_name: str) -> str:
    return _VIEW_NAMES.get(table_name, table_name.removeprefix("raw_"))


def register_views(
    warehouse: Warehouse, tables: Iterable[str] | None = None
) -> list[str]:
    """Create a database per layer and a view per table, and return the view names.

    Each view is pinned to the table's current version, so register again after a refresh.
    """
    spark = warehouse.spark
    root = Folder(warehouse.spark, warehouse.path).path
    views = []
    for name in warehouse.table_names() if tables is None else tables:
        layer = get_layer(name)
        location = f"{root}/{layer}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")
        views.append(f"{layer}.{get_view_name(name)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {views[-1]} AS {_select_all_sql(warehouse.table(name))}"
        )
    return views


def _select_all_sql(table: Table) -> str:
    version = table.version()
    schema, paths = StructType.fromJson(version.schema), table.paths(version.folders)
    if version.changes:
        # A stream may be writing to the table, so merge the upserts into a separate snapshot.
        paths = [scratch.new_folder(table.spark, "snapshot")]
        table.read().write.parquet(paths[0])
    if not paths:
        return empty_relation_sql(schema)
    select_list = ", ".join(f"`{name}`" for name in schema.names)
    escaped_paths = (literal_path(path).replace("`", "``") for path in paths)
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.`{path}`" for path in escaped_paths
    )
