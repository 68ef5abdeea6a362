"""Load CSV exports from the landing folder into the raw layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from retail_mart import schemas
from retail_mart.concurrency import run_concurrently
from retail_mart.operators.frames import create_local_df, create_empty_df, union_all
from retail_mart.schemas import BIGINT, DATE, TEXT
from retail_mart.sources.landing import (
    QUARANTINE_SCHEMA,
    Export,
    LandingFolder,
    is_accepted,
    is_rejected,
)
from retail_mart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for a raw table's rejected records."""
    return f"rejected_{table_name.removeprefix('raw_')}"


def load_raw(
    landing: LandingFolder, warehouse: Warehouse, resume: bool = False
) -> None:
    """Overwrite each routed table with its latest export and quarantine the invalid records.

    Every drop is a full export, so earlier drops are skipped. A table with no export keeps its
    existing rows. With `resume`, exports that are already loaded are also skipped.
    """
    latest_drop_date = landing.exports[-1].drop_date if landing.exports else None

    def load_table(table_name: str) -> None:
        exports = landing.exports_of(table_name)
        if not exports or exports[-1].drop_date != latest_drop_date:
            log.warning(
                "The latest drop has no files for %s; keeping its earlier rows",
                table_name,
            )
        if exports:
            _load_export(landing, exports[-1], warehouse, resume)
        else:
            warehouse.table(table_name).create_if_absent(schemas.SOURCES[table_name])
            warehouse.table(quarantine_table_name(table_name)).create_if_absent(
                QUARANTINE_SCHEMA
            )

    run_concurrently(warehouse.spark, load_table, landing.routes)


def _load_export(
    landing: LandingFolder, export: Export, warehouse: Warehouse, resume: bool
) -> None:
    table = warehouse.table(export.table)
    schema = schemas.SOURCES[export.table]
    drop_date = export.drop_date and export.drop_date.isoformat()
    fingerprint = [landing.path, drop_date, export.total_bytes, export.modified_millis]
    if resume and table.version().notes.get("source") == fingerprint:
        log.info("%s is up to date", export.table)
        return

    folder = table.new_folder()
    metrics = _write_valid_and_rejected(landing.read([export]), schema, folder)
    rejected_df = table.scan(
        [f"{folder}/accepted=false"] if metrics["rejected"] else [], QUARANTINE_SCHEMA
    )
    warehouse.table(quarantine_table_name(export.table)).replace(rejected_df)
    accepted_paths = [f"{folder}/accepted=true"] if metrics["accepted"] else []
    table.attach(
        accepted_paths,
        schema,
        source=fingerprint,
        drop_date=drop_date,
        files=export.files,
    )
    log.info(
        "Loaded %s: %d rows from %d files, %d rejected, columns %s",
        export.table,
        metrics["accepted"],
        export.files,
        metrics["rejected"],
        ", ".join(schema.names),
    )
    if metrics["odd_header"] is not None:
        log.warning(
            "A file of %s lacks or adds columns: %s",
            export.table,
            metrics["odd_header"],
        )


def _write_valid_and_rejected(df: DataFrame, schema: StructType, folder: str) -> dict:
    """Parse, count and write records in one pass, partitioned by `accepted`. Return the metrics."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(is_accepted()).alias("accepted"),
        count("reason").alias("rejected"),
        F.min(when(~col("header_fits"), col("header_line"))).alias("odd_header"),
    )
    quarantine_exprs = [
        f"if(reason IS NULL, NULL, {name}) AS {name}"
        for name in QUARANTINE_SCHEMA.names
    ]
    flagged_df = observed_df.selectExpr(
        *schema.names, *quarantine_exprs, "reason IS NULL AS accepted"
    )
    flagged_df.write.partitionBy("accepted").parquet(folder)
    return observation.get


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Return each raw table's drop date, file count and current loaded and rejected row counts."""

    def get_load_metadata(table_name: str) -> tuple:
        metadata = warehouse.table(table_name).version().notes
        drop_date = metadata.get("drop_date")
        return (
            table_name,
            drop_date and date.fromisoformat(drop_date),
            metadata.get("files", 0),
        )

    def read_row_statuses(table_name: str, is_loaded: bool) -> DataFrame:
        df = warehouse.read(
            table_name if is_loaded else quarantine_table_name(table_name)
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name", f"{is_loaded} AS is_loaded"
        )

    schema = schemas.columns(table_name=TEXT, drop_date=DATE, files=BIGINT)
    metadata_df = create_local_df(
        warehouse.spark, map(get_load_metadata, schemas.RAW), schema
    )
    counts_df = (
        union_all(
            read_row_statuses(table_name, is_loaded)
            for table_name in schemas.RAW
            for is_loaded in (True, False)
        )
        .groupBy("table_name")
        .agg(
            count_if("is_loaded").alias("loaded_rows"),
            count_if(~col("is_loaded")).alias("rejected_rows"),
        )
    )
    return metadata_df.join(counts_df, "table_name", "left").fillna(0)


def validate_landing(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Validate every drop without loading it. Return rejected record counts per file and reason."""
    rejected_dfs = [
        landing.read(exports).filter(is_rejected()).select(QUARANTINE_SCHEMA.names)
        for exports in map(landing.exports_of, landing.routes)
        if exports
    ]
    quarantine = warehouse.table("rejected_landing_records")
    quarantine.replace(
        union_all(
            [create_empty_df(warehouse.spark, QUARANTINE_SCHEMA), *rejected_dfs]
        ).hint("rebalance")
    )
    return (
        quarantine.read()
        .groupBy("file_name", "reason")
        .agg(count("*").alias("rejected_rows"))
    )
