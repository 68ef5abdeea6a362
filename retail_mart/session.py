"""Spark session setup and recommended performance settings, none of which affect results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh plans over a hundred jobs. These three settings reduce per-job planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset when using spark-submit."""
    builder = SparkSession.builder.appName("retail-mart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: int | str) -> None:
    """Override a Spark default for the rest of the session, unless the key is explicitly set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the configured Parquet codec.

    Defaults to Zstandard because Snappy compresses IDs poorly.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as with `local[8]`."""
    return spark.sparkContext.master.partition("[")[0] == "local"
