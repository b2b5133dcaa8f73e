"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs require these settings, so they are also applied to externally created sessions.
REQUIRED_SETTINGS = {
    # Use the last value of a duplicate JSON key instead of failing to parse the payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit memory use: document rows are large, and each Arrow batch is copied several times
    # during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state can be large, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset when using spark-submit."""
    builder = SparkSession.builder.appName("tickerloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )
