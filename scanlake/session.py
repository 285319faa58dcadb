"""SparkSession setup and default configuration for scanlake jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Without this, an optional JSON section that contains duplicate keys is read as missing. The
    # remaining settings only tune long-running jobs and do not affect results.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if it adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries never drop late rows, so their state must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``conf`` overriding :data:`DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName("scanlake")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
