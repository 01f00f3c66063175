"""SparkSession configuration for the jobs. These settings reduce fixed overhead and do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # A single job can generate more classes than the default codegen cache holds, and most are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Applies only to runtime size statistics. Allows the spatial index of a detailed world map to be broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def session_builder(name: str = "tilestats") -> SparkSession.Builder:
    """Return a builder configured with ``SETTINGS``. The caller adds any cluster-specific configuration."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)
