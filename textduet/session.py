"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and memory settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("textduet")
        .config(map={**DEFAULT_SETTINGS, **(config_overrides or {})})
        .getOrCreate()
    )
