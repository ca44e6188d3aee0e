"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Spark removes an intermediate checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full-history response body is nearly 1 MB, and Spark reads 4,096 rows per batch by default.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barkeep", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings` overriding `DEFAULT_SETTINGS`. Other Spark config is unchanged."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
