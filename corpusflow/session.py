"""SparkSession builder with the recommended configuration for corpusflow jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # AQE coalesces shuffle partitions, selects broadcast joins and handles skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "corpusflow") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF`` applied. The library also works with Spark defaults."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
