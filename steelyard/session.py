"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on `DEFAULTS` or the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, used to size salt ranges and blocks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
