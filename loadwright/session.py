"""Building a Spark session for the command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """The active session, or a new one with the library's defaults. Settings
    given at launch (``--conf``) take precedence over the defaults; ``conf``
    takes precedence over both."""
    from pyspark import SparkConf

    launched = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in DEFAULTS.items():
        if not launched.contains(key):
            builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
