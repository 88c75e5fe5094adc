"""SparkSession setup with the configuration that the jobs are tuned for.

Results never depend on these settings, so the library also works with externally created sessions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings, fixed at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Applied only when not set by the cluster configuration or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "retailrec",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf: SparkConf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (overrides or {}):
            spark.conf.set(key, value)
    return spark
