"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Only tables of bounded size have broadcast hints. For other joins, AQE broadcasts a side
    # based on its runtime size, or splits skewed partitions when it cannot broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs run many small plans. Cache their generated code and avoid the overhead
    # of capturing call sites and formatting plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("topcut").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
