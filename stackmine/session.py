"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Popular packages skew most joins, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The iterative graph algorithms reuse the same generated code in every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Those algorithms chain many aggregations in one task, and each allocates at least one memory page.
    "spark.buffer.pageSize": "4m",
    # Recording a call site for every column costs more than building the extraction expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stackmine", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings only affect performance, not results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
