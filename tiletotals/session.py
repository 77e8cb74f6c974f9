"""SparkSession setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a larger codegen cache, since streaming and iterative jobs rerun the same plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # There is only one session, so generated code can skip the session-specific class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tiletotals",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting is used."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list((SESSION_DEFAULTS | (settings or {})).items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
