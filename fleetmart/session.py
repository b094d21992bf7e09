"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions are below this runtime size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the sort when a task writes only a few partitions, e.g. current and closed versions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Batch jobs favour throughput over short GC pauses. Only applies if this launches the JVM.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    # Reduce per-query overhead, since loads and iterative jobs plan many small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving resource sizing and the default master to spark-submit."""
    builder = SparkSession.builder.appName("fleetmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
