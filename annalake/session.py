"""SparkSession setup with configuration tuned for the lake's jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a load write accepted and quarantined rows concurrently instead of sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is given, otherwise on the master set by spark-submit."""
    builder = SparkSession.builder.appName("annalake").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": f"{max(2, local_cores)}g",
                "spark.sql.shuffle.partitions": local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=settings or {}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
