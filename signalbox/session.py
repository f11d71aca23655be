"""SparkSession builders and default configuration for signalbox jobs."""

from pyspark.sql import SparkSession

SKEWED_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split partitions skewed by hot join keys (trips or grid cells), even if it adds a shuffle.
    SKEWED_JOIN_SETTING: "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
_THROUGHPUT_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def build_session(
    app_name: str = "signalbox", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session for a submitted job; master, memory and parallelism come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(SKEWED_JOIN_SETTING, None) is None:
        spark.conf.set(SKEWED_JOIN_SETTING, DEFAULT_SPARK_CONF[SKEWED_JOIN_SETTING])


def build_local_session(
    cores: int, driver_memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned to use every core even on small files."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.driver.defaultJavaOptions": _THROUGHPUT_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(128 * 1024),
        "spark.ui.showConsoleProgress": "false",
        # Every sort allocates at least one page, and the default size targets multi-gigabyte partitions.
        "spark.buffer.pageSize": "2m",
        # Listing a thousand hourly partitions on local disk is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # Allow streaming query sessions to share generated code with this session.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session(settings=local_conf | (settings or {}))
