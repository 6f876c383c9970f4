"""SparkSession builders for command-line jobs and local mode."""

from pyspark.sql import SparkSession

# These settings never affect results; they only reduce console noise and improve performance.
DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.buffer.pageSize": "4m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def get_job_session(app_name: str) -> SparkSession:
    """Get or create the session for a submitted job. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=DEFAULT_CONFIG).getOrCreate()
    )


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cotaste")
        .config(map=DEFAULT_CONFIG)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", _LOCAL_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", cores)
        .getOrCreate()
    )
