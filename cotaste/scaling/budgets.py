"""Size thresholds for choosing execution plans. They affect how a result is computed, never the result itself."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.cotaste.broadcastBytes"
TASK_ROWS_KEY = "spark.cotaste.taskRows"
TASKS_PER_CORE_KEY = "spark.cotaste.tasksPerCore"
PARTITION_BYTES_KEY = "spark.cotaste.partitionBytes"

MAX_PARTITIONS = 4096


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of output rows per task for steps that multiply rows."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks, in full waves, for a step that outputs about ``num_rows`` rows.

    Adaptive query execution (AQE) sizes partitions by input bytes, which is far too coarse before a
    step that expands each row into hundreds. Small partitions also keep hash tables in the CPU
    cache, which roughly halves the cost of aggregation.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(num_rows / task_rows(spark) / cores))
    max_tasks = max(
        cores * int(spark.conf.get(TASKS_PER_CORE_KEY, "64")), shuffle_partitions(spark)
    )
    return min(cores * waves, max_tasks)


def partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of on-disk partitions for a table of ``size_bytes`` that later steps read selectively by key."""
    return min(
        MAX_PARTITIONS,
        max(
            1,
            math.ceil(
                size_bytes / int(spark.conf.get(PARTITION_BYTES_KEY, str(32 << 20)))
            ),
        ),
    )
