"""Test helpers for measuring input, shuffle and output volume using Spark's stage metrics."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from cotaste.scaling.budgets import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    TASKS_PER_CORE_KEY,
)


@dataclass(frozen=True)
class StageIOMetrics:
    """An action's ``result`` with per-stage counts of rows and bytes ``shuffled`` and rows ``written`` and ``read``."""

    result: Any
    shuffled: list[int]
    shuffled_bytes: list[int]
    written: list[int]
    read: list[int]


def measure_stage_io(spark: SparkSession, action: Callable[[], Any]) -> StageIOMetrics:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    write_metrics = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes(), stage.outputRecords())
        for stage in stages
    ]
    return StageIOMetrics(
        result,
        *map(list, zip(*write_metrics)),
        [stage.inputRecords() for stage in stages]
    )


def session_with_broadcast_limit(
    spark: SparkSession, broadcast_bytes: int
) -> SparkSession:
    """Return a new session with broadcasts capped at ``broadcast_bytes`` and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def session_with_task_row_limit(spark: SparkSession, task_rows: int) -> SparkSession:
    """Return a new session with the per-task row limit set to ``task_rows``."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, task_rows)
    session.conf.set(TASKS_PER_CORE_KEY, 2)
    return session
