"""Collect I/O metrics for Spark jobs: input rows, shuffle write bytes and output bytes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession

JOB_GROUP_KEY = "spark.jobGroup.id"


@contextmanager
def traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield I/O metrics for the Spark jobs run in the block, populated when the block exits.

    ``rows_read`` is a row count; ``shuffled`` and ``written`` are in bytes.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace(rows_read=0, shuffled=0, written=0)
    tracker = sc.statusTracker()
    sc.setLocalProperty(JOB_GROUP_KEY, job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage_data.inputRecords()
            metrics.shuffled += stage_data.shuffleWriteBytes()
            metrics.written += stage_data.outputBytes()
