"""Measure the rows a job reads using the task metrics of a local Spark session."""

from uuid import uuid4


def measure_rows_read(spark, job):
    """Run ``job`` and return its result and the number of rows read from files, including temporary files."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = job()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return result, sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
