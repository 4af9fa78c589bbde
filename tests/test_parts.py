"""A lake table of very many folders is looked through by few tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.plans import parts


def test_folders_are_listed_by_few_tasks(spark, workdir):
    written = parts.write(spark.range(60).withColumn("day", F.col("id").cast("int")), workdir, "days", ["day"])
    context, group = spark.sparkContext, f"listing {workdir}"
    context.setJobGroup(group, "read 60 folders")
    try:
        rows = parts.read(spark, workdir, "days", "id BIGINT, day INT", written)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(stage).numTasks for stage in stages]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism < 60
    assert sorted(row["id"] for row in rows.collect()) == list(range(60))
