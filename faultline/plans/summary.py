"""A stored summary of failures that each landed log file adds to.

The summary holds fact rows counted per group, equipment name and sensor, and the running answers after every
file. New files are counted alone and added, so older lines are never read again, and all failure questions
are answered from the counts. Files are taken once, in landing order; a batch's counts, running answers and
taken files become visible in one step (:mod:`faultline.plans.parts`). Sensor maps and registers are the ones
given, and must be the same in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.operators import conform, fact, questions
from faultline.plans import lake, maintained, parts
from faultline.session import checkpoint_root

COUNTS, ANSWERS = "failure_counts", "answers_by_file"
COUNTS_SCHEMA = "equipment_group_name STRING, equipment_name STRING, sensor_id INT, failures BIGINT"
ANSWERS_SCHEMA = (
    "file_name STRING, landed_at TIMESTAMP, new_failures BIGINT, total_failures BIGINT, "
    "top_equipment_name STRING, top_failures BIGINT"
)


def _running_answers(added: DataFrame, files: DataFrame, counts: DataFrame) -> DataFrame:
    """Total and top equipment after each new file, from its counts and the counts before the batch.

    Counts only grow, so the top name after a file is the best that any name reached up to then.
    """
    landing = ["landed_at", "file_name"]
    old = counts.groupBy("equipment_name").agg(F.sum("failures").alias("failures"))
    names = added.groupBy("file_name", "equipment_name").agg(F.sum("failures").alias("failures")).join(files, "file_name")
    # What is known before the batch counts as an earliest file.
    names = names.select(*landing, "equipment_name", "failures").unionByName(
        old.select(F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("file_name"), "*")
    )
    reached = F.sum("failures").over(Window.partitionBy("equipment_name").orderBy(*landing))
    # The most failures win, then the smallest name, NULL last.
    place = F.struct((-reached).alias("less"), F.col("equipment_name").isNull().alias("unnamed"), "equipment_name")
    per_file = names.select(*landing, "failures", place.alias("place")).groupBy(*landing).agg(
        F.sum("failures").alias("new_failures"), F.min("place").alias("place")
    )
    so_far = Window.orderBy(*landing)  # one row a file
    answers = per_file.withColumns({"total_failures": F.sum("new_failures").over(so_far), "top": F.min("place").over(so_far)})
    return answers.where("file_name IS NOT NULL").select(
        "file_name", "landed_at", "new_failures", "total_failures",
        F.col("top.equipment_name").alias("top_equipment_name"), (-F.col("top.less")).alias("top_failures"),
    )


def add_log_files(failure_log: DataFrame, sensor_map: DataFrame, equipment: DataFrame, root: str,
                  max_files: int | None = None) -> bool:
    """Add up to ``max_files`` new log files to the summary, oldest first; False when none was waiting."""
    spark = failure_log.sparkSession
    taken = maintained.take_files({maintained.LOG: failure_log}, root, max_files)
    if taken is None:
        return False
    new, chosen = taken
    files = chosen.select("file_name", "landed_at")
    lines = maintained.rows_of(failure_log, chosen, maintained.LOG)
    checkpoint_root(spark)
    log = conform.parse_log(lines, keep=("file_name",))
    added = fact.fact_counts(log, sensor_map, equipment, ["file_name"]).checkpoint()
    before = {part for part in parts.current(spark, root) if part.table == COUNTS}
    counts = parts.read(spark, root, COUNTS, COUNTS_SCHEMA, before)
    new |= parts.write(_running_answers(added, files, counts), root, ANSWERS)
    new |= parts.write(questions.failures_by_sensor(counts.unionByName(added.drop("file_name"))), root, COUNTS)
    parts.switch(spark, root, drop=before, add=new)
    return True


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per group, equipment name and sensor over all files added; every failure question takes it."""
    return parts.read(spark, root, COUNTS, COUNTS_SCHEMA)


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """For each file added: its fact rows, and total and top equipment over it and all files before."""
    return parts.read(spark, root, ANSWERS, ANSWERS_SCHEMA)


def write_answers(spark: SparkSession, root: str) -> None:
    """Write the group averages and the sensor ranking from the stored counts, below ``root``."""
    counts = read_counts(spark, root)
    for name, answer in (("average_failures_by_group", questions.average_failures_by_group(counts)),
                         ("sensor_ranking", questions.sensor_ranking(counts))):
        lake.write_table(answer, os.path.join(root, "answers", name))
