"""Physical plans: built-in expressions only, aggregation before the join, pruned reads."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from faultline import jobs
from faultline.operators import fact
from faultline.sources import files
from faultline.sources.sensor_csv import read_sensor_map_csv

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [jobs.total_failures, jobs.top_equipment, jobs.average_failures_by_group,
                                 jobs.sensor_ranking, jobs.daily_failures_by_equipment, jobs.failure_episodes])
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_log_is_aggregated_per_sensor_before_the_join(spark, small_dir):
    plan = optimized_text(jobs.total_failures(spark, small_dir))
    join_at = plan.index("Join LeftOuter")
    below = plan[join_at:]
    assert "Aggregate [sensor_id" in below


def test_rankings_never_window_over_raw_rows(spark, small_dir):
    plan = optimized_text(jobs.sensor_ranking(spark, small_dir))
    # The only window runs over (group, name, failures) counts.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "failures" in line


def test_raw_file_readers(spark, workdir):
    # Made-up landed files: a gzip log (with a trailing line break) and a CSV map.
    log_path = os.path.join(workdir, "log.txt.gz")
    with gzip.open(log_path, "wt") as handle:
        handle.write("[2022-01-01 00:00:00]\tERROR\tsensor[1]:\t(temperature\t1, vibration\t2)\nsecond line\n")
    numbered = files.numbered_log_lines(spark, log_path).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in numbered] == [
        (1, "[2022-01-01 00:00:00]\tERROR\tsensor[1]:\t(temperature\t1, vibration\t2)"), (2, "second line")
    ]
    assert files.log_lines(spark, log_path).count() == 2
    csv_path = os.path.join(workdir, "map.csv")
    with open(csv_path, "w") as handle:
        handle.write("sensor_id,equipment_id\n1,7\n")
    rows = read_sensor_map_csv(files.landed_text_files(spark, csv_path)).collect()
    assert [(r["equipment_id"], r["sensor_id"]) for r in rows] == [("7", "1")]


def test_row_level_join_reads_the_log_once(spark, workdir):
    folder = os.path.join(workdir, "landed")
    # Made-up lines: one sensor writes half of them, the others one each.
    sensor = F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") + 1)
    spark.range(2000).select(
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
        F.concat(F.lit("[2022-01-01 00:00:00]\tERROR\tsensor["), sensor, F.lit("]:\t(temperature\t1, vibration\t2)")).alias("line"),
        F.current_timestamp().alias("landed_at"),
    ).write.parquet(os.path.join(folder, "failure_log.parquet"))
    log = jobs.Landed(spark, folder).log
    hot = fact.hot_sensors(log)
    assert hot == [1]
    dimension = spark.createDataFrame([(1, 7, "a", "g")], "sensor_id int, equipment_id int, equipment_name string, equipment_group_name string")
    joined = fact.join_sensor_dimension(log, dimension, hot)
    assert plan_text(joined).count("FileScan parquet") == 1
    assert joined.where("equipment_name = 'a'").count() == 1000 and joined.count() == 2000
