"""What is answered from a published lake: the SQL answers, version changes, one sensor's history, the summary."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline import jobs
from faultline.operators import questions
from faultline.plans import lake, parts, refresh, summary
from tests.compare import duckdb_rows
from tests.conftest import data_dir

FACT = "sensor_id INT, equipment_name STRING, equipment_group_name STRING, timestamp TIMESTAMP, level STRING"


def test_sql_answers_equal_the_reference_statements(spark):
    folder = os.path.join(data_dir(), "odd")
    found = Counter()
    for row in jobs.failure_log_analysis(spark, folder).collect():
        group, name, sensor, rank = (row[c] for c in ("equipment_group_name", "equipment_name", "sensor_id", "rank"))
        found[row["question"], group, name, sensor, round(row["value"], 6), rank] += 1
    expected = Counter()
    for question, sql in (
        ("total_failures", questions.TOTAL_FAILURES_SQL), ("top_equipment", questions.TOP_EQUIPMENT_SQL),
        ("average_failures_by_group", questions.AVERAGE_FAILURES_BY_GROUP_SQL), ("sensor_ranking", questions.SENSOR_RANKING_SQL),
    ):
        names, rows = duckdb_rows(folder, sql)
        for row in rows:
            own = dict(zip(names, row))
            value = own.get("failures", own.get("average_failures", own.get("total_failures")))
            keys = [own.get(c) for c in ("equipment_group_name", "equipment_name", "sensor_id")]
            expected[question, *keys, round(float(value), 6), own.get("rank")] += 1
    assert found == expected


def test_preview_rows_belong_to_the_fact(spark):
    folder = os.path.join(data_dir(), "odd")
    shown = jobs.preview_fact(spark, folder)
    assert shown.count() == 10
    assert not Counter(map(tuple, shown.collect())) - Counter(map(tuple, jobs.failure_fact(spark, folder).collect()))


def test_versions_are_compared_with_nulls_as_values(spark, workdir):
    def publish(*names):
        rows = [(1, name, group, None, "ERROR") for group, name in names]
        lake.publish(spark.createDataFrame(rows, FACT), workdir, ["equipment_group_name"])

    publish(("G", "a"), ("G", None), (None, None), (None, None), ("", ""))
    publish(("G", "a"), ("G", "a"), ("G", None), (None, None), ("", ""), ("H", "A"))
    publish((None, "a"))
    found = {tuple(r) for r in refresh.compare_versions(spark, workdir, before=0, after=1).collect()}
    assert found == {("G", "a", 1, 2, 1), ("G", None, 1, 1, 0), (None, None, 2, 1, -1), ("", "", 1, 1, 0), ("H", "A", 0, 1, 1)}
    assert refresh.compare_versions(spark, workdir, before=1).where("equipment_group_name IS NULL").count() == 2


def test_one_sensor_is_found_without_reading_all_row_groups(spark, workdir):
    # Sensors are spread over all files, so the smallest and greatest id of a row group say little.
    sensor = F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("int")
    rows = spark.range(60_000).select(
        sensor.alias("sensor_id"), F.concat(F.lit("n"), F.col("id") % 50).alias("equipment_name"), F.lit("G").alias("equipment_group_name"),
        F.timestamp_seconds("id").alias("timestamp"), F.lit("ERROR").alias("level"),
    )
    wanted = rows.where("equipment_name = 'n7'").orderBy("timestamp").first()["sensor_id"]
    small_groups = {"parquet.block.size": "20000", "parquet.page.size": "5000"}
    lake.publish(rows, workdir, ["equipment_group_name"], ["equipment_name"], options=refresh.FIND_SENSORS | small_groups)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        history = refresh.sensor_failure_history(spark, workdir, wanted)
        found = history.collect()
        scan = history._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(found) == Counter(rows.where(F.col("sensor_id") == wanted).select(*history.columns).collect())
    assert 0 < read < 15_000


def test_a_stopped_summary_resumes_and_answers_equal_the_fact(spark, medium_dir, workdir, monkeypatch):
    src = jobs.Landed(spark, medium_dir)

    def add(files: int) -> bool:
        return summary.add_log_files(src.failure_log, src.sensor_map, src.equipment, workdir, files)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(parts, "switch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        add(1)
    assert summary.read_answers(spark, workdir).count() == 0
    while add(1):
        pass
    counts = summary.read_counts(spark, workdir)
    assert Counter(counts.collect()) == Counter(questions.failures_by_sensor(src.counts()).select(*counts.columns).collect())
    summary.write_answers(spark, workdir)
    written = spark.read.parquet(os.path.join(workdir, "answers", "sensor_ranking"))
    assert Counter(written.collect()) == Counter(questions.sensor_ranking(src.counts()).collect())
    last = summary.read_answers(spark, workdir).orderBy(F.desc("landed_at"), F.desc("file_name")).first()
    assert last["total_failures"] == questions.total_failures(src.counts()).first()[0]
    assert (last["top_equipment_name"], last["top_failures"]) == tuple(questions.top_equipment(src.counts()).first())
