"""The watermarked stream writes each hour once, counts late lines within the bound and drops later ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from faultline.plans import lake
from faultline.schemas import FAILURE_LOG
from faultline.streaming import jobs as streams

HOURLY = "equipment_group_name STRING, equipment_name STRING, window_start TIMESTAMP, failures BIGINT"


def _stamp(name: str, number: int, time: str) -> tuple:
    # A made-up log line of a mapped sensor.
    line = f"[2022-03-01 {time}:00]\tERROR\tsensor[1]:\t(temperature\t1.5, vibration\t1.5)"
    return name, number, line, dt.datetime(2022, 3, 2)


def _land(spark, landing: str, files: list[list[str]]) -> None:
    for i, times in enumerate(files):
        rows = spark.createDataFrame([_stamp(str(i), n, t) for n, t in enumerate(times)], FAILURE_LOG)
        rows.coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if name.endswith(".parquet") and os.path.getmtime(os.path.join(landing, name)) > 1_000_000_000:
                os.utime(os.path.join(landing, name), (1000 * (i + 1),) * 2)


def _tables(spark) -> tuple:
    maps = spark.createDataFrame([(10, 1)], "equipment_id INT, sensor_id INT")
    return maps, spark.createDataFrame([(10, "A", "G")], "equipment_id INT, name STRING, group_name STRING")


def test_late_lines_count_within_the_bound_only(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # File by file: once event time has passed 15:00, lines of hours that ended by 13:00 are too late.
    files = [["10:10", "10:20"], ["11:50", "10:30"], ["15:00"], ["15:10"], ["10:40", "13:30"], ["20:00"], ["20:01"]]
    _land(spark, landing, files)
    out = os.path.join(workdir, "out")
    streams.start_hourly_failures_with_watermark(
        streams.landed_log_stream(spark, landing), *_tables(spark), out, os.path.join(workdir, "checkpoint")
    ).awaitTermination()
    rows = streams.read_batches(spark, out, HOURLY, ["equipment_name", "window_start", "failures"])
    found = sorted((r["equipment_name"], r["window_start"].hour, r["failures"]) for r in rows.collect())
    # 10:30 came late and counts, 10:40 came too late; the hour of 20:00 was still open at the end.
    assert found == [("A", 10, 3), ("A", 11, 1), ("A", 13, 1), ("A", 15, 2)]


@pytest.mark.parametrize(("answer", "schema", "expected"), [
    ("top_equipment", "equipment_name STRING, failures BIGINT", ("A", 4)),
    ("sensor_ranking", "equipment_name STRING, sensor_id INT, failures BIGINT, rank INT", ("A", 1, 4, 1)),
])
def test_counts_of_earlier_batches_are_added_to_without_a_part_per_shuffle_partition(spark, workdir, answer, schema, expected):
    landing, out, checkpoint = (os.path.join(workdir, name) for name in ("landing", "out", "checkpoint"))
    _land(spark, landing, [["10:10", "10:20"], ["11:50"], ["10:30"]])
    for _ in range(2):  # the second run finds nothing new
        streams.start_failure_answer(
            streams.landed_log_stream(spark, landing), *_tables(spark), answer, out, checkpoint
        ).awaitTermination()
    rows = lake.read_published(spark, out, schema, [field.split()[0] for field in schema.split(", ")]).collect()
    assert [tuple(row) for row in rows] == [expected]
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_late_lines_add_to_their_hour_of_an_earlier_batch(spark, workdir):
    landing, out, checkpoint = (os.path.join(workdir, name) for name in ("landing", "out", "checkpoint"))
    _land(spark, landing, [["10:10", "10:20"], ["15:00"], ["10:30"]])
    streams.start_hourly_failures(
        streams.landed_log_stream(spark, landing), *_tables(spark), out, checkpoint
    ).awaitTermination()
    rows = lake.read_published(spark, out, HOURLY, ["equipment_name", "window_start", "failures"]).collect()
    assert sorted((r["equipment_name"], r["window_start"].hour, r["failures"]) for r in rows) == [("A", 10, 3), ("A", 15, 1)]
    assert not os.path.exists(os.path.join(checkpoint, "state"))


@pytest.mark.parametrize("answer", ["hourly", "failures_by_sensor"])
def test_counts_that_are_the_answer_are_written_once(spark, workdir, answer):
    landing, out, checkpoint = (os.path.join(workdir, name) for name in ("landing", "out", "checkpoint"))
    _land(spark, landing, [["10:10", "10:20"], ["10:30"]])
    stream = streams.landed_log_stream(spark, landing)
    if answer == "hourly":
        streams.start_hourly_failures(stream, *_tables(spark), out, checkpoint).awaitTermination()
    else:
        streams.start_failure_answer(stream, *_tables(spark), answer, out, checkpoint).awaitTermination()
    published = lake.latest_version(spark, out).path
    assert [r["failures"] for r in spark.read.parquet(published).collect()] == [3]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(checkpoint, "counts", "1")).collect()] == [(published,)]


def test_ranking_kept_counts_does_not_add_them_up_again(spark):
    counts = spark.createDataFrame([("G", "A", 1, 4)], "equipment_group_name STRING, equipment_name STRING, sensor_id INT, failures BIGINT")
    plan = streams.ANSWERS["sensor_ranking"](counts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1  # how many sensors share a count


def test_open_windows_are_dealt_over_the_cores_only(spark, workdir):
    landing, out, checkpoint = (os.path.join(workdir, name) for name in ("landing", "out", "checkpoint"))
    _land(spark, landing, [["10:10"]])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    streams.start_hourly_failures_with_watermark(
        streams.landed_log_stream(spark, landing), *_tables(spark), out, checkpoint
    ).awaitTermination()
    written = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert len(written) == spark.sparkContext.defaultParallelism < int(parts)
    assert spark.conf.get("spark.sql.shuffle.partitions") == parts


def test_a_batch_writes_few_files_for_a_date(spark, workdir):
    landing, raw = os.path.join(workdir, "landing"), os.path.join(workdir, "raw")
    _land(spark, landing, [["10:10", "11:10"]] * 12)
    stream = streams.landed_log_stream(spark, landing, files_per_batch=12)
    streams.start_raw_log_ingest(stream, raw, os.path.join(workdir, "checkpoint")).awaitTermination()
    written = spark.read.parquet(raw)
    assert written.count() == 24 and len(written.inputFiles()) == 1
