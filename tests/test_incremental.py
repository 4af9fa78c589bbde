"""Incremental ingest and current-state merges: exactly once, order independent, idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faultline import jobs
from faultline.operators import conform
from faultline.plans import incremental, maintained
from faultline.schemas import RAW_LOG_COLUMNS


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_new_files_are_ingested_once_even_after_a_stopped_run(spark, medium_dir, workdir, monkeypatch):
    src = jobs.Landed(spark, medium_dir)
    landed_log = src.failure_log
    root = os.path.join(workdir, "raw")
    expected = multiset(conform.raw_log(landed_log).drop("ts_load"))

    # A run that stops after writing its data leaves nothing visible.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped before readers were switched over")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(maintained.parts, "switch", stop)
        maintained.ingest_new_log_files(landed_log, root, max_files=1)
    assert maintained.read_log(spark, root).count() == 0

    maintained.ingest_new_log_files(landed_log, root, max_files=1)
    first = maintained.read_log(spark, root)
    assert 0 < first.count() < landed_log.count()
    maintained.ingest_new_log_files(landed_log, root)
    assert not maintained.ingest_new_log_files(landed_log, root)
    result = maintained.read_log(spark, root)
    assert result.columns == RAW_LOG_COLUMNS
    assert multiset(result.drop("ts_load")) == expected


def _files_in_order(files_df):
    return [r["file_name"] for r in files_df.orderBy("landed_at", "file_name").select("file_name").collect()]


def test_equipment_merge_one_file_at_a_time_equals_all_at_once(spark, medium_dir, workdir):
    registers = jobs.Landed(spark, medium_dir).equipment_files
    at_once = incremental.upsert_equipment(registers, os.path.join(workdir, "all"))
    one_by_one_root = os.path.join(workdir, "each")
    for name in _files_in_order(registers):
        state = incremental.upsert_equipment(registers.where(F.col("file_name") == name), one_by_one_root)
    assert multiset(state) == multiset(at_once)
    again = incremental.upsert_equipment(registers, one_by_one_root)
    assert multiset(again) == multiset(at_once)


def test_sensor_map_merge_one_file_at_a_time_equals_all_at_once(spark, medium_dir, workdir):
    maps = jobs.Landed(spark, medium_dir).sensor_map_files
    at_once = incremental.current_sensor_map(maps, os.path.join(workdir, "all"))
    root = os.path.join(workdir, "each")
    for name in _files_in_order(maps):
        state = incremental.current_sensor_map(maps.where(F.col("file_name") == name), root)
    assert multiset(state) == multiset(at_once)
