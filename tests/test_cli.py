"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from faultline.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"total_failures", "sensor_ranking", "full_refresh", "ingest_failure_log"} <= names
    assert "Landed" not in names


def test_list_prints_job_names(capsys):
    assert main(["--list"]) == 0
    assert "sensor_ranking" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark, small_dir, workdir):
    out = os.path.join(workdir, "answer")
    assert main(["total_failures", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).collect()[0][0] > 0
