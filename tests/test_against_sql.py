"""Every job with a reference statement gives the same rows as DuckDB on the generated tables.

The reference statements are written from the rules of each job independently of the Spark code
(plain left joins, ``rank()``, DuckDB's own regex and JSON engines), so agreement checks parsing,
joins and aggregation together. The ``odd`` folder adds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from faultline import jobs
from faultline.operators import (
    conform,
    fact,
)
from tests.compare import assert_same
from tests.conftest import data_dir

# Jobs whose output carries a load time set per run: compared without it.
WITHOUT_LOAD_TIME = {
    "ingest_failure_log": (jobs.ingest_failure_log, conform.RAW_LOG_SQL),
    "date_partitioned_roundtrip": (jobs.date_partitioned_roundtrip, conform.RAW_LOG_SQL),
    "ingest_new_log_files": (jobs.ingest_new_log_files, conform.RAW_LOG_SQL),
    "ingest_sensor_map": (jobs.ingest_sensor_map, conform.RAW_SENSOR_MAP_SQL),
    "ingest_equipment": (jobs.ingest_equipment, conform.RAW_EQUIPMENT_SQL),
}

ORDERED = {"average_failures_by_group", "top_k_sensors"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITHOUT_LOAD_TIME))
def test_lake_job_matches_reference_sql(spark, name, folder):
    job, sql = WITHOUT_LOAD_TIME[name]
    path = os.path.join(data_dir(), folder)
    result = job(spark, path)
    if name != "ingest_new_log_files":  # one load time per incremental run
        assert result.select("ts_load").distinct().count() <= 1
    assert_same(result.drop("ts_load"), path, sql)
