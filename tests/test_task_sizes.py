"""Lines are parsed once, and tasks that hold many narrow rows are not merged."""

from __future__ import annotations

import os

import pytest

from faultline import jobs
from faultline.operators.fact import PARTS_PER_READ
from faultline.session import setting
from tests.conftest import data_dir


def _plan(spark, name: str) -> str:
    result = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    return result._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["reading_clusters", "latest_reading_by_sensor", "co_failing_equipment_pairs",
                                  "daily_failures_by_equipment", "mean_gap_between_failures_by_sensor"])
def test_filters_do_not_parse_lines_again(spark, name):
    filters = [line for line in _plan(spark, name).splitlines() if "Filter" in line]
    assert not [line for line in filters if "regexp_extract(CASE WHEN Contains(line" in line]


def test_filters_do_not_type_map_ids_again(spark):
    filters = [line for line in _plan(spark, "failures_by_sensor").splitlines() if "Filter" in line]
    assert not [line for line in filters if "try_cast" in line and "_sensor_at" in line]


@pytest.mark.parametrize("name", ["cumulative_failures_by_group", "failure_episodes", "sensor_failure_streaks",
                                  "co_failing_equipment_pairs"])
def test_narrow_rows_are_dealt_over_all_shuffle_partitions(spark, name):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    dealt = [line for line in _plan(spark, name).splitlines() if "RepartitionByExpression" in line]
    assert dealt and all(line.rstrip().endswith(f", {parts}") for line in dealt)


@pytest.mark.parametrize(("name", "steps"), [("rolling_7day_failures_by_equipment", 4), ("failure_episodes", 2),
                                             ("mean_gap_between_failures_by_sensor", 2), ("cumulative_failures_by_group", 2)])
def test_every_step_over_many_narrow_rows_is_dealt(spark, name, steps):
    assert _plan(spark, name).count("RepartitionByExpression") >= steps


def test_daily_counts_are_dealt_by_the_size_of_the_log_too(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 2):
        dealt = [line for line in _plan(spark, "cumulative_failures_by_group").splitlines() if "RepartitionByExpression" in line]
    parts = [int(line.rsplit(",", 1)[1]) for line in dealt]
    assert len(parts) == 2 and min(parts) >= PARTS_PER_READ
