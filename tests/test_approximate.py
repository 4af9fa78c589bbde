"""Approximate jobs stay within their error bounds of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from faultline import jobs
from faultline.operators import sketches
from faultline.operators.fact import FACT_CTES
from tests.compare import duckdb_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_sensor_estimates_within_bound(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_sensors_by_group(spark, path).collect()}
    _, exact = duckdb_rows(path, FACT_CTES + """
        SELECT equipment_group_name, count(DISTINCT sensor_id), count(*) FROM fact GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for group, distinct, failures in exact:
        estimate, counted = got[group]
        assert counted == failures
        assert abs(estimate - distinct) <= max(0.05 * distinct, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_estimates_have_ranks_in_bound(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = jobs.approx_reading_quantiles_by_equipment(spark, path).collect()
    _, rows = duckdb_rows(path, FACT_CTES + """
        SELECT equipment_group_name, equipment_name, list(temperature ORDER BY temperature)
        FROM enriched WHERE temperature IS NOT NULL GROUP BY 1, 2""")
    values = {(r[0], r[1]): r[2] for r in rows}
    assert {(r[0], r[1]) for r in got} == set(values)
    for r in got:
        ordered = values[(r[0], r[1])]
        n = len(ordered)
        assert r["n"] == n
        for q, estimate in ((0.5, r[3]), (0.9, r[4]), (0.99, r[5])):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
            assert ranks, "estimate is not a value of the equipment"
            slack = 0.01 * n + 1
            assert any(abs(rank - q * n) <= slack for rank in ranks) or (
                min(ranks) <= q * n + slack and max(ranks) >= q * n - slack
            )


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_complete_and_accurate(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = {r["sensor_id"]: r["lines_estimate"] for r in jobs.approx_top_sensors(spark, path).collect()}
    _, rows = duckdb_rows(path, FACT_CTES.replace("WITH ", "WITH ", 1) + """
        SELECT sensor_id, count(*) FROM raw_log WHERE sensor_id IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    total = sum(exact.values())
    for sensor, lines in exact.items():
        if lines >= 0.01 * total:
            assert sensor in got
        if lines < 0.005 * total:
            assert sensor not in got
    for sensor, estimate in got.items():
        assert abs(estimate - exact[sensor]) <= 0.001 * total


def test_sample_is_reproducible_subset_of_expected_size(spark):
    path = os.path.join(data_dir(), "sf0.01")
    first = jobs.sample_log_lines(spark, path).collect()
    second = jobs.sample_log_lines(spark, path).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    everything = Counter(map(tuple, spark.read.parquet(os.path.join(path, "failure_log.parquet")).collect()))
    assert not Counter(map(tuple, first)) - everything
    n = sum(everything.values())
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 5


def test_copies_of_a_row_are_sampled_independently(spark, workdir):
    spark.range(20_000).selectExpr("id % 2 AS same").repartition(3).write.parquet(workdir + "/copies")
    sample = sketches.sample_rows(spark.read.parquet(workdir + "/copies"), 0.1, by=sketches.ROW_PLACE)
    assert abs(sample.where("same = 1").count() - 1000) < 150 and abs(sample.where("same = 0").count() - 1000) < 150
