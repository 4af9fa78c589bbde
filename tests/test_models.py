"""Models over readings and daily failures: consistent paths and basic properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faultline import jobs
from faultline.operators import fact, models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    return jobs.Landed(spark, os.path.join(data_dir(), "odd"))


def test_clusters_from_log_equal_clusters_from_fact_rows(src):
    rows = fact.enriched_readings(src.log, src.sensor_map, src.equipment)
    from_rows = sorted(tuple(r) for r in models.reading_clusters(rows).collect())
    from_log = sorted(tuple(r) for r in models.reading_clusters_from_log(src.log, src.sensor_map, src.equipment).collect())
    assert from_rows == from_log
    both = rows.where(F.col("equipment_group_name").isNotNull() & F.col("temperature").isNotNull()
                      & F.col("vibration").isNotNull())
    per_group = {r[0]: r[1] for r in both.groupBy("equipment_group_name").count().collect()}
    sizes = {}
    for group, _, _, _, readings in from_log:
        sizes[group] = sizes.get(group, 0) + readings
    assert sizes == per_group


def test_anomaly_z_scores_are_standardized(src):
    rows = fact.enriched_readings(src.log, src.sensor_map, src.equipment)
    scores = models.reading_anomaly_scores(rows)
    assert scores.count() == rows.count()
    stats = scores.groupBy("equipment_group_name", "equipment_name").agg(
        F.avg("temperature_z").alias("m"), F.stddev_pop("temperature_z").alias("s"), F.count("temperature_z").alias("n")
    ).where(F.col("n") > 1).collect()
    for row in stats:
        assert abs(row["m"]) < 1e-9
        assert row["s"] == pytest.approx(1.0, abs=1e-9) or row["s"] == pytest.approx(0.0, abs=1e-9)


def test_anomaly_scores_from_log_equal_scores_from_fact_rows(src):
    rows = fact.enriched_readings(src.log, src.sensor_map, src.equipment)
    a = sorted((tuple(r) for r in models.reading_anomaly_scores(rows).collect()), key=repr)
    b = sorted((tuple(r) for r in models.reading_anomaly_scores_from_log(
        src.log, src.sensor_map, src.equipment, hot=[1]).collect()), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:6] == y[:6]
        for u, v in zip(x[6:], y[6:]):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-6, abs=1e-6)
