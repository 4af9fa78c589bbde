"""Rules that the generated tables can't show: far dates, stray carriage returns, weekly failures, split inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions import logline, timeparts
from faultline.operators.models import failure_forecast_by_equipment
from faultline.operators.sketches import sample_rows
from faultline.sources.equipment_json import is_register
from faultline.sources.sensor_csv import _without_cr


def test_time_with_a_carriage_return_is_no_time(spark):
    rows = spark.createDataFrame([("2022-03-01 08:00:00",), ("2022-03-01 08:00:00\r",), ("2022-03-01\n",)], "text string")
    found = [r[0] for r in rows.select(logline.parse_utc_timestamp(F.col("text")).isNull()).collect()]
    assert found == [False, True, True]


def test_one_carriage_return_is_removed(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "text string")
    assert [r[0] for r in rows.select(_without_cr(F.col("text"))).collect()] == ["a\r", "a", "a"]


@pytest.mark.parametrize(("text", "day", "hour"), [("2300-01-01 23:59:59.999999Z", 1, 23), ("1969-12-31 23:59:59.5Z", 31, 23)])
def test_last_moment_of_a_day_belongs_to_it(spark, text, day, hour):
    at = F.lit(text).cast("timestamp")
    row = spark.range(1).select(timeparts.utc_date(at).alias("d"), timeparts.utc_hour(at).alias("h")).first()
    assert (row.d.day, row.h) == (day, hour)


def test_failures_on_mondays_only_are_forecast_once_a_week(spark):
    monday = dt.date(2022, 1, 3)
    days = [("G", "N", monday + dt.timedelta(weeks=k), 7) for k in range(30)] + [("G", "other", monday + dt.timedelta(days=209), 1)]
    daily = spark.createDataFrame(days, "equipment_group_name string, equipment_name string, date date, failures long")
    forecast = {r.date.weekday(): r.forecast_failures for r in failure_forecast_by_equipment(daily).where("equipment_name = 'N'").collect()}
    assert sum(forecast.values()) == pytest.approx(7, rel=0.02)
    assert forecast[0] == max(forecast.values()) > 5


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select(F.col("id"), F.concat(F.lit("line "), "id").alias("line"))
    one, other = (sorted(map(tuple, sample_rows(rows.repartition(n)).collect())) for n in (2, 7))
    assert one == other and 120 < len(one) < 290


def test_only_one_array_of_objects_is_a_register(spark):
    # Made-up registers; the bad ones are what a lenient parser accepts.
    good = ['[{"a": 1}]', ' [\n{"a": "]"}, {"b": null, "c": {"d": [1]}}]\n', "[]"]
    bad = ['[{"a":1}][{"b":2}]', '["{x"]', '[{"a":1}] x]', "[{'a':1}]", '[{"a":NaN}]', '[{"a":1}],"z":[2]', '[{"a":1}],[{"b":2}]',
           '[{"a":1}]]', '{"a":1}', '[{"a":1}, null]', '[{"a":1}, 2]', '[{"a":1}', "", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "content string")
    found = [r[0] for r in rows.select(is_register(F.col("content"))).collect()]
    assert found == [True] * len(good) + [False] * len(bad)
