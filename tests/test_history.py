"""Equipment of sensors over time: only changes are kept, and each line takes the last one before it."""

from __future__ import annotations

import datetime as dt

from faultline.operators import history


def _day(n: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)


def test_unchanged_landings_add_nothing_and_changes_take_effect_in_time(spark):
    # Made-up maps and registers: the same content lands a thousand times, with one change in each.
    schema = "file_name STRING, content STRING, landed_at TIMESTAMP"
    maps = [(f"m{i:04d}", f"sensor_id,equipment_id\n1,{10 if i < 500 else 20}\n2,10\n", _day(i)) for i in range(1000)]
    register = '[{{"equipment_id": 10, "name": "{}", "group_name": "G"}}, {{"equipment_id": 20}}]'
    registers = [(f"r{i:04d}", register.format("A" if i < 700 else "B"), _day(i)) for i in range(1000)]
    known = history.sensor_history(spark.createDataFrame(maps, schema), spark.createDataFrame(registers, schema))
    rows = sorted(((r["sensor_id"], r["since"], r["equipment_id"], r["equipment_name"]) for r in known.collect()), key=repr)
    assert rows == sorted([
        (1, None, 10, "A"), (1, _day(500), 20, None), (2, None, 10, "A"), (2, _day(700), 10, "B"),
    ], key=repr)

    moments = [(1, _day(-5), 10), (1, _day(499), 10), (1, _day(500), 20), (1, _day(2000), 20), (2, _day(700), 10), (3, _day(1), None), (None, _day(1), None)]
    lines = spark.createDataFrame([m[:2] for m in moments], "sensor_id INT, moment TIMESTAMP")
    for hot in ([], [1]):
        found = history.at_moment(lines, "moment", known, hot)
        assert sorted(((r["sensor_id"], r["moment"], r["equipment_id"]) for r in found.collect()), key=repr) == sorted(moments, key=repr)
