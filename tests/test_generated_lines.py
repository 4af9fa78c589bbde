"""Spark parsing agrees with the DuckDB statement on many generated dirty lines.

The lines are made up for this test: well-formed lines with every field varied, plus junk,
truncations, carriage returns, NUL bytes, non-ASCII text and long hex tails.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from faultline.operators import conform
from tests.compare import assert_same

T = "\t"

TIMES = [
    "2022-03-01 08:00:00", "2022-3-1 8:0:0", "2022/03/04", "2022/03/4", "2022/3/04", "2022/03/04 05:06:07",
    "2022-02-30 00:00:00", "2022-02-28 23:59:59.123456", "2022-02-28 23:59:59.1234567", "2023-12-31",
    "2022-01-01 24:00:00", "2022-01-01 00:60:00", "2022-01-01 00:00:60", "", "x", "2022-01-01T00:00:00",
    "12022-01-01 00:00:00", "2022-01-01 00:00:00 05:06:07",
]
LEVELS = ["ERROR", "error", "WARNING", "CRITICAL", "INFO", "", "ERR OR", "ÉRROR", "E_1"]
SENSORS = ["10", "0007", "2147483647", "2147483648", "99999999999999", "", "x", "1 2"]
READINGS = ["71.5", "-3.25", "err", "NaN", "", "1.2.3", "71e1", "+5", ".5", "-", "5.", "-.", "0"]
JUNK = ["", "   ", "not a log line", "\tat com.example.Pump.run(Pump.java:42)", "[2022-01-01 00:00:00]",
        "temperature\t5 vibration\t", "\x00\x00", "ñandú ☃ 温度", "sensor[12]", "]\tERROR\t"]


def make_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(JUNK)
    label_t = "Temperature" if rng.random() < 0.05 else "temperature"
    colon = "" if rng.random() < 0.1 else ":"
    line = (f"[{rng.choice(TIMES)}]{T}{rng.choice(LEVELS)}{T}sensor[{rng.choice(SENSORS)}]{colon}{T}"
            f"({label_t}{T}{rng.choice(READINGS)}, vibration{T}{rng.choice(READINGS)})")
    if rng.random() < 0.05:
        line += f"{T}dump=" + "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(10, 3000)))
    if rng.random() < 0.1:
        line = line[: rng.randint(0, len(line))]
    if rng.random() < 0.1:
        line += "\r"
    return line


@pytest.fixture(scope="module")
def generated_folder(spark, tmp_path_factory):
    rng = random.Random(7)
    landed = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("landing/generated.txt.gz", i + 1, make_line(rng), landed) for i in range(3000)]
    folder = str(tmp_path_factory.mktemp("generated"))
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")
    df.coalesce(1).write.parquet(os.path.join(folder, "failure_log.parquet"))
    empty = spark.createDataFrame([], "file_name STRING, content STRING, landed_at TIMESTAMP")
    for name in ("sensor_map_files", "equipment_files"):
        empty.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_fields_agree(spark, generated_folder):
    landed = spark.read.parquet(os.path.join(generated_folder, "failure_log.parquet"))
    assert_same(conform.log_fields(landed), generated_folder, conform.EXTRACT_LOG_FIELDS_SQL)


def test_typed_rows_agree(spark, generated_folder):
    landed = spark.read.parquet(os.path.join(generated_folder, "failure_log.parquet"))
    raw = conform.raw_log(landed)
    assert raw.count() == landed.count()
    assert_same(raw.drop("ts_load"), generated_folder, conform.RAW_LOG_SQL)


VALUES = ["12", "0012", '"12"', " 12 ", '" 12 "', "", "n/a", "NULL", "#REF!", "12O7", "3.0", "+7", "-7",
          "2147483648", '""', '"', "１２"]


def make_csv(rng: random.Random) -> str:
    columns = rng.choice([["equipment_id", "sensor_id"], ["sensor_id", "equipment_id"],
                          ["equipment_id", "sensor_id", "installed_on"], [" sensor_id", '"equipment_id"']])
    end = "\r\n" if rng.random() < 0.5 else "\n"
    lines = [",".join(columns)]
    for _ in range(rng.randint(0, 30)):
        roll = rng.random()
        if roll < 0.05:
            lines.append(",".join(c.strip().strip('"') for c in columns))
        elif roll < 0.1:
            lines.append(rng.choice(["", "  ", "\t"]))
        else:
            lines.append(",".join(rng.choice(VALUES) for _ in columns[: rng.randint(1, len(columns))]))
    text = end.join(lines) + (end if rng.random() < 0.5 else "")
    return ("\ufeff" + text) if rng.random() < 0.2 else text


def test_csv_rows_agree(spark, tmp_path):
    from faultline.sources import sensor_csv

    rng = random.Random(11)
    landed = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    files = [(f"landing/map_{i}.csv", make_csv(rng), landed) for i in range(60)]
    folder = str(tmp_path)
    df = spark.createDataFrame(files, "file_name STRING, content STRING, landed_at TIMESTAMP")
    df.write.parquet(os.path.join(folder, "sensor_map_files.parquet"))
    df.limit(0).write.parquet(os.path.join(folder, "equipment_files.parquet"))
    spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP").write.parquet(
        os.path.join(folder, "failure_log.parquet"))
    rows = sensor_csv.read_sensor_map_csv(df).select("file_name", "line_number", "equipment_id", "sensor_id")
    assert_same(rows, folder, conform.READ_SENSOR_MAP_CSV_SQL)
    typed = conform.raw_sensor_map(df).select("equipment_id", "sensor_id")
    assert_same(typed, folder, conform.RAW_SENSOR_MAP_SQL)


IDS = ['1', '"2"', '" 3 "', '-4', '5.0', '"6a"', '99999999999', 'null', None, '"0007"', '1e3']
NAMES = ['"AB12CD34"', '"00012345"', '"ab12cd34 "', '12345678', '1.5', 'null', None, '"Sjøvik"', '""']


def make_register(rng: random.Random) -> str:
    objects = []
    for _ in range(rng.randint(0, 8)):
        fields = []
        for key, choices in (("equipment_id", IDS), ("name", NAMES), ("group_name", NAMES)):
            value = rng.choice(choices)
            if value is not None:
                fields.append(f'"{key}": {value}')
        if rng.random() < 0.2:
            fields.append('"manufacturer": "Kessler & Söhne"')
        objects.append("{" + ", ".join(fields) + "}")
    text = "[\n  " + ",\n  ".join(objects) + "\n]"
    roll = rng.random()
    if roll < 0.1:
        text = text[: rng.randint(1, max(1, len(text) - 1))]
    elif roll < 0.15:
        text = text.replace("[", "[1, ", 1) if objects else text
    elif roll < 0.2:
        text = text + " trailing"
    return text
