"""Landed files on storage: lines end at line feeds only, and numbers hold across splits."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from faultline.operators import conform
from faultline.plans import lake, refresh
from faultline.sources import files
from faultline.sources.equipment_json import read_equipment_json


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if path.endswith(".gz") else open)(path, "wb") as file:
        file.write(text.encode())


# Made-up log texts with carriage returns, NUL characters, blank lines and a missing last line feed.
LOGS = {
    "2022/a b+c.txt.gz": "one\r\n\n\x00two\rthree\n \n",
    "2022/03/d.txt": "é\n" * 5000 + "last",
    "empty.txt": "",
    "e.txt": "\n\n",
}


def _lines(text: str) -> list[str]:
    return text.split("\n")[:-1] if text.endswith("\n") or not text else text.split("\n")


def test_only_line_feeds_end_lines_and_numbers_hold_across_splits(spark, workdir):
    root = os.path.join(workdir, "landing")
    for name, text in LOGS.items():
        _write(os.path.join(root, name), text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        numbered = files.numbered_log_lines(spark, root, under=root)
        assert numbered.select(F.spark_partition_id()).distinct().count() > 5
        found = sorted((r["file_name"], r["line_no"], r["line"]) for r in numbered.collect())
        plain = sorted((r["file_name"], r["line"]) for r in files.log_lines(spark, root, under=root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = sorted((name, i, line) for name, text in LOGS.items() for i, line in enumerate(_lines(text), 1))
    assert found == expected
    assert plain == sorted((name, line) for name, _, line in expected)


def test_register_numbers_stay_as_written(spark):
    content = r"""[{"equipment_id": 7, "name": 1.50, "group_name": 1e3, "size": [1, -2.0]},
        {"equipment_id": "8", "name": "a \"5\" 6, -7", "group_name": -0.10}, {"equipment_id": 12345678901234567890}]"""
    many = "[" + ",".join('{"name": "no number \\\\"}' for _ in range(30_000)) + "]"
    registers = spark.createDataFrame([("a", content), ("b", many)], "file_name string, content string")
    records = read_equipment_json(registers.withColumn("landed_at", F.current_timestamp()))
    found = [tuple(r)[1:6] for r in records.where("file_name = 'a'").orderBy("position").collect()]
    assert found == [
        (0, "7", False, "1.50", "1e3"), (1, "8", True, 'a "5" 6, -7', "-0.10"), (2, "12345678901234567890", False, None, None),
    ]
    assert records.where("file_name = 'b'").agg(F.count("name")).first()[0] == 30_000
    typed = conform.type_equipment(records.where("file_name = 'a'")).orderBy("equipment_id").collect()
    assert [r["equipment_id"] for r in typed] == [None, 7, 8]


def test_refresh_starts_from_files(spark, workdir):
    path = {name: os.path.join(workdir, name) for name in ("logs", "maps", "registers", "lake")}
    line = "[2022-03-01 08:00:0{}]\tERROR\tsensor[{}]:\t(temperature\t71.5, vibration\t-3.25)"
    _write(path["logs"] + "/2022/03/01/a.txt.gz", line.format(1, 10) + "\r\n" + line.format(2, 11) + "\nbroken\rline\n")
    _write(path["logs"] + "/2022/03/02/b.txt.gz", line.format(3, 10) + "\n")
    _write(path["maps"] + "/m.csv", "\ufeffsensor_id,equipment_id\r\n10,1\r\n")
    _write(path["registers"] + "/x/good.json", '[{"equipment_id": 1, "name": 1.50, "group_name": "G"}]')
    _write(path["registers"] + "/x/cut.json", '[{"equipment_id": 1, "name"')
    fact = refresh.refresh_from_files(spark, path["logs"], path["maps"], path["registers"], path["lake"])
    found = sorted(((r["sensor_id"], r["equipment_name"], r["level"]) for r in fact.collect()), key=repr)
    assert found == [(10, "1.50", "ERROR"), (10, "1.50", "ERROR"), (11, None, "ERROR"), (None, None, "")]
    layout = refresh.LakeLayout(path["lake"])
    rejected = spark.read.parquet(layout.rejected_equipment_files)
    assert [r["file_name"] for r in rejected.collect()] == ["x/cut.json"]
    top = lake.read_table(spark, layout.answer("top_equipment"), "equipment_name STRING, failures BIGINT").collect()
    assert [tuple(r) for r in top] == [("1.50", 2)]
