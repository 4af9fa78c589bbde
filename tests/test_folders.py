"""Tables with a folder for every sensor: laid out as by Spark's writer, whole and once."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from faultline.plans import lake
from faultline.plans.folders import write_folders


def folders(path: str) -> set[str]:
    return {os.path.dirname(os.path.relpath(file, path)) for file in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_folders_and_rows_are_those_of_sparks_writer(spark, workdir):
    names = ["00012345", "a/b=c", "x%41 ", "é{[^]}", "tab\there", "'quoted'", '"', None]  # made up
    rows = [(name, sensor, f"row {i}") for i, name in enumerate(names) for sensor in (1, 2, None) for _ in range(3)]
    made = spark.createDataFrame(rows, "name STRING, sensor_id INT, text STRING")
    made = made.withColumn("time", F.timestamp_seconds(F.lit(1_650_000_000.25)))
    keys = ["name", "sensor_id"]
    made.repartition(*keys).write.partitionBy(*keys).parquet(f"{workdir}/spark")
    write_folders(made.repartition(3, *keys).sortWithinPartitions(*keys), f"{workdir}/arrow", keys)
    assert folders(f"{workdir}/arrow") == folders(f"{workdir}/spark")
    assert len(glob.glob(f"{workdir}/arrow/*/*/*")) == len(names) * 3
    read = spark.read.schema(made.schema).parquet(f"{workdir}/arrow").select(*made.columns)
    assert sorted(map(str, read.collect())) == sorted(map(str, made.collect()))


def test_published_rows_are_read_with_and_without_folder_names(spark, workdir):
    names = ["007", "~a/b", "", "it's {x}*", None]  # made up
    made = spark.createDataFrame([(name, 5, "x") for name in names for _ in range(2)], "name STRING, sensor_id INT, text STRING")
    lake.publish(made, workdir, ["name", "sensor_id"], ["text"])
    schema, columns = "name STRING, sensor_id INT, text STRING", made.columns
    for inside in (None, {}):
        read = lake.read_published(spark, workdir, schema, columns, inside=inside)
        assert sorted(map(str, read.collect())) == sorted(map(str, made.collect()))
    for name in names:
        own = lake.read_published(spark, workdir, schema, columns, inside={"name": name})
        assert own.collect() == [(name, 5, "x")] * 2 and len(own.inputFiles()) == 1
    assert lake.read_published(spark, workdir, schema, columns, inside={"name": ..., "sensor_id": "5"}).count() == len(names) * 2
    assert lake.read_published(spark, workdir, schema, columns, inside={"name": "none"}).count() == 0
