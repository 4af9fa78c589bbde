"""Merging newly landed registers and sensor maps into current-state tables.

A record wins over another for the same key when its file landed later (ties: larger file_name) or,
within one file, when it comes later. The winner's ordering keys are kept in the table, so merging files
one at a time in landed order, or all at once, gives the same table, and merging the same files again
changes nothing. Each merge publishes a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.conform import RAW_EQUIPMENT_CTES, RAW_SENSOR_MAP_CTES
from faultline.plans import lake
from faultline.sources.equipment_json import read_equipment_json, typed_equipment_id
from faultline.sources.sensor_csv import read_sensor_map_csv, typed_id


def _current(candidates: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the candidate with the greatest (landed_at, file_name, position)."""
    order = F.struct("landed_at", "file_name", "position", *values)
    best = candidates.groupBy(key).agg(F.max(order).alias("w"))
    return best.select(key, "w.landed_at", "w.file_name", "w.position", *[f"w.{v}" for v in values])


def _merge(spark: SparkSession, new: DataFrame, table_root: str, key: str, values: list[str],
           schema: str) -> DataFrame:
    current = lake.latest_version(spark, table_root)
    if current is not None:
        old = lake.read_table(spark, current.path, schema)
        new = new.unionByName(old)
    merged = _current(new, key, values)
    lake.publish(merged, table_root, partition_by=(), sort_by=(key,))
    return lake.read_published(spark, table_root, schema, [key, *values])


EQUIPMENT_STATE = "equipment_id INT, landed_at TIMESTAMP, file_name STRING, position BIGINT, name STRING, group_name STRING"
SENSOR_STATE = "sensor_id INT, landed_at TIMESTAMP, file_name STRING, position BIGINT, equipment_id INT"


def upsert_equipment(equipment_files: DataFrame, table_root: str) -> DataFrame:
    """Merge the registers in ``equipment_files`` into the equipment table; returns the new state
    (equipment_id, name, group_name). Invalid registers and NULL ids are skipped."""
    records = read_equipment_json(equipment_files)
    typed = records.select(
        typed_equipment_id(F.col("equipment_id"), F.col("id_quoted")).alias("equipment_id"),
        "landed_at", "file_name", F.col("position").cast("bigint").alias("position"), "name", "group_name",
    ).where(F.col("equipment_id").isNotNull())
    return _merge(equipment_files.sparkSession, typed, table_root, "equipment_id", ["name", "group_name"],
                  EQUIPMENT_STATE)


def current_sensor_map(sensor_map_files: DataFrame, table_root: str) -> DataFrame:
    """Merge the maps in ``sensor_map_files`` into the mapping table; returns the new state
    (sensor_id, equipment_id). Rows with either id NULL are skipped."""
    rows = read_sensor_map_csv(sensor_map_files)
    typed = rows.select(
        typed_id(F.col("sensor_field")).alias("sensor_id"),
        "landed_at", "file_name", F.col("line_number").cast("bigint").alias("position"),
        typed_id(F.col("equipment_field")).alias("equipment_id"),
    ).where(F.col("sensor_id").isNotNull() & F.col("equipment_id").isNotNull())
    return _merge(sensor_map_files.sparkSession, typed, table_root, "sensor_id", ["equipment_id"], SENSOR_STATE)


# Reference SQL (DuckDB) for the merged state after all landed files.
UPSERT_EQUIPMENT_SQL = "WITH " + RAW_EQUIPMENT_CTES + """
SELECT equipment_id, name, group_name FROM (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY landed_at DESC, file_name DESC, position DESC) AS r
    FROM raw_equipment WHERE equipment_id IS NOT NULL
) WHERE r = 1"""

CURRENT_SENSOR_MAP_SQL = "WITH " + RAW_SENSOR_MAP_CTES + """
SELECT sensor_id, equipment_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS r
    FROM raw_sensor_map WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL
) WHERE r = 1"""
