"""Schemas of the landed inputs, the raw tables and the failure fact, as Spark DDL strings."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Landed inputs: one row per log line, one row per CSV file, one row per JSON register file.
FAILURE_LOG = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"
SENSOR_MAP_FILES = "file_name STRING, content STRING, landed_at TIMESTAMP"
EQUIPMENT_FILES = "file_name STRING, content STRING, landed_at TIMESTAMP"

# Raw layer.
RAW_LOG = (
    "timestamp TIMESTAMP, level STRING, sensor_id INT, temperature DOUBLE, vibration DOUBLE, "
    "year INT, month INT, day INT, ts_load TIMESTAMP"
)
RAW_SENSOR_MAP = "equipment_id INT, sensor_id INT, ts_load TIMESTAMP"
RAW_EQUIPMENT = "equipment_id INT, name STRING, group_name STRING, ts_load TIMESTAMP"

# Prepared layer: one row per log line and matching map and register rows.
FAILURE_FACT = (
    "sensor_id INT, equipment_name STRING, equipment_group_name STRING, timestamp TIMESTAMP, level STRING"
)

RAW_LOG_COLUMNS = [
    "timestamp", "level", "sensor_id", "temperature", "vibration", "year", "month", "day", "ts_load",
]
FACT_COLUMNS = ["sensor_id", "equipment_name", "equipment_group_name", "timestamp", "level"]
DATE_PARTITIONS = ["year", "month", "day"]
FACT_PARTITIONS = ["equipment_group_name", "equipment_name", "sensor_id"]


def struct(ddl: str) -> StructType:
    """Parse a DDL string into a StructType."""
    return StructType.fromDDL(ddl)
