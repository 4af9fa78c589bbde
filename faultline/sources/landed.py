"""Readers for the landed inputs as they sit in the staging area.

The staging area holds three Parquet tables: ``failure_log`` (one row per log line),
``sensor_map_files`` (one row per CSV file) and ``equipment_files`` (one row per JSON register).
Each reader takes the folder that holds them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FAILURE_LOG = "failure_log"
SENSOR_MAP_FILES = "sensor_map_files"
EQUIPMENT_FILES = "equipment_files"
# Registers that came with new equipment, in the same form.
EQUIPMENT_DELIVERY_FILES = "equipment_delivery_files"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table by name."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, line, landed_at: one row per landed log line."""
    return read_landed(spark, folder, FAILURE_LOG)


def sensor_map_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, content, landed_at: one row per landed sensor-map CSV."""
    return read_landed(spark, folder, SENSOR_MAP_FILES)


def equipment_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, content, landed_at: one row per landed equipment register."""
    return read_landed(spark, folder, EQUIPMENT_FILES)
