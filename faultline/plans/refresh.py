"""The full lake refresh and the SQL analysis of the published fact.

``full_refresh`` runs the three ingests, reads the raw tables back, publishes the fact, registers
it as the ``equipment_failures`` view and writes the four answers. Every write replaces its table
(or adds a fact version), so running it again after a stop gives the same tables and answers.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import fact, questions
from faultline.plans import ingest, lake
from faultline.schemas import FACT_COLUMNS, RAW_EQUIPMENT, RAW_LOG, RAW_SENSOR_MAP
from faultline.sources import files

VIEW = "equipment_failures"
COUNTS_VIEW = "failure_counts"
COUNTS = "equipment_group_name STRING, equipment_name STRING, sensor_id INT, failures BIGINT"

# The failure questions in Spark SQL. The fact is counted once; all answers read the stored counts.
COUNTS_SQL = f"SELECT equipment_group_name, equipment_name, sensor_id, COUNT(*) AS failures FROM {VIEW} GROUP BY ALL"
ANSWERS_SQL = {
    "total_failures": f"SELECT COALESCE(SUM(failures), 0) AS total_failures FROM {COUNTS_VIEW}",
    "top_equipment": f"""
SELECT equipment_name, SUM(failures) AS failures FROM {COUNTS_VIEW}
GROUP BY ALL ORDER BY failures DESC, equipment_name NULLS LAST LIMIT 1""",
    # STRUCT makes a missing name count as one equipment.
    "average_failures_by_group": f"""
SELECT equipment_group_name, SUM(failures) / COUNT(DISTINCT STRUCT(equipment_name)) AS average_failures
FROM {COUNTS_VIEW} GROUP BY ALL ORDER BY average_failures, equipment_group_name NULLS LAST""",
    # A sensor's rank is 1 plus the number of sensors with more failures.
    "sensor_ranking": f"""
SELECT *, 1 + COUNT(*) OVER (PARTITION BY equipment_group_name, equipment_name ORDER BY failures DESC
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rank
FROM {COUNTS_VIEW}""",
}


@dataclass(frozen=True)
class LakeLayout:
    """Where each table of one lake lives."""

    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def raw_log(self) -> str:
        return self.path("raw", "equipment_failure_sensors")

    @property
    def raw_sensor_map(self) -> str:
        return self.path("raw", "equipment_sensors")

    @property
    def raw_equipment(self) -> str:
        return self.path("raw", "equipment")

    @property
    def rejected_equipment_files(self) -> str:
        return self.path("raw", "rejected_equipment_files")

    @property
    def fact(self) -> str:
        return self.path("prepared", "failure_log_table")

    def answer(self, name: str) -> str:
        return self.path("analysis", name)


def register_fact(fact_df: DataFrame, name: str = VIEW) -> None:
    """Make the fact queryable by name in SQL."""
    fact_df.createOrReplaceTempView(name)


def store_counts(fact_df: DataFrame, path: str) -> DataFrame:
    """Register the fact, count it per group, name and sensor, and store and register the counts."""
    register_fact(fact_df)
    spark = fact_df.sparkSession
    lake.write_table(spark.sql(COUNTS_SQL), path)
    counts = lake.read_table(spark, path, COUNTS)
    counts.createOrReplaceTempView(COUNTS_VIEW)
    return counts


def failure_log_analysis(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Load the published fact of a lake, register it as a view and answer the four questions in SQL.

    Returns all answers in one long table: question, equipment_group_name, equipment_name,
    sensor_id, value (the count or average) and rank (sensor ranking only).
    """
    store_counts(lake.read_published(spark, layout.fact), layout.answer(COUNTS_VIEW))
    columns = {"equipment_group_name": "string", "equipment_name": "string", "sensor_id": "int", "rank": "int"}
    result = None
    for question, sql in ANSWERS_SQL.items():
        answer = spark.sql(sql)
        value = next(c for c in answer.columns if c not in columns)
        own = {c: (F.col(c) if c in answer.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()}
        rank = own.pop("rank")
        answer = answer.select(F.lit(question).alias("question"), *own.values(), F.col(value).cast("double").alias("value"), rank)
        result = answer if result is None else result.unionByName(answer)
    return result


# The refresh publishes one folder per equipment group, with rows sorted by equipment name,
# sensor and time inside the files: readers still skip groups by folder and names by Parquet
# statistics, and the number of files does not grow with the number of sensors. Where statistics can't tell
# whether a row group holds a sensor, its Bloom filter can.
REFRESH_FACT_PARTITIONS = ("equipment_group_name",)
REFRESH_FACT_ORDER = ("equipment_name", "sensor_id", "timestamp")
FIND_SENSORS = {
    "parquet.bloom.filter.enabled#sensor_id": "true",
    "parquet.bloom.filter.expected.ndv#sensor_id": "100000",
}


def full_refresh(spark: SparkSession, failure_log: DataFrame, sensor_map_files: DataFrame,
                 equipment_files: DataFrame, lake_root: str, at: dt.datetime | None = None,
                 fact_partitions: tuple[str, ...] = REFRESH_FACT_PARTITIONS) -> DataFrame:
    """Landed inputs -> raw tables -> published fact -> stored counts -> four written answers.

    Returns the published fact as read back. ``fact_partitions`` may name the three-level
    layout (group, name, sensor) for readers that prune by equipment or sensor folder.
    """
    layout = LakeLayout(lake_root)
    # The three ingests are independent; the fact build starts only after all three committed.
    ingest.ingest_equipment(equipment_files, layout.raw_equipment, layout.rejected_equipment_files, at=at)
    ingest.ingest_sensor_map(sensor_map_files, layout.raw_sensor_map, at=at)
    ingest.ingest_failure_log(failure_log, layout.raw_log, at=at)

    raw_log = lake.read_table(spark, layout.raw_log, RAW_LOG)
    raw_map = lake.read_table(spark, layout.raw_sensor_map, RAW_SENSOR_MAP)
    raw_equipment = lake.read_table(spark, layout.raw_equipment, RAW_EQUIPMENT)
    hot = fact.hot_sensors(raw_log)
    order = tuple(c for c in REFRESH_FACT_ORDER if c not in fact_partitions)
    ingest.publish_fact(raw_log, raw_map, raw_equipment, layout.fact, fact_partitions, hot=hot, sort_by=order,
                        options=FIND_SENSORS)

    published = lake.read_published(spark, layout.fact)
    counts = store_counts(published, layout.answer(COUNTS_VIEW))
    answers = {
        "total_failures": questions.total_failures(counts),
        "top_equipment": questions.top_equipment(counts),
        "average_failures_by_group": questions.average_failures_by_group(counts),
        "sensor_ranking": questions.sensor_ranking(counts),
    }
    for name, answer in answers.items():
        lake.write_table(answer.coalesce(1) if name != "sensor_ranking" else answer, layout.answer(name))
    return published.select(*FACT_COLUMNS)


def refresh_from_files(spark: SparkSession, logs: str, sensor_maps: str, registers: str, lake_root: str,
                       at: dt.datetime | None = None) -> DataFrame:
    """:func:`full_refresh` from source files: text logs, CSV sensor maps and JSON equipment registers.

    Each path is a file, a glob or a folder. Rejected registers are listed with their paths below ``registers``.
    """
    return full_refresh(
        spark, files.log_lines(spark, logs), files.landed_text_files(spark, sensor_maps),
        files.landed_text_files(spark, registers, under=registers), lake_root, at=at,
    )


def compare_versions(spark: SparkSession, fact_root: str, before: int, after: int | None = None) -> DataFrame:
    """How each equipment's failures changed between two published versions of the fact (by default, to the newest).

    Only the two versions are read.
    """
    return questions.failure_changes(
        lake.read_published(spark, fact_root, version=before), lake.read_published(spark, fact_root, version=after)
    )


def sensor_failure_history(spark: SparkSession, fact_root: str, sensor_id: int | None = None) -> DataFrame:
    """Every published failure of one sensor by time, NULL times last; by default, of the greatest id with equipment.

    Row groups that can't hold the sensor are skipped by their statistics and Bloom filters.
    """
    published = lake.read_published(spark, fact_root)
    if sensor_id is None:
        sensor_id = published.where("equipment_name IS NOT NULL").agg(F.max("sensor_id")).first()[0]
    found = published.where(F.col("sensor_id") == F.lit(sensor_id)).orderBy(F.asc_nulls_last("timestamp"))
    return found.select("sensor_id", "equipment_group_name", "equipment_name", "timestamp", "level")
