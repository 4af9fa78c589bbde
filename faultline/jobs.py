"""Job entry points over a landed folder.

Each function takes a SparkSession and the folder holding the landed tables ``failure_log``,
``sensor_map_files`` and ``equipment_files``, and returns a lazy DataFrame with the job's result.
Jobs that must write (ingests, publishes, streams) write below the session's checkpoint folder
and return the table read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import (
    conform,
    dimensions,
    fact,
    history,
    models,
    quality,
    questions,
    readings,
    sensors,
    sketches,
    timeseries,
)
from faultline.plans import incremental, ingest, lake, maintained, refresh
from faultline.schemas import RAW_EQUIPMENT, RAW_LOG, RAW_SENSOR_MAP
from faultline.session import scratch_dir
from faultline.sources import equipment_json, landed, sensor_csv


@dataclass
class Landed:
    """The landed tables of one folder and the raw tables parsed from them (all lazy)."""

    spark: SparkSession
    folder: str
    at: dt.datetime | None = None

    @cached_property
    def failure_log(self) -> DataFrame:
        return landed.failure_log(self.spark, self.folder)

    @cached_property
    def sensor_map_files(self) -> DataFrame:
        return landed.sensor_map_files(self.spark, self.folder)

    @cached_property
    def equipment_files(self) -> DataFrame:
        return landed.equipment_files(self.spark, self.folder)

    @cached_property
    def log(self) -> DataFrame:
        return conform.raw_log(self.failure_log, at=self.at)

    @cached_property
    def sensor_map(self) -> DataFrame:
        return conform.raw_sensor_map(self.sensor_map_files, at=self.at)

    @cached_property
    def equipment(self) -> DataFrame:
        return conform.raw_equipment(self.equipment_files, at=self.at)

    def counts(self, *keys: str, log: DataFrame | None = None) -> DataFrame:
        """Fact rows counted per (group, name, sensor, *keys), aggregated before the join."""
        return fact.fact_counts(self.log if log is None else log, self.sensor_map, self.equipment, keys)

    def hot_sensors(self) -> list[int]:
        """Sensors writing a large share of all lines."""
        return fact.hot_sensors(self.log)


# Parsing steps -------------------------------------------------------------------------------


def normalize_slash_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with slash dates rewritten as dash dates at midnight."""
    return conform.normalized_lines(Landed(spark, folder).failure_log)


def extract_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The five raw text fields of every log line."""
    return conform.log_fields(Landed(spark, folder).failure_log)


def read_sensor_map_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Untyped sensor-map rows bound by header name."""
    rows = sensor_csv.read_sensor_map_csv(Landed(spark, folder).sensor_map_files)
    return rows.select("file_name", "line_number", "equipment_id", "sensor_id")


def sensor_map_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-map rows whose ids do not read as integers."""
    return sensor_csv.rows_with_unreadable_ids(sensor_csv.read_sensor_map_csv(Landed(spark, folder).sensor_map_files))


def read_equipment_json(spark: SparkSession, folder: str) -> DataFrame:
    """Untyped register records of every valid register."""
    rows = equipment_json.read_equipment_json(Landed(spark, folder).equipment_files)
    return rows.select("file_name", "position", "equipment_id", "name", "group_name")


def equipment_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Registers that are not one JSON array of objects."""
    return equipment_json.rejected_registers(Landed(spark, folder).equipment_files)


# Joins -----------------------------------------------------------------------------------------


def attach_sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log rows with the equipment id of each matching map row."""
    src = Landed(spark, folder)
    return fact.attach_sensor_map(src.log, src.sensor_map, hot=src.hot_sensors())


def enriched_log_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that keep the readings."""
    src = Landed(spark, folder)
    return fact.enriched_readings(src.log, src.sensor_map, src.equipment, hot=src.hot_sensors())


def failure_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The failure fact, computed (not published)."""
    src = Landed(spark, folder)
    return fact.build_fact(src.log, src.sensor_map, src.equipment, hot=src.hot_sensors())


def build_point_in_time_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every failure line once, with the equipment its sensor belonged to when it failed."""
    src = Landed(spark, folder)
    return history.point_in_time_fact(src.failure_log, src.sensor_map_files, src.equipment_files)


# The failure questions -------------------------------------------------------------------------


def total_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact rows."""
    return questions.total_failures(Landed(spark, folder).counts())


def top_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """The equipment name with the most failures."""
    return questions.top_equipment(Landed(spark, folder).counts())


def average_failures_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean failures per failing equipment name in each group, ascending."""
    return questions.average_failures_by_group(Landed(spark, folder).counts())


def sensor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors ranked by failures within each equipment of each group."""
    return questions.sensor_ranking(Landed(spark, folder).counts())


def failures_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per equipment name across groups."""
    return questions.failures_by_equipment(Landed(spark, folder).counts())


def failures_by_group_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per equipment name within each group."""
    return questions.failures_by_group_equipment(Landed(spark, folder).counts())


def failures_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per sensor within each equipment and group."""
    return questions.failures_by_sensor(Landed(spark, folder).counts())


def equipment_rank_within_group(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment names ranked by failures within their group."""
    return questions.equipment_rank_within_group(Landed(spark, folder).counts())


def failures_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Failure totals per equipment, per group and overall."""
    return questions.failures_rollup(Landed(spark, folder).counts())


def group_share_of_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's failures and share of all failures."""
    return questions.group_share_of_failures(Landed(spark, folder).counts())


def median_failures_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Median failures per equipment name within each group."""
    return questions.median_failures_by_group(Landed(spark, folder).counts())


def failures_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per group and level as written."""
    return questions.failures_by_level(Landed(spark, folder).counts("level"))


def failure_pivot_group_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per group split into error, warning, critical and other."""
    return questions.failure_pivot_group_by_level(Landed(spark, folder).counts("level"))


def failures_by_sensor_and_level(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per sensor and level within each equipment."""
    return questions.failures_by_sensor_and_level(Landed(spark, folder).counts("level"))


# Failures over time ----------------------------------------------------------------------------


def _timed_counts(src: Landed, *keys: str) -> DataFrame:
    return src.counts(*keys, log=timeseries.with_time_keys(conform.computed_once(src.log, "sensor_id", "timestamp")))


def daily_failures_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per equipment per UTC day."""
    return timeseries.daily_failures_by_equipment(_timed_counts(Landed(spark, folder), "date"))


def monthly_failures_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per group per calendar month."""
    return timeseries.monthly_failures_by_group(_timed_counts(Landed(spark, folder), "year", "month"))


def month_over_month_change_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly failures per group against the previous calendar month."""
    monthly = timeseries.monthly_failures_by_group(_timed_counts(Landed(spark, folder), "year", "month"))
    return timeseries.month_over_month_change_by_group(monthly)


def failures_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per UTC hour of day and their share."""
    return timeseries.failures_by_hour_of_day(_timed_counts(Landed(spark, folder), "hour"))


def cumulative_failures_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of failures per group by UTC day."""
    return timeseries.cumulative_failures_by_group(_timed_counts(Landed(spark, folder), "date"))


def rolling_7day_failures_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Each equipment's failures over the seven days ending on each day it failed."""
    daily = timeseries.daily_failures_by_equipment(_timed_counts(Landed(spark, folder), "date"))
    return timeseries.rolling_7day_failures_by_equipment(daily)


DEFAULT_RANGE = (dt.date(2023, 3, 1), dt.date(2023, 3, 31))


def failures_in_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per sensor of each equipment in March 2023 (inclusive UTC dates).

    The log is ingested into its date-partitioned raw table first; the range then prunes the
    partitions, so only the dates in range are read.
    """
    src = Landed(spark, folder)
    raw_dir = scratch_dir(spark, "raw-log")
    ingest.ingest_failure_log(src.failure_log, raw_dir)
    raw = lake.read_table(spark, raw_dir, RAW_LOG)
    in_range = timeseries.in_date_range(raw, *DEFAULT_RANGE)
    return questions.failures_by_sensor(fact.fact_counts(in_range, src.sensor_map, src.equipment))


def equipment_failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every failure of the top equipment, in time order, read from the published fact.

    The fact is published in group / name / sensor folders, so only that equipment's
    folders are read.
    """
    src = Landed(spark, folder)
    root = scratch_dir(spark, "prepared-fact")
    ingest.publish_fact(src.log, src.sensor_map, src.equipment, root, hot=src.hot_sensors())
    top = questions.top_equipment(fact.counts_of_fact(lake.read_published(spark, root, inside={}))).collect()
    name = top[0]["equipment_name"] if top else None
    own = lake.read_published(spark, root, inside={"equipment_group_name": ..., "equipment_name": name})
    return timeseries.failure_history(own, name)


# Per-sensor reports ----------------------------------------------------------------------------


def first_last_failure_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's first and last failure time, lines and levels."""
    return sensors.first_last_failure_by_sensor(Landed(spark, folder).log)


def latest_reading_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's latest failure line with its readings."""
    parsed = conform.parse_log(Landed(spark, folder).failure_log, keep=("file_name", "line_no"))
    return sensors.latest_reading_by_sensor(parsed)


def top_k_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sensors with the most failure lines."""
    return sensors.top_k_sensors(Landed(spark, folder).log, k=10)


def mean_gap_between_failures_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest time between consecutive failure lines of each sensor."""
    return sensors.mean_gap_between_failures_by_sensor(Landed(spark, folder).log)


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's failure lines grouped into episodes split by 30-minute quiet gaps."""
    return sensors.failure_episodes(Landed(spark, folder).log)


def sensor_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive UTC days with failures per sensor."""
    return sensors.sensor_failure_streaks(Landed(spark, folder).log)


def unmapped_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that write failure lines but that no map lists."""
    src = Landed(spark, folder)
    return sensors.unmapped_sensors(src.log, src.sensor_map)


# Data quality ----------------------------------------------------------------------------------


def log_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed log file: lines, blanks, parse failures and time range."""
    return quality.log_file_profile(Landed(spark, folder).failure_log)


def repeated_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows landed more than once."""
    return quality.repeated_log_rows(Landed(spark, folder).failure_log)


def duplicate_failure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identical line texts found at several places."""
    return quality.duplicate_failure_lines(Landed(spark, folder).failure_log)


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, lines older than data landed before it."""
    return quality.late_log_lines(Landed(spark, folder).failure_log)


def file_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, the delay between its newest event and its landing."""
    return quality.file_landing_delay(Landed(spark, folder).failure_log)


def reconcile_fact_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, how many of its lines found no equipment or entered the fact more than once."""
    src = Landed(spark, folder)
    return quality.reconcile_fact_with_log(src.failure_log, src.sensor_map, src.equipment)


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a usable time, level or sensor, written to the quarantine table; returns it."""
    dst = scratch_dir(spark, "quarantine")
    ingest.quarantine_log_lines(Landed(spark, folder).failure_log, dst)
    return spark.read.schema("file_name STRING, line_no BIGINT, line STRING, missing STRING").parquet(dst)


# Dimension checks ------------------------------------------------------------------------------


def conflicting_sensor_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors mapped to more than one equipment."""
    return dimensions.conflicting_sensor_mappings(Landed(spark, folder).sensor_map)


def duplicate_equipment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment ids in more than one register record."""
    return dimensions.duplicate_equipment_ids(Landed(spark, folder).equipment)


def equipment_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names used by more than one equipment id."""
    return dimensions.equipment_name_collisions(Landed(spark, folder).equipment)


def unknown_equipment_in_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map equipment ids that no register lists."""
    src = Landed(spark, folder)
    return dimensions.unknown_equipment_in_map(src.sensor_map, src.equipment)


def equipment_without_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment of any register or delivery that no sensor map lists."""
    src = Landed(spark, folder)
    deliveries = landed.read_landed(spark, folder, landed.EQUIPMENT_DELIVERY_FILES)
    registers = conform.raw_equipment(src.equipment_files.unionByName(deliveries))
    return dimensions.equipment_without_sensors(registers, src.sensor_map)


def idle_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Registered equipment with no failure line."""
    src = Landed(spark, folder)
    return dimensions.idle_equipment(src.log, src.sensor_map, src.equipment)


def shared_sensor_equipment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment clusters linked through shared sensors."""
    return dimensions.shared_sensor_equipment_clusters(Landed(spark, folder).sensor_map)


# Lake jobs (they write below the session's checkpoint folder and return what they wrote) ---------


def ingest_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed line into the date-partitioned raw log; returns the raw log."""
    dst = scratch_dir(spark, "raw-log")
    ingest.ingest_failure_log(Landed(spark, folder).failure_log, dst)
    return lake.read_table(spark, dst, RAW_LOG)


def date_partitioned_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed log by year, month and day and read it back."""
    src = Landed(spark, folder)
    dst = scratch_dir(spark, "raw-log-roundtrip")
    ingest.ingest_failure_log(src.failure_log, dst)
    return lake.read_table(spark, dst, RAW_LOG)


def ingest_sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    """Type every landed CSV row into the raw sensor map; returns it."""
    dst = scratch_dir(spark, "raw-sensor-map")
    ingest.ingest_sensor_map(Landed(spark, folder).sensor_map_files, dst)
    return lake.read_table(spark, dst, RAW_SENSOR_MAP)


def ingest_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Type every object of every valid register into the raw equipment table; returns it."""
    dst = scratch_dir(spark, "raw-equipment")
    ingest.ingest_equipment(Landed(spark, folder).equipment_files, dst, dst + "-rejects")
    return lake.read_table(spark, dst, RAW_EQUIPMENT)


def build_failure_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the fact (group / name / sensor folders); returns the published fact."""
    src = Landed(spark, folder)
    root = scratch_dir(spark, "prepared-fact")
    ingest.publish_fact(src.log, src.sensor_map, src.equipment, root, hot=src.hot_sensors())
    return lake.read_published(spark, root, inside={})


def prepared_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact in the three-level layout and read the latest version back."""
    src = Landed(spark, folder)
    root = scratch_dir(spark, "prepared-roundtrip")
    ingest.publish_fact(src.log, src.sensor_map, src.equipment, root, hot=src.hot_sensors())
    return lake.read_published(spark, root, inside={})


def preview_fact(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few fact rows for a quick look (any rows)."""
    src = Landed(spark, folder)
    return fact.build_fact(src.log, src.sensor_map, src.equipment).limit(n)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Three ingests, the fact publish and the four written answers; returns the published fact."""
    src = Landed(spark, folder)
    root = scratch_dir(spark, "lake")
    return refresh.full_refresh(spark, src.failure_log, src.sensor_map_files, src.equipment_files, root)


def failure_log_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the lake, then answer the four questions in SQL over the published fact's view."""
    src = Landed(spark, folder)
    root = scratch_dir(spark, "lake")
    refresh.full_refresh(spark, src.failure_log, src.sensor_map_files, src.equipment_files, root)
    return refresh.failure_log_analysis(spark, refresh.LakeLayout(root))


def ingest_new_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files in two incremental runs (oldest half first, then the rest)."""
    src = Landed(spark, folder)
    root = scratch_dir(spark, "raw-log-incremental")
    files = src.failure_log.select("file_name").distinct().count()
    maintained.ingest_new_log_files(src.failure_log, root, max_files=max(1, files // 2))
    maintained.ingest_new_log_files(src.failure_log, root)
    maintained.ingest_new_log_files(src.failure_log, root)  # nothing left: a no-op
    return maintained.read_log(spark, root)


def refresh_fact_incrementally(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Take all landed logs, maps and registers into a lake in ``batches`` batches; returns its fact."""
    src = Landed(spark, folder)
    landed_files = (src.failure_log, src.sensor_map_files, src.equipment_files)
    files_per_batch = -(-sum(table.select("file_name").distinct().count() for table in landed_files) // batches) or 1
    root = scratch_dir(spark, "maintained-lake")
    while maintained.refresh_fact(src.failure_log, src.sensor_map_files, src.equipment_files, root, files_per_batch):
        pass
    return maintained.read_fact(spark, root)


def upsert_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed register into an empty equipment table; returns the current records."""
    root = scratch_dir(spark, "equipment-current")
    return incremental.upsert_equipment(Landed(spark, folder).equipment_files, root)


def current_sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed sensor map into an empty mapping table; returns the current mapping."""
    root = scratch_dir(spark, "sensor-map-current")
    return incremental.current_sensor_map(Landed(spark, folder).sensor_map_files, root)


# Approximate answers and samples -----------------------------------------------------------------


def approx_distinct_sensors_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors and exact failures per group."""
    return sketches.approx_distinct_sensors_by_group(Landed(spark, folder).counts())


def approx_reading_quantiles_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile temperature per equipment (nearest rank)."""
    src = Landed(spark, folder)
    return sketches.reading_quantiles_by_equipment(src.log, src.sensor_map, src.equipment)


def approx_top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors writing at least 1% of all lines, from one bounded-memory pass."""
    return sketches.approx_top_sensors(Landed(spark, folder).log)


def sample_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of landed log rows."""
    return sketches.sample_rows(landed.failure_log(spark, folder), fraction=0.01, seed=42, by=sketches.ROW_PLACE)


# Readings --------------------------------------------------------------------------------------


def reading_stats_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and vibration summaries per equipment."""
    src = Landed(spark, folder)
    return readings.reading_stats_by_equipment(src.log, src.sensor_map, src.equipment)


def top_temperature_readings_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The three hottest readings of each group, ties included."""
    src = Landed(spark, folder)
    return readings.top_temperature_readings(src.log, src.sensor_map, src.equipment)


def co_failing_equipment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment pairs of one group failing in the same minute at least twice."""
    src = Landed(spark, folder)
    return readings.co_failing_equipment_pairs(src.log, src.sensor_map, src.equipment)


# Models ----------------------------------------------------------------------------------------


def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each reading is for its equipment."""
    src = Landed(spark, folder)
    return models.reading_anomaly_scores_from_log(src.log, src.sensor_map, src.equipment, hot=src.hot_sensors())


def reading_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Typical failure modes (reading clusters) per group."""
    src = Landed(spark, folder)
    return models.reading_clusters_from_log(src.log, src.sensor_map, src.equipment)


def failure_forecast_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day daily failure forecast per equipment."""
    daily = timeseries.daily_failures_by_equipment(_timed_counts(Landed(spark, folder), "date"))
    return models.failure_forecast_by_equipment(daily)
