"""Per-sensor reports over the raw log: activity span, latest line, top writers, gaps, episodes
and streaks.

One sensor can write a large share of all lines, so no report sends a sensor's lines to one task.
Plain aggregates rely on partial aggregation. Reports that need lines in time order (gaps and
episodes) first work inside (sensor, hour) buckets, which spread a hot sensor over many tasks, and
then combine one summary row per bucket; a sensor has at most one bucket per hour of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.timeparts import MICROS_PER_SECOND, utc_date
from faultline.operators.conform import RAW_LOG_CTES, computed_once, dealt

BUCKET_SECONDS = 3600
EPISODE_GAP_SECONDS = 1800


def first_last_failure_by_sensor(log: DataFrame) -> DataFrame:
    """sensor_id, lines, first_time, last_time, levels (distinct non-empty, ascending)."""
    return log.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sort_array(F.collect_set(F.when(F.col("level") != "", F.col("level")))).alias("levels"),
    )


def latest_reading_by_sensor(parsed: DataFrame) -> DataFrame:
    """Each sensor's latest timed line; ties go to the smallest file_name, then line_no.

    ``parsed`` is the raw log with ``file_name`` and ``line_no`` kept. One aggregate per sensor:
    the minimum of (-time, file_name, line_no, ...) is the wanted line, and partial aggregation
    keeps one candidate per sensor and task before the shuffle.
    """
    columns = ("sensor_id", "timestamp", "level", "temperature", "vibration", "file_name", "line_no")
    timed = computed_once(parsed, *columns).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    best = F.min(
        F.struct(
            (-F.unix_micros("timestamp")).alias("k"),
            "file_name",
            "line_no",
            "timestamp",
            "level",
            "temperature",
            "vibration",
        )
    ).alias("best")
    picked = timed.groupBy("sensor_id").agg(best)
    return picked.select(
        "sensor_id",
        "best.timestamp",
        "best.level",
        "best.temperature",
        "best.vibration",
        "best.file_name",
        "best.line_no",
    )


def top_k_sensors(log: DataFrame, k: int = 10) -> DataFrame:
    """position, sensor_id, lines: the ``k`` sensors with most lines, ties by smaller id."""
    counts = log.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("sensor_id")).limit(k)
    order = Window.orderBy(F.desc("lines"), F.asc("sensor_id"))  # over at most k rows
    return top.select(F.row_number().over(order).cast("int").alias("position"), "sensor_id", "lines")


def _timed_micros(log: DataFrame) -> DataFrame:
    timed = computed_once(log, "sensor_id", "timestamp").where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    us = F.unix_micros("timestamp")
    bucket = F.floor(us / (BUCKET_SECONDS * MICROS_PER_SECOND)).alias("bucket")
    return dealt(timed.select("sensor_id", us.alias("us"), bucket), "sensor_id", "bucket")


def mean_gap_between_failures_by_sensor(log: DataFrame) -> DataFrame:
    """sensor_id, timed_lines, mean_gap_seconds, max_gap_seconds for sensors with 2+ timed lines."""
    rows = _timed_micros(log)
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("us")
    rows = rows.withColumn("gap", F.col("us") - F.lag("us").over(in_bucket))
    buckets = rows.groupBy("sensor_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi"), F.max("gap").alias("gap")
    )
    across = Window.partitionBy("sensor_id").orderBy("bucket")
    buckets = dealt(buckets, "sensor_id").withColumn("cross", F.col("lo") - F.lag("hi").over(across))
    per_sensor = buckets.groupBy("sensor_id").agg(
        F.sum("n").alias("timed_lines"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.greatest(F.max("gap"), F.max("cross")).alias("max_gap"),
    )
    return per_sensor.where(F.col("timed_lines") >= 2).select(
        "sensor_id",
        F.col("timed_lines").cast("bigint").alias("timed_lines"),
        ((F.col("hi") - F.col("lo")) / MICROS_PER_SECOND / (F.col("timed_lines") - 1)).alias("mean_gap_seconds"),
        (F.col("max_gap") / MICROS_PER_SECOND).cast("double").alias("max_gap_seconds"),
    )


def failure_episodes(log: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """sensor_id, episode_start, episode_end, lines: runs of a sensor's timed lines with no quiet
    gap longer than ``gap_seconds`` (a gap of exactly ``gap_seconds`` continues the episode)."""
    limit = gap_seconds * MICROS_PER_SECOND
    rows = _timed_micros(log)
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("us")
    starts = F.coalesce((F.col("us") - F.lag("us").over(in_bucket)) > limit, F.lit(True)).cast("int")
    rows = rows.withColumn("piece", F.sum(starts).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy("sensor_id", "bucket", "piece").agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("lines")
    )
    pieces = dealt(pieces, "sensor_id")
    across = Window.partitionBy("sensor_id").orderBy("lo", "hi")
    new_episode = F.coalesce((F.col("lo") - F.lag("hi").over(across)) > limit, F.lit(True)).cast("int")
    pieces = pieces.withColumn("episode", F.sum(new_episode).over(across.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = pieces.groupBy("sensor_id", "episode").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("lines").alias("lines")
    )
    return episodes.select(
        "sensor_id",
        F.timestamp_micros("lo").alias("episode_start"),
        F.timestamp_micros("hi").alias("episode_end"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def sensor_failure_streaks(log: DataFrame) -> DataFrame:
    """sensor_id, streak_start, streak_end, days: maximal runs of consecutive UTC days with lines."""
    days = (
        computed_once(log, "sensor_id", "timestamp")
        .where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", utc_date(F.col("timestamp")).alias("date"))
        .distinct()
    )
    order = Window.partitionBy("sensor_id").orderBy("date")  # at most one row per day
    runs = dealt(days, "sensor_id").withColumn("run", F.unix_date("date") - F.row_number().over(order))
    return runs.groupBy("sensor_id", "run").agg(
        F.min("date").alias("streak_start"), F.max("date").alias("streak_end"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("run")


def unmapped_sensors(log: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Log sensors that no map row lists: sensor_id, lines, first_seen, last_seen."""
    per_sensor = log.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    mapped = sensor_map.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return per_sensor.join(mapped, "sensor_id", "left_anti")


# Reference SQL (DuckDB).
FIRST_LAST_FAILURE_BY_SENSOR_SQL = "WITH " + RAW_LOG_CTES + """
SELECT sensor_id, count(*) AS lines, min("timestamp") AS first_time, max("timestamp") AS last_time,
       coalesce(list_sort(list_distinct(list(level) FILTER (WHERE level <> ''))), []::VARCHAR[]) AS levels
FROM raw_log WHERE sensor_id IS NOT NULL GROUP BY 1"""

LATEST_READING_BY_SENSOR_SQL = "WITH " + RAW_LOG_CTES + """
SELECT sensor_id, "timestamp", level, temperature, vibration, file_name, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, file_name, line_no) AS r
    FROM raw_log_parsed WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE r = 1"""

TOP_K_SENSORS_SQL = "WITH " + RAW_LOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, sensor_id) AS INTEGER) AS position, sensor_id, lines
FROM (SELECT sensor_id, count(*) AS lines FROM raw_log WHERE sensor_id IS NOT NULL GROUP BY 1)
ORDER BY lines DESC, sensor_id LIMIT 10"""

MEAN_GAP_BETWEEN_FAILURES_BY_SENSOR_SQL = "WITH " + RAW_LOG_CTES + """
SELECT sensor_id, count(*) AS timed_lines,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 / (count(*) - 1) AS mean_gap_seconds,
       max(gap) / 1e6 AS max_gap_seconds
FROM (
    SELECT sensor_id, "timestamp",
           epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp")) AS gap
    FROM raw_log WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
) GROUP BY 1 HAVING count(*) >= 2"""

FAILURE_EPISODES_SQL = "WITH " + RAW_LOG_CTES + """,
marked AS (
    SELECT sensor_id, "timestamp",
           CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) <= 1800000000 THEN 0 ELSE 1 END AS s
    FROM raw_log WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY "timestamp", s DESC ROWS UNBOUNDED PRECEDING) AS e
    FROM marked
)
SELECT sensor_id, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*) AS lines
FROM numbered GROUP BY sensor_id, e"""

SENSOR_FAILURE_STREAKS_SQL = "WITH " + RAW_LOG_CTES + """,
days AS (
    SELECT DISTINCT sensor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d
    FROM raw_log WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT sensor_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY d) AS INTEGER) AS run FROM days)
GROUP BY sensor_id, run"""
