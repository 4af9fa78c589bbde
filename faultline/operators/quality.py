"""Data-quality reports over the landed log: per-file profiles, copies, repeated texts, late lines
and quarantined lines.

Parsed fields follow the raw-log rules; none of these reports removes a line from the failure
counts, they describe what the counts include.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.timeparts import utc_date
from faultline.operators.conform import RAW_LOG_CTES, RAW_TABLE_CTES, parse_log
from faultline.operators.fact import dimension_columns

BLANK = r"^\s*$"


def log_file_profile(landed_log: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, NULL or empty fields, event-time range and landed_at."""
    parsed = parse_log(landed_log, keep=("file_name", "landed_at", "line"))

    def count_if(condition: F.Column, name: str) -> F.Column:
        return F.count(F.when(condition, F.lit(1))).cast("bigint").alias(name)

    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("line").rlike(BLANK), "blank_lines"),
        count_if(F.col("timestamp").isNull(), "null_timestamp"),
        count_if(F.col("level") == "", "empty_level"),
        count_if(F.col("sensor_id").isNull(), "null_sensor"),
        count_if(F.col("temperature").isNull(), "null_temperature"),
        count_if(F.col("vibration").isNull(), "null_vibration"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
    )


def repeated_log_rows(landed_log: DataFrame) -> DataFrame:
    """(file_name, line_no) pairs landed more than once, with the number of copies."""
    return (
        landed_log.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_failure_lines(landed_log: DataFrame) -> DataFrame:
    """Non-blank texts (one trailing CR removed) found at two or more (file_name, line_no) places.

    Places are first counted per 64-bit hash of the text, which moves only (hash, file, line)
    through the shuffle; the full text of the few lines whose hash occurs at two or more places is
    then grouped exactly, so a hash collision cannot merge different texts.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    keyed = landed_log.select("file_name", "line_no", text.alias("text")).where(~F.col("text").rlike(BLANK))
    keyed = keyed.withColumn("h", F.xxhash64("text"))
    places = keyed.select("h", "file_name", "line_no").distinct()
    repeated = places.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("h")
    candidates = keyed.join(repeated, "h", "left_semi").select("file_name", "line_no", "text").distinct()
    return (
        candidates.groupBy(F.col("text").alias("line"))
        .agg(F.count(F.lit(1)).alias("places"))
        .where(F.col("places") >= 2)
    )


def late_log_lines(landed_log: DataFrame) -> DataFrame:
    """Per file: the latest event time landed before it (high_water), its lines older than that and
    the largest delay in seconds.

    Files are summarised first (one row each). The high water of a file is the larger of the
    newest event time of all earlier landing days (a running maximum over one row per day) and of
    the files landed earlier on its own day (a window within the day), so no task holds every
    file. Lines then meet their file's high water in a join.
    """
    parsed = parse_log(landed_log, keep=("file_name", "landed_at"))
    files = parsed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"), F.max("timestamp").alias("newest"))
    files = files.withColumn("landing_day", utc_date(F.col("landed_at")))
    days = files.groupBy("landing_day").agg(F.max("newest").alias("day_newest"))
    before_day = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("landing_day", F.max("day_newest").over(before_day).alias("earlier_days"))
    earlier_same_day = (
        Window.partitionBy("landing_day").orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    files = files.withColumn("earlier_today", F.max("newest").over(earlier_same_day)).join(days, "landing_day")
    files = files.withColumn("high_water", F.greatest("earlier_days", "earlier_today"))
    rows = parsed.select("file_name", "timestamp").join(files.select("file_name", "high_water"), "file_name")
    late = F.col("timestamp") < F.col("high_water")
    delay = (F.unix_micros("high_water") - F.unix_micros("timestamp")) / 1e6
    per_file = rows.groupBy("file_name").agg(
        F.count(F.when(late, F.lit(1))).cast("bigint").alias("late_lines"),
        F.max(F.when(late, delay)).cast("double").alias("max_delay_seconds"),
    )
    return files.join(per_file, "file_name").select(
        "file_name", "landed_at", "high_water", "late_lines", "max_delay_seconds"
    )


def file_landing_delay(landed_log: DataFrame) -> DataFrame:
    """Per landed file: landed_at, its newest event time and the seconds between them.

    The delay is negative when the newest event lies after the landing, and NULL without event times.
    """
    per_file = parse_log(landed_log, keep=("file_name", "landed_at")).groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.max("timestamp").alias("newest_event")
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("newest_event")) / 1e6
    return per_file.withColumn("delay_seconds", delay)


def reconcile_fact_with_log(landed_log: DataFrame, sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per landed file, how its lines enter the fact.

    Columns: file_name, lines, fact_rows, unmapped_lines (no map row has the sensor),
    unregistered_lines (mapped, but no register has the equipment) and multiplied_lines (more than
    one fact row each). Lines are counted per file and sensor before they meet the dimensions.
    """
    mapping, registry = dimension_columns(sensor_map, equipment)
    records = registry.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_records"))
    per_sensor = mapping.join(records, "equipment_id", "left").groupBy("sensor_id").agg(
        F.sum(F.coalesce("_records", F.lit(1))).alias("_rows"), F.count("_records").alias("_registered")
    )
    counts = parse_log(landed_log, keep=("file_name",)).groupBy("file_name", "sensor_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    joined = counts.join(per_sensor, "sensor_id", "left")

    def lines_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("_lines")).otherwise(0)).cast("bigint")

    return joined.groupBy("file_name").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum(F.col("_lines") * F.coalesce("_rows", F.lit(1))).cast("bigint").alias("fact_rows"),
        lines_where(F.col("_rows").isNull()).alias("unmapped_lines"),
        lines_where(F.col("_registered") == 0).alias("unregistered_lines"),
        lines_where(F.col("_rows") > 1).alias("multiplied_lines"),
    )


def rejected_log_lines(landed_log: DataFrame) -> DataFrame:
    """Lines without a usable time, level or sensor, naming every missing field in order.

    The original text is kept; these lines still count as failures elsewhere.
    """
    parsed = parse_log(landed_log, keep=("file_name", "line_no", "line"))
    missing = F.concat_ws(
        ",",
        F.when(F.col("timestamp").isNull(), F.lit("timestamp")),
        F.when(F.col("level").isNull() | (F.col("level") == ""), F.lit("level")),
        F.when(F.col("sensor_id").isNull(), F.lit("sensor_id")),
        F.when(F.col("temperature").isNull(), F.lit("temperature")),
        F.when(F.col("vibration").isNull(), F.lit("vibration")),
    )
    bad = F.col("timestamp").isNull() | (F.col("level") == "") | F.col("sensor_id").isNull()
    return parsed.where(bad).select("file_name", "line_no", "line", missing.alias("missing"))


# Reference SQL (DuckDB).
LOG_FILE_PROFILE_SQL = "WITH " + RAW_LOG_CTES + r"""
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE level = '') AS empty_level,
       count(*) FILTER (WHERE sensor_id IS NULL) AS null_sensor,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE vibration IS NULL) AS null_vibration,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM raw_log_parsed GROUP BY 1"""

REPEATED_LOG_ROWS_SQL = """
SELECT file_name, line_no, count(*) AS copies FROM failure_log GROUP BY 1, 2 HAVING count(*) >= 2"""

DUPLICATE_FAILURE_LINES_SQL = r"""
SELECT regexp_replace(line, '\r$', '') AS line, count(*) AS places
FROM (SELECT DISTINCT file_name, line_no, line FROM failure_log)
WHERE NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
GROUP BY 1 HAVING count(*) >= 2"""

LATE_LOG_LINES_SQL = "WITH " + RAW_LOG_CTES + """,
files AS (
    SELECT file_name, max(landed_at) AS landed_at, max("timestamp") AS newest FROM raw_log_parsed GROUP BY 1
),
marks AS (
    SELECT f.file_name, f.landed_at,
           (SELECT max(g.newest) FROM files g WHERE g.landed_at < f.landed_at) AS high_water
    FROM files f
)
SELECT m.file_name, m.landed_at, m.high_water,
       count(*) FILTER (WHERE p."timestamp" < m.high_water) AS late_lines,
       max(epoch_us(m.high_water) - epoch_us(p."timestamp")) FILTER (WHERE p."timestamp" < m.high_water) / 1e6
           AS max_delay_seconds
FROM marks m JOIN raw_log_parsed p USING (file_name)
GROUP BY 1, 2, 3"""

REJECTED_LOG_LINES_SQL = "WITH " + RAW_LOG_CTES + """
SELECT file_name, line_no, line,
       concat_ws(',', CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
                      CASE WHEN level IS NULL OR level = '' THEN 'level' END,
                      CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
                      CASE WHEN temperature IS NULL THEN 'temperature' END,
                      CASE WHEN vibration IS NULL THEN 'vibration' END) AS missing
FROM raw_log_parsed
WHERE "timestamp" IS NULL OR level = '' OR sensor_id IS NULL"""

FILE_LANDING_DELAY_SQL = "WITH " + RAW_LOG_CTES + """
SELECT file_name, max(landed_at) AS landed_at, max("timestamp") AS newest_event,
       (epoch_us(max(landed_at)) - epoch_us(max("timestamp"))) / 1e6 AS delay_seconds
FROM raw_log_parsed GROUP BY 1"""

RECONCILE_FACT_WITH_LOG_SQL = "WITH " + RAW_TABLE_CTES + """,
numbered AS (SELECT row_number() OVER () AS n, file_name, sensor_id FROM raw_log_parsed),
paired AS (
    SELECT l.n, l.file_name, count(*) AS fact_rows, count(m.sensor_id) AS maps, count(e.equipment_id) AS registers
    FROM numbered l LEFT JOIN raw_sensor_map m ON m.sensor_id = l.sensor_id
    LEFT JOIN raw_equipment e ON e.equipment_id = m.equipment_id
    GROUP BY 1, 2
)
SELECT file_name, count(*) AS lines, CAST(sum(fact_rows) AS BIGINT) AS fact_rows,
       count(*) FILTER (WHERE maps = 0) AS unmapped_lines,
       count(*) FILTER (WHERE maps > 0 AND registers = 0) AS unregistered_lines,
       count(*) FILTER (WHERE fact_rows > 1) AS multiplied_lines
FROM paired GROUP BY 1"""
