"""Typing of the three inputs into the raw layer.

Every cast is a ``try_cast`` behind a pattern check, so a bad field becomes NULL and its row stays,
with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import logline as L
from faultline.functions.timeparts import utc_date
from faultline.schemas import RAW_LOG_COLUMNS
from faultline.sources.equipment_json import read_equipment_json, typed_equipment_id
from faultline.sources.sensor_csv import read_sensor_map_csv, typed_id


def load_time(at: dt.datetime | None = None) -> Column:
    """``ts_load``: one value for the whole query, or the given instant."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def normalized_lines(landed_log: DataFrame) -> DataFrame:
    """file_name, line_no and the line with slash dates rewritten as dash dates at midnight."""
    return landed_log.select("file_name", "line_no", L.normalize_dates(F.col("line")).alias("line"))


def log_fields(landed_log: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The five raw text fields of every line (after the date rewrite), plus the ``keep`` columns."""
    rewritten = landed_log.select(*keep, L.normalize_dates(F.col("line")).alias("_line"))
    line = F.col("_line")
    return rewritten.select(
        *keep,
        L.time_text(line).alias("timestamp"),
        L.level_text(line).alias("level"),
        L.sensor_text(line).alias("sensor_id"),
        L.reading_text(line, L.TEMPERATURE_LABEL).alias("temperature"),
        L.reading_text(line, L.VIBRATION_LABEL).alias("vibration"),
    )


def type_log_fields(fields: DataFrame, keep: Sequence[str] = (), at: dt.datetime | None = None) -> DataFrame:
    """Cast the five text fields and add the UTC date parts and ``ts_load``."""
    typed = fields.select(
        *keep,
        L.parse_utc_timestamp(F.col("timestamp")).alias("timestamp"),
        F.col("level"),
        F.when(F.col("sensor_id") != "", F.col("sensor_id").try_cast("int")).alias("sensor_id"),
        L.reading_value(F.col("temperature")).alias("temperature"),
        L.reading_value(F.col("vibration")).alias("vibration"),
    )
    day = utc_date(F.col("timestamp"))
    return typed.select(
        *keep,
        "timestamp",
        "level",
        "sensor_id",
        "temperature",
        "vibration",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        load_time(at).alias("ts_load"),
    )


def parse_log(landed_log: DataFrame, keep: Sequence[str] = (), at: dt.datetime | None = None) -> DataFrame:
    """Landed log lines -> typed raw log rows, one per input row, plus the ``keep`` columns.

    Columns: *keep, timestamp, level, sensor_id, temperature, vibration, year, month, day, ts_load.
    """
    return type_log_fields(log_fields(landed_log, keep=keep), keep=keep, at=at)


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """The given columns, each computed once a row.

    Spark moves filters below the columns they read and computes those anew for every mention. Parsing a line
    costs far more than anything after it, so rows that are filtered by parsed fields come through here first.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def dealt(rows: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """Rows dealt by key over as many tasks as the session has shuffle partitions, and ``least`` at least.

    Adaptive execution merges shuffle partitions by their size in bytes. A few narrow, well compressed columns
    take up to fifty times that in memory once they are sorted, joined and counted, so theirs stay apart.
    """
    return rows.repartition(max(least, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def raw_log(landed_log: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The raw log table exactly: the nine raw-log columns."""
    return parse_log(landed_log, at=at).select(*RAW_LOG_COLUMNS)


def type_sensor_map(raw_rows: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Untyped CSV rows -> equipment_id INT, sensor_id INT, ts_load."""
    return computed_once(raw_rows, "equipment_field", "sensor_field").select(
        typed_id(F.col("equipment_field")).alias("equipment_id"),
        typed_id(F.col("sensor_field")).alias("sensor_id"),
        load_time(at).alias("ts_load"),
    )


def raw_sensor_map(sensor_map_files: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Landed CSV files -> the raw sensor map, one row per non-blank data line of every file."""
    return type_sensor_map(read_sensor_map_csv(sensor_map_files), at=at)


def type_equipment(records: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Untyped register records -> equipment_id INT, name, group_name, ts_load."""
    return records.select(
        typed_equipment_id(F.col("equipment_id"), F.col("id_quoted")).alias("equipment_id"),
        F.col("name"),
        F.col("group_name"),
        load_time(at).alias("ts_load"),
    )


def raw_equipment(equipment_files: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Landed registers -> the raw equipment table, one row per object of every valid register."""
    return type_equipment(read_equipment_json(equipment_files), at=at)


# Reference SQL (DuckDB) for the three raw tables, written from the parsing rules independently of
# the Spark expressions above; tests compare both. These are common table expressions over the
# landed tables ``failure_log``, ``sensor_map_files`` and ``equipment_files``.
RAW_LOG_CTES = r"""
raw_log_lines AS (
    SELECT file_name, line_no, line, landed_at,
           regexp_replace(line, '(\d{4})/(\d{2})/(\d{1,2})', '\1-\2-\3 00:00:00', 'g') AS l
    FROM failure_log
),
raw_log_text AS (
    SELECT file_name, line_no, line, landed_at, l,
           regexp_extract(l, '(?s)^\[(.+)\]\t', 1) AS time_text,
           regexp_extract(l, '\]\t(\w+)\t', 1) AS level,
           regexp_extract(l, 'sensor\[(\d+)\]', 1) AS sensor_text,
           CASE WHEN strpos(l, 'temperature' || chr(9)) > 0
                THEN regexp_extract(substr(l, strpos(l, 'temperature' || chr(9)) + 12), '^(-?[0-9.]+)', 1)
                ELSE '' END AS temperature_text,
           CASE WHEN strpos(l, 'vibration' || chr(9)) > 0
                THEN regexp_extract(substr(l, strpos(l, 'vibration' || chr(9)) + 10), '^(-?[0-9.]+)', 1)
                ELSE '' END AS vibration_text
    FROM raw_log_lines
),
raw_log_typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?')
                 AND coalesce(TRY_CAST(NULLIF(regexp_extract(time_text, ' (\d+):', 1), '') AS INTEGER), 0) < 24
                THEN timezone('UTC', TRY_CAST(time_text AS TIMESTAMP)) END AS "timestamp",
           TRY_CAST(NULLIF(sensor_text, '') AS INTEGER) AS sensor_id,
           TRY_CAST(NULLIF(temperature_text, '') AS DOUBLE) AS temperature,
           TRY_CAST(NULLIF(vibration_text, '') AS DOUBLE) AS vibration
    FROM raw_log_text
),
raw_log_parsed AS (
    SELECT *,
           CASE WHEN "timestamp" IS NOT NULL
                THEN CAST(regexp_extract(time_text, '^(\d+)-(\d+)-(\d+)', 1) AS INTEGER) END AS year,
           CASE WHEN "timestamp" IS NOT NULL
                THEN CAST(regexp_extract(time_text, '^(\d+)-(\d+)-(\d+)', 2) AS INTEGER) END AS month,
           CASE WHEN "timestamp" IS NOT NULL
                THEN CAST(regexp_extract(time_text, '^(\d+)-(\d+)-(\d+)', 3) AS INTEGER) END AS day
    FROM raw_log_typed
),
raw_log AS (
    SELECT "timestamp", level, sensor_id, temperature, vibration, year, month, day FROM raw_log_parsed
)"""

RAW_SENSOR_MAP_CTES = r"""
sensor_csv_files AS (
    SELECT file_name, landed_at,
           string_split(CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END,
                        chr(10)) AS lines
    FROM sensor_map_files
),
sensor_csv_headers AS (
    SELECT file_name, landed_at, lines,
           list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','),
                          lambda h: regexp_replace(regexp_replace(h, '^\s+|\s+$', '', 'g'), '(?s)^"(.*)"$', '\1'))
               AS header
    FROM sensor_csv_files
),
sensor_csv_exploded AS (
    SELECT file_name, landed_at, header, unnest(lines) AS raw, generate_subscripts(lines, 1) AS line_number
    FROM sensor_csv_headers
),
sensor_csv_rows AS (
    SELECT file_name, CAST(line_number AS INTEGER) AS line_number, landed_at,
           NULLIF(regexp_replace(string_split(l, ',')[list_position(header, 'equipment_id')], '(?s)^"(.*)"$', '\1'), '')
               AS equipment_id,
           NULLIF(regexp_replace(string_split(l, ',')[list_position(header, 'sensor_id')], '(?s)^"(.*)"$', '\1'), '')
               AS sensor_id,
           string_split(l, ',')[list_position(header, 'equipment_id')] AS e_field,
           string_split(l, ',')[list_position(header, 'sensor_id')] AS s_field
    FROM (SELECT *, regexp_replace(raw, '\r$', '') AS l FROM sensor_csv_exploded)
    WHERE line_number > 1 AND NOT regexp_full_match(l, '\s*')
),
sensor_csv_clean AS (
    SELECT *,
           trim(regexp_replace(regexp_replace(e_field, '^\s+|\s+$', '', 'g'), '(?s)^"(.*)"$', '\1')) AS e_text,
           trim(regexp_replace(regexp_replace(s_field, '^\s+|\s+$', '', 'g'), '(?s)^"(.*)"$', '\1')) AS s_text
    FROM sensor_csv_rows
),
raw_sensor_map AS (
    SELECT file_name, line_number, landed_at,
           CASE WHEN regexp_full_match(e_text, '[+-]?[0-9]+') THEN TRY_CAST(e_text AS INTEGER) END AS equipment_id,
           CASE WHEN regexp_full_match(s_text, '[+-]?[0-9]+') THEN TRY_CAST(s_text AS INTEGER) END AS sensor_id
    FROM sensor_csv_clean
)"""

RAW_EQUIPMENT_CTES = r"""
equipment_json_files AS (
    SELECT file_name, landed_at, content,
           CASE WHEN json_valid(content) THEN json_type(content) END AS top_type
    FROM equipment_files
),
equipment_json_checked AS (
    SELECT *,
           CASE WHEN top_type = 'ARRAY' THEN json_extract(content, '$[*]') END AS elems
    FROM equipment_json_files
),
equipment_json_valid AS (
    SELECT * FROM equipment_json_checked
    WHERE elems IS NOT NULL AND NOT list_contains(list_transform(elems, lambda e: json_type(e) = 'OBJECT'), false)
),
equipment_json_rejects AS (
    SELECT file_name, landed_at, CAST(length(content) AS INTEGER) AS content_chars
    FROM equipment_json_checked
    WHERE file_name NOT IN (SELECT file_name FROM equipment_json_valid)
),
equipment_json_elements AS (
    SELECT file_name, landed_at, unnest(elems) AS e, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS position
    FROM equipment_json_valid
),
equipment_json_rows AS (
    SELECT file_name, position, landed_at,
           json_extract_string(e, '$.equipment_id') AS equipment_id,
           json_type(e, '$.equipment_id') = 'VARCHAR' AS id_quoted,
           json_extract_string(e, '$.name') AS name,
           json_extract_string(e, '$.group_name') AS group_name
    FROM equipment_json_elements
),
raw_equipment AS (
    SELECT file_name, position, landed_at,
           CASE WHEN regexp_full_match(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g'),
                                     CASE WHEN id_quoted THEN '[0-9]+' ELSE '-?[0-9]+' END)
                THEN TRY_CAST(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS equipment_id,
           name, group_name
    FROM equipment_json_rows
)"""

RAW_TABLE_CTES = RAW_LOG_CTES + "," + RAW_SENSOR_MAP_CTES + "," + RAW_EQUIPMENT_CTES

RAW_LOG_SQL = "WITH " + RAW_LOG_CTES + " SELECT * FROM raw_log"
RAW_SENSOR_MAP_SQL = "WITH " + RAW_SENSOR_MAP_CTES + " SELECT equipment_id, sensor_id FROM raw_sensor_map"
RAW_EQUIPMENT_SQL = "WITH " + RAW_EQUIPMENT_CTES + " SELECT equipment_id, name, group_name FROM raw_equipment"

EXTRACT_LOG_FIELDS_SQL = "WITH " + RAW_LOG_CTES + """
SELECT file_name, line_no, time_text AS "timestamp", level, sensor_text AS sensor_id,
       temperature_text AS temperature, vibration_text AS vibration
FROM raw_log_text"""

NORMALIZE_SLASH_DATES_SQL = "WITH " + RAW_LOG_CTES + """
SELECT file_name, line_no, l AS line FROM raw_log_lines"""

READ_SENSOR_MAP_CSV_SQL = "WITH " + RAW_SENSOR_MAP_CTES + """
SELECT file_name, line_number, equipment_id, sensor_id FROM sensor_csv_rows"""

SENSOR_MAP_REJECTS_SQL = "WITH " + RAW_SENSOR_MAP_CTES + """
SELECT r.file_name, r.line_number, r.equipment_id, r.sensor_id
FROM sensor_csv_rows r JOIN raw_sensor_map t USING (file_name, line_number)
WHERE t.equipment_id IS NULL OR t.sensor_id IS NULL"""

READ_EQUIPMENT_JSON_SQL = "WITH " + RAW_EQUIPMENT_CTES + """
SELECT file_name, position, equipment_id, name, group_name FROM equipment_json_rows"""

EQUIPMENT_FILE_REJECTS_SQL = "WITH " + RAW_EQUIPMENT_CTES + """
SELECT file_name, landed_at, content_chars FROM equipment_json_rejects"""
