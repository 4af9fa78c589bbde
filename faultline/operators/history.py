"""Failure lines with the equipment their sensor belonged to when it failed.

Sensor maps and registers land again and again; each landed file is in force for what it lists from
its landing until the next file that lists the same key. Only landings that change something are kept, so a
sensor's history is as long as its changes, however often the same map lands. Lines and changes are then
sorted by sensor and time together, and each line takes the last change before it. A remapped sensor
neither multiplies lines nor changes older ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.conform import RAW_TABLE_CTES, parse_log
from faultline.operators.fact import SALTS, hot_sensors
from faultline.sources.equipment_json import read_equipment_json, typed_equipment_id
from faultline.sources.sensor_csv import read_sensor_map_csv, typed_id


def _changes(rows: DataFrame, key: str, position: str, values: list[str]) -> DataFrame:
    """key, values, since and until: what the landed files say of each key, one row for each change.

    Files that landed at the same moment count as one, by the larger file name; within a file the last row
    counts. The first entry also holds before its landing (since NULL), the last one for good (until NULL).
    """
    landed = rows.groupBy(key, "landed_at").agg(F.max_by(F.struct(*values), F.struct("file_name", position)).alias("_now"))
    in_order = Window.partitionBy(key).orderBy("landed_at")
    landed = landed.withColumns({"_number": F.row_number().over(in_order), "_before": F.lag("_now").over(in_order)})
    changed = landed.where((F.col("_number") == 1) | ~F.col("_now").eqNullSafe(F.col("_before")))
    since = F.when(F.col("_number") > 1, F.col("landed_at"))
    return changed.select(key, "_now.*", since.alias("since"), F.lead("landed_at").over(in_order).alias("until"))


def sensor_history(sensor_map_files: DataFrame, equipment_files: DataFrame) -> DataFrame:
    """sensor_id, since, equipment_id, equipment_name, equipment_group_name: one row for each change of any."""
    mapping = read_sensor_map_csv(sensor_map_files).select(
        typed_id(F.col("sensor_field")).alias("sensor_id"), typed_id(F.col("equipment_field")).alias("equipment_id"),
        "landed_at", "file_name", "line_number",
    ).where(F.col("sensor_id").isNotNull() & F.col("equipment_id").isNotNull())
    registry = read_equipment_json(equipment_files).select(
        typed_equipment_id(F.col("equipment_id"), F.col("id_quoted")).alias("equipment_id"),
        F.col("name").alias("equipment_name"), F.col("group_name").alias("equipment_group_name"),
        "landed_at", "file_name", "position",
    ).where(F.col("equipment_id").isNotNull())
    maps = _changes(mapping, "sensor_id", "line_number", ["equipment_id"]).alias("m")
    names = _changes(registry, "equipment_id", "position", ["equipment_name", "equipment_group_name"]).alias("n")
    # While a sensor is mapped to an equipment, it takes the names that the equipment has in that time.
    overlap = F.expr(
        "m.equipment_id = n.equipment_id AND coalesce(m.since < n.until, true) AND coalesce(n.since < m.until, true)"
    )
    return maps.join(names, overlap, "left").select(
        "sensor_id", F.greatest("m.since", "n.since").alias("since"), "m.equipment_id", "equipment_name", "equipment_group_name"
    )


def at_moment(lines: DataFrame, moment: str, history: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
    """``lines`` with what ``history`` says of their sensor at ``moment``; NULL where it doesn't know the sensor.

    Lines of hot sensors are dealt over parts, each with its own copy of the sensor's history.
    """
    values = [c for c in history.columns if c not in ("sensor_id", "since")]
    is_hot = F.col("sensor_id").isin(list(hot)) if hot else F.lit(False)
    part = F.pmod(F.xxhash64(*lines.columns), F.lit(SALTS))
    dealt = F.when(F.col("sensor_id").isNull() | is_hot, part).otherwise(0).cast("int")
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    own = lines.select("sensor_id", dealt.alias("_part"), F.col(moment).alias("_time"), F.struct(*lines.columns).alias("_line"))
    known = history.select(
        "sensor_id", F.explode(copies).alias("_part"), F.col("since").alias("_time"), F.struct(*values).alias("_known")
    )
    merged = own.unionByName(known, allowMissingColumns=True)
    # A change at a line's very moment comes before the line.
    before = Window.partitionBy("sensor_id", "_part").orderBy("_time", F.col("_line").isNotNull())
    found = merged.withColumn("_known", F.last("_known", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where(F.col("_line").isNotNull()).select("_line.*", "_known.*")


def point_in_time_fact(landed_log: DataFrame, sensor_map_files: DataFrame, equipment_files: DataFrame) -> DataFrame:
    """One row per landed line (copies of a file's line count once), with the equipment in force.

    A line's moment is its time, or its landing time if it has none. Columns: file_name, line_no,
    timestamp, level, sensor_id, equipment_id, equipment_name, equipment_group_name.
    """
    lines = parse_log(landed_log, keep=("file_name", "line_no", "landed_at")).select(
        "file_name", "line_no", "timestamp", "level", "sensor_id",
        F.coalesce("timestamp", "landed_at").alias("moment"),
    ).dropDuplicates(["file_name", "line_no"])
    history = sensor_history(sensor_map_files, equipment_files)
    return at_moment(lines, "moment", history, hot_sensors(parse_log(landed_log))).drop("moment")


# Reference SQL (DuckDB): every candidate file ranked for every (key, moment) in question.
POINT_IN_TIME_FACT_SQL = "WITH " + RAW_TABLE_CTES + """,
lines AS (
    SELECT DISTINCT file_name, line_no, "timestamp", level, sensor_id, coalesce("timestamp", landed_at) AS moment
    FROM raw_log_parsed
),
mapped AS (
    SELECT * FROM (
        SELECT l.sensor_id, l.moment, m.equipment_id,
               row_number() OVER (PARTITION BY l.sensor_id, l.moment ORDER BY m.landed_at <= l.moment DESC,
                   abs(epoch_us(m.landed_at) - epoch_us(l.moment)), m.file_name DESC, m.line_number DESC) AS r
        FROM (SELECT DISTINCT sensor_id, moment FROM lines) l
        JOIN raw_sensor_map m ON m.sensor_id = l.sensor_id AND m.equipment_id IS NOT NULL
    ) WHERE r = 1
),
named AS (
    SELECT * FROM (
        SELECT l.equipment_id, l.moment, e.name, e.group_name,
               row_number() OVER (PARTITION BY l.equipment_id, l.moment ORDER BY e.landed_at <= l.moment DESC,
                   abs(epoch_us(e.landed_at) - epoch_us(l.moment)), e.file_name DESC, e.position DESC) AS r
        FROM (SELECT DISTINCT equipment_id, moment FROM mapped) l
        JOIN raw_equipment e ON e.equipment_id = l.equipment_id
    ) WHERE r = 1
)
SELECT l.file_name, l.line_no, l."timestamp", l.level, l.sensor_id, m.equipment_id,
       n.name AS equipment_name, n.group_name AS equipment_group_name
FROM lines l
LEFT JOIN mapped m ON m.sensor_id = l.sensor_id AND m.moment = l.moment
LEFT JOIN named n ON n.equipment_id = m.equipment_id AND n.moment = l.moment"""
