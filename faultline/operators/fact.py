"""The failure fact: log lines joined to equipment through the sensor map.

Semantics: each log row pairs with every map row of equal non-null ``sensor_id``, and each pair
with every register row of equal non-null ``equipment_id``; where nothing matches the row stays
once with NULLs. Duplicate map or register keys therefore multiply lines.

Plan shape, chosen for a large, skewed log:

* The two dimensions are joined first (:func:`sensor_dimension`), so only one join touches the
  log, on ``sensor_id``. ``log ⟕ (map ⟕ equipment)`` gives the same rows as
  ``(log ⟕ map) ⟕ equipment`` for these left joins.
* Questions that only count lines aggregate the log per sensor (plus any log-side keys such as the
  day) before the join (:func:`fact_counts`). Partial aggregation collapses hot sensors map-side,
  and the join then sees one row per sensor instead of one per line.
* Row-level joins read the log once and join on (``sensor_id``, salt). Lines of hot sensors, and
  lines without a sensor, are dealt over all salts; only the hot sensors' dimension rows are copied
  (:func:`join_on_sensor`). No single task receives a hot sensor's lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.logline import sensor_text
from faultline.operators.conform import RAW_TABLE_CTES, dealt

# Parts over which the lines of a hot sensor, and those without a sensor, are dealt in a join.
SALTS = 64
# A sensor is hot when it writes at least this share of all lines.
HOT_SHARE = 0.002
# Tasks that daily counts are dealt over for each task that reads the log.
PARTS_PER_READ = 8


def dimension_columns(sensor_map: DataFrame, equipment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key columns of the two raw dimensions, with NULL keys (which never match) removed."""
    mapping = sensor_map.where(F.col("sensor_id").isNotNull()).select("sensor_id", "equipment_id")
    registry = equipment.where(F.col("equipment_id").isNotNull()).select(
        "equipment_id",
        F.col("name").alias("equipment_name"),
        F.col("group_name").alias("equipment_group_name"),
    )
    return mapping, registry


def sensor_dimension(sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """sensor_id, equipment_id, equipment_name, equipment_group_name.

    One row per map row with a non-null sensor and each matching register row; a map row without
    a register match keeps NULL name and group.
    """
    mapping, registry = dimension_columns(sensor_map, equipment)
    return mapping.join(registry, "equipment_id", "left").select(
        "sensor_id", "equipment_id", "equipment_name", "equipment_group_name"
    )


def hot_sensors(log: DataFrame, share: float = HOT_SHARE) -> list[int]:
    """Sensors that write at least ``share`` of all rows of a typed log; at most ``1 / share`` can.

    The counts are complete and combined before they are shuffled. The list only steers how a join
    is dealt over tasks; it never changes a result.
    """
    least = max(1.0, share * log.count())
    counts = log.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("lines"))
    return sorted(r["sensor_id"] for r in counts.where(F.col("lines") >= least).select("sensor_id").collect())


def join_on_sensor(rows: DataFrame, dimension: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
    """Left join of log rows to ``dimension`` on ``sensor_id``, dealing hot sensors over SALTS parts.

    Output: the row's columns, ``sensor_id`` first, then the dimension's other columns. The salt is a
    hash of the row, so a recomputed task sends every row to the same part again.
    """
    is_hot = F.col("sensor_id").isin(list(hot)) if hot else F.lit(False)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SALTS)).cast("int")
    salted = rows.withColumn("_salt", F.when(F.col("sensor_id").isNull() | is_hot, salt).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(dimension.withColumn("_salt", F.explode(copies)), ["sensor_id", "_salt"], "left").drop("_salt")


def join_sensor_dimension(rows: DataFrame, dimension: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
    """Log rows with equipment_id, equipment_name and equipment_group_name of their sensor."""
    return join_on_sensor(
        rows, dimension.select("sensor_id", "equipment_id", "equipment_name", "equipment_group_name"), hot
    )


def attach_sensor_map(log: DataFrame, sensor_map: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
    """Typed log rows with the equipment_id of every matching map row (NULL when none)."""
    mapping = sensor_map.where(F.col("sensor_id").isNotNull()).select("sensor_id", "equipment_id")
    rows = log.select("timestamp", "level", "sensor_id", "temperature", "vibration")
    return join_on_sensor(rows, mapping, hot).select(*rows.columns, "equipment_id")


def enriched_readings(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame,
                      hot: Sequence[int] = ()) -> DataFrame:
    """Fact rows that also keep the log's temperature and vibration.

    Columns: equipment_group_name, equipment_name, sensor_id, timestamp, level, temperature, vibration.
    """
    rows = log.select("sensor_id", "timestamp", "level", "temperature", "vibration")
    joined = join_sensor_dimension(rows, sensor_dimension(sensor_map, equipment), hot)
    return joined.select(
        "equipment_group_name", "equipment_name", "sensor_id", "timestamp", "level", "temperature", "vibration"
    )


def build_fact(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
    """The failure fact: sensor_id, equipment_name, equipment_group_name, timestamp, level."""
    rows = log.select("sensor_id", "timestamp", "level")
    joined = join_sensor_dimension(rows, sensor_dimension(sensor_map, equipment), hot)
    return joined.select("sensor_id", "equipment_name", "equipment_group_name", "timestamp", "level")


def fact_counts(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fact rows counted per (equipment_group_name, equipment_name, sensor_id, *keys).

    ``keys`` are log-side columns (day, hour, level...). The log is aggregated per sensor and key
    first, then joined, so the result equals grouping the row-level fact, at a fraction of the cost.
    Column ``failures`` is BIGINT.
    """
    least = 1
    if "date" in keys:  # a sensor has few lines a day, so there is little to combine before the shuffle
        log = log.select("sensor_id", *keys)
        # Spark reads files in parts of bounded size, so these grow with the log and a task's counts do not.
        least = PARTS_PER_READ * log.rdd.getNumPartitions()
        log = dealt(log, "sensor_id", *keys, least=least)
    per_sensor = log.groupBy("sensor_id", *keys).agg(F.count(F.lit(1)).alias("_lines"))
    if keys:
        per_sensor = dealt(per_sensor, "sensor_id", least=least)
    joined = per_sensor.join(sensor_dimension(sensor_map, equipment), "sensor_id", "left")
    return joined.groupBy("equipment_group_name", "equipment_name", "sensor_id", *keys).agg(
        F.sum("_lines").cast("bigint").alias("failures")
    )


def counts_of_fact(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The same grain as :func:`fact_counts`, from an already built or published fact."""
    return fact.groupBy("equipment_group_name", "equipment_name", "sensor_id", *keys).agg(
        F.count(F.lit(1)).alias("failures")
    )


# Reference SQL (DuckDB): the fact as the two plain left joins, over the raw-table expressions.
FACT_CTES = "WITH " + RAW_TABLE_CTES + r""",
enriched AS (
    SELECT l.sensor_id, e.name AS equipment_name, e.group_name AS equipment_group_name,
           l."timestamp", l.level, l.temperature, l.vibration
    FROM raw_log l
    LEFT JOIN raw_sensor_map m ON l.sensor_id = m.sensor_id
    LEFT JOIN raw_equipment e ON m.equipment_id = e.equipment_id
),
fact AS (
    SELECT sensor_id, equipment_name, equipment_group_name, "timestamp", level FROM enriched
)
"""

BUILD_FAILURE_FACT_SQL = FACT_CTES + "SELECT * FROM fact"

ENRICHED_LOG_READINGS_SQL = FACT_CTES + """
SELECT equipment_group_name, equipment_name, sensor_id, "timestamp", level, temperature, vibration FROM enriched"""

ATTACH_SENSOR_MAP_SQL = FACT_CTES + """
SELECT l."timestamp", l.level, l.sensor_id, l.temperature, l.vibration, m.equipment_id
FROM raw_log l LEFT JOIN raw_sensor_map m ON l.sensor_id = m.sensor_id"""
