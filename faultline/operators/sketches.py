"""Approximate answers with bounded error and bounded memory, and reproducible samples.

* Distinct sensors per group: HyperLogLog++ (``approx_count_distinct``).
* Temperature quantiles per equipment: nearest-rank values from (equipment, temperature) counts,
  which stay exact and never gather an equipment's lines; ``percentile_approx`` (a mergeable
  quantile summary) for fact rows that are already built.
* Heavy-hitter sensors: a frequent-items summary (``approx_top_k``) of bounded size per task, merged
  at the end, so memory does not depend on the number of sensors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.fact import FACT_CTES, sensor_dimension

GROUP = "equipment_group_name"
NAME = "equipment_name"


def approx_distinct_sensors_by_group(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per group: estimated distinct non-null sensors and exact failures.

    ``counts`` has one row per (group, name, sensor) with ``failures``; the estimate runs over
    those rows, so each sensor is offered once per equipment rather than once per line.
    """
    return counts.groupBy(GROUP).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("bigint").alias("sensors_estimate"),
        F.sum("failures").cast("bigint").alias("failures"),
    )


def approx_reading_quantiles_by_equipment(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (group, name): rows with a temperature and its estimated 50th, 90th and 99th percentiles.

    Each estimate is a temperature of the equipment whose rank is within n / ``accuracy`` of the
    exact rank.
    """
    rows = readings.where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(GROUP, NAME).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        GROUP,
        NAME,
        "n",
        F.col("q")[0].alias("temperature_p50"),
        F.col("q")[1].alias("temperature_p90"),
        F.col("q")[2].alias("temperature_p99"),
    )


def reading_quantiles_by_equipment(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame,
                                   quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per (group, name): rows with a temperature and the nearest-rank temperature percentiles.

    Computed without the row-level fact: lines are counted per (sensor, temperature), those counts
    reach their equipment through the sensor dimension, and a running count over each equipment's
    distinct temperatures gives the smallest value whose rank reaches q * n. Each window
    partition holds one row per distinct temperature of one equipment.
    """
    timed = log.where(F.col("temperature").isNotNull())
    per_sensor = timed.groupBy("sensor_id", "temperature").agg(F.count(F.lit(1)).alias("rows"))
    per_value = per_sensor.join(sensor_dimension(sensor_map, equipment), "sensor_id", "left").groupBy(
        GROUP, NAME, "temperature"
    ).agg(F.sum("rows").alias("rows"))
    running = Window.partitionBy(GROUP, NAME).orderBy("temperature").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(GROUP, NAME)
    ranked = per_value.select(
        GROUP, NAME, "temperature",
        F.sum("rows").over(running).alias("upto"),
        F.sum("rows").over(everything).alias("n"),
    )
    names = [f"temperature_p{round(q * 100)}" for q in quantiles]
    picks = [F.min(F.when(F.col("upto") >= F.col("n") * q, F.col("temperature"))).alias(name)
             for q, name in zip(quantiles, names)]
    return ranked.groupBy(GROUP, NAME).agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_top_sensors(log: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Sensors writing at least ``share`` of all lines with a non-null sensor, estimated in one pass.

    Returns sensor_id, lines_estimate. Each task counts at most ``tracked`` sensors, and an estimate is
    off by at most 3.5 / ``tracked`` of all lines. Every sensor at or above ``share`` is listed; none
    clearly below nine tenths of it is.
    """
    # At most 1 / share sensors can reach the share; twice as many leaves room for estimates.
    most = math.ceil(2 / share)
    summary = log.where(F.col("sensor_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("lines"), F.expr(f"approx_top_k(sensor_id, {most}, {tracked})").alias("top")
    )
    estimates = summary.select("lines", F.inline("top"))
    return estimates.where(F.col("count") >= 0.9 * share * F.col("lines")).select(
        F.col("item").alias("sensor_id"), F.col("count").alias("lines_estimate")
    )


#: Tells every row of a table read from Parquet apart, copies too.
ROW_PLACE = ("_metadata.file_name", "_metadata.row_index")


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, by: Sequence[str] = ()) -> DataFrame:
    """Rows kept with probability ``fraction``, decided by a seeded hash of the columns ``by`` (default: all).

    The same seed and rows give the same sample however the input is split. Rows that are equal in ``by`` are
    kept or dropped together; with ROW_PLACE each row is decided by itself."""
    parts = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit(seed), *(by or df.columns)), F.lit(parts)) < round(fraction * parts))


# Reference SQL (DuckDB): nearest-rank temperature percentiles per equipment.
READING_QUANTILES_BY_EQUIPMENT_SQL = FACT_CTES + """,
per_value AS (
    SELECT equipment_group_name, equipment_name, temperature, count(*) AS rows
    FROM enriched WHERE temperature IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *,
           sum(rows) OVER (PARTITION BY equipment_group_name, equipment_name ORDER BY temperature
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           sum(rows) OVER (PARTITION BY equipment_group_name, equipment_name) AS n
    FROM per_value
)
SELECT equipment_group_name, equipment_name, max(n) AS n,
       min(temperature) FILTER (WHERE upto >= n * 0.5) AS temperature_p50,
       min(temperature) FILTER (WHERE upto >= n * 0.9) AS temperature_p90,
       min(temperature) FILTER (WHERE upto >= n * 0.99) AS temperature_p99
FROM ranked GROUP BY 1, 2"""
