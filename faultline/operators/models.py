"""Simple models over failures and readings: anomaly scores, failure modes and a daily forecast.

All three keep the heavy work in Spark: statistics are aggregated per sensor or per histogram
cell before anything is fitted, so the fitted inputs are bounded by the number of equipment or
grid cells, never by the number of lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.conform import computed_once
from faultline.operators.fact import join_sensor_dimension, sensor_dimension
from faultline.operators.ranking import join_null_safe

GROUP = "equipment_group_name"
NAME = "equipment_name"


def reading_anomaly_scores(readings: DataFrame) -> DataFrame:
    """Each reading's z-scores against its equipment's mean and standard deviation, and a combined
    score sqrt(z_t^2 + z_v^2) over the readings present (NULL when neither is).

    ``readings`` are fact rows with temperature and vibration. Per-equipment moments are one small
    aggregate (one row per equipment), joined back to the rows by equipment.
    """
    moments = readings.groupBy(GROUP, NAME).agg(
        F.avg("temperature").alias("t_mean"),
        F.stddev_pop("temperature").alias("t_sd"),
        F.avg("vibration").alias("v_mean"),
        F.stddev_pop("vibration").alias("v_sd"),
    )
    return _score(join_null_safe(readings, moments, [GROUP, NAME], "left"))


def _equipment_moments(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per (group, name): mean and population standard deviation of each reading over fact rows.

    Count, mean and squared deviations are taken per sensor and combined through the sensor
    dimension with the parallel-variance rule, so no equipment's lines are gathered.
    """
    per_sensor = log.groupBy("sensor_id").agg(
        *[agg for col in ("temperature", "vibration") for agg in (
            F.count(col).alias(f"{col}_n"),
            F.avg(col).alias(f"{col}_mean"),
            (F.var_pop(col) * F.count(col)).alias(f"{col}_m2"),
        )]
    )
    joined = per_sensor.join(sensor_dimension(sensor_map, equipment), "sensor_id", "left")
    sums = []
    for col in ("temperature", "vibration"):
        n, mean, m2 = F.col(f"{col}_n"), F.col(f"{col}_mean"), F.col(f"{col}_m2")
        sums += [F.sum(n).alias(f"{col}_n"), F.sum(n * mean).alias(f"{col}_s1"),
                 F.sum(n * mean * mean).alias(f"{col}_s2"), F.sum(m2).alias(f"{col}_m2")]
    totals = joined.groupBy(GROUP, NAME).agg(*sums)
    out = [GROUP, NAME]
    for col, short in (("temperature", "t"), ("vibration", "v")):
        n, s1, s2, m2 = (F.col(f"{col}_{x}") for x in ("n", "s1", "s2", "m2"))
        mean = s1 / n
        variance = F.greatest((m2 + s2 - n * mean * mean) / n, F.lit(0.0))
        out += [mean.alias(f"{short}_mean"), F.sqrt(variance).alias(f"{short}_sd")]
    return totals.select(*out)


def reading_anomaly_scores_from_log(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame,
                                    hot: list[int] | tuple[int, ...] = ()) -> DataFrame:
    """:func:`reading_anomaly_scores` with the moments taken from per-sensor aggregates, so the
    lines are joined to the dimension once, for the scores themselves."""
    moments = _equipment_moments(log, sensor_map, equipment)
    rows = join_sensor_dimension(
        log.select("sensor_id", "timestamp", "temperature", "vibration"), sensor_dimension(sensor_map, equipment), hot
    )
    return _score(join_null_safe(rows, moments, [GROUP, NAME], "left"))


def _score(rows: DataFrame) -> DataFrame:
    def z(value: str, mean: str, sd: str) -> F.Column:
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd)).when(
            F.col(value).isNotNull(), F.lit(0.0)
        )

    zt, zv = z("temperature", "t_mean", "t_sd"), z("vibration", "v_mean", "v_sd")
    squares = F.coalesce(zt * zt, F.lit(0.0)) + F.coalesce(zv * zv, F.lit(0.0))
    score = F.when(zt.isNotNull() | zv.isNotNull(), F.sqrt(squares))
    return rows.select(
        GROUP, NAME, "sensor_id", "timestamp", "temperature", "vibration",
        zt.alias("temperature_z"), zv.alias("vibration_z"), score.alias("score"),
    )


def _weighted_kmeans(k: int, iterations: int):
    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["t", "v"], kind="stable")  # the fit must not depend on row order
        points = cells[["t", "v"]].to_numpy(dtype=float)
        weights = cells["n"].to_numpy(dtype=float)
        group = cells[GROUP].iloc[0]
        clusters = min(k, len(points))
        # Start from weighted temperature quantiles, so the fit is deterministic.
        order = np.argsort(points[:, 0])
        cum = np.cumsum(weights[order]) / weights.sum()
        starts = [order[min(np.searchsorted(cum, (i + 0.5) / clusters), len(order) - 1)] for i in range(clusters)]
        centers = points[starts].copy()
        for _ in range(iterations):
            dist = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            label = dist.argmin(axis=1)
            for c in range(clusters):
                mask = label == c
                if weights[mask].sum() > 0:
                    centers[c] = np.average(points[mask], axis=0, weights=weights[mask])
        dist = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        label = dist.argmin(axis=1)
        sizes = np.bincount(label, weights=weights, minlength=clusters)
        return pd.DataFrame({
            GROUP: group,
            "cluster": np.arange(clusters, dtype="int32"),
            "center_temperature": centers[:, 0],
            "center_vibration": centers[:, 1],
            "readings": sizes.astype("int64"),
        })

    return fit


def _grid(df: DataFrame, temperature_step: float, vibration_step: float) -> list[F.Column]:
    return [
        (F.round(F.col("temperature") / temperature_step) * temperature_step).alias("t"),
        (F.round(F.col("vibration") / vibration_step) * vibration_step).alias("v"),
    ]


def _with_both_readings(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("temperature").isNotNull() & F.col("vibration").isNotNull()
        & ~F.isnan("temperature") & ~F.isnan("vibration")
    )


def _fit_cells(cells: DataFrame, k: int, iterations: int) -> DataFrame:
    schema = f"{GROUP} string, cluster int, center_temperature double, center_vibration double, readings long"
    return cells.groupBy(GROUP).applyInPandas(_weighted_kmeans(k, iterations), schema)


def reading_clusters(readings: DataFrame, k: int = 3, temperature_step: float = 1.0,
                     vibration_step: float = 0.5, iterations: int = 20) -> DataFrame:
    """Typical failure modes per group: ``k`` weighted k-means centers of (temperature, vibration).

    Readings are first counted per grid cell (``temperature_step`` x ``vibration_step``); each
    group's cells, bounded by the grid and not by the number of readings, are fitted in one
    pandas task. Rows with a NULL group or reading are left out.
    """
    both = _with_both_readings(readings).where(F.col(GROUP).isNotNull())
    cells = both.groupBy(GROUP, *_grid(both, temperature_step, vibration_step)).agg(F.count(F.lit(1)).alias("n"))
    return _fit_cells(cells, k, iterations)


def reading_clusters_from_log(log: DataFrame, sensor_map: DataFrame, equipment: DataFrame, k: int = 3,
                              temperature_step: float = 1.0, vibration_step: float = 0.5,
                              iterations: int = 20) -> DataFrame:
    """:func:`reading_clusters` over the fact's readings, without building the row-level fact: the
    log is counted per (sensor, grid cell) and the cells reach their groups through the sensor
    dimension."""
    both = _with_both_readings(computed_once(log, "sensor_id", "temperature", "vibration"))
    per_sensor = both.groupBy("sensor_id", *_grid(both, temperature_step, vibration_step)).agg(
        F.count(F.lit(1)).alias("n")
    )
    grouped = per_sensor.join(sensor_dimension(sensor_map, equipment), "sensor_id").where(F.col(GROUP).isNotNull())
    cells = grouped.groupBy(GROUP, "t", "v").agg(F.sum("n").alias("n"))
    return _fit_cells(cells, k, iterations)


def failure_forecast_by_equipment(daily: DataFrame, horizon: int = 7, window_days: int = 28) -> DataFrame:
    """Forecast each equipment's daily failures for the ``horizon`` days after the last logged day.

    The forecast is the mean daily failures over the trailing ``window_days`` (days without
    failures count as 0), scaled by the equipment's weekday profile over its whole history
    (each weekday's mean relative to the overall mean, shrunk toward 1 for short histories).
    ``daily`` has one row per (group, name, date) with ``failures``.
    """
    last = daily.agg(F.max("date").alias("last")).collect()[0]["last"]
    if last is None:
        return daily.sparkSession.createDataFrame(
            [], f"{GROUP} string, {NAME} string, date date, forecast_failures double"
        )
    start = F.date_sub(F.lit(last), window_days - 1)
    # Equipment without failures in the window is forecast at 0.
    in_window = F.when(F.col("date") >= start, F.col("failures")).otherwise(0)
    history = daily.groupBy(GROUP, NAME).agg(
        F.min("date").alias("first"), F.sum("failures").alias("total"), (F.sum(in_window) / float(window_days)).alias("level")
    )
    by_weekday = daily.groupBy(GROUP, NAME, F.dayofweek("date").alias("weekday")).agg(
        F.sum("failures").alias("weekday_total")
    )
    days = F.datediff(F.lit(last), F.col("first")) + 1
    history = history.withColumn("daily_mean", F.col("total") / days)
    # Weekday mean over overall mean, with four flat weeks added as a prior; a weekday without failures counts as 0.
    weekday_total = F.coalesce(F.col("weekday_total"), F.lit(0))
    factor = 7.0 * (weekday_total + 4.0 * F.col("daily_mean")) / (F.col("total") + 28.0 * F.col("daily_mean"))
    future = history.select(
        GROUP, NAME, "level", "total", "daily_mean", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    ).withColumn("date", F.date_add(F.lit(last), F.col("ahead")))
    future = future.withColumn("weekday", F.dayofweek("date"))
    joined = join_null_safe(future, by_weekday, [GROUP, NAME, "weekday"], "left")
    return joined.select(GROUP, NAME, "date", (F.col("level") * factor).alias("forecast_failures"))

