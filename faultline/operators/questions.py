"""The failure questions and their companion counts.

Every function takes *counts*: fact rows counted per (equipment_group_name, equipment_name,
sensor_id[, extra keys]) in a ``failures`` column, as :func:`faultline.operators.fact.fact_counts`
(from the raw tables) or :func:`faultline.operators.fact.counts_of_fact` (from a built or
published fact) give them. Equipment is known by name and group; NULL names and groups are values
of their own, as unmatched log lines form one NULL equipment in a NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.fact import FACT_CTES
from faultline.operators.ranking import rank_descending

GROUP = "equipment_group_name"
NAME = "equipment_name"


def _sum_failures() -> F.Column:
    return F.sum("failures").cast("bigint").alias("failures")


def total_failures(counts: DataFrame) -> DataFrame:
    """One row: total_failures = all fact rows; 0 for an empty fact."""
    return counts.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("total_failures"))


def failures_by_equipment(counts: DataFrame) -> DataFrame:
    """equipment_name, failures: equal names in different groups merge."""
    return counts.groupBy(NAME).agg(_sum_failures())


def top_equipment(counts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` names with the most failures; ties by name in byte order, NULL last."""
    return failures_by_equipment(counts).orderBy(F.desc("failures"), F.asc_nulls_last(NAME)).limit(k)


def failures_by_group_equipment(counts: DataFrame) -> DataFrame:
    """equipment_group_name, equipment_name, failures."""
    return counts.groupBy(GROUP, NAME).agg(_sum_failures())


def average_failures_by_group(counts: DataFrame) -> DataFrame:
    """equipment_group_name, average_failures: plain mean over the group's failing names.

    Ordered by average ascending, then group name, NULL last.
    """
    per_name = failures_by_group_equipment(counts)
    return (
        per_name.groupBy(GROUP)
        .agg(F.avg("failures").cast("double").alias("average_failures"))
        .orderBy(F.asc("average_failures"), F.asc_nulls_last(GROUP))
    )


def failures_by_sensor(counts: DataFrame) -> DataFrame:
    """equipment_group_name, equipment_name, sensor_id, failures."""
    return counts.groupBy(GROUP, NAME, "sensor_id").agg(_sum_failures())


def sensor_ranking(counts: DataFrame) -> DataFrame:
    """Sensors ranked by failures within each (group, name); ties share a rank (1, 1, 3)."""
    return rank_sensors(failures_by_sensor(counts))


def rank_sensors(per_sensor: DataFrame) -> DataFrame:
    """:func:`sensor_ranking` of counts that have one row per (group, name, sensor) already."""
    ranked = rank_descending(per_sensor, [GROUP, NAME], "failures")
    return ranked.select(GROUP, NAME, "sensor_id", "failures", "rank")


def equipment_rank_within_group(counts: DataFrame) -> DataFrame:
    """Names ranked by failures within each group (NULL group is one group)."""
    ranked = rank_descending(failures_by_group_equipment(counts), [GROUP], "failures")
    return ranked.select(GROUP, NAME, "failures", "rank")


def failures_rollup(counts: DataFrame) -> DataFrame:
    """Totals per (group, name) at grain 0, per group at grain 1 and overall at grain 2.

    Grain 2 always has one row, 0 for an empty fact.
    """
    per_name = failures_by_group_equipment(counts)
    per_group = per_name.groupBy(GROUP).agg(_sum_failures())
    overall = per_group.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"))
    return (
        per_name.select(F.lit(0).alias("grain"), GROUP, NAME, "failures")
        .unionByName(per_group.select(F.lit(1).alias("grain"), GROUP, F.lit(None).cast("string").alias(NAME), "failures"))
        .unionByName(
            overall.select(
                F.lit(2).alias("grain"),
                F.lit(None).cast("string").alias(GROUP),
                F.lit(None).cast("string").alias(NAME),
                "failures",
            )
        )
    )


def group_share_of_failures(counts: DataFrame) -> DataFrame:
    """Per group: failures, distinct non-null names, and share of all failures."""
    per_name = failures_by_group_equipment(counts)
    per_group = per_name.groupBy(GROUP).agg(
        _sum_failures(), F.count(F.col(NAME)).cast("bigint").alias("equipment")
    )
    # One row per group: the window over all groups is small.
    everything = Window.partitionBy()
    return per_group.select(
        GROUP, "failures", "equipment", (F.col("failures") / F.sum("failures").over(everything)).alias("share")
    )


def median_failures_by_group(counts: DataFrame) -> DataFrame:
    """Per group: number of failing names and the median of their failures (mean of the middle two)."""
    per_name = failures_by_group_equipment(counts)
    return per_name.groupBy(GROUP).agg(
        F.count(F.lit(1)).cast("bigint").alias("equipment"),
        F.median("failures").cast("double").alias("median_failures"),
    )


def failures_by_level(counts: DataFrame) -> DataFrame:
    """Per (group, level as written): failures. Needs counts with a ``level`` key."""
    return counts.groupBy(GROUP, "level").agg(_sum_failures())


def failures_by_sensor_and_level(counts: DataFrame) -> DataFrame:
    """equipment_group_name, equipment_name, sensor_id, level as written, failures."""
    return counts.groupBy(GROUP, NAME, "sensor_id", "level").agg(_sum_failures())


def failure_pivot_group_by_level(counts: DataFrame) -> DataFrame:
    """Per group: error, warning, critical and other failures; levels compare ignoring case."""
    level = F.upper(F.col("level"))

    def share(condition: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("failures"))), F.lit(0)).cast("bigint").alias(name)

    known = level.isin("ERROR", "WARNING", "CRITICAL")
    return counts.groupBy(GROUP).agg(
        share(level == "ERROR", "error"),
        share(level == "WARNING", "warning"),
        share(level == "CRITICAL", "critical"),
        share(level.isNull() | ~known, "other"),
    )


def failure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows per (group, name) in two facts, and the difference; a missing equipment has 0.

    NULL names and groups are values and equal each other.
    """
    rows = before.select(GROUP, NAME, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(GROUP, NAME, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    counts = rows.groupBy(GROUP, NAME).agg(F.sum("b").alias("failures_before"), F.sum("a").alias("failures_after"))
    return counts.withColumn("change", F.col("failures_after") - F.col("failures_before"))


# Reference SQL (DuckDB) over the fact expression, one statement per question.
TOTAL_FAILURES_SQL = FACT_CTES + "SELECT count(*) AS total_failures FROM fact"

FAILURES_BY_EQUIPMENT_SQL = FACT_CTES + "SELECT equipment_name, count(*) AS failures FROM fact GROUP BY 1"

TOP_EQUIPMENT_SQL = FAILURES_BY_EQUIPMENT_SQL + " ORDER BY failures DESC, equipment_name ASC NULLS LAST LIMIT 1"

FAILURES_BY_GROUP_EQUIPMENT_SQL = FACT_CTES + """
SELECT equipment_group_name, equipment_name, count(*) AS failures FROM fact GROUP BY 1, 2"""

# A group's fact rows divided by its different names; a missing name is one of them.
AVERAGE_FAILURES_BY_GROUP_SQL = FACT_CTES + """
SELECT equipment_group_name, count(*) / count(DISTINCT coalesce('n' || equipment_name, '')) AS average_failures
FROM fact GROUP BY ALL ORDER BY average_failures, equipment_group_name NULLS LAST"""

FAILURES_BY_SENSOR_SQL = FACT_CTES + """
SELECT equipment_group_name, equipment_name, sensor_id, count(*) AS failures FROM fact GROUP BY 1, 2, 3"""

# A sensor's rank is 1 plus the number of sensors of the same equipment with more failures.
SENSOR_RANKING_SQL = FACT_CTES + """, counts AS (
    SELECT equipment_group_name AS g, equipment_name AS e, sensor_id, count(*) AS failures FROM fact GROUP BY ALL
), sensors AS (SELECT g, e, failures, count(*) AS n FROM counts GROUP BY ALL)
SELECT g AS equipment_group_name, e AS equipment_name, sensor_id, failures, CAST(1 + coalesce((
    SELECT sum(n) FROM sensors s
    WHERE s.g IS NOT DISTINCT FROM c.g AND s.e IS NOT DISTINCT FROM c.e AND s.failures > c.failures), 0) AS INTEGER) AS rank
FROM counts c"""

EQUIPMENT_RANK_WITHIN_GROUP_SQL = FACT_CTES + """
SELECT equipment_group_name, equipment_name, count(*) AS failures,
       CAST(rank() OVER (PARTITION BY equipment_group_name ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM fact GROUP BY 1, 2"""

FAILURES_ROLLUP_SQL = FACT_CTES + """
SELECT 0 AS grain, equipment_group_name, equipment_name, count(*) AS failures FROM fact GROUP BY 2, 3
UNION ALL
SELECT 1, equipment_group_name, NULL, count(*) FROM fact GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, count(*) FROM fact"""

GROUP_SHARE_OF_FAILURES_SQL = FACT_CTES + """
SELECT equipment_group_name, count(*) AS failures, count(DISTINCT equipment_name) AS equipment,
       count(*) / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY 1"""

MEDIAN_FAILURES_BY_GROUP_SQL = FACT_CTES + """
SELECT equipment_group_name, count(*) AS equipment, median(failures) AS median_failures
FROM (SELECT equipment_group_name, equipment_name, count(*) AS failures FROM fact GROUP BY 1, 2)
GROUP BY 1"""

FAILURES_BY_LEVEL_SQL = FACT_CTES + """
SELECT equipment_group_name, level, count(*) AS failures FROM fact GROUP BY 1, 2"""

FAILURES_BY_SENSOR_AND_LEVEL_SQL = FACT_CTES + """
SELECT equipment_group_name, equipment_name, sensor_id, level, count(*) AS failures FROM fact GROUP BY ALL"""

FAILURE_PIVOT_GROUP_BY_LEVEL_SQL = FACT_CTES + """
SELECT equipment_group_name,
       count(*) FILTER (WHERE upper(level) = 'ERROR') AS error,
       count(*) FILTER (WHERE upper(level) = 'WARNING') AS warning,
       count(*) FILTER (WHERE upper(level) = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE level IS NULL OR upper(level) NOT IN ('ERROR', 'WARNING', 'CRITICAL')) AS other
FROM fact GROUP BY 1"""
