"""Skew-safe ranking within groups.

``rank() OVER (PARTITION BY p ORDER BY v DESC)`` sends every row of a partition to one task. Here
the rank is computed from a histogram instead: rows are counted per (p, v), a window runs over
those counts only (a partition holds one row per distinct value, far fewer than its rows), and
the rank is joined back. ``rank = 1 + rows of the same partition with a larger value``, so ties
share a rank and the next rank skips (1, 1, 3), exactly as ``rank()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, partition_cols: Sequence[str], value_col: str) -> DataFrame:
    """One row per (partition, distinct non-null value) with ``rank`` (INT) and ``rows`` (BIGINT)."""
    hist = df.where(F.col(value_col).isNotNull()).groupBy(*partition_cols, value_col).agg(
        F.count(F.lit(1)).alias("rows")
    )
    above = Window.partitionBy(*partition_cols).orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return hist.withColumn("rank", (F.coalesce(F.sum("rows").over(above), F.lit(0)) + 1).cast("int"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns where NULL equals NULL; the output keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_descending(df: DataFrame, partition_cols: Sequence[str], value_col: str, rank_col: str = "rank",
                    max_rank: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = rank by descending ``value_col`` within ``partition_cols``.

    Rows with a NULL value are dropped. With ``max_rank`` only rows ranked at most that are kept,
    and only their few values are joined back.
    """
    ranks = value_ranks(df, partition_cols, value_col).drop("rows")
    if max_rank is not None:
        ranks = ranks.where(F.col("rank") <= max_rank)
    ranks = ranks.withColumnRenamed("rank", rank_col)
    return join_null_safe(df.where(F.col(value_col).isNotNull()), ranks, [*partition_cols, value_col])
