"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b); component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest; the
    links become stars after a number of rounds that grows with the logarithm of the longest path.
    Rounds are checkpointed in the shared folder. Links of a node to itself are allowed.
    """
    checkpoint_root(links.sparkSession)
    links = _tidy(links).checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _tidy(_tie(both, larger=True))
        links = _tidy(_tie(links, larger=False)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = links.join(smallest, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        smallest.select("a", F.col("least").alias("b"))
    )
