"""Writing and reading lake tables.

* Raw tables are Parquet (snappy) and a rerun replaces the whole table, including partitions the
  new input no longer has (static overwrite).
* The prepared fact is published all or nothing without a transactional table format: every
  publish writes a new version folder, and only after that write has committed is the version
  appended to a small ``_versions`` table. Readers take the newest listed version, so they see the
  old fact or the new one, never a mix, and a failed publish leaves the previous fact readable.
  This assumes one publisher at a time.
* Tables are read back with their schema, so partition values keep their exact text (a name like
  ``00012345`` stays a string) and types do not depend on inference.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faultline.plans.folders import NULL_FOLDER, folder, write_folders
from faultline.schemas import FACT_COLUMNS, FACT_PARTITIONS, FAILURE_FACT, struct

VERSIONS = "_versions"
VERSIONS_SCHEMA = "version BIGINT, path STRING, published_at TIMESTAMP, escaped ARRAY<STRING>, whole_files BOOLEAN"

# Folder names cannot hold an empty text, and one name stands for NULL. In published tables such
# values, and those that start with the mark, get the mark in front; reading removes it again.
MARK = "~"


class Version(NamedTuple):
    """One complete publish: its number, its folder, the partition columns with marked texts, and whether its
    files hold the partition columns too."""

    version: int
    path: str
    escaped: tuple[str, ...]
    whole_files: bool = False


def _marked(text: Column) -> Column:
    needs_mark = text.isin("", NULL_FOLDER) | text.startswith(MARK)
    return F.when(needs_mark, F.concat(F.lit(MARK), text)).otherwise(text)


def _marked_text(text: str) -> str:
    return MARK + text if text in ("", NULL_FOLDER) or text.startswith(MARK) else text


def _unmarked(text: Column) -> Column:
    return F.when(text.startswith(MARK), F.substr(text, F.lit(len(MARK) + 1))).otherwise(text)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = True) -> None:
    """Replace the table at ``path`` with ``df`` (Parquet, snappy).

    With ``partition_by`` there is one directory per value combination, and rows are first
    rebalanced on those columns so each task writes few directories; adaptive execution splits a
    very large value over several tasks instead of sending it to one.
    """
    if partition_by and cluster:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table with a fixed schema; partition columns come back in schema order."""
    df = spark.read.schema(struct(schema)).parquet(path)
    return df.select(*(columns or struct(schema).fieldNames()))


def read_if_present(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such folder; other errors are raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str, at_most: int | None = None) -> Version | None:
    """The newest complete publish under ``root`` (numbered ``at_most`` or lower, if given), or None."""
    versions = read_if_present(spark, os.path.join(root, VERSIONS), VERSIONS_SCHEMA)
    if versions is None:
        return None
    if at_most is not None:
        versions = versions.where(F.col("version") <= at_most)
    newest = versions.orderBy(F.desc("version")).limit(1).collect()
    if not newest:
        return None
    return Version(newest[0]["version"], newest[0]["path"], tuple(newest[0]["escaped"] or ()), bool(newest[0]["whole_files"]))


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = FACT_PARTITIONS,
            sort_by: Sequence[str] = ("timestamp",), table_format: str = "parquet",
            options: Mapping[str, str] | None = None) -> str:
    """Publish ``df`` as a new version below ``root``; returns the version's path.

    ``options`` go to Spark's writer. Partitioned tables without any are written by
    :func:`faultline.plans.folders.write_folders`, as they may have a folder for every sensor.

    The data is written under a fresh folder first; the version becomes visible only when its
    row is appended to ``_versions`` after the write committed. With a transactional
    ``table_format`` (such as ``delta``, when installed) the table at ``root`` is overwritten in
    place and the format provides the all-or-nothing replacement.
    """
    if table_format != "parquet":
        data = df.hint("rebalance", *partition_by) if partition_by else df
        writer = data.write.format(table_format).mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(root)
        return root
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current.version + 1
    escaped = [c for c in partition_by if isinstance(df.schema[c].dataType, StringType)]
    df = df.withColumns({c: _marked(F.col(c)) for c in escaped}) if escaped else df
    path = os.path.join(root, f"version={version:08d}-{uuid.uuid4().hex[:8]}")
    data = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        data = data.sortWithinPartitions(*partition_by, *sort_by)
    whole_files = bool(partition_by) and not options
    if whole_files:
        write_folders(data if sort_by else data.sortWithinPartitions(*partition_by), path, partition_by)
    else:
        writer = data.write.mode("errorifexists").option("compression", "snappy").options(**(options or {}))
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    row = (version, path, dt.datetime.now(dt.timezone.utc), F.array(*map(F.lit, escaped)), whole_files)
    fields = struct(VERSIONS_SCHEMA)
    marker = spark.range(1, numPartitions=1).select(
        *[(v if isinstance(v, Column) else F.lit(v)).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]
    )
    marker.write.mode("append").parquet(os.path.join(root, VERSIONS))
    return path


def read_published(spark: SparkSession, root: str, schema: str = FAILURE_FACT,
                   columns: Sequence[str] = FACT_COLUMNS, table_format: str = "parquet",
                   version: int | None = None, inside: Mapping[str, str | None] | None = None) -> DataFrame:
    """The newest complete version under ``root``, with the given schema and column order.

    ``version`` names an earlier one (Parquet only): the newest that is not numbered higher. Spark takes in the
    names of all folders first, to skip those that a filter rules out; its time for that grows with the square of
    their number. ``inside`` looks only at folders of the given values of the leading partition columns (``...``
    for any value); an empty one reads all files without their folders' names.
    """
    if table_format != "parquet":
        return spark.read.format(table_format).load(root).select(*columns)
    current = latest_version(spark, root, version)
    if current is None:
        raise FileNotFoundError(f"nothing published under {root}")
    if inside is None or not current.whole_files:
        table = read_table(spark, current.path, schema, columns)
    elif inside:
        marked = {c: _marked_text(v) if isinstance(v, str) and c in current.escaped else v for c, v in inside.items()}
        wanted = os.path.join(current.path, *(f"{c}=*" if v is ... else folder(c, v) for c, v in marked.items()))
        table = read_if_present(spark, wanted, schema, basePath=current.path)
        table = (spark.createDataFrame([], schema) if table is None else table).select(*columns)
    else:
        table = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(current.path).select(*columns)
    return table.select(*[_unmarked(F.col(c)).alias(c) if c in current.escaped else c for c in table.columns])
