"""Tables that change a few data folders at a time, switched over in one step.

A lake folder holds tables whose rows lie in *parts*: one folder for each partition of each write. The list
of parts that count is itself a small published table. A change writes new parts beside the old ones, then
publishes a new list (:func:`switch`). Readers take the newest list, so they see all of a change or nothing
of it, in every table of the lake at once; parts that it doesn't name keep their files. A run that stops
before its switch leaves folders that no list names. One writer at a time is assumed.

Replaced folders stay on storage, for readers that still use an earlier list. :func:`unlisted_folders`
names those that may be removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.plans import lake
from faultline.plans.folders import write_folders
from faultline.schemas import struct
from faultline.session import setting

LIST = "_parts"
LIST_SCHEMA = "table STRING, batch STRING, partition STRING"


class Part(NamedTuple):
    """A data folder: its table, the write that made it, and its partition (``year=2022/month=3``, or '')."""

    table: str
    batch: str
    partition: str

    def path(self, root: str) -> str:
        return os.path.join(root, self.table, f"batch={self.batch}", self.partition).rstrip("/")


def listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Look through folders with a few tasks for each core; Spark would start one for every folder."""
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def current(spark: SparkSession, root: str) -> set[Part]:
    """The parts that count now; none in a new lake."""
    if lake.latest_version(spark, os.path.join(root, LIST)) is None:
        return set()
    listed = lake.read_published(spark, os.path.join(root, LIST), LIST_SCHEMA, struct(LIST_SCHEMA).fieldNames())
    return {Part(*row) for row in listed.collect()}


def write(rows: DataFrame, root: str, table: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
          rebalance: bool = True) -> set[Part]:
    """Write rows as new parts, which count only once they are switched to."""
    batch = uuid.uuid4().hex
    folder = os.path.join(root, table, f"batch={batch}")
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.option("compression", "snappy")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    with listing(rows.sparkSession):
        files = rows.sparkSession.read.schema(rows.schema).parquet(folder).inputFiles()
    inside = (unquote(file).rpartition(f"/batch={batch}/")[2] for file in files)
    return {Part(table, batch, os.path.dirname(name)) for name in inside}


def write_apart(rows: DataFrame, root: str, table: str, by: str, partition_by: Sequence[str]) -> set[Part]:
    """Write rows as new parts in one job, those of each value of ``by`` apart, as if written one after another."""
    run, keys = uuid.uuid4().hex, ["batch", *partition_by]
    rows = rows.withColumn("batch", F.concat(F.lit(f"{run}-"), F.md5(by))).repartition(*keys).sortWithinPartitions(*keys)
    write_folders(rows, os.path.join(root, table), keys)
    found = _listed(rows.sparkSession, os.path.join(root, table, f"batch={run}-*")).select(*_batch_and_partition("path"))
    return {Part(table, *row) for row in found.distinct().collect()}


def switch(spark: SparkSession, root: str, drop: Iterable[Part] = (), add: Iterable[Part] = ()) -> None:
    """Replace the parts in ``drop`` by those in ``add``, for all readers at once."""
    kept = sorted((current(spark, root) - set(drop)) | set(add))
    lake.publish(spark.createDataFrame(kept, LIST_SCHEMA).coalesce(1), os.path.join(root, LIST), (), ())


def read(spark: SparkSession, root: str, table: str, schema: str, parts: Iterable[Part] | None = None) -> DataFrame:
    """The rows of a table (or of the given parts of it), with the columns of ``schema``."""
    return _read(spark, root, table, schema, parts).select(*struct(schema).fieldNames())


def _read(spark: SparkSession, root: str, table: str, schema: str, parts: Iterable[Part] | None) -> DataFrame:
    wanted = sorted(p for p in (current(spark, root) if parts is None else parts) if p.table == table)
    reader = spark.read.schema(f"{schema}, batch STRING").option("basePath", os.path.join(root, table))
    if not wanted:
        return spark.createDataFrame([], schema)
    with listing(spark):
        return reader.parquet(*[part.path(root) for part in wanted])


def _batch_and_partition(address: str) -> list[Column]:
    return [F.regexp_extract(address, r"/batch=([^/]+)/(?:(.*)/)?[^/]+$", k + 1).alias(c) for k, c in enumerate(("batch", "partition"))]


def with_files(spark: SparkSession, root: str, table: str, schema: str, parts: Iterable[Part] | None = None) -> DataFrame:
    """Like :func:`read`, with the data file of each row as ``part_file``."""
    wanted = {p for p in (current(spark, root) if parts is None else parts) if p.table == table}
    if not wanted:
        return spark.createDataFrame([], schema + ", part_file STRING")
    return _read(spark, root, table, schema, wanted).withColumn("part_file", F.col("_metadata.file_path"))


def of_rows(table: str, rows: DataFrame) -> set[Part]:
    """The parts that hold rows of :func:`with_files`."""
    found = rows.select("part_file").distinct().select(*_batch_and_partition("part_file")).distinct()
    return {Part(table, *row) for row in found.collect()}


def data_files(spark: SparkSession, root: str, parts: Iterable[Part]) -> DataFrame:
    """batch, partition and bytes of every data file of the given parts."""
    folders = [part.path(root) for part in sorted(parts)]
    if not folders:
        return spark.createDataFrame([], "batch STRING, partition STRING, bytes BIGINT")
    return _listed(spark, folders).select(*_batch_and_partition("path"), F.col("length").alias("bytes"))


def _listed(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """path and length of data files, without reading them."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
    with listing(spark):
        return reader.load(folders).select("path", "length")


def unlisted_folders(spark: SparkSession, root: str, table: str) -> list[str]:
    """Data folders of a table that the newest list doesn't name: replaced, or left by a stopped run."""
    found = _listed(spark, os.path.join(root, table)).select(*_batch_and_partition("path")).distinct().collect()
    return sorted(part.path(root) for part in {Part(table, *row) for row in found} - current(spark, root))
