"""Readers for landed files on storage, producing the same shapes as the landed tables.

* Failure logs are text, usually gzip-compressed (the file suffix picks the codec). Only a line feed ends a
  line: a carriage return or NUL belongs to it, and blank lines count.
* Sensor maps are CSV files and equipment registers are JSON files; both are small, so each file
  is read whole and parsed by :mod:`faultline.sources.sensor_csv` or
  :mod:`faultline.sources.equipment_json`.

Paths may be files, globs or folders, which are searched with all folders below. A file is named by its
path, or by its path below the folder ``under`` where one is given; ``landed_at`` is its modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _file_name(under: str | None) -> Column:
    # Spark gives an address with escaped characters, among which '+' stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return path if under is None else F.substring_index(path, under.rstrip("/") + "/", -1)


def _text(spark: SparkSession, path: str, **options: bool | str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True, **options)


def log_lines(spark: SparkSession, path: str, under: str | None = None) -> DataFrame:
    """One row per line of every log file: file_name, line_no (NULL), line, landed_at.

    Lines stream through Spark's text reader, so files of any size work; uncompressed files are
    split across tasks, gzip files take one task each. Use :func:`numbered_log_lines` for line numbers.
    """
    return _text(spark, path, lineSep="\n").select(
        _file_name(under).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def numbered_log_lines(spark: SparkSession, path: str, under: str | None = None) -> DataFrame:
    """Like :func:`log_lines`, with each line's number in its file, from 1.

    Files may be larger than a machine's memory: a first pass counts the lines of every split of every
    file, and a line's number is the lines of the splits before its own plus its place in the split. Only
    the counts are grouped; lines stay where they are read.
    """
    split = ["_metadata.file_path", "_metadata.file_block_start"]
    # Ids rise from line to line of a split, and both passes read the same splits.
    lines = _text(spark, path, lineSep="\n").select(
        F.col(split[0]).alias("_file"), F.col(split[1]).alias("_split"), F.monotonically_increasing_id().alias("_id"),
        _file_name(under).alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    splits = lines.groupBy("_file", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_split")) - F.col("_lines")
    splits = splits.select("_file", "_split", (before - F.col("_first") + 1).alias("_shift"))
    numbered = lines.join(splits, ["_file", "_split"])
    return numbered.select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line", "landed_at")


def landed_text_files(spark: SparkSession, path: str, under: str | None = None) -> DataFrame:
    """One row per file with its whole text: file_name, content, landed_at."""
    return _text(spark, path, wholetext=True).select(
        _file_name(under).alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
