"""A lake kept current as files land: raw log and failure fact change together, a few folders at a time.

Files of all three kinds are taken in landing order, each exactly once. A batch

* appends the lines of new logs to the raw log (by event date) and to the fact (by sensor),
* finds the sensors whose equipment a new map or register changes, and writes anew only the fact's
  folders that hold lines of such sensors, from the lines already there,
* switches readers over to all of it in one step (:mod:`faultline.plans.parts`).

After every batch the fact equals a full build over all files taken so far. The fact marks one row of every
line (``first``), so a line that was multiplied by repeated map or register rows can be joined again.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faultline.operators import conform, fact
from faultline.plans import parts
from faultline.plans.parts import Part
from faultline.schemas import DATE_PARTITIONS, FAILURE_FACT, RAW_EQUIPMENT, RAW_LOG, RAW_LOG_COLUMNS, RAW_SENSOR_MAP

TAKEN, LOG, MAP, EQUIPMENT, FACT = "taken_files", "raw_log", "raw_sensor_map", "raw_equipment", "fact"
TAKEN_SCHEMA = "kind STRING, file_name STRING, landed_at TIMESTAMP"
#: The stored tables also know the file that each line came from.
LOG_SCHEMA = RAW_LOG + ", file_name STRING"
FACT_SCHEMA = FAILURE_FACT + ", file_name STRING, first BOOLEAN, bucket INT"

#: Folders over which a batch's fact rows are dealt by sensor. More of them leave more of the fact untouched when
#: a sensor's equipment changes, and make smaller files.
BUCKETS = 16
#: Merged data files hold up to about this many bytes.
FILE_BYTES = 128 << 20
MERGED_AT_ONCE = 16


def take_files(landed: dict[str, DataFrame], root: str, max_files: int | None = None) -> tuple[set[Part], DataFrame] | None:
    """Choose up to ``max_files`` files that were not taken yet, oldest first (ties by name), or None.

    ``landed`` has a table with file_name and landed_at for each kind of file. The choice is written down
    before it is used, so all that follows sees the same files; it counts once its part is switched to.
    """
    spark = next(iter(landed.values())).sparkSession
    files = None
    for kind, table in landed.items():
        own = table.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).select(F.lit(kind).alias("kind"), "*")
        files = own if files is None else files.unionByName(own)
    waiting = files.join(parts.read(spark, root, TAKEN, TAKEN_SCHEMA), ["kind", "file_name"], "left_anti")
    if max_files is not None:
        waiting = waiting.orderBy("landed_at", "file_name", "kind").limit(max_files)
    written = parts.write(waiting, root, TAKEN)
    chosen = parts.read(spark, root, TAKEN, TAKEN_SCHEMA, written)
    return (written, chosen) if chosen.limit(1).count() else None


def rows_of(landed: DataFrame, chosen: DataFrame, kind: str) -> DataFrame:
    """The rows of the chosen files. Parquet skips row groups that hold only names before or after all of these."""
    names = chosen.where(F.col("kind") == kind).select("file_name")
    ends = names.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
    between = F.col("file_name").between(F.lit(ends["first"]), F.lit(ends["last"]))
    return landed.where(between).join(names, "file_name", "left_semi")


def append_log(landed_log: DataFrame, root: str, at: dt.datetime | None = None, apart: bool = False) -> set[Part]:
    """Parse landed lines into new parts of the raw log; those of each file ``apart``, if wanted."""
    rows = conform.parse_log(landed_log, keep=("file_name",), at=at).select(*RAW_LOG_COLUMNS, "file_name")
    if apart:
        return parts.write_apart(rows, root, LOG, "file_name", DATE_PARTITIONS)
    return parts.write(rows, root, LOG, DATE_PARTITIONS)


def _equipment_of_sensors(sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each sensor's distinct names and groups, how often the fact repeats its lines for them, and one marked first."""
    names = ["equipment_name", "equipment_group_name"]
    rows = fact.sensor_dimension(sensor_map, equipment).groupBy("sensor_id", *names).agg(F.count("*").alias("times"))
    first = rows.groupBy("sensor_id").agg(F.min(F.struct(*names)).alias("_first"))
    return rows.join(first, "sensor_id").withColumn("first", F.struct(*names).eqNullSafe(F.col("_first"))).drop("_first")


def _changed_sensors(before: DataFrame, after: DataFrame) -> DataFrame:
    """sensor_id of sensors whose lines lead to other fact rows; one without equipment is like one not mapped."""

    def code(name: Column, group: Column, times: Column) -> Column:
        return F.xxhash64(name.isNull(), name, group.isNull(), group, times).cast("decimal(38,0)")

    def codes(rows: DataFrame, column: str) -> DataFrame:
        own = code(F.col("equipment_name"), F.col("equipment_group_name"), F.col("times"))
        return rows.groupBy("sensor_id").agg(F.sum(own).cast("decimal(38,0)").alias(column))

    none = code(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(1).cast("long"))
    both = codes(before, "before").join(codes(after, "after"), "sensor_id", "full")
    return both.where(F.coalesce("before", none) != F.coalesce("after", none)).select("sensor_id")


def _fact_rows(lines: DataFrame, equipment_of: DataFrame, buckets: int) -> DataFrame:
    joined = fact.join_on_sensor(lines, equipment_of, hot=fact.hot_sensors(lines))
    again = F.explode(F.sequence(F.lit(1), F.coalesce(F.col("times"), F.lit(1)).cast("int"))).alias("_time")
    rows = joined.select("*", again).withColumns({
        "first": F.coalesce("first", F.lit(True)) & (F.col("_time") == 1),
        "bucket": F.pmod(F.xxhash64("sensor_id"), F.lit(buckets)).cast("int"),
    })
    return rows.select("sensor_id", "equipment_name", "equipment_group_name", "timestamp", "level", "file_name", "first", "bucket")


def refresh_fact(failure_log: DataFrame, sensor_map_files: DataFrame, equipment_files: DataFrame, root: str,
                 max_files: int | None = None, buckets: int = BUCKETS, at: dt.datetime | None = None) -> bool:
    """Take the next batch of landed files into the lake at ``root``; False when none was waiting."""
    spark = failure_log.sparkSession
    taken = take_files({LOG: failure_log, MAP: sensor_map_files, EQUIPMENT: equipment_files}, root, max_files)
    if taken is None:
        return False
    new, chosen = taken
    kinds = {row["kind"] for row in chosen.select("kind").distinct().collect()}
    before = parts.current(spark, root)
    if MAP in kinds:
        new |= parts.write(conform.raw_sensor_map(rows_of(sensor_map_files, chosen, MAP), at=at), root, MAP)
    if EQUIPMENT in kinds:
        new |= parts.write(conform.raw_equipment(rows_of(equipment_files, chosen, EQUIPMENT), at=at), root, EQUIPMENT)
    if LOG in kinds:
        new |= append_log(rows_of(failure_log, chosen, LOG), root, at)

    def known(listed: set[Part]) -> DataFrame:
        maps = parts.read(spark, root, MAP, RAW_SENSOR_MAP, listed)
        return _equipment_of_sensors(maps, parts.read(spark, root, EQUIPMENT, RAW_EQUIPMENT, listed))

    stale: set[Part] = set()
    if kinds & {MAP, EQUIPMENT}:
        changed = _changed_sensors(known(before), known(before | new))
        sensors = parts.with_files(spark, root, FACT, FACT_SCHEMA, before).select("sensor_id", "part_file").distinct()
        stale = parts.of_rows(FACT, sensors.join(changed, "sensor_id", "left_semi"))
    columns = ["sensor_id", "timestamp", "level", "file_name"]
    lines = parts.read(spark, root, LOG, LOG_SCHEMA, new).select(*columns)
    lines = lines.unionByName(parts.read(spark, root, FACT, FACT_SCHEMA, stale).where("first").select(*columns))
    if LOG in kinds or stale:
        new |= parts.write(_fact_rows(lines, known(before | new), buckets), root, FACT, ["bucket"], ["sensor_id", "timestamp"])
    parts.switch(spark, root, drop=stale, add=new)
    return True


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The failure fact over all files taken so far."""
    return parts.read(spark, root, FACT, FAILURE_FACT)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw log over all files taken so far."""
    return parts.read(spark, root, LOG, RAW_LOG)


def withdraw_log_file(spark: SparkSession, root: str, file_name: str) -> bool:
    """Take a log file's lines back out of raw log and fact, both in one step; False if none of it was there.

    Only folders that hold its rows are written anew. The file counts as not taken afterwards, so landing it
    again brings its lines back.
    """
    listed, drop, add = parts.current(spark, root), set(), set()
    own = F.col("file_name") == file_name
    for table, schema, keys in (
        (LOG, LOG_SCHEMA, DATE_PARTITIONS), (FACT, FACT_SCHEMA, ["bucket"]), (TAKEN, TAKEN_SCHEMA, []),
    ):
        mine = own & (F.col("kind") == LOG) if table == TAKEN else own
        held = parts.of_rows(table, parts.with_files(spark, root, table, schema, listed).where(mine))
        if held:
            add |= parts.write(parts.read(spark, root, table, schema, held).where(~mine), root, table, keys)
            drop |= held
    if drop:
        parts.switch(spark, root, drop, add)
    return bool(drop)


def ingest_new_log_files(landed_log: DataFrame, root: str, max_files: int | None = None, at: dt.datetime | None = None,
                         apart: bool = False) -> bool:
    """Append up to ``max_files`` new log files to the raw log alone, oldest first; False when none was waiting.

    ``apart`` gives every file data files of its own, as if each had been appended by itself.
    """
    taken = take_files({LOG: landed_log}, root, max_files)
    if taken is None:
        return False
    new, chosen = taken
    parts.switch(landed_log.sparkSession, root, add=new | append_log(rows_of(landed_log, chosen, LOG), root, at, apart))
    return True


def _merges(table: str, files: list[Row], file_bytes: int) -> dict[Part, int]:
    """Parts to merge, with a number: those of one partition and number become one file.

    ``files`` has batch, partition, bytes and files of every part. A partition that fits into one file becomes
    one; in a larger one, the smallest parts are put together as long as they fit.
    """
    partitions = defaultdict(list)
    for row in sorted(files, key=lambda row: (row["bytes"], row["batch"])):
        partitions[row["partition"]].append(row)
    chosen: dict[Part, int] = {}
    for own in partitions.values():
        groups: list[list[Row]] = [[]]
        for row in own:
            if groups[-1] and sum(r["bytes"] for r in groups[-1]) + row["bytes"] > file_bytes:
                groups.append([])
            groups[-1].append(row)
        for number, group in enumerate(groups):
            if sum(r["files"] for r in group) > 1 and sum(r["bytes"] for r in group) <= file_bytes:
                chosen |= {Part(table, r["batch"], r["partition"]): number for r in group}
    return chosen


def merge_small_files(spark: SparkSession, root: str, table: str, schema: str, partition_by: Sequence[str] = (),
                      file_bytes: int = FILE_BYTES) -> None:
    """Merge a table's small data files, without changing its rows, until none fit together.

    Readers see the old or the new files; a stopped run changes nothing and can be repeated.
    """
    while True:
        listed = {part for part in parts.current(spark, root) if part.table == table}
        files = parts.data_files(spark, root, listed).groupBy("batch", "partition")
        numbers = _merges(table, files.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("files")).collect(), file_bytes)
        # Large partitions make many files; a few of each are written at a time.
        numbers = {part: number for part, number in numbers.items() if number < MERGED_AT_ONCE}
        if not numbers:
            return
        merged = None
        for number in sorted(set(numbers.values())):
            own = parts.read(spark, root, table, schema, [p for p, n in numbers.items() if n == number])
            own = own.withColumn("_file", F.lit(number))
            merged = own if merged is None else merged.unionByName(own)
        merged = merged.repartition(*partition_by, "_file").drop("_file")
        parts.switch(spark, root, drop=numbers, add=parts.write(merged, root, table, partition_by, rebalance=False))


def _files_by_date(spark: SparkSession, root: str, name: str) -> DataFrame:
    rows = parts.with_files(spark, root, LOG, LOG_SCHEMA).groupBy(*DATE_PARTITIONS, "part_file").agg(F.count("*").alias("lines"))
    return rows.groupBy(*DATE_PARTITIONS).agg(F.sum("lines").alias("lines"), F.count("*").alias(name))


def compact_raw_log(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the raw log's small files: year, month, day, lines, files_before and files_after of every date."""
    before = _files_by_date(spark, root, "files_before")
    merge_small_files(spark, root, LOG, LOG_SCHEMA, DATE_PARTITIONS, file_bytes)
    merge_small_files(spark, root, TAKEN, TAKEN_SCHEMA, file_bytes=file_bytes)
    after = _files_by_date(spark, root, "files_after").drop("lines")
    same = [before[c].eqNullSafe(after[c]) for c in DATE_PARTITIONS]
    return before.join(after, same).select(*[before[c] for c in DATE_PARTITIONS], "lines", "files_before", "files_after")
