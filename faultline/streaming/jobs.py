"""Streaming versions of the ingest and the failure questions.

The stream is the landed log: one file per landed log file, with the landed-log columns
(file_name, line_no, line, landed_at), picked up oldest first. Each job writes through a
checkpoint folder, so it can be stopped and restarted without losing or double counting lines:

* The raw-log ingest appends to a date-partitioned Parquet table through Spark's file sink, whose
  commit log makes every landed file appear exactly once.
* Counting jobs count each micro-batch's lines, add them to the counts after the batch before, which
  are kept in the checkpoint folder, and publish the answer as a new version
  (:func:`faultline.plans.lake.publish`); a replayed batch starts from the same counts and publishes
  the same answer again. The counts grow with sensors (or equipment and hours), not with lines.
  Where the counts are the answer, the checkpoint only names the published version: keep the newest two.
* The watermarked hourly job closes a window once event time passes its end plus the allowed
  lateness; lines later than that are dropped, and each closed window is appended once.
* Bad-file alerts are computed per micro-batch, because a landed file arrives whole within one
  batch; each batch's alerts replace that batch's partition, so a replay does not duplicate them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.functions.timeparts import floor_seconds
from faultline.operators import conform, questions
from faultline.operators.fact import sensor_dimension
from faultline.plans import lake
from faultline.schemas import DATE_PARTITIONS, FAILURE_LOG, RAW_LOG_COLUMNS
from faultline.session import checkpoint_root, setting

# What makes each answer of the kept counts, one for each group, name and sensor; None: they are the answer.
ANSWERS: dict[str, Callable[[DataFrame], DataFrame] | None] = {
    "failures_by_sensor": None,
    "top_equipment": questions.top_equipment,
    "sensor_ranking": questions.rank_sensors,
}


def landed_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                      bytes_per_batch: int | None = None) -> DataFrame:
    """Landed log files as a stream, oldest file first, ``files_per_batch`` files per batch.

    With ``bytes_per_batch``, a batch takes as many whole files as fit, at least one, so a
    backlog of many small files needs few batches.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (
        spark.readStream.schema(FAILURE_LOG)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_raw_log_ingest(stream: DataFrame, raw_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse streamed lines and append them to the date-partitioned raw log, each batch's dates in few files."""
    rows = conform.parse_log(stream).select(*RAW_LOG_COLUMNS).hint("rebalance", *DATE_PARTITIONS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", raw_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*DATE_PARTITIONS)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def _static_dimension(sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """The sensor dimension, read once for all batches."""
    checkpoint_root(sensor_map.sparkSession)
    return sensor_dimension(sensor_map, equipment).checkpoint()


def _start_counts(lines: DataFrame, dimension: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame] | None,
                  publish_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep fact rows per ``keys`` (of ``lines`` and the dimension) and publish what ``compute`` makes of them.

    A batch reads the counts that the one before left and writes its own folder, so it can run again after a stop.
    Without ``compute`` the counts are the answer: they are written once, as the published version, and the batch's
    own folder only names it. The newest two versions must stay then.
    """
    kept = os.path.join(checkpoint, "counts")

    def add_batch(new: DataFrame, batch_id: int) -> None:
        # Streams run without adaptive execution; a batch's own jobs may be re-planned.
        spark = new.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        per_sensor = new.groupBy(*new.columns).agg(F.count(F.lit(1)).alias("failures"))
        counts = per_sensor.join(dimension, "sensor_id", "left").select(*keys, "failures")
        if batch_id:
            last = os.path.join(kept, str(batch_id - 1))
            if compute is None:
                named = spark.read.schema("path STRING").parquet(last).first()
                last = named["path"] if named and named["path"] else last  # older checkpoints hold the counts themselves
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(last))
        counts = counts.groupBy(*keys).agg(F.sum("failures").cast("bigint").alias("failures"))
        own = os.path.join(kept, str(batch_id))
        if compute is None:
            path = lake.publish(counts, publish_root, partition_by=(), sort_by=())
            spark.range(1, numPartitions=1).select(F.lit(path).alias("path")).write.mode("overwrite").parquet(own)
        else:
            counts.write.mode("overwrite").parquet(own)
            lake.publish(compute(spark.read.schema(counts.schema).parquet(own)), publish_root, partition_by=(), sort_by=())

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    return _trigger(writer, available_now).start()


def start_failure_answer(stream: DataFrame, sensor_map: DataFrame, equipment: DataFrame, answer: str,
                         publish_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one of the failure answers (``failures_by_sensor``, ``top_equipment``,
    ``sensor_ranking``) current: published after every batch over all lines streamed so far."""
    keys = ["equipment_group_name", "equipment_name", "sensor_id"]
    return _start_counts(conform.parse_log(stream).select("sensor_id"), _static_dimension(sensor_map, equipment), keys,
                         ANSWERS[answer], publish_root, checkpoint, available_now)


def start_hourly_failures(stream: DataFrame, sensor_map: DataFrame, equipment: DataFrame, publish_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Failures per equipment and UTC hour, every late line included; published after every batch.

    One count per equipment and hour ever seen is kept, as no window is ever closed.
    """
    typed = conform.computed_once(conform.parse_log(stream), "sensor_id", "timestamp").where(F.col("timestamp").isNotNull())
    lines = typed.select("sensor_id", floor_seconds(F.col("timestamp"), 3600).alias("window_start"))
    return _start_counts(lines, _static_dimension(sensor_map, equipment), ["equipment_group_name", "equipment_name", "window_start"],
                         None, publish_root, checkpoint, available_now)


def start_hourly_failures_with_watermark(stream: DataFrame, sensor_map: DataFrame, equipment: DataFrame,
                                         out_dir: str, checkpoint: str, lateness: str = "2 hours",
                                         available_now: bool = True) -> StreamingQuery:
    """Failures per equipment and UTC hour, each window written once after event time passes its
    end plus ``lateness``; lines arriving later than that are dropped.

    Windows are counted per sensor (bounded state: only open windows are kept) and turned into
    per-equipment rows when they close; all sensors' windows of one hour close in the same batch.
    The counts are dealt over as many parts as there are cores, since each part writes files in every batch.
    """
    dimension = _static_dimension(sensor_map, equipment)
    typed = conform.computed_once(conform.parse_log(stream), "sensor_id", "timestamp")
    typed = typed.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", lateness)
    per_sensor = typed.groupBy("sensor_id", F.window("timestamp", "1 hour")).agg(F.count(F.lit(1)).alias("_lines"))
    per_sensor = per_sensor.select("sensor_id", F.col("window.start").alias("window_start"), "_lines")

    def write_batch(closed: DataFrame, batch_id: int) -> None:
        joined = closed.join(dimension, "sensor_id", "left")
        hourly = joined.groupBy("equipment_group_name", "equipment_name", "window_start").agg(
            F.sum("_lines").cast("bigint").alias("failures")
        )
        (
            hourly.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(out_dir)
        )

    writer = (
        per_sensor.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    # A stream takes over its session's settings when it starts, and keeps the number of parts in its checkpoint.
    spark = stream.sparkSession
    with setting(spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism):
        return _trigger(writer, available_now).start()


def start_bad_file_alerts(stream: DataFrame, out_dir: str, checkpoint: str, max_bad_share: float = 0.05,
                          available_now: bool = True) -> StreamingQuery:
    """Flag landed files whose lines without a time or sensor exceed ``max_bad_share``."""
    columns = ("file_name", "landed_at")
    typed = conform.computed_once(conform.parse_log(stream, keep=columns), *columns, "timestamp", "sensor_id")
    bad = F.col("timestamp").isNull() | F.col("sensor_id").isNull()

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        per_file = rows.groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(bad, F.lit(1))).alias("bad_lines"),
        )
        alerts = per_file.withColumn("bad_share", F.col("bad_lines") / F.col("lines")).where(
            F.col("bad_share") > max_bad_share
        )
        (
            alerts.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(out_dir)
        )

    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, out_dir: str, schema: str, columns: list[str]) -> DataFrame:
    """Rows written batch by batch by the watermarked and alert jobs, without the batch column."""
    if not os.path.exists(out_dir) and "://" not in out_dir:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch BIGINT").parquet(out_dir).select(*columns)
