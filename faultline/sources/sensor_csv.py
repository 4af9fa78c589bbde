"""Sensor-map CSV files read by header name.

Each landed file is one row holding the whole CSV text. Files are small, so a file is split into
lines inside one task (``posexplode`` of the split text), and the header of the same file binds
each field to its column by position, whatever the column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.logline import strict_int

BYTE_ORDER_MARK = "\ufeff"


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(text, r'(?s)^"(.*)"\z', "$1")


def _without_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def read_sensor_map_csv(files: DataFrame) -> DataFrame:
    """Untyped rows of every landed CSV, bound by header name.

    Output: file_name, line_number (1 is the header), equipment_id and sensor_id as text with
    one pair of enclosing quotes removed and white space kept (an empty field is NULL), both fields
    as written (equipment_field, sensor_field), from which ids are typed, and the file's landed_at. Blank lines are skipped; repeated header lines and exact repeats stay.
    """
    lines = F.split(F.regexp_replace(F.col("content"), "^" + BYTE_ORDER_MARK, ""), "\n")
    header = F.transform(F.split(_without_cr(F.get(F.col("_lines"), 0)), ","), lambda name: unquote(strip_white_space(name)))
    # Split each file and find its two columns once, before one row per line is produced.
    per_file = files.select("file_name", "landed_at", lines.alias("_lines")).select(
        "file_name",
        "landed_at",
        "_lines",
        F.array_position(header, "equipment_id").cast("int").alias("_equipment_at"),
        F.array_position(header, "sensor_id").cast("int").alias("_sensor_at"),
    )
    exploded = per_file.select(
        "file_name", "landed_at", "_equipment_at", "_sensor_at", F.posexplode("_lines").alias("_pos", "_raw")
    )
    body = exploded.where(F.col("_pos") >= 1).withColumn("_line", _without_cr(F.col("_raw")))
    body = body.where(~F.col("_line").rlike(r"^\s*$"))
    fields = F.split(F.col("_line"), ",", -1)

    def written(at: str) -> Column:
        return F.get(fields, F.col(at) - 1)

    def field(at: str) -> Column:
        return F.nullif(unquote(written(at)), F.lit(""))

    return body.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        field("_equipment_at").alias("equipment_id"),
        field("_sensor_at").alias("sensor_id"),
        written("_equipment_at").alias("equipment_field"),
        written("_sensor_at").alias("sensor_field"),
        "landed_at",
    )


def typed_id(written: Column) -> Column:
    """A field as written to INT: white space and one pair of quotes removed, then signed digits in range.

    Most ids are bare digits with nothing to remove; those are told by one pattern.
    """
    bare = F.when(written.rlike(r"^[+-]?[0-9]{1,9}\z"), written.try_cast("int"))
    return F.coalesce(bare, strict_int(strip_white_space(unquote(strip_white_space(written)))))


def rows_with_unreadable_ids(raw_rows: DataFrame) -> DataFrame:
    """Rows of :func:`read_sensor_map_csv` whose equipment or sensor id does not type as INT."""
    bad = typed_id(F.col("equipment_field")).isNull() | typed_id(F.col("sensor_field")).isNull()
    return raw_rows.where(bad).select("file_name", "line_number", "equipment_id", "sensor_id")
