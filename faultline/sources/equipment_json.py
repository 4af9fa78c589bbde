"""Equipment registers: pretty-printed JSON arrays of objects, one landed file per row.

Spark's JSON parser is lenient: it wraps a lone object into an array and ignores text after the
closing bracket. A register is accepted only if its whole content is one array whose elements are
all objects, so truncated uploads are rejected instead of yielding a partial equipment list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A register is checked as the first of two elements of an array: the parser ignores what follows a
# complete value, so only the known second element shows that the register ended where it should.
WRAPPED = "array<array<map<string,string>>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The three fields a register object carries; a JSON string or number stays as written, null or a missing key becomes NULL. Other keys are ignored.
RECORDS = "array<struct<equipment_id:string,name:string,group_name:string>>"
# From one number outside strings to the next. Numbers are put in quotes before the three fields are read, as
# the parser would rewrite them (1.50 as 1.5, 1e3 as 1000.0).
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Ids once more as variants, which know whether an id was written as a string or as a number.
WRITTEN_IDS = "array<struct<equipment_id:variant>>"


def is_register(content: Column) -> Column:
    """True when the content is one JSON array whose elements are all objects."""
    wrapped = F.from_json(F.concat(F.lit("["), content, F.lit(',[{"register":"ends"}]]')), WRAPPED, STRICT)
    objects = F.get(wrapped, F.lit(0))
    ended = F.get(F.get(wrapped, F.lit(1)), F.lit(0))["register"] == "ends"
    return F.coalesce((F.size(wrapped) == 2) & ended & F.forall(objects, lambda e: e.isNotNull()), F.lit(False))


def read_equipment_json(files: DataFrame) -> DataFrame:
    """Untyped records of every valid register: file_name, position (0-based), the three fields as
    text, id_quoted (whether the id was written as a JSON string), and the file's landed_at."""
    valid = files.where(is_register(F.col("content")))
    as_written = F.regexp_replace("content", NUMBER, '$1"$2"')
    parsed = valid.select(
        "file_name", "landed_at", F.from_json(as_written, RECORDS).alias("r"), F.from_json("content", WRITTEN_IDS).alias("w")
    )
    records = parsed.select("file_name", "landed_at", F.posexplode(F.arrays_zip("r", "w")).alias("position", "both"))
    records = records.select("file_name", "landed_at", "position", "both.r", "both.w")
    return records.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.col("r.equipment_id").alias("equipment_id"),
        (F.schema_of_variant("w.equipment_id") == "STRING").alias("id_quoted"),
        F.col("r.name").alias("name"),
        F.col("r.group_name").alias("group_name"),
        "landed_at",
    )


def rejected_registers(files: DataFrame) -> DataFrame:
    """Landed registers that are not one JSON array of objects: file_name, landed_at, content_chars."""
    return files.where(~is_register(F.col("content"))).select(
        "file_name", "landed_at", F.length("content").cast("int").alias("content_chars")
    )


def typed_equipment_id(raw: Column, quoted: Column) -> Column:
    """A JSON integer, or a string of digits after trimming white space, as INT; NULL otherwise.

    Only numbers may carry a sign.
    """
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    digits = F.when(quoted, text.rlike(r"^[0-9]+\z")).otherwise(text.rlike(r"^-?[0-9]+\z"))
    return F.when(digits, text.try_cast("int"))
