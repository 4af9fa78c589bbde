"""Column expressions that cut a failure-log line into its fields.

A well-formed line (``→`` is a tab)::

    [2022-03-01 08:00:00]→ERROR→sensor[10]:→(temperature→71.5, vibration→-3.25)

Everything here is a built-in Spark expression, so parsing runs inside whole-stage code generation,
filters above it still push down, and a dirty line never fails the job: text fields that cannot be
found come back as ``''`` and typed fields as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slash date: 4 digits, '/', 2 digits, '/', 1 or 2 digits. It is rewritten with dashes and
# midnight appended; the day keeps the digits it was written with.
SLASH_DATE = r"(\d{4})/(\d{2})/(\d{1,2})"
SLASH_DATE_REPLACEMENT = "$1-$2-$3 00:00:00"

# The five raw fields of a (rewritten) line.
TIME_FIELD = r"(?s)^\[(.+)\]\t"  # from a leading '[' to the last ']' followed by a tab
LEVEL_FIELD = r"\]\t(\w+)\t"  # first word between ']'+tab and a tab
SENSOR_FIELD = r"sensor\[(\d+)\]"  # digits of the first sensor[...]
READING_VALUE = r"^(-?[\d.]+)"  # optional minus, then digits and dots, right after the label
TEMPERATURE_LABEL = "temperature"
VIBRATION_LABEL = "vibration"

# Time text the parser accepts: y-M-d, optionally ' H:m:s' with up to 6 fraction digits.
TIME_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?\z"


def normalize_dates(line: Column) -> Column:
    """Rewrite every slash date in the line as a dash date at midnight."""
    # The guard skips the regex engine for the many lines without a slash.
    return F.when(line.contains("/"), F.regexp_replace(line, SLASH_DATE, SLASH_DATE_REPLACEMENT)).otherwise(line)


def time_text(line: Column) -> Column:
    """Text between a leading '[' and the last ']' that is followed by a tab; '' if none."""
    return F.regexp_extract(line, TIME_FIELD, 1)


def level_text(line: Column) -> Column:
    """First run of letters, digits or '_' between ']'+tab and a tab, case kept; '' if none."""
    return F.regexp_extract(line, LEVEL_FIELD, 1)


def sensor_text(line: Column) -> Column:
    """Digits of the first ``sensor[<digits>]``, leading zeros kept; '' if none."""
    return F.regexp_extract(line, SENSOR_FIELD, 1)


def reading_text(line: Column, label: str) -> Column:
    """Number text right after the first ``<label><TAB>``; '' if the label or the number is missing.

    ``71e1`` gives ``71``; ``+5`` and ``err`` give ``''``.
    """
    marker = label + "\t"
    at = F.instr(line, marker)
    after_label = F.substr(line, at + len(marker))
    return F.when(at > 0, F.regexp_extract(after_label, READING_VALUE, 1)).otherwise(F.lit(""))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse validated time text as a UTC instant, independent of the session time zone.

    NULL unless the text is a real calendar date ``y-M-d`` with an optional ``H:m:s[.ffffff]``
    (hours < 24, minutes and seconds < 60). The text is cast with an explicit ``Z`` zone, so the
    session time zone plays no part.
    """
    with_time = F.when(text.contains(":"), text).otherwise(F.concat(text, F.lit(" 00:00:00")))
    return F.when(text.rlike(TIME_TEXT), F.concat(with_time, F.lit("Z")).try_cast("timestamp"))


def strict_int(text: Column) -> Column:
    """Digits (optionally signed) as INT; NULL for anything else or beyond the INT range."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def reading_value(text: Column) -> Column:
    """Number text as DOUBLE; NULL for '' and for text such as ``1.2.3`` or ``-``."""
    return text.try_cast("double")
