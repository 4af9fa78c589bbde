"""Column expressions used by the operators."""

from faultline.functions.logline import (
    level_text,
    normalize_dates,
    parse_utc_timestamp,
    reading_text,
    reading_value,
    sensor_text,
    strict_int,
    time_text,
)
from faultline.functions.timeparts import floor_seconds, utc_date, utc_hour

__all__ = [
    "floor_seconds",
    "level_text",
    "normalize_dates",
    "parse_utc_timestamp",
    "reading_text",
    "reading_value",
    "sensor_text",
    "strict_int",
    "time_text",
    "utc_date",
    "utc_hour",
]
