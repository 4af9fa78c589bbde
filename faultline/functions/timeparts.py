"""UTC calendar parts of TIMESTAMP columns that do not depend on the session time zone.

``to_date``, ``hour`` and ``date_trunc`` read the session time zone. The failure questions are
stated in UTC, so these helpers work from the instant's epoch offset instead; all are built-in
arithmetic and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _whole(micros: Column, step: int) -> Column:
    """How many whole steps fit, rounded down; in integers, as doubles are too coarse for far dates."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(step)), F.lit(step))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_whole(F.unix_micros(ts), MICROS_PER_SECOND * SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0..23."""
    return F.pmod(_whole(F.unix_micros(ts), MICROS_PER_SECOND * 3600), F.lit(24)).cast("int")


def floor_seconds(ts: Column, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the epoch (UTC minute, hour...)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_SECOND * seconds)))
