"""Casts and arithmetic that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalstream.schemas import METRIC_TYPE, TIME_PATTERN

_MICROS_PER_DAY = 86_400_000_000
# The cast alone would pass over control characters around the digits.
_INTEGER = r"^[+-]?[0-9]+\z"


def utc_instant(at: _dt.datetime) -> Column:
    """A point in time as a timestamp; without a zone it is in UTC, whatever the zone of the machine."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; anything else is NULL.

    A zone suffix is appended so the result does not depend on the session
    time zone.  Impossible dates such as February 30 give NULL.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIME_PATTERN + "XXX"))


def strict_int(text: Column, sql_type: str = "bigint") -> Column:
    """Cast text that spells an integer; ``1989.0``, ``12a`` or overflow give NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))


def truncate_2(value: Column) -> Column:
    """Truncate a decimal toward zero to 2 places (596.1395 -> 596.13, -1.999 -> -1.99)."""
    scaled = value * F.lit(100)
    whole = F.when(scaled < 0, -F.floor(-scaled)).otherwise(F.floor(scaled))
    return (whole / F.lit(100)).cast(METRIC_TYPE)


def truncated_mean(total: Column, count: Column) -> Column:
    """Exact ``total / count`` truncated toward zero to 2 places.

    ``div`` divides to an integral value exactly, so no rounding of the
    quotient can carry into the second decimal place.
    """
    hundredths = F.call_function("div", total * F.lit(100), count)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(METRIC_TYPE)
