"""GTFS service times as column expressions.

A service time is ``H:MM:SS`` counted from the start of the service day, so
``25:10:00`` is 1:10 the next morning and stays ``90600`` seconds. Times are never turned into dates or timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly three ':'-separated parts of ASCII decimal digits; white space around
# a part is ignored.
SERVICE_TIME_PATTERN = r"^\s*\d+\s*:\s*\d+\s*:\s*\d+\s*$"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(time_text: Column | str) -> Column:
    """The ``:``-separated parts of a time text, as an array."""
    return F.split(_col(time_text), ":")


def seconds_from_parts(time_text: Column | str, parts: Column | str, strict: bool = False) -> Column:
    """:func:`service_seconds` of a time text whose :func:`time_parts` are already computed.

    Splitting once in an earlier projection and reading the three parts from
    the array is cheaper than splitting once per part.
    """
    text = _col(time_text)
    arr = _col(parts)
    h, m, s = (F.get(arr, i).try_cast("bigint") for i in range(3))
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    valid = text.rlike(SERVICE_TIME_PATTERN)
    parsed = F.when(valid, total)
    if strict:
        parsed = F.when(text.isNull() | valid, parsed).otherwise(
            F.raise_error(F.concat(F.lit("malformed service time: "), text))
        )
    return parsed.cast("bigint")


def service_seconds(time_text: Column | str, strict: bool = False) -> Column:
    """Seconds since service-day midnight of a time text, as ``bigint``.

    ``h*3600 + m*60 + s`` with no range check, so ``7:05:00`` is 25500 and
    ``31:00:00`` is 111600. Null, empty or malformed text gives null, or raises
    an error at run time when ``strict`` is true.
    """
    return seconds_from_parts(time_text, time_parts(time_text), strict)


def hour_of_day(seconds: Column | str) -> Column:
    """Clock hour 0..23 of a seconds value; past-midnight times wrap to early hours."""
    sec = _col(seconds)
    return F.pmod(F.floor(sec / F.lit(3600)), F.lit(24)).cast("int")


def service_day(seconds: Column | str) -> Column:
    """Service day offset of a seconds value: 0 before 24:00:00, 1 after, and so on."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("bigint")
