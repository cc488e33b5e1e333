"""Time helpers that do not depend on the session time zone.

Event times are UTC wall-clock values typed ``timestamp_ntz``. Everything here works
from their calendar fields, so a session in any time zone gives the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_event_timestamp(text: Column) -> Column:
    """ISO-8601 date and time to a UTC ``timestamp_ntz``; null if unreadable or without a time.

    ``Z`` or no zone means UTC, an offset such as ``+02:00`` is applied. Digits beyond
    microseconds are dropped.
    """
    zone = r"(?i)(?:z|([+-])(\d\d):?(\d\d))$"
    local = F.when(text.rlike(r"\d[Tt ]\d+:\d"), F.regexp_replace(text, zone, "").try_cast("timestamp_ntz"))
    part = lambda k: F.regexp_extract(text, r"[Tt ].*?([+-])(\d\d):?(\d\d)$", k)
    minutes = (part(2).try_cast("int") * 60 + part(3).try_cast("int")) * F.when(part(1) == "-", -1).otherwise(1)
    return F.when(part(1) == "", local).otherwise(local - F.make_dt_interval(mins=minutes))


def ntz_micros(t: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC ``timestamp_ntz``."""
    day = F.unix_date(F.to_date(t)).cast("long")
    seconds_of_day = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    fraction = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return day * _MICROS_PER_DAY + seconds_of_day * 1_000_000 + fraction


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    day = F.floor(micros / _MICROS_PER_DAY).cast("int")
    micros_of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY)).cast("decimal(18,0)")
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=micros_of_day / 1_000_000)


def ntz_to_instant(t: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` to an absolute ``timestamp`` (for watermarks)."""
    return F.timestamp_micros(ntz_micros(t))


def instant_to_ntz(ts: Column) -> Column:
    """Absolute ``timestamp`` back to its UTC wall-clock ``timestamp_ntz``."""
    return micros_to_ntz(F.unix_micros(ts))


def hour_start(t: Column) -> Column:
    """``timestamp_ntz`` truncated to the clock hour."""
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(t))


def floor_to_hour_micros(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(3_600_000_000))


def _div(a: Column, b: int) -> Column:
    """Integer division of a non-negative column."""
    return F.floor(a / F.lit(b)).cast("long")


def legacy_stored_time(t: Column) -> Column:
    """Time as the old store kept it: rounded to 1/300 second.

    With ``us`` the microseconds within the second, the milliseconds are
    ``((us * 3 + 5000) div 10000 * 10 + 1) div 3``, added to the time truncated to the
    second; 23:59:59.999 becomes the next midnight.
    """
    micros = ntz_micros(t)
    us = F.pmod(micros, F.lit(1_000_000))
    ms = _div(_div(us * 3 + 5000, 10000) * 10 + 1, 3)
    return micros_to_ntz(micros - us + ms * 1000)
