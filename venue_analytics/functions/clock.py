"""Wall-clock columns derived from epoch seconds, independent of session time zone.

Requests carry epoch seconds.  Their UTC wall clock, weekday and second of
day are plain integer arithmetic, so no time-zone setting can shift them.
For local time, :func:`local_seconds` first moves the epoch seconds by the
zone's offset at that moment; everything else stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first; list position is the weekday index.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SECONDS_PER_DAY = 86400

# Time zone of most of each state or province; places elsewhere count as UTC.
STATE_ZONES = {
    "AB": "America/Edmonton",
    "AZ": "America/Phoenix",
    "IL": "America/Chicago",
    "NC": "America/New_York",
    "NV": "America/Los_Angeles",
    "OH": "America/New_York",
    "ON": "America/New_York",
    "PA": "America/New_York",
    "QC": "America/New_York",
    "WI": "America/Chicago",
}


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """UTC wall-clock time of epoch seconds, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def weekday_index(epoch_seconds: Column) -> Column:
    """Weekday of the UTC date, Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)) + F.lit(3), F.lit(7)).cast("int")


def second_of_day(epoch_seconds: Column) -> Column:
    """Seconds since UTC midnight, 0 to 86399."""
    return F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)).cast("int")


def weekday_name(index: Column) -> Column:
    """English weekday name for a Monday = 0 index."""
    return F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), index)


def local_seconds(epoch_seconds: Column, zone: str | Column) -> Column:
    """Epoch seconds whose UTC wall clock is the local one in ``zone``, daylight saving included.

    ``zone`` is a zone name such as ``America/New_York`` or a column of them.
    """
    if isinstance(zone, str) and zone == "UTC":
        return epoch_seconds
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone) if isinstance(zone, str) else zone, utc_wall_clock(epoch_seconds))
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), local)
