"""Opening-hours parsing and "open at" predicates as native expressions.

A business's ``hours`` is a struct of seven ``"H:M-H:M"`` strings, one per
weekday.  Each day parses once per business into a pair of second-of-day
bounds, and the open test then compares integers, so nothing is parsed per
request-business pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venue_analytics.functions.clock import WEEKDAYS

# Exactly H:M-H:M, each field one or two ASCII digits, nothing else.
DAY_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"


def parse_day(value: Column) -> Column:
    """Struct ``(open_s, close_s)`` of a well-formed day value, else null.

    Well formed means the whole value matches ``H:M-H:M`` with hours up to 23
    and minutes up to 59; empty, null and malformed values give null.
    """
    parts = [F.regexp_extract(value, DAY_PATTERN, i).cast("int") for i in range(1, 5)]
    h1, m1, h2, m2 = parts
    ok = (
        value.isNotNull()
        & value.rlike(DAY_PATTERN)
        & (h1 <= 23) & (m1 <= 59) & (h2 <= 23) & (m2 <= 59)
    )
    return F.when(
        ok,
        F.struct((h1 * 3600 + m1 * 60).alias("open_s"), (h2 * 3600 + m2 * 60).alias("close_s")),
    )


def day_value(hours: Column, day: str) -> Column:
    """One weekday's raw value from the hours struct."""
    return hours.getField(day)


def weekly_schedule(hours: Column) -> Column:
    """Array of seven parsed days, Monday first; a day is null when unusable."""
    return F.array(*[parse_day(day_value(hours, d)) for d in WEEKDAYS])


def open_inclusive(span: Column, t: Column) -> Column:
    """Open test with both ends inclusive and overnight spans wrapping in-day.

    ``s <= e``: open when ``s <= t <= e``.  ``s > e``: open when ``t >= s`` or
    ``t <= e``, all within the same weekday.  A null span is closed; the
    result is never null.
    """
    s = span.getField("open_s")
    e = span.getField("close_s")
    test = F.when(s <= e, (t >= s) & (t <= e)).otherwise((t >= s) | (t <= e))
    return F.coalesce(test, F.lit(False))


def open_half_open(today: Column, yesterday: Column, t: Column) -> Column:
    """Open test with half-open spans that carry past midnight.

    A span ``s < e`` covers ``[s, e)`` of its day.  Otherwise it covers
    ``[s, 24:00)`` of its day and ``[00:00, e)`` of the next, so equal ends
    mean 24 hours.  ``yesterday`` is the previous weekday's span (Sunday
    for Monday).  Null spans cover nothing; the result is never null.
    """
    s = today.getField("open_s")
    e = today.getField("close_s")
    ys = yesterday.getField("open_s")
    ye = yesterday.getField("close_s")
    in_today = F.when(s < e, (t >= s) & (t < e)).otherwise(t >= s)
    carried = (ys >= ye) & (t < ye)
    return F.coalesce(in_today, F.lit(False)) | F.coalesce(carried, F.lit(False))


def open_at(schedule: Column, weekday: Column, t: Column, half_open: bool = False) -> Column:
    """Whether a parsed weekly schedule is open at weekday index and second.

    ``half_open=False`` is the default inclusive, same-day rule;
    ``half_open=True`` is the corrected rule of :func:`open_half_open`.
    """
    today = F.get(schedule, weekday)
    if not half_open:
        return open_inclusive(today, t)
    yesterday = F.get(schedule, F.pmod(weekday + F.lit(6), F.lit(7)))
    return open_half_open(today, yesterday, t)
