"""Lenient month/day/year visit times.

A visit time is read after every space is deleted, so ``10/5/2009 14:30`` and
``10/5/200914:30`` are the same text. It must start with month, day, a four-digit
year and two clock numbers ``A:B``; anything after them is ignored. Parts are not
range-checked: the result is 1 January of the year plus (month - 1) months,
(day - 1) days and the clock, so ``13/32/2009`` rolls over to 1 February 2010.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VISIT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})"

HOUR_MINUTE = "hour_minute"  # A is the hour, B the minute
MINUTE_HOUR = "minute_hour"  # A is the minute, B the hour (the swapped reading)


# The same pattern, made to match every value once from its start: a matching value is
# rewritten to "month,day,year,a,b" and any other value to ",,,,", in one regex pass.
_REWRITE_PATTERN = r"\A(?:" + VISIT_TIME_PATTERN.removeprefix("^") + r")?(?s:.*)"
_REWRITE_AS = "$1,$2,$3,$4,$5"


def lenient_visit_times(raw: Column) -> tuple[Column, Column]:
    """Return (hour-first timestamp, minute-first timestamp) as TIMESTAMP_NTZ, NULL when unparseable."""
    s = F.replace(F.coalesce(raw, F.lit("")), F.lit(" "), F.lit(""))
    parts = F.split(F.regexp_replace(s, _REWRITE_PATTERN, _REWRITE_AS), ",", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    # Every part of an unparseable value is NULL, so both results are NULL without a
    # CASE around them (which would keep Spark from computing the parts only once).
    month, day, year, a, b = (part(i) for i in range(5))
    base = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    months_days = F.make_interval(F.lit(0), month - 1, F.lit(0), day - 1)
    start = base + months_days
    hm = start + F.make_dt_interval(F.lit(0), a, b)
    mh = start + F.make_dt_interval(F.lit(0), b, a)
    return hm, mh


def visit_time(raw: Column, clock: str = HOUR_MINUTE) -> Column:
    hm, mh = lenient_visit_times(raw)
    if clock == HOUR_MINUTE:
        return hm
    if clock == MINUTE_HOUR:
        return mh
    raise ValueError(f"clock must be {HOUR_MINUTE!r} or {MINUTE_HOUR!r}, not {clock!r}")
