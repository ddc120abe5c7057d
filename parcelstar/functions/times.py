"""Time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# India Standard Time is a fixed UTC offset with no daylight saving.
IST_OFFSET = "INTERVAL '05:30' HOUR TO MINUTE"


def round_to_millis(c: Column) -> Column:
    """Round a timestamp to the nearest millisecond, halves up.

    The stored logs keep millisecond precision. The rounding adjusts the
    seconds field with an interval, so it stays exact and independent of
    the session time zone (truncating functions such as ``date_trunc`` are
    not, on daylight-saving days).
    """
    secs = F.date_part(F.lit("SECOND"), c)
    adjust = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.round(secs, 3) - secs)
    return c + adjust


def utc_to_ist(c: Column) -> Column:
    """UTC wall time to IST wall time."""
    return c + F.expr(IST_OFFSET)


def ist_to_utc(c: Column) -> Column:
    """IST wall time to UTC wall time."""
    return c - F.expr(IST_OFFSET)


def utc_date(c: Column) -> Column:
    """The calendar date of a UTC wall time."""
    return F.to_date(c)


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def millis_between(start: Column, end: Column) -> Column:
    """Signed milliseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return (end - start).cast("interval second").cast("decimal(20,6)").__mul__(1000).cast("bigint")
