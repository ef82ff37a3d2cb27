"""Durations, months, ISO weeks and hour formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_minutes(start: str = "start", end: str = "end") -> Column:
    """Whole minutes from start to end, truncated toward zero.

    Wall-clock subtraction of two ``TIMESTAMP_NTZ`` values: a negative span
    (a session over midnight) stays negative.
    """
    return F.expr(f"(`{end}` - `{start}`) div interval '1' minute").cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, wall clock."""
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def floor_hours_text(minutes: Column, decimal_mark: str = ",") -> Column:
    """Minutes as hours floored to two places, written with a decimal comma or another mark.

    Exact integer arithmetic: 468 gives ``7,80``, 9 gives ``0,15`` and -1
    gives ``-0,02``.
    """
    scaled = minutes.cast("long") * F.lit(100)
    # exact floor division by 60 for either sign
    cents = ((scaled - F.pmod(scaled, F.lit(60))) / F.lit(60)).cast("long")
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(cents)
    return F.concat(
        sign,
        (mag / 100).cast("long").cast("string"),
        F.lit(decimal_mark),
        F.lpad((mag % 100).cast("string"), 2, "0"),
    )
