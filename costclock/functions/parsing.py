"""Parsing of the raw text fields of uploads.

Every parser returns null for text it cannot read instead of raising, so a
whole table can be checked in one pass and every bad value reported. The
checks in ``operators.validation`` turn those nulls into violations.

Each parser names its text once or twice only. Plans copy a parser into every condition
and column that uses its result, and a copy that repeats its own parts soon makes a
method of generated code that is too long for the JVM to compile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends each pattern, since $ would also match before a final line break.
# d.M.yyyy: one or two digit day and month, four digit year; any other text has no groups.
DMY_PATTERN = r"^(?s:([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})|.*)\z"
# yyyy-MM-dd as written by the punch clock.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# H:m from 0:0 to 23:59, one or two digits each (timesheet hours worked).
HM_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
# H:m:s from 0:0:0 to 23:59:59, one or two digits each, seconds required, no zone offset.
HMS_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
# An integer as the punch clock writes billing flags.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Timesheet day codes, lower-cased, and the day category each stands for.
DAY_CODES = {
    "07:48": "on_work",
    "frei": "off_work",
    "fza": "overtime_leave",
    "kr": "sick_leave",
    "url": "vacation",
}
# A timesheet comment containing this text marks the day as sick leave.
SICK_COMMENT = "Erkrankung im Dienst"
# Category given to calendar events without categories.
DEFAULT_CATEGORY = "outlook_default"


def is_blank(*cols: str) -> Column:
    """True when every one of the text columns is null or empty."""
    return reduce(
        lambda acc, c: acc & F.coalesce(F.col(c) == F.lit(""), F.lit(True)),
        cols[1:],
        F.coalesce(F.col(cols[0]) == F.lit(""), F.lit(True)),
    )


def _part(c: Column, sep: str, idx: int) -> Column:
    return F.split_part(c, F.lit(sep), F.lit(idx))


def dmy_date(c: Column) -> Column:
    """Parse ``d.M.yyyy`` into a date; null unless the text is a real date."""
    return F.regexp_replace(c, DMY_PATTERN, "$3-$2-$1").try_cast("date")


def iso_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` into a date; null unless the text is a real date."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def hm_minutes(c: Column) -> Column:
    """``H:m`` worked time as minutes; empty text is 0; null when unreadable.

    Hours run 0-23 and minutes 0-59, so ``24:00`` and ``7.30`` are rejected.
    """
    h, m = (_part(c, ":", i).try_cast("long") for i in (1, 2))
    return F.when(c == F.lit(""), F.lit(0).cast("long")).when(c.rlike(HM_PATTERN), h * 60 + m)


def hms_text(c: Column) -> Column:
    """``H:m:s`` as it is written; null when unreadable or out of range."""
    return F.when(c.rlike(HMS_PATTERN), c)


def wall_clock(date: Column, time_text: Column) -> Column:
    """A date and an ``H:m:s`` text as a zone-less wall-clock timestamp.

    The result is ``TIMESTAMP_NTZ``: no session time zone or daylight-saving
    rule touches it.
    """
    return F.concat(date.cast("string"), F.lit(" "), hms_text(time_text)).try_cast("timestamp_ntz")


def day_category(code: Column, comment: Column) -> Column:
    """Map a timesheet code (any case) to its day category.

    A comment containing the sick-leave marker forces ``sick_leave``; a null
    comment never does. Unknown codes give null.
    """
    mapping = F.create_map(*[F.lit(x) for kv in DAY_CODES.items() for x in kv])
    decoded = F.try_element_at(mapping, F.lower(code))
    sick = F.coalesce(comment.contains(SICK_COMMENT), F.lit(False))
    return F.when(decoded.isNull(), F.lit(None).cast("string")).when(
        sick, F.lit("sick_leave")
    ).otherwise(decoded)


def calendar_categories(c: Column) -> Column:
    """Split a ``;``-separated category text, keeping empty items and repeats.

    Null or empty text gives the default category.
    """
    return F.when(
        c.isNull() | (c == F.lit("")), F.array(F.lit(DEFAULT_CATEGORY))
    ).otherwise(F.split(c, ";", -1))


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INT_PATTERN), F.lit(False))
