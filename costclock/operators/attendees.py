"""Meeting attendees of the live calendar data.

Works on distinct calendar lines (as deduplicated at import) of uploads whose
rows are live in the store, restricted to lines starting in the upload's
month. Attendee texts are ``;``-separated addresses, trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costclock.functions.timecalc import duration_minutes
from costclock.operators.ingest import read_calendar_lines

# Every character that Unicode calls white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def live_calendar_lines(distinct_lines: DataFrame, live: DataFrame) -> DataFrame:
    """Distinct lines of live uploads starting in the upload's period month.

    ``live`` holds (upload_id, period_year, period_month) of live uploads.
    """
    lines = read_calendar_lines(distinct_lines).join(live, "upload_id")
    # one condition, since the plan may parse the start again for each
    return lines.where(F.trunc("start", "month") == F.make_date("period_year", "period_month", F.lit(1)))


def _items(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), ";", -1)


def _address(item: Column) -> Column:
    return F.lower(F.btrim(item, F.lit(WHITE_SPACE)))


def attendee_addresses(text: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(_items(text), _address), lambda x: x != F.lit("")))


def distinct_attendees(lines: DataFrame) -> DataFrame:
    """Per employee and month: line count and number of distinct attendees.

    Lines are counted by attendee first, so a shared calendar with many attendees is
    spread over tasks, and the usual short lists need no sketch.
    """
    per_item = lines.select(
        "employee_id",
        F.year("start").cast("int").alias("year"),
        F.month("start").cast("int").alias("month"),
        F.posexplode(_items(F.col("attendees"))).alias("pos", "item"),
    )
    month = ["employee_id", "year", "month"]
    # every line has a first item, if only an empty one, whose null address is not counted
    address = F.nullif(_address(F.col("item")), F.lit("")).alias("attendee")
    counted = per_item.groupBy(*month, address).agg(F.count_if(F.col("pos") == 0).alias("n_lines"))
    return counted.groupBy(*month).agg(F.sum("n_lines").alias("n_lines"), F.count("attendee").cast("double").alias("approx_distinct_attendees"))


def meeting_load_by_attendee(lines: DataFrame) -> DataFrame:
    """Per attendee and month: lines listing them, their minutes and owning employees."""
    per_line = lines.select(
        "employee_id",
        F.year("start").cast("int").alias("year"),
        F.month("start").cast("int").alias("month"),
        duration_minutes().alias("minutes"),
        F.explode(attendee_addresses(F.col("attendees"))).alias("attendee"),
    )
    per_owner = per_line.groupBy("attendee", "year", "month", "employee_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("minutes").alias("minutes")
    )
    return per_owner.groupBy("attendee", "year", "month").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("minutes").cast("long").alias("minutes"),
        F.count(F.lit(1)).alias("n_employees"),
    )
