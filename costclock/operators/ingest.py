"""Turning validated upload lines into work days and work events.

These functions take the accepted uploads (``upload_id``, ``employee_id``,
``uploaded_at`` and the period bounds) and the raw lines, and return the
rows that are staged and later committed. They assume the lines have passed
the checks in ``operators.validation``; values that would not parse never
reach them for an accepted upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costclock.functions import parsing as P
from costclock.sources.raw import CALENDAR_TEXT, PUNCH_TEXT, TIMESHEET_TEXT

DAY_COLUMNS = ["upload_id", "employee_id", "uploaded_at", "date", "booked_minutes", "day_category"]
STORED_DAY_COLUMNS = ["employee_id", "date", "booked_minutes", "day_category", "upload_id", "id"]
EVENT_COLUMNS = [
    "upload_id",
    "employee_id",
    "start",
    "end",
    "categories",
    "source",
    "additional_metadata",
]
STORED_EVENT_COLUMNS = EVENT_COLUMNS + ["id"]


def row_id(*cols) -> Column:
    """Stable 128-bit text id from the row's fields.

    Two differently seeded 64-bit hashes; the null flags keep a null apart
    from a missing value in another position.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    flags = [c.isNull() for c in cols]
    return F.concat(
        F.lpad(F.hex(F.xxhash64(*cols, *flags)), 16, "0"),
        F.lpad(F.hex(F.xxhash64(F.lit("costclock"), *cols, *flags)), 16, "0"),
    )


def ingest_timesheet(accepted: DataFrame, timesheet_lines: DataFrame) -> DataFrame:
    """One work-day row per non-blank timesheet line of an accepted upload."""
    lines = timesheet_lines.where(~P.is_blank(*TIMESHEET_TEXT)).drop("employee_id")
    return lines.join(accepted, "upload_id").select(
        "upload_id",
        "employee_id",
        "uploaded_at",
        P.dmy_date(F.col("date")).alias("date"),
        P.hm_minutes(F.col("time_worked")).alias("booked_minutes"),
        P.day_category(F.col("day_category"), F.col("comment")).alias("day_category"),
        row_id(F.col("upload_id"), P.dmy_date(F.col("date"))).alias("id"),
    )


def read_calendar_lines(distinct_lines: DataFrame) -> DataFrame:
    """Distinct calendar lines with the start, end and id of their events.

    Unreadable times are null, and so is the id of a blank line. Lines that have these
    columns pass as they are: the import writes them once, and later steps then need
    neither parse a line again nor read its long texts.
    """
    if {"start", "end", "id"} <= set(distinct_lines.columns):
        return distinct_lines
    return distinct_lines.select(
        "*",
        P.wall_clock(P.dmy_date(F.col("start_date")), F.col("start_time")).alias("start"),
        P.wall_clock(P.dmy_date(F.col("end_date")), F.col("end_time")).alias("end"),
        F.when(~P.is_blank(*CALENDAR_TEXT), row_id(F.col("upload_id"), *CALENDAR_TEXT)).alias("id"),
    )


def punch_details() -> Column:
    """The fields of a punch-clock event's ``additional_metadata``, null for other events."""
    return F.from_json("additional_metadata", "kapow_billed decimal(38,0), kapow_note string")


def ingest_calendar(accepted: DataFrame, distinct_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One event per distinct calendar line of an accepted upload starting in its month.

    ``distinct_lines`` is the output of ``validation.dedup_calendar``. Lines
    that differ only in subject or extra columns give equal rows; all stay.
    Columns of either table named in ``keep`` follow at the end.
    """
    # The join may shuffle the lines, so their long texts are left behind before it.
    parsed = read_calendar_lines(distinct_lines).where(F.col("id").isNotNull()).select(
        "upload_id",
        "start",
        "end",
        P.calendar_categories(F.col("categories")).alias("categories"),
        "id",
        *[c for c in keep if c in distinct_lines.columns],
    )
    return parsed.join(accepted, "upload_id").where(
        F.to_date("start").between(F.col("period_first"), F.col("period_last"))
    ).select(
        "upload_id",
        "employee_id",
        "uploaded_at",
        "start",
        "end",
        "categories",
        F.lit("outlook").alias("source"),
        F.lit(None).cast("string").alias("additional_metadata"),
        "id",
        *keep,
    )


def ingest_punch_clock(accepted: DataFrame, punch_sessions: DataFrame) -> DataFrame:
    """One event per punch-clock session of an accepted upload dated in its month.

    Start and end share the session date, so a session over midnight has a
    negative duration. Identical sessions are all kept.
    """
    d = P.iso_date(F.col("session_date"))
    sessions = (
        punch_sessions.drop("employee_id")
        .join(accepted, "upload_id")
        .where(d.between(F.col("period_first"), F.col("period_last")))
    )
    # Identical sessions are legitimate: number the copies so each keeps its own id.
    numbered = (
        sessions.groupBy("upload_id", "employee_id", "uploaded_at", *PUNCH_TEXT)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    )
    metadata = F.to_json(
        F.struct(
            F.col("billed").try_cast("decimal(38,0)").alias("kapow_billed"),
            F.col("note").alias("kapow_note"),
        )
    )
    return numbered.select(
        "upload_id",
        "employee_id",
        "uploaded_at",
        P.wall_clock(d, F.col("start")).alias("start"),
        P.wall_clock(d, F.col("stop")).alias("end"),
        F.array(F.col("project_name")).alias("categories"),
        F.lit("kapow").alias("source"),
        metadata.alias("additional_metadata"),
        row_id(F.col("upload_id"), *PUNCH_TEXT, F.col("copy")).alias("id"),
    )


def out_of_range_rows(
    accepted: DataFrame, distinct_lines: DataFrame, punch_sessions: DataFrame
) -> DataFrame:
    """Per accepted upload and feed, lines dated before or after its month."""
    cal = (
        distinct_lines.where(~P.is_blank(*CALENDAR_TEXT))
        .drop("employee_id")
        .join(accepted, "upload_id")
        .select(
            "upload_id", "employee_id", "period_first", "period_last",
            F.lit("outlook").alias("feed"),
            P.dmy_date(F.col("start_date")).alias("d"),
        )
    )
    punch = (
        punch_sessions.drop("employee_id")
        .join(accepted, "upload_id")
        .select(
            "upload_id", "employee_id", "period_first", "period_last",
            F.lit("kapow").alias("feed"),
            P.iso_date(F.col("session_date")).alias("d"),
        )
    )
    both = cal.unionByName(punch)
    return (
        both.groupBy("upload_id", "employee_id", "feed")
        .agg(
            F.count_if(F.col("d") < F.col("period_first")).alias("n_before"),
            F.count_if(F.col("d") > F.col("period_last")).alias("n_after"),
        )
        .where((F.col("n_before") > 0) | (F.col("n_after") > 0))
    )
