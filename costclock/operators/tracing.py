"""From a reported minute back to the uploaded line it came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costclock.operators.allocation import in_range, mapped_occurrences
from costclock.operators.ingest import ingest_calendar, punch_details


def trace_cost_units(
    days: DataFrame, events: DataFrame, calendar_lines: DataFrame, live: DataFrame, mapping: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """What the daily report adds up on work days: one row per event, category occurrence and unit.

    Events keep no subject, so calendar entries are read again from the distinct
    ``calendar_lines`` of the ``live`` uploads (accepted uploads with ``calendar_file`` and
    ``punch_file``); punch sessions come from the stored ``events``. Only mapped entries in the
    date range are joined to the days.
    """
    columns = ["employee_id", "upload_id", "start", "end", "categories", "source", "entry", "file_name"]
    files = live.select("upload_id", F.col("punch_file").alias("file_name"))
    sessions = events.where((F.col("source") == "kapow") & in_range(F.to_date("start"), "month", start, end)).withColumn("entry", punch_details()["kapow_note"]).join(files, "upload_id")
    entries = ingest_calendar(live, calendar_lines, keep=("subject", "calendar_file")).withColumnsRenamed({"subject": "entry", "calendar_file": "file_name"})
    found = entries.where(in_range(F.to_date("start"), None, start, end)).select(*columns).unionByName(sessions.select(*columns))
    work_days = days.where((F.col("day_category") == "on_work") & in_range(F.col("date"), "month", start, end)).select("employee_id", "date")
    return (
        mapped_occurrences(found, mapping)
        .join(work_days, ["employee_id", "date"], "left_semi")
        .select("employee_id", "date", "cost_unit", "minutes", "source", "category", "start", "end", "entry", "upload_id", "file_name")
    )
