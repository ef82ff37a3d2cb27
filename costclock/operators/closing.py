"""Closing a month: who can be reported, who can't and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costclock.operators.allocation import DEFAULT_UNIT

PERIOD = ["employee_id", "period_year", "period_month"]


def latest_accepted(accepted: DataFrame) -> DataFrame:
    """Per employee and period, the accepted upload that arrived last (ties: the larger id)."""
    last = F.max(F.struct("uploaded_at", "upload_id"))
    return accepted.groupBy(*PERIOD).agg(last.alias("last")).select(*PERIOD, F.col("last.upload_id").alias("upload_id"))


def closed_months(uploads: DataFrame, counted: DataFrame, report: DataFrame, ambiguous: DataFrame, unit_keys: list[str]) -> DataFrame:
    """One row per employee and period of ``uploads``: status and, if reported, the minutes of each unit.

    ``counted`` has the upload that counts, ``report`` its daily report and ``ambiguous``
    its events that map ambiguously.
    """
    names = {u: "default_cost_unit_inkl_non_event_minutes" if u == DEFAULT_UNIT else u for u in unit_keys}
    sums = report.groupBy("employee_id", F.year("date").alias("period_year"), F.month("date").alias("period_month")).agg(
        F.sum("booked_minutes").alias("booked_minutes"),
        *[F.sum(F.col(f"`{column}`")).alias(unit) for unit, column in names.items()],
        F.max("event_minutes_exceed_booked_minutes").alias("is_overbooked"),
    )
    unclear = ambiguous.select("upload_id").distinct().withColumn("is_ambiguous", F.lit(True))
    joined = uploads.select(*PERIOD).distinct().join(counted, PERIOD, "left").join(unclear, "upload_id", "left").join(sums, PERIOD, "left")
    status = (
        F.when(F.col("upload_id").isNull(), "rejected").when(F.col("is_ambiguous"), "ambiguous").when(F.col("is_overbooked"), "overbooked").otherwise("reported")
    )
    shown = lambda c: F.when(F.col("status") == "reported", F.col(f"`{c}`")).cast("long").alias(c)
    return joined.withColumn("status", status).select(*PERIOD, "status", "upload_id", shown("booked_minutes"), *[shown(u) for u in unit_keys])


def missing_months(uploads: DataFrame, status: DataFrame, outcomes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every employee's months from ``start`` to ``end`` without stored days, and why.

    A month is stored if one of its uploads is live, since every accepted upload
    covers its whole month.
    """
    per_month = (
        uploads.select("upload_id", *PERIOD, "uploaded_at")
        .join(status.select("upload_id", "status"), "upload_id")
        .join(outcomes.select("upload_id", "live"), "upload_id")
        .groupBy("employee_id", F.col("period_year").alias("year"), F.col("period_month").alias("month"))
        .agg(
            F.count("*").alias("n_uploads"),
            F.max("uploaded_at").alias("last_uploaded_at"),
            F.max(F.col("status") == "accepted").alias("accepted"),
            F.max("live").alias("stored"),
        )
    )
    months = F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("INTERVAL 1 MONTH")))
    expected = uploads.select("employee_id").distinct().withColumn("first", months).select("employee_id", F.year("first").alias("year"), F.month("first").alias("month"))
    reason = F.when(F.col("n_uploads").isNull(), "not_uploaded").when(~F.col("accepted"), "rejected").otherwise("not_confirmed")
    return (
        expected.join(per_month, ["employee_id", "year", "month"], "left")
        .where(~F.coalesce("stored", F.lit(False)))
        .select("employee_id", "year", "month", reason.alias("reason"), F.coalesce("n_uploads", F.lit(0)).cast("long").alias("n_uploads"), "last_uploaded_at")
    )


def decision_feedback(outcomes: DataFrame, status: DataFrame) -> DataFrame:
    """Per decision that took effect, the rows it stored and the rows it replaced.

    A commit replaces what the commit before it stored for the same employee and month.
    """
    sizes = status.select("upload_id", F.col("n_days"), (F.col("n_outlook_events") + F.col("n_kapow_events")).alias("n_events"))
    decided = outcomes.where(F.col("outcome").isin("committed", "discarded")).join(sizes, "upload_id")
    committed = F.col("outcome") == "committed"
    before = Window.partitionBy(*PERIOD, "outcome").orderBy("decided_at", "upload_id")
    count = lambda value, name: F.when(committed, F.coalesce(value, F.lit(0))).otherwise(0).cast("long").alias(name)
    return decided.select(
        "upload_id", "employee_id", F.when(committed, "confirm").otherwise("discard").alias("decision"), "decided_at",
        count(F.col("n_days"), "n_days"), count(F.col("n_events"), "n_events"),
        count(F.lag("n_days").over(before), "n_days_replaced"), count(F.lag("n_events").over(before), "n_events_replaced"),
    )
