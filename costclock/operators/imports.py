"""Import of uploads: validate every feed of an upload, then ingest it.

``ImportPlan`` wires the checks and the ingestion for a set of uploads. All
its attributes are lazy DataFrames; the batch and streaming jobs decide
what to write. An upload is accepted when no check reports a row for it, so
all feeds are validated before anything is staged.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costclock.operators import ingest, validation
from costclock.sources.raw import RawTables

STATUS_COLUMNS = [
    "upload_id",
    "employee_id",
    "status",
    "n_days",
    "n_outlook_events",
    "n_kapow_events",
    "n_violations",
]


class ImportPlan:
    """Checks and ingestion for the uploads in ``raw.uploads``."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.uploads = raw.uploads

    @cached_property
    def distinct_calendar(self) -> DataFrame:
        return validation.dedup_calendar(self.raw.calendar_lines)

    @cached_property
    def required_columns(self) -> DataFrame:
        return validation.check_required_columns(self.uploads)

    @cached_property
    def empty_files(self) -> DataFrame:
        return validation.check_empty_files(
            self.uploads, self.raw.timesheet_lines, self.raw.calendar_lines
        )

    @cached_property
    def row_validity(self) -> DataFrame:
        return validation.check_row_validity(
            self.uploads,
            self.raw.timesheet_lines,
            self.distinct_calendar,
            self.raw.punch_sessions,
        )

    @cached_property
    def month_complete(self) -> DataFrame:
        return validation.check_month_complete(
            self.uploads, self.raw.timesheet_lines, self.empty_files
        )

    @cached_property
    def violations(self) -> DataFrame:
        """All violations, tagged with the upload's time and period."""
        v = validation.as_violations(
            self.required_columns, self.empty_files, self.row_validity, self.month_complete
        )
        if self.raw.unreadable_files is not None:
            v = v.unionByName(validation.unreadable_as_violations(self.raw.unreadable_files))
        return v.join(
            self.uploads.select("upload_id", "uploaded_at", "period_year", "period_month"),
            "upload_id",
        )

    @cached_property
    def violation_counts(self) -> DataFrame:
        return self.violations.groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("n_violations")
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted uploads with their month bounds, ready to join to lines."""
        first = F.make_date("period_year", "period_month", F.lit(1))
        return (
            self.uploads.join(self.violation_counts, "upload_id", "left_anti")
            .select(
                "upload_id",
                "employee_id",
                "uploaded_at",
                "period_year",
                "period_month",
                first.alias("period_first"),
                F.last_day(first).alias("period_last"),
            )
        )

    @cached_property
    def days(self) -> DataFrame:
        return ingest.ingest_timesheet(self.accepted, self.raw.timesheet_lines)

    @cached_property
    def outlook_events(self) -> DataFrame:
        return ingest.ingest_calendar(self.accepted, self.distinct_calendar)

    @cached_property
    def kapow_events(self) -> DataFrame:
        return ingest.ingest_punch_clock(self.accepted, self.raw.punch_sessions)

    @cached_property
    def events(self) -> DataFrame:
        return self.outlook_events.unionByName(self.kapow_events)

    @cached_property
    def status(self) -> DataFrame:
        """One row per upload: accepted or rejected, with row and violation counts."""
        counts = (
            self.days.select("upload_id", F.lit("days").alias("kind"))
            .unionByName(self.events.select("upload_id", F.col("source").alias("kind")))
            .groupBy("upload_id")
            .agg(
                F.count_if(F.col("kind") == "days").alias("n_days"),
                F.count_if(F.col("kind") == "outlook").alias("n_outlook_events"),
                F.count_if(F.col("kind") == "kapow").alias("n_kapow_events"),
            )
        )
        zero = F.lit(0).cast("long")
        return (
            self.uploads.select("upload_id", "employee_id")
            .join(self.violation_counts, "upload_id", "left")
            .join(counts, "upload_id", "left")
            .select(
                "upload_id",
                "employee_id",
                F.when(F.col("n_violations").isNull(), F.lit("accepted"))
                .otherwise(F.lit("rejected"))
                .alias("status"),
                F.coalesce("n_days", zero).alias("n_days"),
                F.coalesce("n_outlook_events", zero).alias("n_outlook_events"),
                F.coalesce("n_kapow_events", zero).alias("n_kapow_events"),
                F.coalesce("n_violations", zero).alias("n_violations"),
            )
        )

    def use(self, **tables: DataFrame) -> "ImportPlan":
        """Replace computed steps (``violations``, ``days``, ``events``) with written tables.

        Later steps then build on the written rows instead of recomputing
        the checks and ingestion.
        """
        for name, df in tables.items():
            self.__dict__[name] = df
            if name in ("days", "events"):
                self.__dict__.pop("status", None)
            if name == "distinct_calendar":
                for dependent in ("row_validity", "violations", "outlook_events", "events", "status"):
                    self.__dict__.pop(dependent, None)
            if name == "violations":
                for dependent in ("violation_counts", "accepted", "days", "outlook_events", "kapow_events", "events", "status"):
                    self.__dict__.pop(dependent, None)
        return self
