"""Jobs: one function per result, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables (``uploads.parquet`` and
friends). Jobs that must leave tables behind (staging, store, violations,
exports) write them into the warehouse of ``plans.pipeline``; the others are
pure plans over the raw tables or the stored tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.operators import (
    allocation,
    attendees,
    changes,
    closing,
    ingest,
    intervals,
    listing,
    mapping,
    outlook,
    prediction,
    preview,
    quality,
    replay,
    summaries,
    tracing,
    validation,
    weekly,
)
from costclock.operators.imports import STATUS_COLUMNS
from costclock.plans.pipeline import ACTIVE_CONFIG, Pipeline
from costclock.sources import export
from costclock.sources.raw import CALENDAR_TEXT, PUNCH_TEXT, TIMESHEET_TEXT

log = logging.getLogger(__name__)

# Default report range: the months the uploads cover.
REPORT_START = dt.date(2024, 9, 1)
REPORT_END = dt.date(2025, 2, 28)
# Instant of the staging cleanup run.
EXPIRY_NOW = dt.datetime(2025, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
# Instant up to which totals have been booked elsewhere.
BOOKED_AT = dt.datetime(2025, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
PREVIEW_SEED = 42


def _p(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline.of(spark, data_dir)


# --- import -----------------------------------------------------------------


def import_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage every upload; one status row per upload."""
    return _p(spark, data_dir).imported().status.select(*STATUS_COLUMNS)


def ingest_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-day rows of accepted uploads: date, booked minutes and day category."""
    return _p(spark, data_dir).imported().days.select(*ingest.DAY_COLUMNS)


def _events_of(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return (
        _p(spark, data_dir)
        .imported()
        .events.where(F.col("source") == source)
        .select(*ingest.EVENT_COLUMNS)
    )


def ingest_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar events of accepted uploads starting in the upload's month."""
    return _events_of(spark, data_dir, "outlook")


def ingest_punch_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punch-clock sessions of accepted uploads dated in the upload's month."""
    return _events_of(spark, data_dir, "kapow")


def _violations(spark: SparkSession, data_dir: str, *checks: str) -> DataFrame:
    """Rows of the import's violation table for the given checks."""
    return _p(spark, data_dir).imported().violations.where(F.col("check").isin(*checks))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required header columns missing from uploaded files."""
    return _violations(spark, data_dir, "missing_column").select(
        "check", "upload_id", "employee_id", "feed", "detail"
    )


def check_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that hold no data."""
    return _violations(spark, data_dir, "empty_file").select(
        "check", "upload_id", "employee_id", "feed", "detail"
    )


def check_row_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field values that cannot be parsed or are out of their domain."""
    return _violations(spark, data_dir, validation.INVALID_VALUE).select(
        "check", "upload_id", "employee_id", "feed", "field", F.col("detail").alias("value")
    )


def check_month_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and unexpected timesheet dates."""
    return _violations(spark, data_dir, *validation.MONTH_CHECKS).select(
        "check", "upload_id", "employee_id", "feed", F.col("detail").cast("date").alias("date"), "n_lines"
    )


def dedup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calendar lines per upload with their copy counts."""
    p = _p(spark, data_dir)
    p.imported()
    return p.plan.distinct_calendar.select("upload_id", "employee_id", *CALENDAR_TEXT, "n_copies")


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted upload and feed, calendar lines and sessions dated outside its month."""
    p = _p(spark, data_dir)
    return ingest.out_of_range_rows(
        p.imported().accepted, p.plan.distinct_calendar, p.raw.punch_sessions
    )


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per check, feed and period month, for monitoring."""
    v = _p(spark, data_dir).imported().violations
    return v.groupBy("check", "feed", "period_year", "period_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("upload_id").alias("n_uploads"),
        F.countDistinct("employee_id").alias("n_employees"),
    )


def check_batch_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploads whose batch lacks timesheet days or calendar events."""
    imp = _p(spark, data_dir).imported()
    return preview.check_batch_complete(imp.status, imp.days, imp.events)


def import_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted upload and feed: row count and a repeatable sample of three rows."""
    imp = _p(spark, data_dir).imported()
    return preview.import_preview(imp.status, imp.days, imp.events, PREVIEW_SEED)


def preview_upload(spark: SparkSession, data_dir: str, upload_id: int | None = None) -> DataFrame:
    """All rows of one accepted upload, by default the latest, for review before the decision.

    An upload that was rejected or lacks a required feed is refused: the result is
    empty, and a warning names what is missing.
    """
    p = _p(spark, data_dir)
    if upload_id is None:
        latest = p.imported().accepted.orderBy(F.desc("uploaded_at"), F.desc("upload_id")).first()
        upload_id = latest.upload_id if latest else None
    days, events = p.rows_of(upload_id)
    missing = preview.missing_feeds(days, events)
    if missing:
        log.warning("upload %s is refused: no rows of %s", upload_id, ", ".join(missing))
        days, events = days.where(F.lit(False)), events.where(F.lit(False))
    return preview.all_rows(days, events)


def preview_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days and events that the confirm of a repeated upload would remove, and those it would add."""
    p = _p(spark, data_dir)
    imp = p.imported()
    replaced = p.wh.write(preview.replaced_uploads(imp.accepted, p.stored().outcomes), "replaced_uploads")
    ids = replaced.select(F.explode(F.array("upload_id", "stored_id")).alias("upload_id"))
    days, events = (rows.join(ids, "upload_id", "left_semi") for rows in (imp.days, imp.events))
    return preview.preview_replacement(replaced, days, events)


# --- original files ----------------------------------------------------------


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the original files into the line tables; every record of every file.

    Files that can't be read are listed in the import's violations.
    """
    raw = _p(spark, data_dir).files().raw
    tables = {"timesheet": raw.timesheet_lines, "calendar": raw.calendar_lines, "punch": raw.punch_sessions}
    first, *rest = (lines.withColumn("feed", F.lit(feed)) for feed, lines in tables.items())
    for lines in rest:
        first = first.unionByName(lines, allowMissingColumns=True)
    return first.select("upload_id", "employee_id", "feed", "row_number", *TIMESHEET_TEXT, *CALENDAR_TEXT, *PUNCH_TEXT)


def close_month_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """From original files to each employee's cost-unit totals, or the reason why there are none.

    The violations of rejected uploads, ambiguous events and overbooked days are written as tables.
    """
    p = _p(spark, data_dir).files()
    imp = p.imported()
    counted = p.wh.write(closing.latest_accepted(imp.accepted), "counted_uploads")
    days, events = (rows.join(counted.select("upload_id"), "upload_id", "left_semi") for rows in (imp.days, imp.events))
    report = p.wh.write(allocation.daily_cost_report(days, events, p.unit_map, p.unit_keys), "daily_report")
    ambiguous = p.wh.write(allocation.check_ambiguous_events(events, p.mapped_by_source), "ambiguous_events")
    p.wh.write(allocation.check_overbooked_days(report), "overbooked_days")
    return closing.closed_months(p.raw.uploads, counted, report, ambiguous, p.unit_keys)


# --- configuration ---------------------------------------------------------


def cost_unit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration flattened to (unit, feed, category) rows in unit order."""
    return mapping.cost_unit_map(_p(spark, data_dir).raw.unit_configs)


def check_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules each cost-unit configuration breaks."""
    return mapping.check_mapping(_p(spark, data_dir).raw.unit_configs)


def mapping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each other configuration would shift mapped minutes between units."""
    p = _p(spark, data_dir)
    return changes.mapping_impact(p.stored().events, p.raw.unit_configs, ACTIVE_CONFIG)


# --- decisions and store ---------------------------------------------------


def commit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all decisions into the store; the final work days."""
    return _p(spark, data_dir).stored().days.select(*ingest.STORED_DAY_COLUMNS)


def commit_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final work-event store after replaying all decisions."""
    return _p(spark, data_dir).stored().events.select(*ingest.STORED_EVENT_COLUMNS)


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fate of every upload (rejected, committed, discarded, expired) and whether it is live."""
    return _p(spark, data_dir).stored().outcomes.select(*replay.OUTCOME_COLUMNS)


def discard_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads a discard removed from staging (their staged rows are deleted)."""
    return (
        _p(spark, data_dir)
        .stored()
        .outcomes.where(F.col("outcome") == "discarded")
        .select("upload_id", "employee_id", "decided_at")
    )


def expire_staged(spark: SparkSession, data_dir: str, now: dt.datetime = EXPIRY_NOW) -> DataFrame:
    """Staged uploads the cleanup at ``now`` removes; deletes their staged rows."""
    p = _p(spark, data_dir)
    p.stored()
    expired = p.wh.write(
        replay.expired_at(p.imported().accepted, p.raw.upload_decisions, now), "expired_uploads"
    )
    p.unstage(expired)
    return expired


def reimport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month: uploads, acceptances, commits and the live upload."""
    p = _p(spark, data_dir)
    return replay.reimport_history(p.raw.uploads, p.imported().status, p.stored().outcomes)


def decision_feedback(spark: SparkSession, data_dir: str, upload_id: int | None = None) -> DataFrame:
    """Put every decision into effect, or only that on one upload; what each stored and replaced.

    With an ``upload_id``, the stores change in its employee's month only, and so does staging.
    """
    p = _p(spark, data_dir)
    if upload_id is None:
        return closing.decision_feedback(p.stored().outcomes, p.imported().status)
    return closing.decision_feedback(p.decide(upload_id), p.imported().status).where(F.col("upload_id") == upload_id)


def missing_months(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Months without committed data of each employee, and why."""
    p = _p(spark, data_dir)
    return closing.missing_months(p.raw.uploads, p.imported().status, p.stored().outcomes, start, end)


def _changed_months(p: Pipeline, as_of: dt.datetime) -> DataFrame:
    """The months whose live upload is another one than after the decisions up to ``as_of``."""
    imp, outcomes = p.imported(), p.stored().outcomes
    known = p.raw.upload_decisions.where(F.col("decided_at") <= F.lit(as_of))
    then = replay.live_uploads(replay.outcomes(p.raw.uploads, imp.status, known, imp.accepted))
    return p.wh.write(changes.changed_months(then, outcomes.where("live")), "changed_months")


def restated_cost_units(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = BOOKED_AT, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Monthly cost-unit totals that corrections committed after ``as_of`` have changed.

    Only months whose live upload has changed since are allocated again.
    """
    p = _p(spark, data_dir)
    imp = p.imported()
    corrected = _changed_months(p, as_of).where("then_id is not null")

    def totals(upload: str) -> DataFrame:
        ids = corrected.select(F.col(upload).alias("upload_id"))
        days, events = (rows.join(ids, "upload_id", "left_semi") for rows in (imp.days, imp.events))
        report = allocation.daily_cost_report(days, events, p.unit_map, p.unit_keys, start, end)
        return summaries.monthly_cost_unit_totals(report, p.unit_keys)

    return changes.restated_totals(totals("then_id"), totals("now_id"), corrected)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems with the store's keys: duplicate ids or days, nulls in required columns."""
    st = _p(spark, data_dir).stored()
    return quality.check_keys(
        st.days.select(*ingest.STORED_DAY_COLUMNS), st.events.select(*ingest.STORED_EVENT_COLUMNS)
    )


# --- reports -----------------------------------------------------------------


def daily_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
) -> DataFrame:
    """The daily cost report for a date range."""
    return _p(spark, data_dir).daily_report(start, end)


def daily_cost_report(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Daily split of booked minutes across cost units, ungated."""
    return daily_report(spark, data_dir, start, end)


def refresh_daily_cost_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = BOOKED_AT, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Bring the stored report up to date; its days that are new or differ since the decisions up to ``as_of``.

    Laid over the earlier report by employee and date, they give the present one. Earlier
    values are allocated again only for months whose live upload has changed.
    """
    p = _p(spark, data_dir)
    report, imp = p.daily_report(start, end), p.imported()
    changed = _changed_months(p, as_of)
    months = changed.select("employee_id", F.make_date("period_year", "period_month", F.lit(1)).alias("_month"))
    after = report.withColumn("_month", F.trunc("date", "month")).join(months, ["employee_id", "_month"], "left_semi").drop("_month")
    earlier = changed.select(F.col("then_id").alias("upload_id"))
    days, events = (rows.join(earlier, "upload_id", "left_semi") for rows in (imp.days, imp.events))
    return changes.changed_days(allocation.daily_cost_report(days, events, p.unit_map, p.unit_keys, start, end), after)


def trace_cost_units(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Every mapped event behind the daily report's minutes, with its calendar entry or note and its file."""
    p = _p(spark, data_dir)
    st, accepted = p.stored(), p.imported().accepted
    files = p.raw.uploads.select("upload_id", "calendar_file", "punch_file")
    live = accepted.join(st.outcomes.where("live").select("upload_id"), "upload_id", "left_semi").join(files, "upload_id")
    return tracing.trace_cost_units(st.days, st.events, p.plan.distinct_calendar, live, p.unit_map, start, end)


def check_ambiguous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with more than one mapped category occurrence."""
    p = _p(spark, data_dir)
    return allocation.check_ambiguous_events(p.stored().events, p.mapped_by_source)


def check_overbooked_days(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Report days whose mapped event minutes exceed booked minutes."""
    return allocation.check_overbooked_days(daily_report(spark, data_dir, start, end))


def gated_daily_cost_report(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """The daily report without employees whose events map ambiguously or overbook.

    The withheld employees' violations are written to the warehouse.
    """
    p = _p(spark, data_dir)
    report = daily_report(spark, data_dir, start, end)
    ambiguous = check_ambiguous_events(spark, data_dir)
    overbooked = allocation.check_overbooked_days(report)
    blocked = p.wh.write(allocation.blocked_employees(ambiguous, overbooked), "blocked_employees")
    p.wh.write(ambiguous, "ambiguous_events")
    p.wh.write(overbooked, "overbooked_days")
    return allocation.gated_report(report, blocked)


def export_json(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Write the daily report as JSON records and read them back."""
    p = _p(spark, data_dir)
    report = daily_report(spark, data_dir, start, end)
    return export.write_json_records(report, p.wh.path("exports/daily_cost_report"), spark)


# --- weekly presentation ---------------------------------------------------


def weekly_cost_report(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Each employee's months as ISO-week tables in long form, minutes as integers."""
    return weekly.weekly_long(daily_report(spark, data_dir, start, end), _p(spark, data_dir).unit_list)


def weekly_cost_report_hours(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END, decimal_comma: bool = True
) -> DataFrame:
    """The weekly report with minutes shown as decimal hours, with a comma or a point."""
    return weekly.weekly_long(daily_report(spark, data_dir, start, end), _p(spark, data_dir).unit_list, hours=True, decimal_mark="," if decimal_comma else ".")


def gated_weekly_cost_report(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """The weekly report of employees the daily gate lets through (no ambiguous or overbooked events)."""
    p = _p(spark, data_dir)
    report = daily_report(spark, data_dir, start, end)
    blocked = allocation.blocked_employees(
        check_ambiguous_events(spark, data_dir), allocation.check_overbooked_days(report)
    )
    return weekly.weekly_long(allocation.gated_report(report, blocked), p.unit_list)


def weekly_cost_report_nested(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """The weekly report with each week's dates and values as lists."""
    return weekly.weekly_nested(weekly_cost_report(spark, data_dir, start, end))


# --- listings -----------------------------------------------------------------


def list_days(
    spark: SparkSession, data_dir: str, on_work: bool = True, offset: int = 100, limit: int = 10, seed: int | None = None, ids_only: bool = False
) -> DataFrame:
    """A page of stored days in (date, employee) order, only work days if ``on_work``.

    With a ``seed`` the order is random; ``ids_only`` gives the ids alone.
    """
    return listing.list_days(_p(spark, data_dir).stored().days, on_work, offset, limit, seed, ids_only)


def list_events(
    spark: SparkSession, data_dir: str, source: str | None = "kapow", offset: int = 0, limit: int = 10, seed: int | None = None, ids_only: bool = False
) -> DataFrame:
    """A page of stored events in start order, of one feed or (null) of all.

    With a ``seed`` the order is random; ``ids_only`` gives the ids alone.
    """
    return listing.list_events(_p(spark, data_dir).stored().events, source, offset, limit, seed, ids_only)


def random_page(spark: SparkSession, data_dir: str, seed: int = 7, n: int = 10) -> DataFrame:
    """``n`` stored events picked by ``seed``."""
    return listing.random_page(_p(spark, data_dir).stored().events, seed, n)


# --- analysis of the store ---------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).stored().events


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).stored().days


def event_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day, overlapping event pairs and their shared seconds."""
    return intervals.event_overlaps(_events(spark, data_dir))


def busy_minutes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day, time covered by events (overlaps once) beside the plain sum."""
    return intervals.busy_seconds_per_day(_events(spark, data_dir))


def match_punch_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each punch session with the calendar event that overlaps it most."""
    return intervals.match_punch_to_calendar(_events(spark, data_dir))


def top_event_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten employees with the most stored events."""
    return summaries.top_event_employees(_events(spark, data_dir))


def sick_override_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days the sick-leave comment turned into sick leave, with the original code."""
    p = _p(spark, data_dir)
    return summaries.sick_override_days(p.stored().days, p.raw.timesheet_lines)


def unit_minutes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, unit and feed, mapped event minutes, occurrences and events."""
    p = _p(spark, data_dir)
    return summaries.unit_minutes_by_source(p.stored().events, p.unit_map)


def approx_event_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of mapped event minutes per unit and month."""
    p = _p(spark, data_dir)
    return summaries.approx_event_duration_quantiles(p.stored().events, p.unit_map)


def _live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).live_calendar_lines()


def approx_distinct_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month, distinct attendees of live calendar lines."""
    return attendees.distinct_attendees(_live_lines(spark, data_dir))


def meeting_load_by_attendee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attendee and month, live calendar lines listing them and their minutes."""
    return attendees.meeting_load_by_attendee(_live_lines(spark, data_dir))


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week and unit, approximate number of employees with time on the unit."""
    return summaries.approx_active_employees(daily_report(spark, data_dir), _p(spark, data_dir).unit_keys)


def monthly_cost_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, month and unit, allocated minutes and share of booked time."""
    return summaries.monthly_cost_unit_totals(daily_report(spark, data_dir), _p(spark, data_dir).unit_keys)


def workforce_cost_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and unit, allocated minutes across the workforce."""
    return summaries.workforce_cost_unit_totals(monthly_cost_unit_totals(spark, data_dir))


def weekly_booked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and ISO week, booked, event and non-event minutes."""
    return summaries.weekly_booked_totals(daily_report(spark, data_dir))


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories no unit maps, with the events carrying them and their minutes."""
    p = _p(spark, data_dir)
    return summaries.unmapped_categories(p.stored().events, p.mapped_by_source)


def overbooked_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month, overbooked days and by how much."""
    return summaries.overbooked_summary(check_overbooked_days(spark, data_dir))


def day_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month, stored days by category."""
    return summaries.day_category_counts(_days(spark, data_dir))


def events_on_non_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored non-work days that have events, whose time the report zeroes."""
    return summaries.events_on_non_work_days(_days(spark, data_dir), _events(spark, data_dir))


def negative_duration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events that end before they start."""
    return summaries.negative_duration_events(_events(spark, data_dir))


def billed_punch_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, month and project, billed and unbilled punch-clock minutes."""
    return summaries.billed_punch_minutes(_events(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories differing from a mapped one only by case or outer spaces."""
    p = _p(spark, data_dir)
    return summaries.category_variants(p.stored().events, p.unit_map)


def predict_cost_unit_from_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calendar lines with their unit and the unit predicted from the subject."""
    p = _p(spark, data_dir)
    accepted = p.imported().accepted.select("upload_id")
    lines = p.plan.distinct_calendar.join(accepted, "upload_id", "left_semi")
    outlook_units: dict[str, str] = {}
    for row in p.unit_map.where(F.col("source") == "outlook").collect():
        outlook_units.setdefault(row["category"], row["cost_unit"])
    return prediction.predict_units(prediction.labelled_lines(lines, outlook_units))


def forecast_booked_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's forecast booked minutes for the month after the latest stored one."""
    return outlook.forecast_booked_minutes(_days(spark, data_dir))


def detect_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work days whose booked or event minutes are unusual for the employee."""
    return outlook.detect_unusual_days(daily_report(spark, data_dir))
