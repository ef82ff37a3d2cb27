"""Spark jobs against the DuckDB reference SQL on whole tables."""

import pytest

from costclock.plans import jobs
from costclock.plans import reference_sql as R
from costclock.streaming import decisions as stream_decisions
from costclock.streaming import imports as stream_imports
from costclock.streaming import monitoring as stream_monitoring
from oracle import compare

CASES = [
    ("check_required_columns", jobs.check_required_columns, R.CHECK_REQUIRED_COLUMNS_SQL),
    ("check_empty_files", jobs.check_empty_files, R.CHECK_EMPTY_FILES_SQL),
    ("check_row_validity", jobs.check_row_validity, R.CHECK_ROW_VALIDITY_SQL),
    ("check_month_complete", jobs.check_month_complete, R.CHECK_MONTH_COMPLETE_SQL),
    ("dedup_calendar", jobs.dedup_calendar, R.DEDUP_CALENDAR_SQL),
    ("import_month", jobs.import_month, R.IMPORT_MONTH_SQL),
    ("ingest_timesheet", jobs.ingest_timesheet, R.INGEST_TIMESHEET_SQL),
    ("ingest_calendar", jobs.ingest_calendar, R.INGEST_CALENDAR_SQL),
    ("ingest_punch_clock", jobs.ingest_punch_clock, R.INGEST_PUNCH_CLOCK_SQL),
    ("cost_unit_map", jobs.cost_unit_map, R.COST_UNIT_MAP_SQL),
    ("check_mapping", jobs.check_mapping, R.CHECK_MAPPING_SQL),
    ("commit_batch", jobs.commit_batch, R.COMMIT_BATCH_SQL),
    ("commit_batch_events", jobs.commit_batch_events, R.COMMIT_BATCH_EVENTS_SQL),
    ("daily_cost_report", jobs.daily_cost_report, R.DAILY_COST_REPORT_SQL),
    ("check_overbooked_days", jobs.check_overbooked_days, R.CHECK_OVERBOOKED_DAYS_SQL),
    ("upload_outcomes", jobs.upload_outcomes, R.UPLOAD_OUTCOMES_SQL),
    ("discard_batch", jobs.discard_batch, R.DISCARD_BATCH_SQL),
    ("expire_staged", jobs.expire_staged, R.EXPIRE_STAGED_SQL),
    ("reimport_history", jobs.reimport_history, R.REIMPORT_HISTORY_SQL),
    ("check_batch_complete", jobs.check_batch_complete, R.CHECK_BATCH_COMPLETE_SQL),
    ("out_of_range_rows", jobs.out_of_range_rows, R.OUT_OF_RANGE_ROWS_SQL),
    ("violation_summary", jobs.violation_summary, R.VIOLATION_SUMMARY_SQL),
    ("day_category_counts", jobs.day_category_counts, R.DAY_CATEGORY_COUNTS_SQL),
    ("negative_duration_events", jobs.negative_duration_events, R.NEGATIVE_DURATION_EVENTS_SQL),
    ("billed_punch_minutes", jobs.billed_punch_minutes, R.BILLED_PUNCH_MINUTES_SQL),
    ("top_event_employees", jobs.top_event_employees, R.TOP_EVENT_EMPLOYEES_SQL),
    ("events_on_non_work_days", jobs.events_on_non_work_days, R.EVENTS_ON_NON_WORK_DAYS_SQL),
    ("list_days", jobs.list_days, R.LIST_DAYS_SQL),
    ("list_events", jobs.list_events, R.LIST_EVENTS_SQL),
    ("unit_minutes_by_source", jobs.unit_minutes_by_source, R.UNIT_MINUTES_BY_SOURCE_SQL),
    ("check_ambiguous_events", jobs.check_ambiguous_events, R.CHECK_AMBIGUOUS_EVENTS_SQL),
    ("unmapped_categories", jobs.unmapped_categories, R.UNMAPPED_CATEGORIES_SQL),
    ("category_variants", jobs.category_variants, R.CATEGORY_VARIANTS_SQL),
    ("monthly_cost_unit_totals", jobs.monthly_cost_unit_totals, R.MONTHLY_COST_UNIT_TOTALS_SQL),
    ("workforce_cost_unit_totals", jobs.workforce_cost_unit_totals, R.WORKFORCE_COST_UNIT_TOTALS_SQL),
    ("weekly_booked_totals", jobs.weekly_booked_totals, R.WEEKLY_BOOKED_TOTALS_SQL),
    ("overbooked_summary", jobs.overbooked_summary, R.OVERBOOKED_SUMMARY_SQL),
    ("gated_daily_cost_report", jobs.gated_daily_cost_report, R.GATED_DAILY_COST_REPORT_SQL),
    ("export_json", jobs.export_json, R.EXPORT_JSON_SQL),
    ("weekly_cost_report", jobs.weekly_cost_report, R.WEEKLY_COST_REPORT_SQL),
    ("weekly_cost_report_hours", jobs.weekly_cost_report_hours, R.WEEKLY_COST_REPORT_HOURS_SQL),
    ("weekly_cost_report_nested", jobs.weekly_cost_report_nested, R.WEEKLY_COST_REPORT_NESTED_SQL),
    ("gated_weekly_cost_report", jobs.gated_weekly_cost_report, R.GATED_WEEKLY_COST_REPORT_SQL),
    ("event_overlaps", jobs.event_overlaps, R.EVENT_OVERLAPS_SQL),
    ("busy_minutes_per_day", jobs.busy_minutes_per_day, R.BUSY_MINUTES_PER_DAY_SQL),
    ("match_punch_to_calendar", jobs.match_punch_to_calendar, R.MATCH_PUNCH_TO_CALENDAR_SQL),
    ("sick_override_days", jobs.sick_override_days, R.SICK_OVERRIDE_DAYS_SQL),
    ("missing_months", jobs.missing_months, R.MISSING_MONTHS_SQL),
    ("decision_feedback", jobs.decision_feedback, R.DECISION_FEEDBACK_SQL),
    ("restated_cost_units", jobs.restated_cost_units, R.RESTATED_COST_UNITS_SQL),
    ("mapping_impact", jobs.mapping_impact, R.MAPPING_IMPACT_SQL),
    ("preview_replacement", jobs.preview_replacement, R.PREVIEW_REPLACEMENT_SQL),
    ("refresh_daily_cost_report", jobs.refresh_daily_cost_report, R.REFRESH_DAILY_COST_REPORT_SQL),
    ("trace_cost_units", jobs.trace_cost_units, R.TRACE_COST_UNITS_SQL),
    ("meeting_load_by_attendee", jobs.meeting_load_by_attendee, R.MEETING_LOAD_BY_ATTENDEE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    only_spark, only_sql = compare(job(spark, data_dir), data_dir, sql)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_streams_match_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    a, b = compare(stream_imports.stream_import_uploads(spark, data_dir), data_dir, R.IMPORT_MONTH_SQL)
    assert not a and not b
    a, b = compare(stream_decisions.stream_commit_decisions(spark, data_dir), data_dir, R.COMMIT_BATCH_SQL)
    assert not a and not b
    a, b = compare(stream_decisions.stream_commit_events(spark, data_dir), data_dir, R.COMMIT_BATCH_EVENTS_SQL)
    assert not a and not b
    a, b = compare(stream_monitoring.stream_upload_minutes(spark, data_dir), data_dir, R.STREAM_UPLOAD_MINUTES_SQL)
    assert not a and not b
    a, b = compare(stream_monitoring.stream_violation_counts(spark, data_dir), data_dir, R.STREAM_VIOLATION_COUNTS_SQL)
    assert not a and not b
