"""Laws the results keep, and the shape of the plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from costclock.plans import jobs
from costclock.plans.pipeline import Pipeline
from costclock.sources.raw import TABLES


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_units_and_remainder_add_up_to_booked_minutes(spark, sf):
    report = jobs.daily_cost_report(spark, sf)
    keys = Pipeline.of(spark, sf).unit_keys
    others = sum((F.col(k) for k in keys if k != "default_cost_unit"), F.lit(0))
    bad = report.where(F.col("default_cost_unit_inkl_non_event_minutes") + others != F.col("booked_minutes"))
    assert bad.count() == 0


def test_one_row_per_stored_day_in_range(spark, sf):
    report = jobs.daily_cost_report(spark, sf)
    days = jobs.commit_batch(spark, sf).where(F.col("date").between(jobs.REPORT_START, jobs.REPORT_END))
    assert report.count() == days.count() == report.select("employee_id", "date").distinct().count()


def test_monthly_totals_add_up(spark, sf):
    monthly = jobs.monthly_cost_unit_totals(spark, sf)
    sums = monthly.groupBy("employee_id", "year", "month").agg(
        F.sum("minutes").alias("m"), F.first("booked_minutes").alias("b")
    )
    assert sums.where(F.col("m") != F.col("b")).count() == 0


def test_one_employee_never_changes_another(spark, sf, tmp_path):
    uploads = spark.read.parquet(f"{sf}/uploads.parquet")
    victim = uploads.groupBy("employee_id").count().orderBy(F.desc("count"), "employee_id").first()["employee_id"]
    folder = str(tmp_path / "without")
    for t in TABLES:
        df = spark.read.parquet(f"{sf}/{t}.parquet")
        if "employee_id" in df.columns:
            df = df.where(F.col("employee_id") != victim)
        elif t == "upload_decisions":
            df = df.join(uploads.where(F.col("employee_id") == victim).select("upload_id"), "upload_id", "left_anti")
        df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    full = jobs.daily_cost_report(spark, sf).where(F.col("employee_id") != victim)
    part = jobs.daily_cost_report(spark, folder)
    assert full.exceptAll(part).count() == 0 and part.exceptAll(full).count() == 0
    gated_full = jobs.gated_daily_cost_report(spark, sf).where(F.col("employee_id") != victim)
    gated_part = jobs.gated_daily_cost_report(spark, folder)
    assert gated_full.exceptAll(gated_part).count() == 0 and gated_part.exceptAll(gated_full).count() == 0


def test_session_time_zone_does_not_change_results(spark, sf, tmp_path):
    base = jobs.daily_cost_report(spark, sf).collect()
    folder = str(tmp_path / "copy")
    for t in TABLES:
        spark.read.parquet(f"{sf}/{t}.parquet").write.parquet(os.path.join(folder, f"{t}.parquet"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        other = jobs.daily_cost_report(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(base) == sorted(other)


def test_report_plan_broadcasts_mapping_and_prunes_months(spark, sf):
    st = Pipeline.of(spark, sf)
    from costclock.operators import allocation

    stored = st.stored()
    report = allocation.daily_cost_report(
        stored.days, stored.events, st.unit_map, st.unit_keys, jobs.REPORT_START, jobs.REPORT_END
    )
    plan = _plan(report)
    assert "BroadcastHashJoin" in plan
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    ["import_month", "commit_batch", "daily_cost_report", "weekly_cost_report", "event_overlaps",
     "busy_minutes_per_day", "match_punch_to_calendar", "unmapped_categories", "category_variants"],
)
def test_no_python_udfs(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_commit_is_idempotent(spark, sf):
    p = Pipeline.of(spark, sf)
    first = sorted(p.stored().days.collect())
    p._stored = None
    again = sorted(p.stored().days.collect())
    assert first == again


def test_gated_weekly_report_keeps_exactly_the_passed_employees(spark, sf):
    weekly_rows = jobs.weekly_cost_report(spark, sf)
    gated = jobs.gated_weekly_cost_report(spark, sf)
    passed = jobs.gated_daily_cost_report(spark, sf).select("employee_id").distinct()
    expected = weekly_rows.join(passed, "employee_id", "left_semi")
    assert gated.count() > 0
    assert gated.exceptAll(expected).count() == 0 and expected.exceptAll(gated).count() == 0
