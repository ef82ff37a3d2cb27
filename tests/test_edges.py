"""Edge cases on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from costclock.functions import parsing
from costclock.functions.timecalc import floor_hours_text
from costclock.operators import ingest, validation, weekly
from costclock.plans import jobs

JUNE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def _report(spark, folder):
    return {r["date"]: r for r in jobs.daily_report(spark, folder, *JUNE).collect()}


def test_floor_hours_text(spark):
    values = [468, 9, 350, 100, -1, 0, 60, 1439, -60, -61]
    df = spark.createDataFrame([(v,) for v in values], "m long")
    got = [r[0] for r in df.select(floor_hours_text(F.col("m"))).collect()]
    assert got == ["7,80", "0,15", "5,83", "1,66", "-0,02", "0,00", "1,00", "23,98", "-1,00", "-1,02"]


def test_parsers_do_not_repeat_their_text(spark):
    # a plan copies them into conditions, where repeated parts multiply
    parsed = str(parsing.wall_clock(parsing.dmy_date(F.col("start_date")), F.col("start_time")))
    assert parsed.count("start_date") == 1 and parsed.count("start_time") <= 2
    rows = [("1.2.2024", "7:5:3"), ("29.2.2023", "7:5:3"), ("1.2.2024\n", "7:5:3"), ("1.2.2024", "24:0:0"), ("1.2.2024", ""), ("1.2.2024", None), ("2024-02-01", "7:5:3")]
    df = spark.createDataFrame(rows, "start_date string, start_time string")
    got = df.select(parsing.wall_clock(parsing.dmy_date(F.col("start_date")), F.col("start_time"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 2, 1, 7, 5, 3)] + [None] * 6


def test_negative_session_alone_stays_negative(spark, tmp_path):
    punch = golden.PUNCH + [("ferry", "session", "2025-06-03", "23:00:00", "00:30:00", "0", "")]
    rows = _report(spark, golden.write_tables(str(tmp_path), punch=punch))
    r = rows[dt.date(2025, 6, 3)]
    assert (r["ferry"], r["non_event_minutes"]) == (-1350, 1818)


def test_negative_session_next_to_other_units_shows_zero(spark, tmp_path):
    punch = golden.PUNCH + [("ferry", "session", "2025-06-02", "23:00:00", "00:30:00", "0", "")]
    rows = _report(spark, golden.write_tables(str(tmp_path), punch=punch))
    r = rows[dt.date(2025, 6, 2)]
    assert (r["ferry"], r["event_minutes"]) == (0, 59)


@pytest.mark.parametrize("cats,n", [("ferry;quarry", 2), ("gravel;blasting", 2), ("ferry;ferry", 2), ("private; ferry", 0)])
def test_ambiguous_categories(spark, tmp_path, cats, n):
    cal = golden.CALENDAR + [("Doppelt", "3.6.2025", "08:00:00", "3.6.2025", "09:00:00", cats)]
    folder = golden.write_tables(str(tmp_path), calendar=cal)
    rows = jobs.check_ambiguous_events(spark, folder).collect()
    if n == 0:
        assert rows == []
    else:
        assert [r["n_mapped_categories"] for r in rows] == [n]
        assert rows[0]["invalid_category_combination"] == " | ".join(
            c for c in cats.split(";") if c in ("ferry", "quarry", "gravel", "blasting")
        )


def test_all_day_event_overbooks(spark, tmp_path):
    cal = golden.CALENDAR + [("Ganztag", "3.6.2025", "00:00:00", "4.6.2025", "00:00:00", "")]
    folder = golden.write_tables(str(tmp_path), calendar=cal)
    over = jobs.check_overbooked_days(spark, folder)
    # the default range does not cover June; use the report directly
    rows = [r for r in _report(spark, folder).values() if r["event_minutes_exceed_booked_minutes"]]
    assert [r["date"] for r in rows] == [dt.date(2025, 6, 3)]
    assert over.columns[-1] == "default_cost_unit_inkl_non_event_minutes"


def test_duplicate_subject_lines_both_count(spark, tmp_path):
    cal = golden.CALENDAR + [("Standup B", "2.6.2025", "09:00:00", "2.6.2025", "09:30:00", "upkeep")]
    rows = _report(spark, golden.write_tables(str(tmp_path), calendar=cal))
    assert rows[dt.date(2025, 6, 2)]["overhead"] == 60


def test_repeated_punch_sessions_both_count_with_distinct_ids(spark, tmp_path):
    punch = golden.PUNCH + [golden.PUNCH[0]]
    folder = golden.write_tables(str(tmp_path), punch=punch)
    assert _report(spark, folder)[dt.date(2025, 6, 2)]["ferry"] == 100
    events = jobs.commit_batch_events(spark, folder)
    assert events.select("id").distinct().count() == events.count() == 11


@pytest.mark.parametrize(
    "change,check",
    [
        (lambda ts: [r for r in ts if not r[0].startswith("15.")], "missing_date"),
        (lambda ts: ts + [("16.06.2025", "", "frei", "")], "repeated_date"),
        (lambda ts: ts + [("01.07.2025", "", "frei", "")], "unexpected_date"),
    ],
)
def test_month_completeness(spark, tmp_path, change, check):
    folder = golden.write_tables(str(tmp_path), timesheet=change(golden.TIMESHEET))
    rows = jobs.check_month_complete(spark, folder).collect()
    assert [r["check"] for r in rows] == [check]
    assert jobs.import_month(spark, folder).collect()[0]["status"] == "rejected"


@pytest.mark.parametrize(
    "row,field",
    [
        (("02.06.2025", "24:00", "07:48", ""), "time_worked"),
        (("31.06.2025", "", "frei", ""), "date"),
        (("02.06.2025", "", "08:00", ""), "day_category"),
        (("02.06.2025", "", "frei ", ""), "day_category"),
        (("02.06.2025", "7.30", "07:48", ""), "time_worked"),
    ],
)
def test_row_validity(spark, tmp_path, row, field):
    ts = [r for r in golden.TIMESHEET if r[0] != row[0]] + [row]
    rows = jobs.check_row_validity(spark, golden.write_tables(str(tmp_path), timesheet=ts)).collect()
    assert field in [r["field"] for r in rows]


def test_missing_header_column(spark, tmp_path):
    uploads = [dict(
        upload_id=golden.UPLOAD, employee_id=golden.EMPLOYEE, period_year=2025, period_month=6,
        uploaded_at=golden.UPLOADED_AT, timesheet_file="t.csv",
        timesheet_header="\ufeffday_category;date;time_worked", timesheet_bytes=900,
        calendar_file="c.csv", calendar_header=golden.CAL_HEADER, calendar_bytes=700, punch_file=None, punch_bytes=None,
    )]
    folder = golden.write_tables(str(tmp_path), uploads=uploads, punch=[])
    rows = jobs.check_required_columns(spark, folder).collect()
    assert [(r["feed"], r["detail"]) for r in rows] == [("timesheet", "comment")]


def test_decision_replay_rules(spark, tmp_path):
    t0 = golden.UPLOADED_AT
    decisions = [
        # made-up decision rows: a late confirm, then a repeated discard arriving out of order
        dict(upload_id=golden.UPLOAD, decision="confirm", decided_at=t0 + dt.timedelta(minutes=21)),
        dict(upload_id=golden.UPLOAD, decision="discard", decided_at=t0 + dt.timedelta(minutes=30)),
        dict(upload_id=golden.UPLOAD, decision="discard", decided_at=t0 + dt.timedelta(minutes=30)),
        dict(upload_id=golden.UPLOAD, decision="confirm", decided_at=t0 + dt.timedelta(minutes=31)),
    ]
    folder = golden.write_tables(str(tmp_path), decisions=decisions)
    (o,) = jobs.upload_outcomes(spark, folder).collect()
    assert (o["outcome"], o["live"]) == ("discarded", False)
    assert jobs.commit_batch(spark, folder).count() == 0
    assert [r["upload_id"] for r in jobs.discard_batch(spark, folder).collect()] == [golden.UPLOAD]


def test_tie_discard_before_confirm(spark, tmp_path):
    t = golden.UPLOADED_AT + dt.timedelta(minutes=3)
    decisions = [
        dict(upload_id=golden.UPLOAD, decision="confirm", decided_at=t),
        dict(upload_id=golden.UPLOAD, decision="discard", decided_at=t),
    ]
    folder = golden.write_tables(str(tmp_path), decisions=decisions)
    assert jobs.upload_outcomes(spark, folder).collect()[0]["outcome"] == "discarded"


def test_confirm_exactly_twenty_minutes_commits(spark, tmp_path):
    decisions = [dict(upload_id=golden.UPLOAD, decision="confirm", decided_at=golden.UPLOADED_AT + dt.timedelta(minutes=20))]
    folder = golden.write_tables(str(tmp_path), decisions=decisions)
    assert jobs.upload_outcomes(spark, folder).collect()[0]["outcome"] == "committed"


def test_expiry_keeps_an_upload_exactly_twenty_minutes_old(spark, tmp_path):
    folder = golden.write_tables(str(tmp_path), decisions=[])
    now = golden.UPLOADED_AT + dt.timedelta(minutes=20)
    assert jobs.expire_staged(spark, folder, now=now).count() == 0
    later = now + dt.timedelta(seconds=1)
    assert jobs.expire_staged(spark, folder, now=later).count() == 1


@pytest.mark.parametrize(
    "year,month,weeks,titles",
    [
        (2024, 12, [48, 49, 50, 51, 52, 1], {1: "Calendar Week 1 (following year)"}),
        (2021, 1, [53, 1, 2, 3, 4], {53: "Calendar Week 53"}),
        (2023, 1, [52, 1, 2, 3, 4, 5], {52: "Calendar Week 52"}),
    ],
)
def test_week_order_across_years(spark, year, month, weeks, titles):
    first = dt.date(year, month, 1)
    days = [first + dt.timedelta(days=i) for i in range(31) if (first + dt.timedelta(days=i)).month == month]
    units = [("default_cost_unit", "Base work"), ("overhead", "OH")]
    cols = ["default_cost_unit", "overhead", "booked_minutes", "event_minutes", "non_event_minutes",
            "default_cost_unit_inkl_non_event_minutes"]
    report = spark.createDataFrame(
        [(1, d, "on_work", *[0] * len(cols)) for d in days],
        "employee_id long, date date, day_category string, " + ", ".join(f"{c} long" for c in cols),
    )
    rows = weekly.weekly_long(report, units).where(F.col("metric") == "day_category").collect()
    ordered = sorted({(r["week_order"], r["iso_week"]) for r in rows})
    assert [w for _, w in ordered] == weeks
    got_titles = {r["iso_week"]: r["week_title"] for r in rows}
    for w, title in titles.items():
        assert got_titles[w] == title


def test_check_mapping_on_shipped_drafts(spark, data_root):
    rows = {(r["config_id"], r["check"], r["detail"]) for r in jobs.check_mapping(spark, f"{data_root}/sf0.001").collect()}
    assert rows == {
        (2, "missing_field", "spare.label"),
        (3, "missing_unit", "overhead"),
        (4, "category_repeated", "outlook:harbor"),
        (5, "missing_default_category", "outlook_default"),
        (6, "missing_field", "lumen.kapow"),
        (7, "key_collision", "Lumen,lumen"),
    }


def test_batch_without_calendar_events_is_refused(spark, tmp_path):
    from costclock.operators import preview
    from costclock.plans.pipeline import Pipeline

    may_only = [r for r in golden.CALENDAR if r[1].endswith(".5.2025")]
    folder = golden.write_tables(str(tmp_path), calendar=may_only)
    rows = [(r["upload_id"], r["feed"]) for r in jobs.check_batch_complete(spark, folder).collect()]
    assert rows == [(golden.UPLOAD, "outlook")]
    imp = Pipeline.of(spark, folder).imported()
    with pytest.raises(ValueError, match="outlook"):
        preview.preview_batch(imp.days, imp.events, golden.UPLOAD, seed=1)


def test_calendar_texts_are_not_joined(spark, tmp_path):
    folder = golden.write_tables(str(tmp_path))
    lines = spark.read.parquet(f"{folder}/calendar_lines.parquet")
    accepted = jobs.Pipeline.of(spark, folder).imported().accepted
    events = ingest.ingest_calendar(accepted, lines)
    plan = events._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    sides = plan.left().output().mkString(" ") + plan.right().output().mkString(" ")
    assert "start#" in sides and "description#" not in sides and "subject#" not in sides
    assert events.count() > 0


def test_calendar_lines_are_read_once(spark, tmp_path):
    p = jobs.Pipeline.of(spark, golden.write_tables(str(tmp_path)))
    accepted, lines = p.imported().accepted, p.plan.distinct_calendar
    for step in (ingest.ingest_calendar(accepted, lines), validation.calendar_problems(lines)):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" in plan and "description#" not in plan and "attendees#" not in plan


def test_events_are_joined_to_uploads_without_a_shuffle(spark, tmp_path, monkeypatch):
    p = jobs.Pipeline.of(spark, golden.write_tables(str(tmp_path)))
    plans, add = {}, p.store.add

    def noted(name, rows, *layout, **options):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return add(name, rows, *layout, **options)

    monkeypatch.setattr(p.store, "add", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p.stored()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans["imported_events"].count("BroadcastHashJoin") >= 2  # calendar lines and punch sessions
    assert "BroadcastHashJoin" in plans["work_events"] and "SortMergeJoin" not in plans["work_events"]
