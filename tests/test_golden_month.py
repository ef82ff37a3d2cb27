"""The hand-worked month end to end: import, commit, daily and weekly reports."""

import datetime as dt

import pytest

import golden
from costclock.plans import jobs

JUNE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return golden.write_tables(str(tmp_path_factory.mktemp("golden")))


def test_import_accepts_the_month(spark, golden_dir):
    (row,) = jobs.import_month(spark, golden_dir).collect()
    assert row["status"] == "accepted"
    assert (row["n_days"], row["n_outlook_events"], row["n_kapow_events"], row["n_violations"]) == (30, 6, 4, 0)


def test_daily_report_matches_hand_worked_values(spark, golden_dir):
    rows = {r["date"]: r for r in jobs.daily_report(spark, golden_dir, *JUNE).collect()}
    assert len(rows) == 30
    for d, exp in golden.EXPECTED.items():
        r = rows[d]
        got = (
            r["day_category"], r["booked_minutes"], r["default_cost_unit"], r["overhead"], r["ferry"], r["quarry"],
            r["event_minutes"], r["non_event_minutes"], r["default_cost_unit_inkl_non_event_minutes"], r["museum"],
        )
        assert got == exp, d
    quiet = [r for d, r in rows.items() if d not in golden.EXPECTED]
    assert all(r["day_category"] == "off_work" and r["booked_minutes"] == 0 for r in quiet)
    assert not any(r["event_minutes_exceed_booked_minutes"] for r in rows.values())


def test_columns_follow_config_order(spark, golden_dir):
    cols = jobs.daily_report(spark, golden_dir, *JUNE).columns
    assert cols == [
        "employee_id", "date", "day_category", "booked_minutes", "default_cost_unit", "ferry", "quarry", "overhead",
        "museum", "archive", "event_minutes", "event_minutes_exceed_booked_minutes", "non_event_minutes",
        "default_cost_unit_inkl_non_event_minutes",
    ]


def test_weekly_report_covers_weeks_22_to_27(spark, golden_dir):
    rows = jobs.weekly_cost_report(spark, golden_dir, *JUNE).collect()
    assert len(rows) == 30 * 11
    assert sorted({r["iso_week"] for r in rows}) == [22, 23, 24, 25, 26, 27]
    assert {r["week_order"] for r in rows} == {1, 2, 3, 4, 5, 6}
    first = [r for r in rows if r["date"] == dt.date(2025, 6, 2)]
    assert [r["metric"] for r in sorted(first, key=lambda r: r["metric_ordinal"])] == [
        "day_category", "default_cost_unit_inkl_non_event_minutes", "ferry", "quarry", "museum", "archive", "default_cost_unit",
        "overhead", "booked_minutes", "event_minutes", "non_event_minutes",
    ]
    labels = {r["metric"]: r["label"] for r in first}
    assert labels["default_cost_unit_inkl_non_event_minutes"] == "Base work (incl. non-event minutes)"
    assert labels["default_cost_unit"] == "Base work (only event minutes)"


def test_weekly_hours_are_exact_floors(spark, golden_dir):
    rows = jobs.weekly_cost_report_hours(spark, golden_dir, *JUNE).collect()
    cell = {(r["date"], r["metric"]): r["value"] for r in rows}
    assert cell[(dt.date(2025, 6, 2), "default_cost_unit_inkl_non_event_minutes")] == "5,83"
    assert cell[(dt.date(2025, 6, 2), "ferry")] == "1,33"
    assert cell[(dt.date(2025, 6, 2), "default_cost_unit")] == "0,15"
    assert cell[(dt.date(2025, 6, 3), "booked_minutes")] == "7,80"
    labels = {r["metric"]: r["label"] for r in rows}
    assert labels["booked_minutes"] == "booked_hours"


def test_hours_with_a_decimal_point(spark, golden_dir):
    rows = jobs.weekly_cost_report_hours(spark, golden_dir, *JUNE, decimal_comma=False).collect()
    assert {r["value"] for r in rows if (r["date"], r["metric"]) == (dt.date(2025, 6, 3), "booked_minutes")} == {"7.80"}


def test_random_pages_and_ids(spark, golden_dir):
    stored = {r["id"]: r for r in jobs.commit_batch_events(spark, golden_dir).collect()}
    page = [r["id"] for r in jobs.random_page(spark, golden_dir, seed=3, n=6).collect()]
    assert page == [r["id"] for r in jobs.random_page(spark, golden_dir, seed=3, n=6).collect()] and len(set(page)) == 6 and set(page) <= set(stored)
    assert page != [r["id"] for r in jobs.random_page(spark, golden_dir, seed=4, n=6).collect()]
    rows = jobs.list_events(spark, golden_dir, None, 0, 100, seed=3, ids_only=True).collect()
    assert [r["position"] for r in rows] == list(range(1, 11)) and {r["id"] for r in rows} == set(stored) and [r["id"] for r in rows][:6] == page
    in_order = [r["id"] for r in jobs.list_events(spark, golden_dir, None, 0, 4, ids_only=True).collect()]
    assert [stored[i]["start"] for i in in_order] == sorted(r["start"] for r in stored.values())[:4]
    days = [jobs.list_days(spark, golden_dir, False, 0, 40, seed=s, ids_only=True).collect() for s in (1, 2)]
    assert days[0] != days[1] and {r["id"] for r in days[0]} == {r["id"] for r in jobs.commit_batch(spark, golden_dir).collect()}


def test_store_keys_are_clean(spark, golden_dir):
    assert jobs.check_keys(spark, golden_dir).count() == 0


def test_preview_samples_are_rows_of_the_batch(spark, golden_dir):
    import json

    rows = {r["feed"]: r for r in jobs.import_preview(spark, golden_dir).collect()}
    assert {f: r["n_rows"] for f, r in rows.items()} == {"timesheet": 30, "outlook": 6, "kapow": 4}
    days = {r["date"].isoformat(): r for r in jobs.ingest_timesheet(spark, golden_dir).collect()}
    for text in rows["timesheet"]["sample"]:
        item = json.loads(text)
        day = days[item["date"]]
        assert (item["booked_minutes"], item["day_category"]) == (day["booked_minutes"], day["day_category"])
    assert len(set(rows["outlook"]["sample"])) == 3
    again = {r["feed"]: r["sample"] for r in jobs.import_preview(spark, golden_dir).collect()}
    assert again == {f: r["sample"] for f, r in rows.items()}


def test_single_batch_preview_reads_staging(spark, golden_dir):
    from costclock.operators import preview
    from costclock.plans.pipeline import Pipeline

    p = Pipeline.of(spark, golden_dir)
    p.imported()
    out = preview.preview_batch(p.imported().days, p.imported().events, golden.UPLOAD, seed=1)
    assert out.count() == 3


def test_export_writes_json_records(spark, data_root):
    import glob
    import json

    from costclock.plans.pipeline import Pipeline

    data_dir = f"{data_root}/sf0.001"
    back = jobs.export_json(spark, data_dir)
    folder = Pipeline.of(spark, data_dir).wh.path("exports/daily_cost_report").replace("file:", "")
    lines = [line for path in glob.glob(f"{folder}/*.json") for line in open(path, encoding="utf-8") if line.strip()]
    assert len(lines) == back.count() > 0
    record = json.loads(lines[0])
    assert list(record) == back.columns
    assert isinstance(record["event_minutes_exceed_booked_minutes"], bool)
    assert len(record["date"]) == 10 and record["date"][4] == "-"
