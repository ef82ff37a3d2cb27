"""Repeated uploads: what a confirm replaces, what a report gains, and where minutes come from.

All uploads and decisions are made up for the tests.
"""

import datetime as dt

import golden
import pyarrow.parquet as pq
from costclock.plans import jobs
from test_decision_stream import FIRST, OTHER, SECOND, _bag, _decide, _minutes, _uploads

RANGE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def _edit(folder, table, change):
    path = f"{folder}/{table}.parquet"
    found = pq.read_table(path)
    rows = change(found.to_pylist())
    pq.write_table(found.from_pylist(rows, schema=found.schema), path)


def test_a_repeated_upload_shows_what_it_replaces(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    later = lambda rows: [{**r, "uploaded_at": _minutes(10)} if r["upload_id"] == SECOND else r for r in rows]
    _edit(data, "uploads", later)
    # the second upload lacks one session, and another session stands in it twice
    sessions = lambda rows: [r for r in rows if r["upload_id"] != SECOND or r["project_name"] != "pier_works"] + [r for r in rows if r["upload_id"] == SECOND and r["project_name"] == "quarry"]
    _edit(data, "punch_sessions", sessions)
    _decide(data, [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(5))])
    rows = {r.categories[0]: r for r in jobs.preview_replacement(spark, data).collect()}
    assert {c: (r.upload_id, r.feed, r.n_stored, r.n_staged) for c, r in rows.items()} == {"pier_works": (SECOND, "kapow", 1, 0), "quarry": (SECOND, "kapow", 1, 2)}
    # a commit at the very instant of the upload comes too late to be replaced
    _decide(data, [(FIRST, "confirm", _minutes(10))])
    assert jobs.preview_replacement(spark, data).count() == 0


def test_refreshed_days_complete_the_earlier_report(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    _edit(data, "timesheet_lines", lambda rows: [{**r, "time_worked": "5:00"} if r["upload_id"] == SECOND and r["date"] == "03.06.2025" else r for r in rows])
    _decide(data, [(FIRST, "confirm", _minutes(5))])
    earlier = {(r.employee_id, r.date): r.asDict() for r in jobs.daily_report(spark, data, *RANGE).collect()}
    _decide(data, [(FIRST, "confirm", _minutes(5)), (SECOND, "confirm", _minutes(7)), (OTHER, "confirm", _minutes(7))])
    fresh = jobs.refresh_daily_cost_report(spark, data, _minutes(6), *RANGE).collect()
    assert [(r.date, r.booked_minutes) for r in fresh if r.change == "changed"] == [(dt.date(2025, 6, 3), 300)]
    assert sum(r.change == "added" for r in fresh) == 30
    for row in fresh:
        values = row.asDict()
        del values["change"]
        earlier[row.employee_id, row.date] = values
    now = jobs.daily_report(spark, data, *RANGE)
    assert sorted(earlier.values(), key=str) == sorted((r.asDict() for r in now.collect()), key=str)
    assert jobs.refresh_daily_cost_report(spark, data, _minutes(7), *RANGE).count() == 0
    whole = jobs.refresh_daily_cost_report(spark, data, _minutes(-1), *RANGE)
    assert {r.change for r in whole.collect()} == {"added"} and _bag(whole.drop("change")) == _bag(now)


def test_minutes_lead_back_to_their_lines(spark, tmp_path):
    config = {"cost_units": {**golden.CONFIG["cost_units"]}}
    unit = config["cost_units"]["overhead"]
    config["cost_units"]["overhead"] = {**unit, "outlook": [*unit["outlook"], *unit["outlook"]]}  # listed twice, counted once
    data = golden.write_tables(str(tmp_path / "data"), config=config)
    traced = jobs.trace_cost_units(spark, data, *RANGE).collect()
    sums = {}
    for r in traced:
        sums[r.date, r.cost_unit] = sums.get((r.date, r.cost_unit), 0) + r.minutes
    units = list(config["cost_units"])
    reported = {(r.date, u): r[u] for r in jobs.daily_report(spark, data, *RANGE).collect() for u in units if r[u]}
    assert reported and {k: v for k, v in sums.items() if v} == reported
    assert {r.file_name for r in traced} == {"Kalender.CSV", "kapow.xml"}
    subjects = {row[0] for row in golden.CALENDAR}
    assert all(r.entry in subjects if r.source == "outlook" else r.entry in ("", "Entwurf") for r in traced)
