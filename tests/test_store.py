"""The durable store: only what is new is done, and changes come into force together.

All uploads and decisions are made up for the tests.
"""

import pytest

import golden
from costclock.operators import allocation
from costclock.plans import jobs
from costclock.plans.pipeline import STAGED, Pipeline
from costclock.plans.store import Store, StoreChanged
from test_decision_stream import FIRST, OTHER, OTHER_EMPLOYEE, SECOND, _bag, _decide, _minutes, _uploads

KEPT = ["employee_id", "date", "booked_minutes", "upload_id"]


@pytest.fixture
def calls(monkeypatch):
    """How many uploads each import validated, and how many days each report allocated."""
    found = {"imported": [], "reported": []}
    add, report = Pipeline._add_uploads, allocation.daily_cost_report

    def counted_add(self, raw, entries):
        found["imported"].append(raw.uploads.count())
        assert raw.timesheet_lines.select("upload_id").distinct().count() == raw.uploads.count()
        return add(self, raw, entries)

    def counted_report(days, *args, **kwargs):
        found["reported"].append(days.count())
        return report(days, *args, **kwargs)

    monkeypatch.setattr(Pipeline, "_add_uploads", counted_add)
    monkeypatch.setattr(allocation, "daily_cost_report", counted_report)
    return found


def _next_application():
    """Forgets what this application knows, as a new one would begin."""
    Pipeline._instances.clear()


def _everything(spark, data):
    return [_bag(getattr(jobs, name)(spark, data)) for name in ("import_month", "ingest_calendar", "upload_outcomes", "commit_batch", "commit_batch_events")] + [
        _bag(jobs.daily_report(spark, data, *[d for d in (min(golden.EXPECTED), max(golden.EXPECTED))]))
    ]


def test_only_what_is_new_is_done(spark, tmp_path, calls):
    data = str(tmp_path / "data")
    golden.write_tables(data)
    _decide(data, [(FIRST, "confirm", _minutes(5))])
    _everything(spark, data)
    _next_application()
    _everything(spark, data)
    assert calls == {"imported": [1], "reported": [30]}

    _uploads(data)  # two more uploads
    _decide(data, [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(6))])
    _everything(spark, data)
    assert calls == {"imported": [1, 2], "reported": [30, 30]}

    _decide(data, [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(6)), (SECOND, "confirm", _minutes(7))])
    step_by_step = _everything(spark, data)
    assert calls == {"imported": [1, 2], "reported": [30, 30, 30]}

    # the same tables in another folder are imported at once
    at_once = str(tmp_path / "again")
    _uploads(at_once)
    _decide(at_once, [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(6)), (SECOND, "confirm", _minutes(7))])
    assert _everything(spark, at_once) == step_by_step
    assert {r.upload_id for r in jobs.commit_batch(spark, data).collect()} == {SECOND, OTHER}


def test_changed_and_withdrawn_uploads(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    assert jobs.import_month(spark, data).count() == 3
    golden.write_tables(data, timesheet=golden.TIMESHEET[1:], uploads=[{**spark.read.parquet(f"{data}/uploads.parquet").where(f"upload_id = {FIRST}").first().asDict(), "timesheet_bytes": 899}])
    (row,) = jobs.import_month(spark, data).collect()
    assert (row.upload_id, row.status) == (FIRST, "rejected")
    assert jobs.commit_batch(spark, data).count() == 0


def test_a_stop_between_tables_changes_neither(spark, tmp_path, monkeypatch):
    data = _uploads(str(tmp_path / "data"))
    _decide(data, [(FIRST, "confirm", _minutes(5))])
    before = _bag(jobs.commit_batch(spark, data).select(*KEPT))
    _decide(data, [(FIRST, "confirm", _minutes(5)), (SECOND, "confirm", _minutes(9))])
    add = Store.add

    def stop(self, name, *args, **kwargs):
        if name == "work_events":
            raise RuntimeError("stopped")
        return add(self, name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "add", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.commit_batch(spark, data)
    store = Store.of(spark, data)
    assert _bag(store.read("work_days").select(*KEPT)) == before
    assert {r.upload_id for r in store.read("work_events").collect()} == {FIRST}
    assert {r.upload_id for r in jobs.commit_batch_events(spark, data).collect()} == {SECOND}


def test_one_decision_changes_one_month(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    _decide(data, [(OTHER, "confirm", _minutes(4)), (FIRST, "confirm", _minutes(5)), (SECOND, "confirm", _minutes(8))])
    (row,) = jobs.decision_feedback(spark, data, OTHER).collect()
    assert (row.decision, row.n_days, row.n_events, row.n_days_replaced) == ("confirm", 30, 10, 0)
    store = Store.of(spark, data)
    assert {r.employee_id for name in ("work_days", "work_events") for r in store.read(name).collect()} == {OTHER_EMPLOYEE}
    assert all({r.upload_id for r in store.read(name).collect()} == {FIRST, SECOND} for name in STAGED)
    # a repeat changes nothing
    number = {name: _bag(store.read(name)) for name in ("work_days", *STAGED)}
    jobs.decision_feedback(spark, data, OTHER)
    store.reload()
    assert {name: _bag(store.read(name)) for name in number} == number
    one = [_bag(jobs.decision_feedback(spark, data, u)) for u in (FIRST, SECOND)]
    assert sorted([tuple(row), *one[0], *one[1]]) == _bag(jobs.decision_feedback(spark, data))
    assert jobs.decision_feedback(spark, data, 5).count() == 0


def test_discarded_and_expired_rows_leave_staging(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    _decide(data, [(FIRST, "discard", _minutes(5))])
    assert [r.upload_id for r in jobs.discard_batch(spark, data).collect()] == [FIRST]
    store = Store.of(spark, data)
    assert all({r.upload_id for r in store.read(name).collect()} == {SECOND, OTHER} for name in STAGED)
    assert jobs.expire_staged(spark, data, _minutes(20)).count() == 0
    assert {r.upload_id for r in jobs.expire_staged(spark, data, _minutes(21)).collect()} == {SECOND, OTHER}
    store.reload()
    assert all(store.read(name).isEmpty() for name in STAGED)
    # what was imported can still be listed
    assert jobs.ingest_timesheet(spark, data).count() == 90


def test_two_writers_and_unfinished_manifests(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(i, f"row {i}") for i in ids], "upload_id long, v string")
    one, other = Store(spark, str(tmp_path)), Store(spark, str(tmp_path))
    one.add("t", rows(1, 2))
    one.publish()
    other.add("t", rows(3))
    with pytest.raises(StoreChanged):
        other.publish()
    other.reload()
    assert other.remove("t", rows(2)) == 1 and other.remove("t", rows(9)) == 0
    other.publish()
    (tmp_path / "manifests" / "000000000003.json").write_text('{"notes": {')
    one.reload()
    assert [r.upload_id for r in one.read("t").collect()] == [1]
    one.add("t", rows(4))
    one.publish()
    assert sorted(r.upload_id for r in Store(spark, str(tmp_path)).read("t").collect()) == [1, 4]
