"""Decisions arriving out of order over several micro-batches."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import golden
from costclock.plans import jobs
from costclock.streaming import decisions, imports

FIRST = golden.UPLOAD
SECOND = golden.UPLOAD + 1
OTHER = golden.UPLOAD + 2
# Employees 7 and 8 fall in different store hash buckets, so undoing the other
# employee's only commit empties a whole store partition.
OTHER_EMPLOYEE = 8
T0 = golden.UPLOADED_AT


def _minutes(k: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=k)


def _uploads(folder: str) -> str:
    """The golden month uploaded twice by one employee and once by another (made-up copies)."""
    golden.write_tables(folder)
    for name in ("uploads", "timesheet_lines", "calendar_lines", "punch_sessions"):
        path = os.path.join(folder, f"{name}.parquet")
        table = pq.read_table(path)
        df = table.to_pandas()
        second = df.copy()
        second["upload_id"] = SECOND
        other = df.copy()
        other["upload_id"] = OTHER
        other["employee_id"] = OTHER_EMPLOYEE
        rows = pd.concat([df, second, other])
        pq.write_table(pa.Table.from_pandas(rows, schema=table.schema, preserve_index=False), path)
    return folder


def test_out_of_order_decisions_end_like_the_batch_replay(spark, tmp_path):
    data = _uploads(str(tmp_path / "data"))
    batches = [
        [(SECOND, "confirm", _minutes(10)), (OTHER, "confirm", _minutes(10))],
        [(FIRST, "confirm", _minutes(5)), (OTHER, "discard", _minutes(5))],
        # an earlier discard of the second upload arrives last, twice
        [(SECOND, "discard", _minutes(7)), (SECOND, "discard", _minutes(7))],
    ]
    ts = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("upload_id", pa.int64()), ("decision", pa.string()), ("decided_at", ts)])
    stream_dir = tmp_path / "decisions"
    stream_dir.mkdir()
    cols = ["upload_id", "decision", "decided_at"]
    for i, rows in enumerate(batches):
        table = pa.Table.from_pandas(pd.DataFrame(rows, columns=cols), schema=schema, preserve_index=False)
        pq.write_table(table, str(stream_dir / f"part-{i:03d}.parquet"))
    everything = pd.DataFrame([r for b in batches for r in b], columns=cols)
    pq.write_table(
        pa.Table.from_pandas(everything, schema=schema, preserve_index=False),
        os.path.join(data, "upload_decisions.parquet"),
    )

    wh = decisions.commit_stream(spark, data, decisions_folder=str(stream_dir), files_per_batch=1)
    keep = ["employee_id", "date", "booked_minutes", "day_category", "upload_id"]
    streamed = sorted(map(tuple, decisions.stored_days(spark, wh).select(*keep).collect()))
    batch = sorted(map(tuple, jobs.commit_batch(spark, data).select(*keep).collect()))
    assert streamed == batch
    assert {r[-1] for r in streamed} == {FIRST}
    outcomes = {r["upload_id"]: r["outcome"] for r in jobs.upload_outcomes(spark, data).collect()}
    assert outcomes == {FIRST: "committed", SECOND: "discarded", OTHER: "discarded"}
    events = decisions.stored_days(spark, wh).where(F.col("employee_id") == OTHER_EMPLOYEE)
    assert events.count() == 0


KEPT = ["employee_id", "date", "booked_minutes", "day_category", "upload_id"]


def _decide(folder, rows) -> None:
    schema = pa.schema([("upload_id", pa.int64()), ("decision", pa.string()), ("decided_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), os.path.join(folder, "upload_decisions.parquet"))


def _bag(df):
    return sorted(map(tuple, df.collect()))


def test_rows_of_a_replaced_file_are_read_once(spark, tmp_path):
    data = str(tmp_path / "data")
    golden.write_tables(data)
    _decide(data, [(FIRST, "confirm", _minutes(5))])
    assert imports.stream_import_uploads(spark, data).count() == 1
    assert {r.upload_id for r in decisions.stream_commit_decisions(spark, data).collect()} == {FIRST}
    _uploads(data)
    _decide(data, [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(6))])
    assert sorted(r.upload_id for r in imports.stream_import_uploads(spark, data).collect()) == [FIRST, SECOND, OTHER]
    streamed = _bag(decisions.stream_commit_decisions(spark, data).select(*KEPT))
    assert streamed == _bag(jobs.commit_batch(spark, data).select(*KEPT)) and {r[-1] for r in streamed} == {FIRST, OTHER}


def test_a_decision_waits_for_its_upload(spark, tmp_path):
    data = str(tmp_path / "data")
    golden.write_tables(data)
    rows = [(FIRST, "confirm", _minutes(5)), (OTHER, "confirm", _minutes(6))]
    _decide(data, rows)
    assert {r.upload_id for r in decisions.stream_commit_decisions(spark, data).collect()} == {FIRST}
    _uploads(data)
    _decide(data, rows)
    for _ in range(2):
        streamed = _bag(decisions.stream_commit_decisions(spark, data).select(*KEPT))
        assert streamed == _bag(jobs.commit_batch(spark, data).select(*KEPT)) and {r[-1] for r in streamed} == {FIRST, OTHER}
