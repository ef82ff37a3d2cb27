"""Reading original upload files: made-up CSV and XML files of the golden month."""

import datetime as dt
import os

import pytest

import golden
from costclock.plans import jobs
from costclock.sources import files

JUNE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def _timesheet_csv(path, reorder=False, bom=False):
    cols = ["date", "time_worked", "day_category", "comment"]
    order = [2, 0, 3, 1] if reorder else [0, 1, 2, 3]
    lines = [";".join(cols[i] for i in order)]
    for r in golden.TIMESHEET:
        comment = r[3]
        if comment:
            comment = '"' + comment.replace(" ab ", " ab\n") + '"'  # a quoted line break
        fields = [r[0], r[1], r[2], comment]
        lines.append(";".join(fields[i] for i in order))
    text = ("\ufeff" if bom else "") + "\n".join(lines) + "\n"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _calendar_csv(path):
    lines = ['"Betreff","Beginnt am","Beginnt um","Endet am","Endet um","Kategorien","Ort"']
    for r in golden.CALENDAR:
        if not any(r):
            lines.append(",,,,,,")
            continue
        lines.append(",".join('"' + x.replace('"', '""') + '"' for x in (*r, "Raum 1")))
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _punch_xml(path):
    by_project: dict[str, list] = {}
    for p in golden.PUNCH:
        by_project.setdefault(p[0], []).append(p)
    body = []
    for name, sessions in by_project.items():
        items = "".join(
            f'<session date="{s[2]}" start="{s[3]}" stop="{s[4]}" billed="{s[5]}" note="{s[6]}"/>' for s in sessions
        )
        body.append(f'<project name="{name}">{items}</project>')
    body.append('<project name="idle"/>')
    with open(path, "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<kapow>' + "".join(body) + "</kapow>\n")


@pytest.fixture(scope="module")
def file_dir(tmp_path_factory, spark):
    root = tmp_path_factory.mktemp("files")
    raw = root / "raw"
    raw.mkdir()
    _timesheet_csv(str(raw / "ts.csv"), reorder=True, bom=True)
    _calendar_csv(str(raw / "cal.csv"))
    _punch_xml(str(raw / "kapow.xml"))
    open(raw / "empty.csv", "w").close()
    with open(raw / "header_only.csv", "w", encoding="utf-8") as f:
        f.write("date;time_worked;day_category;comment\n")
    manifest = spark.createDataFrame(
        [
            (golden.UPLOAD, golden.EMPLOYEE, 2025, 6, golden.UPLOADED_AT,
             str(raw / "ts.csv"), str(raw / "cal.csv"), str(raw / "kapow.xml")),
            (golden.UPLOAD + 1, golden.EMPLOYEE, 2025, 5, golden.UPLOADED_AT,
             str(raw / "empty.csv"), str(raw / "cal.csv"), None),
            (golden.UPLOAD + 2, golden.EMPLOYEE, 2025, 4, golden.UPLOADED_AT,
             str(raw / "header_only.csv"), str(raw / "cal.csv"), None),
        ],
        "upload_id long, employee_id long, period_year int, period_month int, uploaded_at timestamp, "
        "timesheet_path string, calendar_path string, punch_path string",
    )
    ref = golden.write_tables(str(root / "ref"))
    out = str(root / "tables")
    contents = files.read_contents(spark, manifest, str(raw))
    files.save_upload_tables(contents, out)
    files.save_tables(out, raw_files=contents)
    files.save_tables(
        out,
        upload_decisions=spark.read.parquet(os.path.join(ref, "upload_decisions.parquet")),
        unit_configs=spark.read.parquet(os.path.join(ref, "unit_configs.parquet")),
    )
    return out


def test_headers_and_sizes(spark, file_dir):
    ups = {r["upload_id"]: r for r in spark.read.parquet(f"{file_dir}/uploads.parquet").collect()}
    good, empty = ups[golden.UPLOAD], ups[golden.UPLOAD + 1]
    assert good["timesheet_header"].lstrip("\ufeff") == "day_category;date;comment;time_worked"
    assert good["timesheet_bytes"] > 0 and good["punch_file"] == "kapow.xml"
    assert (empty["timesheet_header"], empty["timesheet_bytes"], empty["punch_bytes"]) == (None, 0, None)


def test_lines_bind_by_header_name(spark, file_dir):
    lines = spark.read.parquet(f"{file_dir}/timesheet_lines.parquet").where(f"upload_id = {golden.UPLOAD}")
    got = sorted((r["date"], r["time_worked"], r["day_category"], r["comment"]) for r in lines.collect())
    want = sorted((r[0], r[1], r[2], r[3].replace(" ab ", " ab\n")) for r in golden.TIMESHEET)
    assert got == want


def test_files_give_the_golden_report(spark, file_dir):
    status = {r["upload_id"]: r for r in jobs.import_month(spark, file_dir).collect()}
    ok = status[golden.UPLOAD]
    assert (ok["status"], ok["n_days"], ok["n_outlook_events"], ok["n_kapow_events"]) == ("accepted", 30, 6, 4)
    assert status[golden.UPLOAD + 1]["status"] == "rejected"
    rows = {r["date"]: r for r in jobs.daily_report(spark, file_dir, *JUNE).collect()}
    for d, exp in golden.EXPECTED.items():
        r = rows[d]
        assert (r["booked_minutes"], r["ferry"], r["quarry"], r["event_minutes"]) == (exp[1], exp[4], exp[5], exp[6])


def test_empty_and_header_only_files_are_flagged(spark, file_dir):
    rows = {(r["upload_id"], r["feed"]) for r in jobs.check_empty_files(spark, file_dir).collect()}
    assert (golden.UPLOAD + 1, "timesheet") in rows
    assert (golden.UPLOAD + 2, "timesheet") in rows
    assert not any(u == golden.UPLOAD for u, _ in rows)


def test_odd_csv_records():
    """Made-up calendar lines with quotes, line breaks, short and blank lines, in ISO-8859-1."""
    text = 'Ort,"Betreff",Extra\r\n"a, ""b""\nc",\xfcber,1\r\n\r\nonly\r\n,,\r\n'
    places = [list(files.CALENDAR_HEADERS).index(n) for n in ("Betreff", "Ort", "Kategorien")]
    got = [[r[i] for i in places] for r in files.csv_records(text.encode("latin-1"), ",", files.CALENDAR_HEADERS)]
    assert got == [["\xfcber", 'a, "b"\nc', None], [None, "only", None], ["", "", None]]
    assert got == [[r[i] for i in places] for r in files.csv_records(("\ufeff" + text).encode(), ",", files.CALENDAR_HEADERS)]
    assert list(files.csv_records(b"", ",", files.CALENDAR_HEADERS)) == []


def test_odd_punch_files():
    nested = b'<k><project name="p"><pause date="d"/><project name="q"><session/></project></project><x><project><session/></project></x></k>'
    assert [r[:3] for r in files.punch_records(nested)] == [["p", "pause", "d"], ["p", "project", None]]
    assert list(files.punch_records(nested[:40])) == list(files.punch_records(b"")) == []


def test_month_closed_from_files(spark, file_dir):
    rows = {r["period_month"]: r for r in jobs.close_month_from_files(spark, file_dir).collect()}
    june = rows[6]
    assert (june["status"], june["upload_id"], june["booked_minutes"]) == ("reported", golden.UPLOAD, 1308)
    assert [june[u] for u in ("default_cost_unit", "overhead", "ferry", "quarry", "museum")] == [1013, 30, 155, 90, 20]
    assert [(rows[m]["status"], rows[m]["upload_id"], rows[m]["booked_minutes"]) for m in (4, 5)] == [("rejected", None, None)] * 2


def test_preview_of_one_upload(spark, file_dir):
    rows = jobs.preview_upload(spark, file_dir, golden.UPLOAD).collect()
    assert {(r["feed"], r["n_rows"]) for r in rows} == {("timesheet", 30), ("outlook", 6), ("kapow", 4)} and len(rows) == 40
    assert jobs.preview_upload(spark, file_dir, golden.UPLOAD + 1).count() == 0


def test_reversed_range_is_refused(spark, file_dir):
    with pytest.raises(ValueError):
        jobs.daily_cost_report(spark, file_dir, *reversed(JUNE))
