"""A hand-worked month for one employee, written as raw tables.

All rows are made up for the tests. June 2025: a timesheet, a calendar
export and punch-clock sessions, plus one confirm decision and a mapping to six
units. Expected report values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

EMPLOYEE = 7
UPLOAD = 1001
UPLOADED_AT = dt.datetime(2025, 7, 1, 9, 0, 0, tzinfo=dt.timezone.utc)

# One unit has several punch-clock projects, one has no category at all, and "ferry" is a
# calendar category and a project; "quarry" is only a category.
CONFIG = {
    "cost_units": {
        "default_cost_unit": {"label": "Base work", "outlook": ["outlook_default", "post"], "kapow": ["sorting"]},
        "ferry": {"label": "Ferry line", "outlook": ["ferry"], "kapow": ["ferry", "pier_works", "night_boats"]},
        "quarry": {"label": "Quarry", "outlook": ["quarry", "blasting", "gravel"], "kapow": []},
        "overhead": {"label": "Running the office", "outlook": ["upkeep"], "kapow": ["errands"]},
        "museum": {"label": None, "outlook": [], "kapow": ["museum_shop"]},
        "archive": {"label": "Archive", "outlook": [], "kapow": []},
    }
}

TIMESHEET = [
    ("01.06.2025", "", "frei", ""),
    ("02.06.2025", "08:00", "07:48", ""),
    ("03.06.2025", "7:48", "07:48", ""),
    ("04.06.2025", "07:48", "URL", ""),
    ("05.06.2025", "04:00", "07:48", "Erkrankung im Dienst ab 12 Uhr"),
    ("06.06.2025", "06:00", "07:48", ""),
    ("07.06.2025", "", "frei", ""),
    ("08.06.2025", "", "frei", ""),
    ("09.06.2025", "", "FZA", ""),
    ("10.06.2025", "07:48", "kr", ""),
] + [(f"{d:02d}.06.2025", "", "frei", "") for d in range(11, 31)] + [("", "", "", "")]

CALENDAR = [
    ("Standup", "2.6.2025", "09:00:00", "2.6.2025", "09:30:00", "upkeep"),
    ("Standup", "2.6.2025", "09:00:00", "2.6.2025", "09:30:00", "upkeep"),
    ("Prüfung, Teil 1", "2.6.2025", "10:00:00", "2.6.2025", "11:00:00", "ferry;private"),
    ("Mail", "2.6.2025", "10:30:00", "2.6.2025", "10:39:59", ""),
    ("Lunch", "2.6.2025", "12:00:00", "2.6.2025", "12:45:00", "private"),
    ("Workshop", "4.6.2025", "09:00:00", "4.6.2025", "12:00:00", "quarry"),
    ("Release", "6.6.2025", "23:00:00", "7.6.2025", "00:30:00", "quarry"),
    ("Carry-over", "31.5.2025", "23:00:00", "1.6.2025", "01:00:00", "ferry"),
    ("", "", "", "", "", ""),
]

PUNCH = [
    ("ferry", "session", "2025-06-02", "14:00:00", "14:20:40", "0", ""),
    ("museum_shop", "session", "2025-06-02", "15:00:00", "15:20:40", "1", "Entwurf"),
    ("ferry", "session", "2025-07-01", "09:00:00", "10:00:00", "0", ""),
    ("pier_works", "session", "2025-06-06", "08:00:00", "09:15:00", "0", ""),
    ("quarry", "session", "2025-06-06", "10:00:00", "11:00:00", "0", ""),
]

# date -> (day_category, booked, default, overhead, ferry, quarry, event, non_event, default incl., museum)
EXPECTED = {
    dt.date(2025, 6, 2): ("on_work", 480, 9, 30, 80, 0, 139, 341, 350, 20),
    dt.date(2025, 6, 3): ("on_work", 468, 0, 0, 0, 0, 0, 468, 468, 0),
    dt.date(2025, 6, 4): ("vacation", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    dt.date(2025, 6, 5): ("sick_leave", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    dt.date(2025, 6, 6): ("on_work", 360, 0, 0, 75, 90, 165, 195, 195, 0),
    dt.date(2025, 6, 9): ("overtime_leave", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    dt.date(2025, 6, 10): ("sick_leave", 0, 0, 0, 0, 0, 0, 0, 0, 0),
}

CAL_HEADER = '"Betreff","Beginnt am","Beginnt um","Endet am","Endet um","Kategorien"'


def _write(folder: str, name: str, df: pd.DataFrame, schema: pa.Schema) -> None:
    pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False), os.path.join(folder, f"{name}.parquet"))


def write_tables(
    folder: str,
    timesheet=TIMESHEET,
    calendar=CALENDAR,
    punch=PUNCH,
    decisions=None,
    config=CONFIG,
    uploads=None,
) -> str:
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    if uploads is None:
        uploads = [
            dict(
                upload_id=UPLOAD, employee_id=EMPLOYEE, period_year=2025, period_month=6, uploaded_at=UPLOADED_AT,
                timesheet_file="timesheet_2025-06.csv", timesheet_header="date;time_worked;day_category;comment",
                timesheet_bytes=900, calendar_file="Kalender.CSV", calendar_header=CAL_HEADER, calendar_bytes=700,
                punch_file="kapow.xml", punch_bytes=800,
            )
        ]
    _write(folder, "uploads", pd.DataFrame(uploads), pa.schema([
        ("upload_id", pa.int64()), ("employee_id", pa.int64()), ("period_year", pa.int32()),
        ("period_month", pa.int32()), ("uploaded_at", ts), ("timesheet_file", pa.string()),
        ("timesheet_header", pa.string()), ("timesheet_bytes", pa.int64()), ("calendar_file", pa.string()),
        ("calendar_header", pa.string()), ("calendar_bytes", pa.int64()), ("punch_file", pa.string()),
        ("punch_bytes", pa.int64()),
    ]))
    ts_rows = [
        dict(employee_id=EMPLOYEE, upload_id=UPLOAD, date=r[0], time_worked=r[1], day_category=r[2], comment=r[3])
        for r in timesheet
    ]
    _write(folder, "timesheet_lines", pd.DataFrame(ts_rows, columns=["employee_id", "upload_id", "date", "time_worked", "day_category", "comment"]), pa.schema([
        ("employee_id", pa.int64()), ("upload_id", pa.int64()), ("date", pa.string()),
        ("time_worked", pa.string()), ("day_category", pa.string()), ("comment", pa.string()),
    ]))
    cal_cols = ["subject", "start_date", "start_time", "end_date", "end_time", "all_day", "categories",
                "location", "organizer", "attendees", "description"]
    cal_rows = [
        dict(employee_id=EMPLOYEE, upload_id=UPLOAD, subject=r[0], start_date=r[1], start_time=r[2],
             end_date=r[3], end_time=r[4], all_day="", categories=r[5], location="", organizer="",
             attendees=r[6] if len(r) > 6 else "", description="")
        for r in calendar
    ]
    _write(folder, "calendar_lines", pd.DataFrame(cal_rows, columns=["employee_id", "upload_id", *cal_cols]), pa.schema(
        [("employee_id", pa.int64()), ("upload_id", pa.int64())] + [(c, pa.string()) for c in cal_cols]
    ))
    punch_cols = ["project_name", "child_tag", "session_date", "start", "stop", "billed", "note"]
    punch_rows = [dict(employee_id=EMPLOYEE, upload_id=UPLOAD, **dict(zip(punch_cols, r))) for r in punch]
    _write(folder, "punch_sessions", pd.DataFrame(punch_rows, columns=["employee_id", "upload_id", *punch_cols]), pa.schema(
        [("employee_id", pa.int64()), ("upload_id", pa.int64())] + [(c, pa.string()) for c in punch_cols]
    ))
    if decisions is None:
        decisions = [dict(upload_id=UPLOAD, decision="confirm", decided_at=UPLOADED_AT + dt.timedelta(minutes=5))]
    _write(folder, "upload_decisions", pd.DataFrame(decisions, columns=["upload_id", "decision", "decided_at"]), pa.schema([
        ("upload_id", pa.int64()), ("decision", pa.string()), ("decided_at", ts),
    ]))
    configs = [dict(config_id=1, config_name="golden", created_at=UPLOADED_AT, config_json=json.dumps(config))]
    _write(folder, "unit_configs", pd.DataFrame(configs), pa.schema([
        ("config_id", pa.int64()), ("config_name", pa.string()), ("created_at", ts), ("config_json", pa.string()),
    ]))
    return folder
