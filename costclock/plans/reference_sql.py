"""Reference SQL (DuckDB dialect) for the results SQL can state exactly.

Each constant is a complete query over the raw tables registered as views
under their names (``uploads``, ``timesheet_lines``, ``calendar_lines``,
``punch_sessions``, ``upload_decisions``, ``unit_configs``). The tests run
them and compare with the Spark jobs. They are written independently of the
Spark plans: windows and ``EXISTS`` where the jobs use aggregations and
anti-joins.
"""

from __future__ import annotations

# --- shared building blocks ---------------------------------------------------

_DMY = r"'^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$'"
_HMS = r"'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"


def _dmy(col: str) -> str:
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({col}, {_DMY}) THEN "
        f"regexp_extract({col}, {_DMY}, 3) || '-' || lpad(regexp_extract({col}, {_DMY}, 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({col}, {_DMY}, 1), 2, '0') END AS DATE)"
    )


def _hms(col: str) -> str:
    """Normalised HH:MM:SS text, or NULL."""
    h = f"TRY_CAST(regexp_extract({col}, {_HMS}, 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({col}, {_HMS}, 2) AS INTEGER)"
    s = f"TRY_CAST(regexp_extract({col}, {_HMS}, 3) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_matches({col}, {_HMS}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN lpad({h}::VARCHAR, 2, '0') || ':' || lpad({m}::VARCHAR, 2, '0') || ':' || lpad({s}::VARCHAR, 2, '0') END)"
    )


def _hm_minutes(col: str) -> str:
    pat = r"'^([0-9]{1,2}):([0-9]{1,2})$'"
    h = f"TRY_CAST(regexp_extract({col}, {pat}, 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({col}, {pat}, 2) AS INTEGER)"
    return (
        f"(CASE WHEN {col} = '' THEN 0 WHEN regexp_matches({col}, {pat}) AND {h} <= 23 AND {m} <= 59 "
        f"THEN {h} * 60 + {m} END)::BIGINT"
    )


_TS_TEXT = ["date", "time_worked", "day_category", "comment"]
_CAL_TEXT = [
    "subject", "start_date", "start_time", "end_date", "end_time", "all_day",
    "categories", "location", "organizer", "attendees", "description",
]


def _nonblank(cols: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return "NOT (" + " AND ".join(f"coalesce({p}{c}, '') = ''" for c in cols) + ")"


_CAL_COLS = ", ".join(_CAL_TEXT)

_CHECKS = f"""
periods AS (
  SELECT upload_id, employee_id, uploaded_at, period_year, period_month,
         make_date(period_year, period_month, 1) AS first_day,
         last_day(make_date(period_year, period_month, 1)) AS last_day
  FROM uploads
),
cal_distinct AS (
  SELECT upload_id, employee_id, {_CAL_COLS}, count(*) AS n_copies
  FROM calendar_lines GROUP BY ALL
),
required_columns AS (
  SELECT 'missing_column' AS "check", upload_id, employee_id, 'timesheet' AS feed, r.req AS detail
  FROM uploads, (VALUES ('date'), ('time_worked'), ('day_category'), ('comment')) r(req)
  WHERE timesheet_header IS NOT NULL
    AND NOT list_contains(string_split(regexp_replace(timesheet_header, '^' || chr(65279), ''), ';'), r.req)
  UNION ALL
  SELECT 'missing_column', upload_id, employee_id, 'calendar', r.req
  FROM uploads, (VALUES ('Betreff'), ('Beginnt am'), ('Beginnt um'), ('Endet am'), ('Endet um'), ('Kategorien')) r(req)
  WHERE calendar_header IS NOT NULL
    AND NOT list_contains(
      list_transform(string_split(regexp_replace(calendar_header, '^' || chr(65279), ''), ','),
                     lambda x: regexp_replace(x, '^"(.*)"$', '\\1')), r.req)
),
empty_files AS (
  SELECT 'empty_file' AS "check", u.upload_id, u.employee_id, 'timesheet' AS feed, u.timesheet_file AS detail
  FROM uploads u
  WHERE u.timesheet_bytes = 0 OR NOT EXISTS (
    SELECT 1 FROM timesheet_lines t WHERE t.upload_id = u.upload_id AND {_nonblank(_TS_TEXT, 't')})
  UNION ALL
  SELECT 'empty_file', u.upload_id, u.employee_id, 'calendar', u.calendar_file
  FROM uploads u
  WHERE u.calendar_bytes = 0 OR NOT EXISTS (
    SELECT 1 FROM calendar_lines c WHERE c.upload_id = u.upload_id AND {_nonblank(_CAL_TEXT, 'c')})
  UNION ALL
  SELECT 'empty_file', upload_id, employee_id, 'punch', punch_file
  FROM uploads WHERE punch_file IS NOT NULL AND punch_bytes = 0
),
ts_nonblank AS (
  SELECT * FROM timesheet_lines WHERE {_nonblank(_TS_TEXT)}
),
row_validity AS (
  SELECT 'invalid_value' AS "check", upload_id, employee_id, 'timesheet' AS feed, 'date' AS field, date AS value
  FROM ts_nonblank WHERE {_dmy('date')} IS NULL
  UNION ALL
  SELECT 'invalid_value', upload_id, employee_id, 'timesheet', 'time_worked', time_worked
  FROM ts_nonblank WHERE {_hm_minutes('time_worked')} IS NULL
  UNION ALL
  SELECT 'invalid_value', upload_id, employee_id, 'timesheet', 'day_category', day_category
  FROM ts_nonblank WHERE lower(day_category) NOT IN ('07:48', 'frei', 'fza', 'kr', 'url') OR day_category IS NULL
  UNION ALL
  SELECT 'invalid_value', upload_id, employee_id, 'calendar', f.field, f.value
  FROM cal_distinct,
       (SELECT unnest([
          CASE WHEN {_dmy('start_date')} IS NULL THEN {{'field': 'start_date', 'value': start_date}} END,
          CASE WHEN {_hms('start_time')} IS NULL THEN {{'field': 'start_time', 'value': start_time}} END,
          CASE WHEN {_dmy('end_date')} IS NULL THEN {{'field': 'end_date', 'value': end_date}} END,
          CASE WHEN {_hms('end_time')} IS NULL THEN {{'field': 'end_time', 'value': end_time}} END
        ]) AS f) x(f)
  WHERE {_nonblank(_CAL_TEXT)} AND f IS NOT NULL
  UNION ALL
  SELECT 'invalid_value', s.upload_id, s.employee_id, 'punch', 'child_tag', s.child_tag
  FROM punch_sessions s WHERE s.child_tag IS DISTINCT FROM 'session'
  UNION ALL
  SELECT 'invalid_value', s.upload_id, s.employee_id, 'punch', 'session_date', s.session_date
  FROM punch_sessions s
  WHERE NOT coalesce(regexp_matches(s.session_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), false)
     OR TRY_CAST(s.session_date AS DATE) IS NULL
  UNION ALL
  SELECT 'invalid_value', s.upload_id, s.employee_id, 'punch', f.field, f.value
  FROM punch_sessions s JOIN periods p USING (upload_id),
       (SELECT unnest([
          CASE WHEN {_hms('s.start')} IS NULL THEN {{'field': 'start', 'value': s.start}} END,
          CASE WHEN {_hms('s.stop')} IS NULL THEN {{'field': 'stop', 'value': s.stop}} END,
          CASE WHEN NOT coalesce(regexp_matches(s.billed, '^[+-]?[0-9]+$'), false)
               THEN {{'field': 'billed', 'value': s.billed}} END,
          CASE WHEN s.note IS NULL THEN {{'field': 'note', 'value': s.note}} END
        ]) AS f) x(f)
  WHERE regexp_matches(s.session_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND TRY_CAST(s.session_date AS DATE) BETWEEN p.first_day AND p.last_day
    AND f IS NOT NULL
),
month_eligible AS (
  SELECT p.* FROM periods p
  WHERE NOT EXISTS (SELECT 1 FROM empty_files e WHERE e.upload_id = p.upload_id AND e.feed = 'timesheet')
    AND NOT EXISTS (SELECT 1 FROM ts_nonblank t WHERE t.upload_id = p.upload_id AND {_dmy('t.date')} IS NULL)
),
month_spine AS (
  SELECT upload_id, employee_id, CAST(d AS DATE) AS date
  FROM month_eligible, generate_series(first_day, last_day, INTERVAL 1 DAY) g(d)
),
month_counts AS (
  SELECT t.upload_id, {_dmy('t.date')} AS date, count(*) AS n_lines
  FROM ts_nonblank t JOIN month_eligible USING (upload_id) GROUP BY ALL
),
month_complete AS (
  SELECT CASE WHEN s.date IS NULL THEN 'unexpected_date'
              WHEN coalesce(c.n_lines, 0) = 0 THEN 'missing_date'
              ELSE 'repeated_date' END AS "check",
         coalesce(s.upload_id, c.upload_id) AS upload_id,
         e.employee_id, 'timesheet' AS feed,
         coalesce(s.date, c.date) AS date,
         coalesce(c.n_lines, 0)::BIGINT AS n_lines
  FROM month_spine s FULL OUTER JOIN month_counts c ON s.upload_id = c.upload_id AND s.date = c.date
  JOIN month_eligible e ON e.upload_id = coalesce(s.upload_id, c.upload_id)
  WHERE s.date IS NULL OR coalesce(c.n_lines, 0) <> 1
),
violations AS (
  SELECT "check", upload_id, employee_id, feed FROM required_columns
  UNION ALL SELECT "check", upload_id, employee_id, feed FROM empty_files
  UNION ALL SELECT "check", upload_id, employee_id, feed FROM row_validity
  UNION ALL SELECT "check", upload_id, employee_id, feed FROM month_complete
),
accepted AS (
  SELECT p.* FROM periods p WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.upload_id = p.upload_id)
),
ingested_days AS (
  SELECT t.upload_id, a.employee_id, a.uploaded_at, {_dmy('t.date')} AS date,
         {_hm_minutes('t.time_worked')} AS booked_minutes,
         CASE WHEN contains(t.comment, 'Erkrankung im Dienst') THEN 'sick_leave'
              ELSE CASE lower(t.day_category) WHEN '07:48' THEN 'on_work' WHEN 'frei' THEN 'off_work'
                   WHEN 'fza' THEN 'overtime_leave' WHEN 'kr' THEN 'sick_leave' WHEN 'url' THEN 'vacation' END
         END AS day_category
  FROM ts_nonblank t JOIN accepted a USING (upload_id)
),
ingested_outlook AS (
  SELECT c.upload_id, a.employee_id,
         TRY_CAST(CAST({_dmy('c.start_date')} AS VARCHAR) || ' ' || {_hms('c.start_time')} AS TIMESTAMP) AS start,
         TRY_CAST(CAST({_dmy('c.end_date')} AS VARCHAR) || ' ' || {_hms('c.end_time')} AS TIMESTAMP) AS "end",
         CASE WHEN c.categories IS NULL OR c.categories = '' THEN ['outlook_default']
              ELSE string_split(c.categories, ';') END AS categories,
         'outlook' AS source, CAST(NULL AS VARCHAR) AS additional_metadata
  FROM cal_distinct c JOIN accepted a USING (upload_id)
  WHERE {_nonblank(_CAL_TEXT, 'c')} AND {_dmy('c.start_date')} BETWEEN a.first_day AND a.last_day
),
ingested_kapow AS (
  SELECT s.upload_id, a.employee_id,
         TRY_CAST(s.session_date || ' ' || {_hms('s.start')} AS TIMESTAMP) AS start,
         TRY_CAST(s.session_date || ' ' || {_hms('s.stop')} AS TIMESTAMP) AS "end",
         [s.project_name] AS categories, 'kapow' AS source,
         json_object('kapow_billed', TRY_CAST(s.billed AS INTEGER), 'kapow_note', s.note)::VARCHAR AS additional_metadata
  FROM punch_sessions s JOIN accepted a USING (upload_id)
  WHERE TRY_CAST(s.session_date AS DATE) BETWEEN a.first_day AND a.last_day
),
ingested_events AS (
  SELECT * FROM ingested_outlook UNION ALL SELECT * FROM ingested_kapow
)"""

_REPLAY = """,
effective AS (
  SELECT d.upload_id, d.decision, d.decided_at
  FROM upload_decisions d JOIN accepted a USING (upload_id)
  WHERE d.decided_at >= a.uploaded_at
    AND (d.decision = 'discard' OR (d.decision = 'confirm' AND d.decided_at <= a.uploaded_at + INTERVAL 20 MINUTE))
),
first_decision AS (
  SELECT upload_id, decision, decided_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY upload_id ORDER BY decided_at, CASE decision WHEN 'discard' THEN 0 ELSE 1 END) AS rn
    FROM effective) WHERE rn = 1
),
committed AS (
  SELECT a.*, f.decided_at AS committed_at FROM accepted a JOIN first_decision f USING (upload_id)
  WHERE f.decision = 'confirm'
),
live AS (
  SELECT upload_id FROM (
    SELECT upload_id, row_number() OVER (
      PARTITION BY employee_id, period_year, period_month ORDER BY committed_at DESC, upload_id DESC) AS rn
    FROM committed) WHERE rn = 1
),
store_days AS (
  SELECT employee_id, date, booked_minutes, day_category, upload_id
  FROM ingested_days WHERE upload_id IN (SELECT upload_id FROM live)
),
store_events AS (
  SELECT * FROM ingested_events WHERE upload_id IN (SELECT upload_id FROM live)
)"""

_UNIT_MAP = """,
unit_keys AS (
  SELECT config_id, unnest(json_keys(config_json, '$.cost_units')) AS cost_unit,
         unnest(range(len(json_keys(config_json, '$.cost_units')))) AS unit_ordinal
  FROM unit_configs
),
unit_map_all AS (
  SELECT k.config_id, k.cost_unit, k.unit_ordinal::INTEGER AS unit_ordinal,
         json_extract_string(u.config_json, '$.cost_units."' || k.cost_unit || '".label') AS label,
         f.source,
         unnest(range(len(coalesce(
           from_json(json_extract(u.config_json, '$.cost_units."' || k.cost_unit || '".' || f.source), '["VARCHAR"]'),
           []::VARCHAR[]))))::INTEGER AS item_ordinal,
         unnest(coalesce(
           from_json(json_extract(u.config_json, '$.cost_units."' || k.cost_unit || '".' || f.source), '["VARCHAR"]'),
           []::VARCHAR[])) AS category
  FROM unit_keys k JOIN unit_configs u USING (config_id), (VALUES ('outlook'), ('kapow')) f(source)
),
unit_map AS (SELECT DISTINCT cost_unit, source, category FROM unit_map_all WHERE config_id = 1)"""

REPORT_UNITS = ("default_cost_unit", "overhead", "harbor", "lumen", "field_service")

# A unit's value on a day: the sum of its events' whole minutes, once for each category
# that the unit lists. It is 0 without such events, on days that are not work days, and
# where a negative sum meets events of another unit.
_UNIT_VALUES = ",\n".join(
    f"""         (SELECT CASE WHEN d.day_category <> 'on_work' OR m.total < 0 AND m.units > 1 THEN 0 ELSE m.total END
          FROM unit_minutes m WHERE (m.employee_id, m.date, m.cost_unit) = (d.employee_id, d.date, '{unit}')) AS {unit}"""
    for unit in REPORT_UNITS
)
_DAILY = f""",
unit_minutes AS (
  SELECT employee_id, start::DATE AS date, cost_unit, count(*) OVER (PARTITION BY employee_id, start::DATE) AS units,
         sum(date_diff('second', start, "end") // 60)::BIGINT AS total
  FROM (SELECT *, unnest(categories) AS category FROM store_events) JOIN unit_map USING (source, category)
  GROUP BY employee_id, start::DATE, cost_unit
),
unit_columns AS (
  SELECT employee_id, date, day_category, if(day_category = 'on_work', booked_minutes, 0)::BIGINT AS booked_minutes,
{_UNIT_VALUES}
  FROM store_days d
  WHERE date >= DATE '2024-09-01' AND date < DATE '2025-03-01'
),
filled AS (
  SELECT employee_id, date, day_category, booked_minutes, {", ".join(f"ifnull({u}, 0)::BIGINT AS {u}" for u in REPORT_UNITS)}
  FROM unit_columns
),
daily_report AS (
  SELECT *, ({" + ".join(REPORT_UNITS)})::BIGINT AS event_minutes, event_minutes > booked_minutes AS event_minutes_exceed_booked_minutes,
         booked_minutes - event_minutes AS non_event_minutes, default_cost_unit + non_event_minutes AS default_cost_unit_inkl_non_event_minutes
  FROM filled
)"""

CHECK_REQUIRED_COLUMNS_SQL = "WITH" + _CHECKS + "\nSELECT * FROM required_columns"
CHECK_EMPTY_FILES_SQL = "WITH" + _CHECKS + "\nSELECT * FROM empty_files"
CHECK_ROW_VALIDITY_SQL = "WITH" + _CHECKS + "\nSELECT * FROM row_validity"
CHECK_MONTH_COMPLETE_SQL = "WITH" + _CHECKS + "\nSELECT * FROM month_complete"
DEDUP_CALENDAR_SQL = "WITH" + _CHECKS + "\nSELECT * FROM cal_distinct"

IMPORT_MONTH_SQL = "WITH" + _CHECKS + """,
counts AS (
  SELECT upload_id,
         count(*) FILTER (WHERE kind = 'day') AS n_days,
         count(*) FILTER (WHERE kind = 'outlook') AS n_outlook_events,
         count(*) FILTER (WHERE kind = 'kapow') AS n_kapow_events
  FROM (SELECT upload_id, 'day' AS kind FROM ingested_days
        UNION ALL SELECT upload_id, source FROM ingested_events) GROUP BY upload_id
),
vcounts AS (SELECT upload_id, count(*) AS n FROM violations GROUP BY upload_id)
SELECT u.upload_id, u.employee_id,
       CASE WHEN v.n IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       coalesce(c.n_days, 0)::BIGINT AS n_days,
       coalesce(c.n_outlook_events, 0)::BIGINT AS n_outlook_events,
       coalesce(c.n_kapow_events, 0)::BIGINT AS n_kapow_events,
       coalesce(v.n, 0)::BIGINT AS n_violations
FROM uploads u LEFT JOIN vcounts v USING (upload_id) LEFT JOIN counts c USING (upload_id)"""

INGEST_TIMESHEET_SQL = "WITH" + _CHECKS + "\nSELECT * FROM ingested_days"
INGEST_CALENDAR_SQL = "WITH" + _CHECKS + "\nSELECT * FROM ingested_outlook"
INGEST_PUNCH_CLOCK_SQL = "WITH" + _CHECKS + "\nSELECT * FROM ingested_kapow"

COMMIT_BATCH_SQL = "WITH" + _CHECKS + _REPLAY + "\nSELECT * FROM store_days"
COMMIT_BATCH_EVENTS_SQL = "WITH" + _CHECKS + _REPLAY + "\nSELECT * FROM store_events"

COST_UNIT_MAP_SQL = "WITH" + _UNIT_MAP.lstrip(",") + """
SELECT config_id, cost_unit, unit_ordinal, label, source, item_ordinal, category FROM unit_map_all"""

DAILY_COST_REPORT_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _DAILY + "\nSELECT * FROM daily_report"
CHECK_OVERBOOKED_DAYS_SQL = (
    "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _DAILY
    + "\nSELECT * FROM daily_report WHERE event_minutes_exceed_booked_minutes"
)

# --- decisions, staging and history -------------------------------------------

_OUTCOMES = """,
outcomes AS (
  SELECT u.upload_id, u.employee_id, u.period_year, u.period_month,
         CASE WHEN a.upload_id IS NULL THEN 'rejected'
              WHEN f.decision = 'confirm' THEN 'committed'
              WHEN f.decision = 'discard' THEN 'discarded'
              ELSE 'expired' END AS outcome,
         CASE WHEN a.upload_id IS NOT NULL THEN f.decided_at END AS decided_at,
         u.upload_id IN (SELECT upload_id FROM live) AS live
  FROM uploads u LEFT JOIN accepted a USING (upload_id) LEFT JOIN first_decision f USING (upload_id)
)"""

UPLOAD_OUTCOMES_SQL = "WITH" + _CHECKS + _REPLAY + _OUTCOMES + "\nSELECT * FROM outcomes"
DISCARD_BATCH_SQL = (
    "WITH" + _CHECKS + _REPLAY + _OUTCOMES
    + "\nSELECT upload_id, employee_id, decided_at FROM outcomes WHERE outcome = 'discarded'"
)
EXPIRE_STAGED_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT a.upload_id, a.employee_id, a.uploaded_at FROM accepted a
WHERE a.uploaded_at < TIMESTAMPTZ '2025-01-15 00:00:00+00' - INTERVAL 20 MINUTE
  AND NOT EXISTS (
    SELECT 1 FROM effective e
    WHERE e.upload_id = a.upload_id AND e.decided_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00')"""
REIMPORT_HISTORY_SQL = "WITH" + _CHECKS + _REPLAY + _OUTCOMES + """
SELECT u.employee_id, u.period_year, u.period_month, count(*) AS n_uploads,
       count(a.upload_id) AS n_accepted,
       count(*) FILTER (WHERE o.outcome = 'committed') AS n_committed,
       max(CASE WHEN o.live THEN u.upload_id END) AS live_upload_id,
       min(u.uploaded_at) AS first_uploaded_at, max(u.uploaded_at) AS last_uploaded_at
FROM uploads u LEFT JOIN accepted a USING (upload_id) JOIN outcomes o USING (upload_id)
GROUP BY u.employee_id, u.period_year, u.period_month"""
CHECK_BATCH_COMPLETE_SQL = "WITH" + _CHECKS + """
SELECT 'incomplete_batch' AS "check", a.upload_id, a.employee_id, f.feed
FROM accepted a, (VALUES ('timesheet'), ('outlook')) f(feed)
WHERE (f.feed = 'timesheet' AND NOT EXISTS (SELECT 1 FROM ingested_days d WHERE d.upload_id = a.upload_id))
   OR (f.feed = 'outlook' AND NOT EXISTS (SELECT 1 FROM ingested_outlook o WHERE o.upload_id = a.upload_id))"""
OUT_OF_RANGE_ROWS_SQL = "WITH" + _CHECKS + f"""
SELECT upload_id, employee_id, feed,
       count(*) FILTER (WHERE d < first_day) AS n_before,
       count(*) FILTER (WHERE d > last_day) AS n_after
FROM (
  SELECT c.upload_id, a.employee_id, 'outlook' AS feed, {_dmy('c.start_date')} AS d, a.first_day, a.last_day
  FROM cal_distinct c JOIN accepted a USING (upload_id) WHERE {_nonblank(_CAL_TEXT, 'c')}
  UNION ALL
  SELECT s.upload_id, a.employee_id, 'kapow', TRY_CAST(s.session_date AS DATE), a.first_day, a.last_day
  FROM punch_sessions s JOIN accepted a USING (upload_id)
)
GROUP BY upload_id, employee_id, feed
HAVING count(*) FILTER (WHERE d < first_day) > 0 OR count(*) FILTER (WHERE d > last_day) > 0"""
VIOLATION_SUMMARY_SQL = "WITH" + _CHECKS + """
SELECT v."check", v.feed, p.period_year, p.period_month, count(*) AS n_rows,
       count(DISTINCT v.upload_id) AS n_uploads, count(DISTINCT v.employee_id) AS n_employees
FROM violations v JOIN periods p USING (upload_id)
GROUP BY v."check", v.feed, p.period_year, p.period_month"""

# --- the store ----------------------------------------------------------------------

_MIN = "trunc(date_diff('second', start, \"end\") / 60.0)::BIGINT"
_STORE_N = """,
store_events_n AS (SELECT *, row_number() OVER () AS ev FROM store_events),
event_occurrences AS (
  SELECT e.ev, e.source, c.cat, c.pos
  FROM store_events_n e,
       (SELECT unnest(e.categories) AS cat, generate_subscripts(e.categories, 1) AS pos) c
),
mapped_pairs AS (SELECT DISTINCT source, category FROM unit_map)"""

DAY_CATEGORY_COUNTS_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT employee_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS n_days,
       count(*) FILTER (WHERE day_category = 'on_work') AS on_work,
       count(*) FILTER (WHERE day_category = 'off_work') AS off_work,
       count(*) FILTER (WHERE day_category = 'overtime_leave') AS overtime_leave,
       count(*) FILTER (WHERE day_category = 'vacation') AS vacation,
       count(*) FILTER (WHERE day_category = 'sick_leave') AS sick_leave,
       coalesce(sum(booked_minutes) FILTER (WHERE day_category = 'on_work'), 0)::BIGINT AS booked_minutes
FROM store_days GROUP BY employee_id, year(date), month(date)"""
NEGATIVE_DURATION_EVENTS_SQL = "WITH" + _CHECKS + _REPLAY + f"""
SELECT employee_id, upload_id, start, "end", categories, source, {_MIN} AS minutes
FROM store_events WHERE "end" < start"""
BILLED_PUNCH_MINUTES_SQL = "WITH" + _CHECKS + _REPLAY + f"""
SELECT employee_id, year(start)::INTEGER AS year, month(start)::INTEGER AS month, categories[1] AS project,
       count(*) AS n_sessions,
       coalesce(sum(m) FILTER (WHERE billed = 1), 0)::BIGINT AS billed_minutes,
       coalesce(sum(m) FILTER (WHERE billed IS DISTINCT FROM 1), 0)::BIGINT AS unbilled_minutes
FROM (SELECT *, {_MIN} AS m, TRY_CAST(json_extract(additional_metadata, '$.kapow_billed') AS INTEGER) AS billed
      FROM store_events WHERE source = 'kapow')
GROUP BY employee_id, year(start), month(start), categories[1]"""
TOP_EVENT_EMPLOYEES_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT year, month, rank, employee_id, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY n_events DESC, employee_id)::INTEGER AS rank
  FROM (SELECT year(start)::INTEGER AS year, month(start)::INTEGER AS month, employee_id, count(*) AS n_events
        FROM store_events GROUP BY ALL)
) WHERE rank <= 10"""
EVENTS_ON_NON_WORK_DAYS_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT d.employee_id, d.date, d.day_category, d.booked_minutes, count(*) AS n_events,
       sum(trunc(date_diff('second', e.start, e."end") / 60.0))::BIGINT AS event_minutes
FROM store_days d JOIN store_events e ON e.employee_id = d.employee_id AND CAST(e.start AS DATE) = d.date
WHERE d.day_category <> 'on_work'
GROUP BY d.employee_id, d.date, d.day_category, d.booked_minutes"""
LIST_DAYS_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date, employee_id)::BIGINT AS position, employee_id, date, booked_minutes, day_category
  FROM store_days WHERE day_category = 'on_work'
) WHERE position BETWEEN 101 AND 110"""
LIST_EVENTS_SQL = "WITH" + _CHECKS + _REPLAY + """
SELECT * FROM (
  SELECT row_number() OVER (
           ORDER BY start, employee_id, "end", upload_id, array_to_string(categories, ';'), additional_metadata NULLS FIRST
         )::BIGINT AS position,
         employee_id, upload_id, start, "end", categories, source, additional_metadata
  FROM store_events WHERE source = 'kapow'
) WHERE position BETWEEN 1 AND 10"""
UNIT_MINUTES_BY_SOURCE_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _STORE_N + f"""
SELECT year(e.start)::INTEGER AS year, month(e.start)::INTEGER AS month, m.cost_unit, e.source,
       sum(trunc(date_diff('second', e.start, e."end") / 60.0))::BIGINT AS minutes,
       count(*) AS n_occurrences, count(DISTINCT e.ev) AS n_events
FROM store_events_n e JOIN event_occurrences o ON o.ev = e.ev
JOIN unit_map m ON m.source = e.source AND m.category = o.cat
GROUP BY year(e.start), month(e.start), m.cost_unit, e.source"""
CHECK_AMBIGUOUS_EVENTS_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _STORE_N + """,
ambiguous AS (
  SELECT o.ev, count(*) AS n, string_agg(o.cat, ' | ' ORDER BY o.pos) AS combo
  FROM event_occurrences o JOIN mapped_pairs p ON p.source = o.source AND p.category = o.cat
  GROUP BY o.ev HAVING count(*) > 1
)
SELECT e.employee_id, e.upload_id, e.start, e."end", e.categories, e.source,
       a.n::BIGINT AS n_mapped_categories, a.combo AS invalid_category_combination
FROM store_events_n e JOIN ambiguous a USING (ev)"""
UNMAPPED_CATEGORIES_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _STORE_N + """,
n_mapped AS (
  SELECT e.ev, count(p.category) AS n
  FROM store_events_n e LEFT JOIN event_occurrences o ON o.ev = e.ev
  LEFT JOIN mapped_pairs p ON p.source = o.source AND p.category = o.cat
  GROUP BY e.ev
),
unmapped AS (
  SELECT DISTINCT o.ev, o.source, o.cat FROM event_occurrences o
  WHERE NOT EXISTS (SELECT 1 FROM mapped_pairs p WHERE p.source = o.source AND p.category = o.cat)
)
SELECT u.source, u.cat AS category, count(*) AS n_events,
       sum(trunc(date_diff('second', e.start, e."end") / 60.0))::BIGINT AS minutes,
       count(*) FILTER (WHERE n.n = 0) AS n_only_unmapped
FROM unmapped u JOIN store_events_n e USING (ev) JOIN n_mapped n USING (ev)
GROUP BY u.source, u.cat"""
CATEGORY_VARIANTS_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _STORE_N + r"""
SELECT o.source, o.cat AS category, m.category AS mapped_category, m.cost_unit, count(*) AS n_occurrences
FROM event_occurrences o JOIN unit_map m
  ON m.source = o.source
 AND lower(regexp_replace(o.cat, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.category, '^\s+|\s+$', '', 'g'))
 AND o.cat <> m.category
GROUP BY o.source, o.cat, m.category, m.cost_unit"""

# --- from the daily report -----------------------------------------------------------

_UNIT_ROWS = """,
unit_rows AS (
  SELECT employee_id, date, booked_minutes, u.cost_unit,
         CASE u.cost_unit WHEN 'default_cost_unit' THEN default_cost_unit_inkl_non_event_minutes
              WHEN 'overhead' THEN overhead WHEN 'harbor' THEN harbor WHEN 'lumen' THEN lumen
              WHEN 'field_service' THEN field_service END AS minutes
  FROM daily_report,
       (VALUES ('default_cost_unit'), ('overhead'), ('harbor'), ('lumen'), ('field_service')) u(cost_unit)
),
monthly AS (
  SELECT employee_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, cost_unit,
         sum(minutes)::BIGINT AS minutes, sum(booked_minutes)::BIGINT AS booked_minutes,
         CASE WHEN sum(booked_minutes) <> 0 THEN sum(minutes) / sum(booked_minutes) END AS share
  FROM unit_rows GROUP BY employee_id, year(date), month(date), cost_unit
)"""
_REPORT = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _DAILY

MONTHLY_COST_UNIT_TOTALS_SQL = _REPORT + _UNIT_ROWS + "\nSELECT * FROM monthly"
WORKFORCE_COST_UNIT_TOTALS_SQL = _REPORT + _UNIT_ROWS + """
SELECT year, month, cost_unit, sum(minutes)::BIGINT AS minutes,
       count(*) FILTER (WHERE minutes <> 0) AS n_employees, count(*) AS n_reporting
FROM monthly GROUP BY year, month, cost_unit"""
WEEKLY_BOOKED_TOTALS_SQL = _REPORT + """
SELECT employee_id, isoyear(date)::INTEGER AS iso_year, weekofyear(date)::INTEGER AS iso_week,
       count(*) AS n_days, count(*) FILTER (WHERE day_category = 'on_work') AS n_work_days,
       sum(booked_minutes)::BIGINT AS booked_minutes, sum(event_minutes)::BIGINT AS event_minutes,
       sum(non_event_minutes)::BIGINT AS non_event_minutes
FROM daily_report GROUP BY employee_id, isoyear(date), weekofyear(date)"""
OVERBOOKED_SUMMARY_SQL = _REPORT + """
SELECT employee_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS n_days,
       sum(event_minutes - booked_minutes)::BIGINT AS excess_minutes,
       max(event_minutes - booked_minutes)::BIGINT AS max_excess_minutes, min(date) AS first_date
FROM daily_report WHERE event_minutes_exceed_booked_minutes
GROUP BY employee_id, year(date), month(date)"""
GATED_DAILY_COST_REPORT_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _DAILY + _STORE_N + """,
blocked AS (
  SELECT employee_id FROM daily_report WHERE event_minutes_exceed_booked_minutes
  UNION
  SELECT e.employee_id FROM store_events_n e JOIN (
    SELECT o.ev FROM event_occurrences o JOIN mapped_pairs p ON p.source = o.source AND p.category = o.cat
    GROUP BY o.ev HAVING count(*) > 1) a USING (ev)
)
SELECT * FROM daily_report WHERE employee_id NOT IN (SELECT employee_id FROM blocked)"""
EXPORT_JSON_SQL = DAILY_COST_REPORT_SQL

# --- weekly presentation ----------------------------------------------------------------

_WEEKLY = """,
unit_labels AS (
  SELECT k.cost_unit, coalesce(json_extract_string(u.config_json, '$.cost_units."' || k.cost_unit || '".label'), k.cost_unit) AS label
  FROM unit_keys k JOIN unit_configs u USING (config_id) WHERE k.config_id = 1
),
metrics AS (
  SELECT 0 AS metric_ordinal, 'day_category' AS metric, 'day_category' AS label, false AS highlighted
  UNION ALL SELECT 1, 'default_cost_unit_inkl_non_event_minutes',
         (SELECT label FROM unit_labels WHERE cost_unit = 'default_cost_unit') || ' (incl. non-event minutes)', true
  UNION ALL SELECT 2, 'harbor', (SELECT label FROM unit_labels WHERE cost_unit = 'harbor'), true
  UNION ALL SELECT 3, 'lumen', (SELECT label FROM unit_labels WHERE cost_unit = 'lumen'), true
  UNION ALL SELECT 4, 'field_service', (SELECT label FROM unit_labels WHERE cost_unit = 'field_service'), true
  UNION ALL SELECT 5, 'default_cost_unit',
         (SELECT label FROM unit_labels WHERE cost_unit = 'default_cost_unit') || ' (only event minutes)', false
  UNION ALL SELECT 6, 'overhead', (SELECT label FROM unit_labels WHERE cost_unit = 'overhead'), false
  UNION ALL SELECT 7, 'booked_minutes', 'booked_minutes', false
  UNION ALL SELECT 8, 'event_minutes', 'event_minutes', false
  UNION ALL SELECT 9, 'non_event_minutes', 'non_event_minutes', false
),
weekly_cells AS (
  SELECT r.employee_id, year(r.date)::INTEGER AS report_year, month(r.date)::INTEGER AS report_month,
         dense_rank() OVER (PARTITION BY r.employee_id, year(r.date), month(r.date)
                            ORDER BY isoyear(r.date), weekofyear(r.date))::INTEGER AS week_order,
         isoyear(r.date)::INTEGER AS iso_year, weekofyear(r.date)::INTEGER AS iso_week,
         'Calendar Week ' || weekofyear(r.date)::VARCHAR
           || CASE WHEN isoyear(r.date) > year(r.date) THEN ' (following year)' ELSE '' END AS week_title,
         r.date, m.metric_ordinal, m.metric, m.label, m.highlighted, r.day_category,
         CASE m.metric WHEN 'default_cost_unit_inkl_non_event_minutes' THEN r.default_cost_unit_inkl_non_event_minutes
              WHEN 'harbor' THEN r.harbor WHEN 'lumen' THEN r.lumen WHEN 'field_service' THEN r.field_service
              WHEN 'default_cost_unit' THEN r.default_cost_unit WHEN 'overhead' THEN r.overhead
              WHEN 'booked_minutes' THEN r.booked_minutes WHEN 'event_minutes' THEN r.event_minutes
              WHEN 'non_event_minutes' THEN r.non_event_minutes END AS minutes
  FROM daily_report r, metrics m
),
weekly AS (
  SELECT employee_id, report_year, report_month, week_order, iso_year, iso_week, week_title, date,
         metric_ordinal, metric, label, highlighted,
         CASE WHEN metric = 'day_category' THEN day_category ELSE minutes::VARCHAR END AS value
  FROM weekly_cells
),
weekly_hours AS (
  SELECT employee_id, report_year, report_month, week_order, iso_year, iso_week, week_title, date,
         metric_ordinal, metric, replace(label, 'minutes', 'hours') AS label, highlighted,
         CASE WHEN metric = 'day_category' THEN day_category
              ELSE CASE WHEN c < 0 THEN '-' ELSE '' END || (abs(c) // 100)::VARCHAR || ','
                   || lpad((abs(c) % 100)::VARCHAR, 2, '0') END AS value
  FROM (SELECT *, floor(minutes * 100 / 60.0)::BIGINT AS c FROM weekly_cells)
)"""

WEEKLY_COST_REPORT_SQL = _REPORT + _WEEKLY + "\nSELECT * FROM weekly"
WEEKLY_COST_REPORT_HOURS_SQL = _REPORT + _WEEKLY + "\nSELECT * FROM weekly_hours"
WEEKLY_COST_REPORT_NESTED_SQL = _REPORT + _WEEKLY + """
SELECT employee_id, report_year, report_month, week_order, iso_year, iso_week, week_title,
       metric_ordinal, metric, label, highlighted,
       list(date ORDER BY date) AS dates, list(value ORDER BY date) AS "values"
FROM weekly
GROUP BY employee_id, report_year, report_month, week_order, iso_year, iso_week, week_title,
         metric_ordinal, metric, label, highlighted"""

# --- intervals, by brute force --------------------------------------------------------

_INTERVALS = "WITH" + _CHECKS + _REPLAY + """,
positive AS (SELECT row_number() OVER () AS pid, * FROM store_events WHERE "end" > start)"""

EVENT_OVERLAPS_SQL = _INTERVALS + """
SELECT a.employee_id, CAST(a.start AS DATE) AS date, count(*) AS n_pairs,
       sum(date_diff('second', b.start, least(a."end", b."end")))::BIGINT AS overlap_seconds
FROM positive a JOIN positive b
  ON a.employee_id = b.employee_id
 AND (a.start < b.start OR (a.start = b.start AND a.pid < b.pid))
 AND b.start < a."end"
GROUP BY a.employee_id, CAST(a.start AS DATE)"""
BUSY_MINUTES_PER_DAY_SQL = _INTERVALS + """,
seg AS (
  SELECT p.employee_id, CAST(g.d AS DATE) AS date,
         greatest(p.start, CAST(g.d AS TIMESTAMP)) AS s,
         least(p."end", CAST(g.d AS TIMESTAMP) + INTERVAL 1 DAY) AS e
  FROM positive p,
       generate_series(CAST(p.start AS DATE), CAST(p."end" - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY) g(d)
),
points AS (
  SELECT employee_id, date, s AS t, 1 AS delta FROM seg
  UNION ALL SELECT employee_id, date, e, -1 FROM seg
),
sweep AS (
  SELECT employee_id, date, t,
         sum(delta) OVER (PARTITION BY employee_id, date ORDER BY t, delta ROWS UNBOUNDED PRECEDING) AS active,
         lead(t) OVER (PARTITION BY employee_id, date ORDER BY t, delta) AS next_t
  FROM points
),
busy AS (
  SELECT employee_id, date,
         sum(CASE WHEN active > 0 AND next_t IS NOT NULL THEN date_diff('second', t, next_t) ELSE 0 END) AS busy_seconds
  FROM sweep GROUP BY employee_id, date
),
total AS (SELECT employee_id, date, sum(date_diff('second', s, e)) AS event_seconds FROM seg GROUP BY employee_id, date)
SELECT employee_id, date, busy_seconds::BIGINT AS busy_seconds, event_seconds::BIGINT AS event_seconds
FROM busy JOIN total USING (employee_id, date) WHERE busy_seconds > 0"""
MATCH_PUNCH_TO_CALENDAR_SQL = _INTERVALS + """,
k AS (SELECT * FROM positive WHERE source = 'kapow'),
o AS (SELECT * FROM positive WHERE source = 'outlook'),
pairs AS (
  SELECT k.pid, o.start AS os, o."end" AS oe, o.categories AS oc,
         date_diff('second', greatest(k.start, o.start), least(k."end", o."end")) AS ov
  FROM k JOIN o ON o.employee_id = k.employee_id AND o.start < k."end" AND k.start < o."end"
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ov DESC, os, oe, array_to_string(oc, ';')) AS rn FROM pairs
  ) WHERE rn = 1
)
SELECT k.employee_id, k.upload_id, k.start, k."end", k.categories[1] AS project,
       b.os AS matched_start, b.oe AS matched_end, b.oc AS matched_categories,
       coalesce(b.ov, 0)::BIGINT AS overlap_seconds
FROM k LEFT JOIN best b USING (pid)"""

# --- more views ---------------------------------------------------------------------------

SICK_OVERRIDE_DAYS_SQL = "WITH" + _CHECKS + _REPLAY + f"""
SELECT d.employee_id, d.date, d.upload_id, t.day_category AS original_code, t.comment, d.booked_minutes
FROM store_days d JOIN ts_nonblank t ON t.upload_id = d.upload_id AND {_dmy('t.date')} = d.date
WHERE contains(t.comment, 'Erkrankung im Dienst') AND lower(t.day_category) <> 'kr'"""
MEETING_LOAD_BY_ATTENDEE_SQL = "WITH" + _CHECKS + _REPLAY + _OUTCOMES + f""",
live_lines AS (
  SELECT c.employee_id, c.attendees,
         TRY_CAST(CAST({_dmy('c.start_date')} AS VARCHAR) || ' ' || {_hms('c.start_time')} AS TIMESTAMP) AS start,
         TRY_CAST(CAST({_dmy('c.end_date')} AS VARCHAR) || ' ' || {_hms('c.end_time')} AS TIMESTAMP) AS "end",
         o.period_year, o.period_month
  FROM cal_distinct c JOIN outcomes o USING (upload_id) WHERE o.live
),
addresses AS (
  SELECT employee_id, start, "end",
         unnest(list_distinct(list_filter(
           list_transform(string_split(coalesce(attendees, ''), ';'),
                          lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
           lambda x: x <> ''))) AS attendee
  FROM live_lines WHERE year(start) = period_year AND month(start) = period_month
)
SELECT attendee, year(start)::INTEGER AS year, month(start)::INTEGER AS month, count(*) AS n_lines,
       sum(trunc(date_diff('second', start, "end") / 60.0))::BIGINT AS minutes,
       count(DISTINCT employee_id) AS n_employees
FROM addresses GROUP BY attendee, year(start), month(start)"""
STREAM_UPLOAD_MINUTES_SQL = "WITH" + _CHECKS + _UNIT_MAP + """
SELECT e.upload_id, e.employee_id, CAST(e.start AS DATE) AS date, m.cost_unit,
       sum(trunc(date_diff('second', e.start, e."end") / 60.0))::BIGINT AS minutes, count(*) AS n_occurrences
FROM (SELECT *, unnest(categories) AS cat FROM ingested_events) e
JOIN unit_map m ON m.source = e.source AND m.category = e.cat
GROUP BY e.upload_id, e.employee_id, CAST(e.start AS DATE), m.cost_unit"""
STREAM_VIOLATION_COUNTS_SQL = "WITH" + _CHECKS + """
SELECT date_trunc('hour', p.uploaded_at) AS window_start, v."check", count(*) AS n_rows,
       count(DISTINCT v.upload_id) AS n_uploads
FROM violations v JOIN periods p USING (upload_id)
GROUP BY date_trunc('hour', p.uploaded_at), v."check\""""

# --- configuration checks ---------------------------------------------------------

CHECK_MAPPING_SQL = "WITH" + _UNIT_MAP.lstrip(",") + """,
unit_fields AS (
  SELECT k.config_id, k.cost_unit, f.field,
         json_extract(u.config_json, '$.cost_units."' || k.cost_unit || '".' || f.field) AS value
  FROM unit_keys k JOIN unit_configs u USING (config_id), (VALUES ('label'), ('outlook'), ('kapow')) f(field)
),
names AS (
  SELECT config_id, cost_unit AS name, true AS is_key FROM unit_keys
  UNION ALL
  SELECT c.config_id, r.name, false FROM unit_configs c,
    (VALUES ('employee_id'), ('date'), ('day_category'), ('booked_minutes'), ('event_minutes'),
            ('event_minutes_exceed_booked_minutes'), ('non_event_minutes'),
            ('default_cost_unit_inkl_non_event_minutes')) r(name)
)
SELECT c.config_id, 'missing_unit' AS "check", r.key AS detail
FROM unit_configs c, (VALUES ('default_cost_unit'), ('overhead')) r(key)
WHERE NOT EXISTS (SELECT 1 FROM unit_keys k WHERE k.config_id = c.config_id AND k.cost_unit = r.key)
UNION ALL
SELECT config_id, 'missing_field', cost_unit || '.' || field FROM unit_fields
WHERE value IS NULL OR json_type(value) = 'NULL'
UNION ALL
SELECT f.config_id, 'missing_default_category', 'outlook_default' FROM unit_fields f
WHERE f.cost_unit = 'default_cost_unit' AND f.field = 'outlook'
  AND NOT coalesce(list_contains(from_json(f.value, '["VARCHAR"]'), 'outlook_default'), false)
UNION ALL
SELECT config_id, 'category_repeated', source || ':' || category FROM unit_map_all
GROUP BY config_id, source, category HAVING count(*) > 1
UNION ALL
SELECT config_id, 'key_collision', string_agg(name, ',' ORDER BY name) FROM names
GROUP BY config_id, lower(name)
HAVING count(*) FILTER (WHERE is_key) >= 1 AND count(*) >= 2"""

GATED_WEEKLY_COST_REPORT_SQL = (
    "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _DAILY + _STORE_N + """,
blocked AS (
  SELECT employee_id FROM daily_report WHERE event_minutes_exceed_booked_minutes
  UNION
  SELECT e.employee_id FROM store_events_n e JOIN (
    SELECT o.ev FROM event_occurrences o JOIN mapped_pairs p ON p.source = o.source AND p.category = o.cat
    GROUP BY o.ev HAVING count(*) > 1) a USING (ev)
),
gated_report AS (SELECT * FROM daily_report WHERE employee_id NOT IN (SELECT employee_id FROM blocked))"""
    + _WEEKLY.replace("FROM daily_report r, metrics m", "FROM gated_report r, metrics m")
    + "\nSELECT * FROM weekly"
)

# --- corrections, missing months and mapping changes ------------------------------

MISSING_MONTHS_SQL = "WITH" + _CHECKS + _REPLAY + """,
months AS (SELECT unnest(range(DATE '2024-09-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS first),
wanted AS (
  SELECT e.employee_id, year(first)::INTEGER AS year, month(first)::INTEGER AS month
  FROM (SELECT DISTINCT employee_id FROM uploads) e, months
)
SELECT w.*,
       CASE WHEN count(u.upload_id) = 0 THEN 'not_uploaded' WHEN count(a.upload_id) = 0 THEN 'rejected'
            ELSE 'not_confirmed' END AS reason,
       count(u.upload_id) AS n_uploads, max(u.uploaded_at) AS last_uploaded_at
FROM wanted w
LEFT JOIN uploads u ON (u.employee_id, u.period_year, u.period_month) = (w.employee_id, w.year, w.month)
LEFT JOIN accepted a ON a.upload_id = u.upload_id
WHERE NOT EXISTS (
  SELECT 1 FROM store_days s WHERE s.employee_id = w.employee_id AND year(s.date) = w.year AND month(s.date) = w.month)
GROUP BY ALL"""

DECISION_FEEDBACK_SQL = "WITH" + _CHECKS + _REPLAY + _OUTCOMES + """,
sized AS (
  SELECT o.*, (SELECT count(*) FROM ingested_days d WHERE d.upload_id = o.upload_id) AS days,
         (SELECT count(*) FROM ingested_events e WHERE e.upload_id = o.upload_id) AS events
  FROM outcomes o WHERE outcome IN ('committed', 'discarded')
),
replaced AS (
  SELECT b.upload_id, arg_max(a.days, (a.decided_at, a.upload_id)) AS days, arg_max(a.events, (a.decided_at, a.upload_id)) AS events
  FROM sized a JOIN sized b ON (a.employee_id, a.period_year, a.period_month) = (b.employee_id, b.period_year, b.period_month)
   AND (a.decided_at, a.upload_id) < (b.decided_at, b.upload_id)
  WHERE a.outcome = 'committed' AND b.outcome = 'committed' GROUP BY b.upload_id
)
SELECT s.upload_id, s.employee_id, CASE s.outcome WHEN 'committed' THEN 'confirm' ELSE 'discard' END AS decision, s.decided_at,
       CASE s.outcome WHEN 'committed' THEN s.days ELSE 0 END AS n_days,
       CASE s.outcome WHEN 'committed' THEN s.events ELSE 0 END AS n_events,
       coalesce(r.days, 0) AS n_days_replaced, coalesce(r.events, 0) AS n_events_replaced
FROM sized s LEFT JOIN replaced r USING (upload_id)"""

_KNOWN_DECISIONS = "(SELECT * FROM upload_decisions WHERE decided_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00')"
RESTATED_COST_UNITS_SQL = f"""
SELECT employee_id, year, month, cost_unit, t.minutes AS minutes_then, n.minutes AS minutes_now,
       n.minutes - t.minutes AS difference, o.upload_id
FROM ({MONTHLY_COST_UNIT_TOTALS_SQL.replace("upload_decisions", _KNOWN_DECISIONS)}) t
JOIN ({MONTHLY_COST_UNIT_TOTALS_SQL}) n USING (employee_id, year, month, cost_unit)
JOIN ({UPLOAD_OUTCOMES_SQL}) o USING (employee_id)
WHERE o.live AND o.period_year = year AND o.period_month = month AND t.minutes <> n.minutes"""

MAPPING_IMPACT_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + _STORE_N + f""",
mapped AS (
  SELECT m.config_id, year(e.start)::INTEGER AS year, month(e.start)::INTEGER AS month, m.cost_unit, sum({_MIN})::BIGINT AS minutes
  FROM store_events_n e JOIN event_occurrences o ON o.ev = e.ev
  JOIN unit_map_all m ON m.source = e.source AND m.category = o.cat GROUP BY ALL
),
keys AS (
  SELECT DISTINCT c.config_id, m.year, m.month, m.cost_unit
  FROM unit_configs c JOIN mapped m ON m.config_id IN (1, c.config_id) WHERE c.config_id <> 1
)
SELECT k.*, coalesce(f.minutes, 0) AS minutes_in_force, coalesce(p.minutes, 0) AS minutes_proposed,
       coalesce(p.minutes, 0) - coalesce(f.minutes, 0) AS difference
FROM keys k
LEFT JOIN mapped f ON f.config_id = 1 AND (f.year, f.month, f.cost_unit) = (k.year, k.month, k.cost_unit)
LEFT JOIN mapped p ON p.config_id = k.config_id AND (p.year, p.month, p.cost_unit) = (k.year, k.month, k.cost_unit)
WHERE coalesce(p.minutes, 0) <> coalesce(f.minutes, 0)"""

# --- replacements, refreshed days and origins -------------------------------------

PREVIEW_REPLACEMENT_SQL = "WITH" + _CHECKS + _REPLAY + """,
pairs AS (
  SELECT a.upload_id, a.employee_id, (
           SELECT arg_max(c.upload_id, (c.committed_at, c.upload_id)) FROM committed c
           WHERE (c.employee_id, c.period_year, c.period_month) = (a.employee_id, a.period_year, a.period_month)
             AND c.committed_at < a.uploaded_at) AS stored_id
  FROM accepted a
),
rows AS (
  SELECT upload_id, 'timesheet' AS feed, date, booked_minutes, day_category, NULL::TIMESTAMP AS start, NULL::TIMESTAMP AS "end",
         NULL::VARCHAR[] AS categories, NULL::BIGINT AS kapow_billed, NULL::VARCHAR AS kapow_note
  FROM ingested_days
  UNION ALL
  SELECT upload_id, source, start::DATE, NULL, NULL, start, "end", categories,
         (additional_metadata::JSON ->> 'kapow_billed')::BIGINT, additional_metadata::JSON ->> 'kapow_note'
  FROM ingested_events
),
both_sides AS (
  SELECT p.upload_id, p.employee_id, r.* EXCLUDE (upload_id), 1 AS stored, 0 AS staged FROM pairs p JOIN rows r ON r.upload_id = p.stored_id
  UNION ALL
  SELECT p.upload_id, p.employee_id, r.* EXCLUDE (upload_id), 0, 1 FROM pairs p JOIN rows r ON r.upload_id = p.upload_id WHERE p.stored_id IS NOT NULL
)
SELECT * EXCLUDE (stored, staged), sum(stored)::BIGINT AS n_stored, sum(staged)::BIGINT AS n_staged
FROM both_sides GROUP BY ALL HAVING n_stored <> n_staged"""

REFRESH_DAILY_COST_REPORT_SQL = f"""
SELECT n.*, CASE WHEN t.employee_id IS NULL THEN 'added' ELSE 'changed' END AS change
FROM (SELECT * FROM ({DAILY_COST_REPORT_SQL}) EXCEPT SELECT * FROM ({DAILY_COST_REPORT_SQL.replace("upload_decisions", _KNOWN_DECISIONS)})) n
LEFT JOIN ({DAILY_COST_REPORT_SQL.replace("upload_decisions", _KNOWN_DECISIONS)}) t ON (t.employee_id, t.date) = (n.employee_id, n.date)"""

TRACE_COST_UNITS_SQL = "WITH" + _CHECKS + _REPLAY + _UNIT_MAP + f""",
entries AS (
  SELECT employee_id, upload_id, 'outlook' AS source, subject AS entry,
         (({_dmy("start_date")})::VARCHAR || ' ' || {_hms("start_time")})::TIMESTAMP AS start,
         (({_dmy("end_date")})::VARCHAR || ' ' || {_hms("end_time")})::TIMESTAMP AS "end",
         string_split(coalesce(nullif(categories, ''), 'outlook_default'), ';') AS categories
  FROM cal_distinct WHERE upload_id IN (SELECT upload_id FROM live) AND {_nonblank(_CAL_TEXT)}
  UNION ALL
  SELECT employee_id, upload_id, source, additional_metadata::JSON ->> 'kapow_note', start, "end", categories
  FROM store_events WHERE source = 'kapow'
),
occurrences AS (SELECT *, unnest(categories) AS category FROM entries)
SELECT d.employee_id, d.date, m.cost_unit, {_MIN} AS minutes, o.source, o.category, o.start, o."end", o.entry, o.upload_id,
       CASE o.source WHEN 'outlook' THEN u.calendar_file ELSE u.punch_file END AS file_name
FROM occurrences o
JOIN unit_map m ON (m.source, m.category) = (o.source, o.category)
JOIN uploads u ON u.upload_id = o.upload_id
JOIN store_days d ON d.upload_id = o.upload_id AND d.date = o.start::DATE
WHERE d.day_category = 'on_work' AND d.date BETWEEN DATE '2024-09-01' AND DATE '2025-02-28'"""
