"""The batch pipeline over one data folder.

Its stages keep their tables in a store (``plans.store``) that later applications go on
from, and each does only what is new:

1. **import** -- validate the uploads that no import has seen, write their violations and
   status, archive the accepted ones' days and events (partitioned by month), and stage
   them: staging begins with the archive's files, so rows are written once.
2. **commit** -- replay the preview decisions, replace the months whose last commit has
   changed in the work-day and work-event store, and delete the decided uploads' rows from
   staging.
3. **report** -- allocate booked time for the months that a commit has changed.

An upload's lines never change; one whose entry in ``uploads`` has changed is imported
again. Each stage's changes come into force together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.operators import allocation, attendees, ingest, mapping, replay, validation
from costclock.operators.closing import PERIOD
from costclock.operators.imports import ImportPlan
from costclock.operators.ingest import STORED_DAY_COLUMNS, STORED_EVENT_COLUMNS
from costclock.plans.store import Store, StoreChanged
from costclock.plans.warehouse import Warehouse, tables_version
from costclock.sources.files import save_upload_tables
from costclock.sources.raw import RawTables, table_path

log = logging.getLogger(__name__)
T = TypeVar("T")

# Configuration in force for reports.
ACTIVE_CONFIG = 1
# Hashes of 8 bytes, or uploads with their months, that are sent to every task; more of them are joined by a shuffle.
MOST_BROADCAST_HASHES = 2_000_000
STAGED = ("staged_days", "staged_events")
IMPORTED = ("calendar_distinct", "violations", "imported_days", "imported_events", "upload_status", "accepted_uploads", "import_log", *STAGED)
BY_DATE, BY_START = ["employee_id", "date"], ["employee_id", "start"]


@dataclass
class Imported:
    status: DataFrame
    violations: DataFrame
    days: DataFrame
    events: DataFrame
    accepted: DataFrame


@dataclass
class Stored:
    outcomes: DataFrame
    days: DataFrame
    events: DataFrame


def sent_to_tasks(few: DataFrame) -> DataFrame:
    """Hashes or uploads that a join sends to every task, unless there are too many, so that the other side is not shuffled."""
    return F.broadcast(few) if few.count() <= MOST_BROADCAST_HASHES else few


def distinct_calendar_lines(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """The distinct calendar lines of each upload, with their events' start, end and id.

    A short list of repeated hashes goes to every task, so that lines without copies are
    not shuffled.
    """
    repeated = sent_to_tasks(wh.write(validation.repeated_line_hashes(lines), "repeated_lines"))
    return ingest.read_calendar_lines(validation.dedup_calendar(lines, repeated))


class Pipeline:
    """Import, commit and report stages of one data folder as it is now."""

    _instances: dict[tuple[str, str], "Pipeline"] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, raw: RawTables | None = None, store: Store | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw or RawTables.read(spark, data_dir)
        self.plan = ImportPlan(self.raw)
        self.wh = warehouse or Warehouse.for_data(spark, data_dir)
        self.store = store or Store.of(spark, data_dir)
        self._imported: Imported | None = None
        self._stored: Stored | None = None
        self._files: Pipeline | None = None
        self._report: DataFrame | None = None
        self._reports_by_name: dict[str, DataFrame] = {}
        # stages write tables; one thread runs a stage, others wait for its result
        self._stage_lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Pipeline":
        # new uploads or decisions make a new version, so results never lag behind the tables
        version = tables_version(spark, data_dir)
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), version)
        with cls._lock:
            if key not in cls._instances:
                cls._instances[key] = cls(spark, data_dir, Warehouse.for_data(spark, data_dir, version))
            return cls._instances[key]

    # configuration -------------------------------------------------------

    @cached_property
    def unit_list(self) -> list[tuple[str, str | None]]:
        return mapping.config_units(self.raw.unit_configs, ACTIVE_CONFIG)

    @property
    def unit_keys(self) -> list[str]:
        return [k for k, _ in self.unit_list]

    @cached_property
    def unit_map(self) -> DataFrame:
        return mapping.cost_unit_map_for(self.raw.unit_configs, ACTIVE_CONFIG)

    @cached_property
    def mapped_by_source(self) -> dict[str, list[str]]:
        return mapping.mapped_by_source(self.raw.unit_configs, ACTIVE_CONFIG)

    def _run(self, stage: Callable[[], T]) -> T:
        """Run a stage on the store as it is now, and again if another job changes it meanwhile."""
        while True:
            self.store.reload()
            try:
                return stage()
            except StoreChanged:
                log.info("the store has changed; %s starts again", stage.__name__)

    # stage 1: import ------------------------------------------------------

    def imported(self) -> Imported:
        with self._stage_lock:
            if self._imported is None:
                self._imported = self._run(self._import_new)
                self.plan.use(distinct_calendar=self.store.read("calendar_distinct"))
            return self._imported

    def _import_new(self) -> Imported:
        """Import the uploads that are new, and take out those that are gone or have changed."""
        store, version = self.store, tables_version(self.spark, self.data_dir, "uploads")
        if store.notes.get("uploads") != version:
            uploads = self.raw.uploads
            entries = uploads.select("upload_id", F.xxhash64(*uploads.columns).alias("entry"))
            if "import_log" in store:
                seen = store.read("import_log")
                new = self.wh.write(entries.join(seen, ["upload_id", "entry"], "left_anti"), "new_uploads")
                gone = self.wh.write(seen.join(entries, ["upload_id", "entry"], "left_anti"), "gone_uploads")
                if not gone.isEmpty():
                    for name in IMPORTED:
                        store.remove(name, gone)
                if not new.isEmpty():
                    self._add_uploads(self.raw.of_uploads(uploads.join(new, "upload_id", "left_semi")), new)
            else:
                self._add_uploads(self.raw, entries)
            store.publish(uploads=version)
        return Imported(
            status=store.read("upload_status"), violations=store.read("violations"), days=store.read("imported_days"),
            events=store.read("imported_events"), accepted=store.read("accepted_uploads"),
        )

    def _add_uploads(self, raw: RawTables, entries: DataFrame) -> None:
        """Validate uploads and add them to the tables of the import.

        Each step reads the tables the previous one wrote, so the checks run
        once however many tables depend on them.
        """
        store, plan = self.store, ImportPlan(raw)
        # distinct calendar lines feed both the checks and the ingestion
        distinct = distinct_calendar_lines(raw.calendar_lines, self.wh)
        plan.use(distinct_calendar=store.add("calendar_distinct", distinct, sort_within=["upload_id"]))
        plan.use(violations=store.add("violations", plan.violations, sort_within=["upload_id"]))
        plan.use(accepted=sent_to_tasks(plan.accepted))
        days = store.add("imported_days", plan.days.withColumn("month", F.trunc("date", "month")), ["month"], BY_DATE)
        events = store.add("imported_events", plan.events.withColumn("month", F.trunc(F.to_date("start"), "month")), ["month"], BY_START)
        plan.use(days=days, events=events)
        for staged, source in zip(STAGED, ("imported_days", "imported_events")):
            store.share(staged, source)
        status = store.add("upload_status", plan.status)
        first = F.make_date("period_year", "period_month", F.lit(1))
        accepted = raw.uploads.join(status.where(F.col("status") == "accepted").select("upload_id"), "upload_id").select(
            "upload_id", "employee_id", "uploaded_at", "period_year", "period_month", first.alias("period_first"), F.last_day(first).alias("period_last")
        )
        store.add("accepted_uploads", accepted)
        store.add("import_log", entries)

    # stage 2: commit -------------------------------------------------------

    def stored(self) -> Stored:
        with self._stage_lock:
            if self._stored is None:
                self.imported()
                self._stored = self._run(self._commit_new)
            return self._stored

    def _commit_new(self) -> Stored:
        """Replay the decisions and replace the months whose live upload has changed."""
        store, imp = self.store, self._imported
        version = tables_version(self.spark, self.data_dir, "uploads", "upload_decisions")
        if store.notes.get("decisions") != version:
            outcomes = store.replace("upload_outcomes", replay.outcomes(self.raw.uploads, imp.status, self.raw.upload_decisions, imp.accepted))
            self._store_months(outcomes)
            store.publish(decisions=version)
        return Stored(outcomes=store.read("upload_outcomes"), days=store.read("work_days"), events=store.read("work_events"))

    def _store_months(self, outcomes: DataFrame, employee_id: int | None = None, month: dt.date | None = None) -> None:
        """Bring the stores and staging in line with outcomes: of all uploads, or of one employee's month."""
        imp = self._imported
        one = None if month is None else (F.col("employee_id") == employee_id) & (F.col("month") == F.lit(month))
        live = outcomes.where("live").select("upload_id", "employee_id", F.make_date("period_year", "period_month", F.lit(1)).alias("month"))
        rows = {
            "work_days": lambda new: (imp.days.join(new, ["upload_id", "month"], "left_semi").select(*STORED_DAY_COLUMNS, "month"), BY_DATE),
            "work_events": lambda new: (imp.events.join(new, ["upload_id", "month"], "left_semi").select(*STORED_EVENT_COLUMNS, "month"), BY_START),
        }
        self._follow(live, "live_uploads", rows, one)
        decided = sent_to_tasks(outcomes.where(F.col("outcome").isin("committed", "discarded")))
        for name in STAGED:
            self.store.remove(name, decided, one)

    def _follow(self, live: DataFrame, log_table: str, tables: dict[str, Callable], among: Column | None = None) -> None:
        """Bring tables that hold the rows of live uploads in line with ``live``.

        ``log_table`` lists the uploads they hold. Rows of those that are no longer live go;
        each table's function gives the rows, and their order, of those that are new.
        """
        store = self.store
        if log_table in store:
            held = store.read(log_table)
            held = held if among is None else held.where(among)
            new = self.wh.write(live.join(held, "upload_id", "left_anti"), f"{log_table}_new")
            old = self.wh.write(held.join(live, "upload_id", "left_anti"), f"{log_table}_old")
            if not old.isEmpty():
                for name in (*tables, log_table):
                    store.remove(name, old, among)
            if new.isEmpty():
                return
        else:
            new = self.wh.write(live, f"{log_table}_new")
        added = sent_to_tasks(new)
        for name, rows_of in tables.items():
            rows, order = rows_of(added)
            store.add(name, rows, ["month"], order)
        store.add(log_table, new)

    def decide(self, upload_id: int) -> DataFrame:
        """Put the decision on one upload into effect; the outcomes of its employee's month.

        Only this month is replaced in the stores, and only its decided uploads leave staging.
        """
        with self._stage_lock:
            accepted = self.imported().accepted
            found = accepted.where(F.col("upload_id") == upload_id).select(*PERIOD, "period_first").first()
            scope = F.lit(False)
            if found:
                scope = (F.col("employee_id") == found.employee_id) & (F.col("period_year") == found.period_year) & (F.col("period_month") == found.period_month)
            own = self.raw.uploads.where(scope).select("upload_id")
            decisions = self.raw.upload_decisions.join(own, "upload_id", "left_semi")
            outcomes = self.wh.write(replay.outcomes(self.raw.uploads.where(scope), self._imported.status, decisions, accepted.where(scope)), "month_outcomes")

            def put() -> None:
                self._store_months(outcomes, found.employee_id, found.period_first)
                self.store.publish()

            if found:
                self._run(put)
            return outcomes

    # staging ---------------------------------------------------------------

    def unstage(self, uploads: DataFrame) -> None:
        """Delete the rows of uploads from both staging tables."""

        def remove() -> None:
            if sum(self.store.remove(name, uploads) for name in STAGED):
                self.store.publish()

        with self._stage_lock:
            self._run(remove)

    def staged(self) -> tuple[DataFrame, DataFrame]:
        """The days and events that wait for a decision."""
        days, events = map(self.store.read, STAGED)
        return days, events

    def rows_of(self, upload_id: int) -> tuple[DataFrame, DataFrame]:
        """The days and events of one accepted upload, read from its month's files only."""
        imp = self.imported()
        found = imp.accepted.where(F.col("upload_id") == upload_id).select("employee_id", "period_first").first()
        own = F.lit(False)
        if found:  # the archive is split by month and sorted by employee
            own = (F.col("month") == F.lit(found.period_first)) & (F.col("employee_id") == found.employee_id) & (F.col("upload_id") == upload_id)
        return imp.days.where(own), imp.events.where(own)

    # stage 3: daily report ---------------------------------------------------

    def daily_report(self, start: dt.date, end: dt.date) -> DataFrame:
        """The daily cost report for a date range.

        Weekly views, totals, gates and exports all start from it.
        """
        if start > end:
            raise ValueError(f"the report's start {start} lies after its end {end}")
        with self._stage_lock:
            if self._report is None:
                self.stored()
                self._report = self._run(self._report_new)
            return self._report.where(allocation.in_range(F.col("date"), "month", start, end)).drop("upload_id", "month")

    def _report_new(self) -> DataFrame:
        """Allocate the booked time of months whose live upload has changed; of all if the mapping has."""
        store, st = self.store, self._stored
        config = self.raw.unit_configs.where(F.col("config_id") == ACTIVE_CONFIG).select("config_json").first()
        mapping_version = hashlib.sha1(str(config).encode()).hexdigest()
        version = f"{store.notes['decisions']} {mapping_version}"
        if store.notes.get("report") != version:
            if not store.notes.get("report", "").endswith(mapping_version):
                store.forget("daily_report", "reported_uploads")

            def report(new: DataFrame) -> tuple[DataFrame, list[str]]:
                days, events = (rows.join(new, ["upload_id", "month"], "left_semi") for rows in (st.days, st.events))
                made = allocation.daily_cost_report(days, events, self.unit_map, self.unit_keys, keep=("upload_id", "month"))
                return made, BY_DATE

            self._follow(store.read("live_uploads"), "reported_uploads", {"daily_report": report})
            store.publish(report=version)
        return store.read("daily_report")

    # original files ------------------------------------------------------------

    def files(self) -> "Pipeline":
        """The import of the uploads that ``raw_files`` holds as original files.

        The files are read into line tables first, which the import then starts from.
        """
        with self._stage_lock:
            if self._files is None:
                contents = self.spark.read.parquet(table_path(self.data_dir, "raw_files"))
                root = f"files/{uuid.uuid4().hex}"
                folder = save_upload_tables(contents, self.wh.path(root))
                table = lambda name: self.spark.read.parquet(table_path(folder, name))
                raw = RawTables(
                    **{name: table(name) for name in ("uploads", "timesheet_lines", "calendar_lines", "punch_sessions", "unreadable_files")},
                    upload_decisions=self.raw.upload_decisions,
                    unit_configs=self.raw.unit_configs,
                )
                self._files = Pipeline(self.spark, folder, Warehouse(self.spark, f"{folder}/tables"), raw, Store(self.spark, f"{folder}/store"))
            return self._files

    # live calendar lines ---------------------------------------------------------

    def live_calendar_lines(self) -> DataFrame:
        """Distinct calendar lines of live uploads starting in their month, written once."""
        with self._stage_lock:
            if "live_calendar_lines" not in self._reports_by_name:
                st = self.stored()
                live = sent_to_tasks(st.outcomes.where(F.col("live")).select("upload_id", "period_year", "period_month"))
                lines = attendees.live_calendar_lines(self.plan.distinct_calendar.drop("n_copies"), live)
                self._reports_by_name["live_calendar_lines"] = self.wh.write(
                    lines.select("employee_id", "upload_id", "attendees", "start", "end"),
                    "live_calendar_lines",
                )
            return self._reports_by_name["live_calendar_lines"]
