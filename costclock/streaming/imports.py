"""Continuous import of uploads.

Uploads are read as a stream; each micro-batch runs the same checks and
ingestion as the batch import (``operators.imports.ImportPlan``) on the
uploads it holds. All checks are per upload, so a micro-batch's results
equal the batch import's rows for those uploads. The line tables are
restricted to the batch's uploads; an upload's lines are present when its row arrives.
All uploads that wait go into one micro-batch, since each one searches the line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.operators.imports import STATUS_COLUMNS, ImportPlan
from costclock.operators.ingest import DAY_COLUMNS, EVENT_COLUMNS
from costclock.plans.pipeline import distinct_calendar_lines
from costclock.plans.warehouse import Warehouse
from costclock.sources.raw import RawTables
from costclock.streaming.common import read_table, run_to_end, table_source, table_stream, write_batch

CALENDAR_TABLE = "stream/calendar_distinct"
STATUS_TABLE = "stream/upload_status"
VIOLATIONS_TABLE = "stream/violations"
DAYS_TABLE = "stream/staged_days"
EVENTS_TABLE = "stream/staged_events"


def import_stream(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Run the continuous import over every upload available now."""
    raw = RawTables.read(spark, data_dir)
    stream = table_stream(spark, table_source(wh, data_dir, "uploads", raw.uploads, ["upload_id"]), raw.uploads.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        # an upload that arrives again has been imported
        done = read_table(spark, wh, STATUS_TABLE, "upload_id bigint, batch_id bigint").where(F.col("batch_id") < batch_id)
        batch = batch.join(done, "upload_id", "left_anti")
        plan = ImportPlan(raw.of_uploads(batch))
        # Checks and ingestion both start from the distinct calendar lines, whose long texts stay in the tasks that read them.
        distinct = distinct_calendar_lines(plan.raw.calendar_lines, Warehouse.for_data(spark, data_dir))
        plan.use(distinct_calendar=write_batch(distinct, wh, CALENDAR_TABLE, batch_id, rebalance=False))
        plan.use(violations=write_batch(plan.violations, wh, VIOLATIONS_TABLE, batch_id))
        days = write_batch(plan.days.select(*DAY_COLUMNS, "id"), wh, DAYS_TABLE, batch_id)
        events = write_batch(plan.events.select(*EVENT_COLUMNS, "uploaded_at", "id"), wh, EVENTS_TABLE, batch_id)
        plan.use(days=days, events=events)
        write_batch(plan.status, wh, STATUS_TABLE, batch_id)

    run_to_end(stream, wh, "import", process)


def stream_import_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import uploads as a stream; one status row per upload, as the batch import gives."""
    wh = Warehouse.for_streams(spark, data_dir)
    import_stream(spark, data_dir, wh)
    schema = (
        "upload_id bigint, employee_id bigint, status string, n_days bigint, "
        "n_outlook_events bigint, n_kapow_events bigint, n_violations bigint"
    )
    return read_table(spark, wh, STATUS_TABLE, schema).select(*STATUS_COLUMNS)


STAGED_EVENTS_SCHEMA = (
    "upload_id bigint, employee_id bigint, start timestamp_ntz, end timestamp_ntz, categories array<string>, "
    "source string, additional_metadata string, uploaded_at timestamp, id string"
)
VIOLATIONS_SCHEMA = (
    "check string, upload_id bigint, employee_id bigint, feed string, field string, detail string, "
    "n_lines bigint, uploaded_at timestamp, period_year int, period_month int"
)


def ensure_imported(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse.for_streams(spark, data_dir)
    import_stream(spark, data_dir, wh)
    return wh
