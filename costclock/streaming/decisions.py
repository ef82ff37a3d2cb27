"""Continuous commit of preview decisions.

Decisions may arrive late, out of ``decided_at`` order and more than once.
Each micro-batch only adds rows, in its own ``batch_id`` partitions:

1. its decisions, to a decision log;
2. the fate of the uploads it touches, worked out from their whole log
   (``replay.first_decisions`` is an order-independent minimum, so arrival
   order and copies do not matter);
3. the days and events of uploads that it commits for the first time.

So a micro-batch writes in proportion to its own uploads, and one that is
replayed after a stop writes the same partitions again. The store is what the
live uploads -- the last commit of each employee's month -- have added; a late
decision that changes which upload is live brings back rows that are still there.

A decision may also arrive before its upload is accepted. It waits in the log, and each
run first settles the uploads that have been accepted since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.operators import replay
from costclock.operators.ingest import STORED_DAY_COLUMNS, STORED_EVENT_COLUMNS
from costclock.plans.pipeline import Pipeline
from costclock.plans.warehouse import Warehouse
from costclock.streaming.common import read_table, run_to_end, table_source, table_stream, write_batch

LOG_TABLE = "stream/decision_log"
FATE_TABLE = "stream/upload_fates"
DAYS_TABLE = "stream/committed_days"
EVENTS_TABLE = "stream/committed_events"

_LOG_SCHEMA = "upload_id bigint, decision string, decided_at timestamp, batch_id bigint"
# rows_batch is the micro-batch that added the upload's rows
_FATE_SCHEMA = (
    "upload_id bigint, decision string, decided_at timestamp, employee_id bigint, period_year int, "
    "period_month int, rows_batch bigint, batch_id bigint"
)


def _latest_fates(fates: DataFrame) -> DataFrame:
    """Each upload's fate as of the last micro-batch that touched it."""
    columns = [c for c in fates.columns if c not in ("upload_id", "batch_id")]
    return fates.groupBy("upload_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("f")).select("upload_id", "f.*")


def commit_stream(
    spark: SparkSession,
    data_dir: str,
    decisions_folder: str | None = None,
    files_per_batch: int = 16,
) -> Warehouse:
    """Apply every decision file available now; the decisions default to the data folder's table."""
    p = Pipeline.of(spark, data_dir)
    imp = p.imported()
    wh = Warehouse.for_streams(spark, data_dir)
    table = p.raw.upload_decisions
    source = decisions_folder or table_source(wh, data_dir, "upload_decisions", table, table.columns)
    stream = table_stream(spark, source, table.schema, files_per_batch)
    scope = imp.accepted.select("upload_id", "employee_id", "period_year", "period_month")

    def fates_of(uploads: DataFrame, log: DataFrame, earlier: DataFrame, batch_id: int) -> DataFrame:
        added = earlier.join(uploads, "upload_id", "left_semi").groupBy("upload_id").agg(F.max("rows_batch").alias("added"))
        return (
            replay.first_decisions(log.join(uploads, "upload_id", "left_semi"), imp.accepted)
            .join(scope, "upload_id")
            .join(added, "upload_id", "left")
            .withColumn("rows_batch", F.coalesce("added", F.when(F.col("decision") == "confirm", F.lit(batch_id).cast("long"))))
            .drop("added")
        )

    def add_rows(fates: DataFrame, batch_id: int) -> None:
        # the month lets the archive's other partitions be skipped
        new = fates.where(F.col("rows_batch") == batch_id).select("upload_id", F.make_date("period_year", "period_month", F.lit(1)).alias("month"))
        for name, archive, columns in ((DAYS_TABLE, imp.days, STORED_DAY_COLUMNS), (EVENTS_TABLE, imp.events, STORED_EVENT_COLUMNS)):
            write_batch(archive.join(new, ["upload_id", "month"], "left_semi").select(*columns), wh, name, batch_id)

    def settle_waiting() -> None:
        """Applies logged decisions whose uploads have been accepted since.

        Its partitions have negative numbers, so that any later micro-batch counts as later.
        """
        log, earlier = read_table(spark, wh, LOG_TABLE, _LOG_SCHEMA), read_table(spark, wh, FATE_TABLE, _FATE_SCHEMA)
        batch_id = min(earlier.agg(F.min("batch_id")).first()[0] or 0, 0) - 1
        waiting = log.select("upload_id").distinct().join(earlier, "upload_id", "left_anti")
        fates = fates_of(waiting, log, earlier, batch_id)
        if not fates.isEmpty():
            # the fates come last: after a stop, uploads without one are settled again
            add_rows(fates, batch_id)
            write_batch(fates, wh, FATE_TABLE, batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("upload_id", "decision", "decided_at"), wh, LOG_TABLE, batch_id)
        log = read_table(spark, wh, LOG_TABLE, _LOG_SCHEMA).where(F.col("batch_id") <= batch_id)
        earlier = read_table(spark, wh, FATE_TABLE, _FATE_SCHEMA).where(F.col("batch_id") < batch_id)
        fates = fates_of(batch.select("upload_id").distinct(), log, earlier, batch_id)
        add_rows(write_batch(fates, wh, FATE_TABLE, batch_id), batch_id)

    settle_waiting()
    run_to_end(stream, wh, "commit", process)
    return wh


def _stored(spark: SparkSession, wh: Warehouse, name: str, schema: str, columns: list[str]) -> DataFrame:
    """What the live uploads have added to a table."""
    fates = _latest_fates(read_table(spark, wh, FATE_TABLE, _FATE_SCHEMA))
    committed = fates.where(F.col("decision") == "confirm").withColumn("outcome", F.lit("committed"))
    live = replay.live_uploads(committed).select("upload_id")
    return read_table(spark, wh, name, schema).join(live, "upload_id", "left_semi").select(*columns)


_DAYS_SCHEMA = (
    "employee_id bigint, date date, booked_minutes bigint, day_category string, upload_id bigint, "
    "id string, batch_id bigint"
)
_EVENTS_SCHEMA = (
    "upload_id bigint, employee_id bigint, start timestamp_ntz, end timestamp_ntz, "
    "categories array<string>, source string, additional_metadata string, id string, batch_id bigint"
)


def stored_days(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The work days the decision stream has stored so far."""
    return _stored(spark, wh, DAYS_TABLE, _DAYS_SCHEMA, STORED_DAY_COLUMNS)


def stream_commit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply decisions as they arrive; the stored work days after the last one."""
    return stored_days(spark, commit_stream(spark, data_dir))


def stream_commit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored work events after the decision stream."""
    return _stored(spark, commit_stream(spark, data_dir), EVENTS_TABLE, _EVENTS_SCHEMA, STORED_EVENT_COLUMNS)
