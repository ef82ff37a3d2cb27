"""Running totals over the continuous import.

Both jobs follow a table that the import stream writes and keep partial aggregates of
each import batch under that batch's own number. New files of a batch, also those of one
that the import has replayed, make its partials anew in the same place, so nothing counts
twice. The reported totals add the partials up on read: no streaming state grows with the
data, and late uploads land in their own hour window whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.operators import allocation, mapping
from costclock.plans.pipeline import ACTIVE_CONFIG
from costclock.plans.warehouse import Warehouse
from costclock.sources.raw import RawTables
from costclock.streaming import imports
from costclock.streaming.common import read_table, run_to_end, table_stream

MINUTES_TABLE = "stream/upload_minutes_partials"
VIOLATION_COUNTS_TABLE = "stream/violation_count_partials"


def _follow_batches(wh: Warehouse, name: str, source: str, schema: str, target: str, partial: Callable[[DataFrame], DataFrame]) -> None:
    """Writes ``partial`` of every import batch that has new files; its rows carry the batch_id.

    All new files come in one micro-batch, so an import batch of many files is read once.
    """
    schema += ", batch_id bigint"
    stream = table_stream(wh.spark, wh.path(source), schema, missing_files="true").select("batch_id")

    def process(batch: DataFrame, _: int) -> None:
        changed = [r.batch_id for r in batch.distinct().collect()]  # numbers of import batches, not rows
        rows = read_table(wh.spark, wh, source, schema).where(F.col("batch_id").isin(changed))
        wh.replace_partitions(partial(rows), target, ["batch_id"])

    run_to_end(stream, wh, name, process)


def stream_upload_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped minutes per staged upload, start date and unit, kept up to date as uploads arrive."""
    wh = imports.ensure_imported(spark, data_dir)
    raw = RawTables.read(spark, data_dir)
    unit_map = mapping.cost_unit_map_for(raw.unit_configs, ACTIVE_CONFIG)

    def partial(events: DataFrame) -> DataFrame:
        occ = allocation.mapped_occurrences(events.select("batch_id", "upload_id", "employee_id", "start", "end", "categories", "source"), unit_map)
        return occ.groupBy("batch_id", "upload_id", "employee_id", "date", "cost_unit").agg(
            F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("n_occurrences")
        )

    _follow_batches(wh, "upload_minutes", imports.EVENTS_TABLE, imports.STAGED_EVENTS_SCHEMA, MINUTES_TABLE, partial)
    partials = read_table(
        spark,
        wh,
        MINUTES_TABLE,
        "upload_id bigint, employee_id bigint, date date, cost_unit string, minutes bigint, "
        "n_occurrences bigint, batch_id bigint",
    )
    return partials.groupBy("upload_id", "employee_id", "date", "cost_unit").agg(
        F.sum("minutes").cast("long").alias("minutes"),
        F.sum("n_occurrences").cast("long").alias("n_occurrences"),
    )


def stream_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import violations per hour of upload time and check, for monitoring."""
    wh = imports.ensure_imported(spark, data_dir)

    def partial(violations: DataFrame) -> DataFrame:
        hour = F.window("uploaded_at", "1 hour").start.alias("window_start")
        return violations.groupBy("batch_id", hour, "check", "upload_id").agg(F.count(F.lit(1)).alias("n_rows"))

    _follow_batches(wh, "violation_counts", imports.VIOLATIONS_TABLE, imports.VIOLATIONS_SCHEMA, VIOLATION_COUNTS_TABLE, partial)
    partials = read_table(
        spark,
        wh,
        VIOLATION_COUNTS_TABLE,
        "window_start timestamp, check string, upload_id bigint, n_rows bigint, batch_id bigint",
    )
    per_upload = partials.groupBy("window_start", "check", "upload_id").agg(F.sum("n_rows").alias("n_rows"))
    return per_upload.groupBy("window_start", "check").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_uploads")
    )
