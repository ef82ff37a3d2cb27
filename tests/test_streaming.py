"""Streaming jobs: same results as batch, reruns and replays change nothing."""

import pytest
from pyspark.sql import functions as F

from costclock.operators import allocation
from costclock.plans import jobs
from costclock.plans.pipeline import Pipeline
from costclock.plans.warehouse import Warehouse
from costclock.sources.raw import TABLES
from costclock.streaming import common, imports, monitoring


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_neither_skips_nor_repeats(spark, sf):
    first = _bag(imports.stream_import_uploads(spark, sf))
    again = _bag(imports.stream_import_uploads(spark, sf))
    assert first == again
    assert len(first) == spark.read.parquet(f"{sf}/uploads.parquet").count()
    wh = Warehouse.for_streams(spark, sf)
    staged = spark.read.parquet(wh.path(imports.EVENTS_TABLE))
    assert staged.count() == staged.select("id").distinct().count() == jobs.ingest_calendar(spark, sf).count() + jobs.ingest_punch_clock(spark, sf).count()


def test_replayed_batch_overwrites_itself(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    common.write_batch(df, wh, "t", 5)
    common.write_batch(df, wh, "t", 5)
    common.write_batch(df.limit(1), wh, "t", 6)
    assert spark.read.parquet(wh.path("t")).count() == 3


def test_upload_minutes_equal_batch(spark, sf):
    stream = monitoring.stream_upload_minutes(spark, sf)
    p = Pipeline.of(spark, sf)
    events = jobs.ingest_calendar(spark, sf).unionByName(jobs.ingest_punch_clock(spark, sf))
    batch = (
        allocation.mapped_occurrences(events, p.unit_map)
        .groupBy("upload_id", "employee_id", "date", "cost_unit")
        .agg(F.sum("minutes").cast("long").alias("minutes"), F.count(F.lit(1)).alias("n_occurrences"))
    )
    assert _bag(stream) == _bag(batch.select(*stream.columns))


def test_violation_counts_equal_batch(spark, sf):
    stream = monitoring.stream_violation_counts(spark, sf)
    v = Pipeline.of(spark, sf).imported().violations
    batch = v.groupBy(F.window("uploaded_at", "1 hour").start.alias("window_start"), "check").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("upload_id").alias("n_uploads")
    )
    assert _bag(stream) == _bag(batch.select(*stream.columns))


def test_a_replayed_import_batch_counts_once(spark, sf):
    before = [_bag(monitoring.stream_upload_minutes(spark, sf)), _bag(monitoring.stream_violation_counts(spark, sf))]
    wh = Warehouse.for_streams(spark, sf)
    for table, schema in ((imports.EVENTS_TABLE, imports.STAGED_EVENTS_SCHEMA), (imports.VIOLATIONS_TABLE, imports.VIOLATIONS_SCHEMA)):
        rows = common.read_table(spark, wh, table, f"{schema}, batch_id bigint").where("batch_id = 0").drop("batch_id")
        # what the import does when it is stopped after the write and starts again
        common.write_batch(spark.createDataFrame(rows.collect(), rows.schema), wh, table, 0)
    assert [_bag(monitoring.stream_upload_minutes(spark, sf)), _bag(monitoring.stream_violation_counts(spark, sf))] == before


def test_an_import_batch_of_many_files_is_read_once(spark, tmp_path):
    wh, made = Warehouse(spark, str(tmp_path / "wh")), []
    spark.range(40).selectExpr("id as k", "0L as batch_id").repartition(40).write.partitionBy("batch_id").parquet(wh.path("rows"))

    def partial(rows):
        made.append(1)
        return rows.groupBy("batch_id").agg(F.sum("k").alias("total"))

    monitoring._follow_batches(wh, "totals", "rows", "k long", "sums", partial)
    assert len(made) == 1 and spark.read.parquet(wh.path("sums")).first().total == 780


def test_all_waiting_uploads_are_imported_together(spark, sf, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(f"{sf}/{name}.parquet")
        table.repartition(20 if name == "uploads" else 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = _bag(imports.stream_import_uploads(spark, str(tmp_path)))
    assert got == _bag(imports.stream_import_uploads(spark, sf))
    status = spark.read.parquet(Warehouse.for_streams(spark, str(tmp_path)).path(imports.STATUS_TABLE))
    assert [r.batch_id for r in status.select("batch_id").distinct().collect()] == [0]


def test_streams_survive_tables_without_accepted_uploads(spark, data_root):
    odd = f"{data_root}/odd"
    assert imports.stream_import_uploads(spark, odd).count() > 0
    monitoring.stream_upload_minutes(spark, odd).collect()
    monitoring.stream_violation_counts(spark, odd).collect()


def test_long_calendar_texts_are_not_gathered_in_a_task(spark, sf, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3 if name == "calendar_lines" else 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    imports.stream_import_uploads(spark, str(tmp_path))
    lines = spark.read.parquet(Warehouse.for_streams(spark, str(tmp_path)).path(imports.CALENDAR_TABLE))
    assert len(lines.inputFiles()) >= 3  # each task wrote what it read
    assert lines.count() == jobs.dedup_calendar(spark, sf).count()
