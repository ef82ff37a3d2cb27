"""Tables in several files, and uploads that arrive while an application runs."""

import os

from costclock.plans import jobs
from costclock.streaming.decisions import stream_commit_decisions
from costclock.streaming.imports import stream_import_uploads


def test_streams_read_folders_and_new_uploads_appear(spark, data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name not in ("uploads.parquet", "upload_decisions.parquet"):
            (folder / name).symlink_to(f"{data_root}/sf0.001/{name}")
    uploads = spark.read.parquet(f"{data_root}/sf0.001/uploads.parquet")
    last = uploads.agg({"upload_id": "max"}).first()[0]
    for name, rows in (("uploads", uploads.where(f"upload_id <> {last}")), ("upload_decisions", spark.read.parquet(f"{data_root}/sf0.001/upload_decisions.parquet"))):
        rows.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    data_dir = str(folder)

    before = rows(jobs.import_month(spark, data_dir))
    assert len(before) == uploads.count() - 1
    assert rows(stream_import_uploads(spark, data_dir)) == before
    assert stream_commit_decisions(spark, data_dir).count() == jobs.commit_batch(spark, data_dir).count() > 0

    uploads.where(f"upload_id = {last}").write.mode("append").parquet(f"{data_dir}/uploads.parquet")
    after = rows(jobs.import_month(spark, data_dir))
    assert len(after) == len(before) + 1
    assert rows(stream_import_uploads(spark, data_dir)) == after
