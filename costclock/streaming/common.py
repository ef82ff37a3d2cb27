"""Shared pieces of the streaming jobs.

Every job reads a table folder as a file stream, processes each micro-batch
in ``foreachBatch`` and writes the batch's output into a ``batch_id``
partition with dynamic overwrite. Spark's checkpoint records which batches
are done; a batch that is replayed after a restart rewrites exactly its own
partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costclock.plans.warehouse import Warehouse


def table_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None, missing_files: str = "false") -> DataFrame:
    """A file stream over a folder, by default with all new files in one micro-batch.

    ``missing_files`` passes over files that have been replaced since they were listed.
    """
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", missing_files)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def table_source(wh: Warehouse, data_dir: str, name: str, table: DataFrame, key: list[str]) -> str:
    """The folder that streams a table, which is one file or a folder of files.

    A file stream knows files by their paths and would miss the new rows of a file that
    is replaced. So the rows of a one-file table whose ``key`` is new are added to a
    folder of their own, and that one is streamed.
    """
    context = wh.spark.sparkContext
    hadoop_path, conf = context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
    path = hadoop_path(f"{data_dir}/{name}.parquet")
    if path.getFileSystem(conf).getFileStatus(path).isDirectory():
        return f"{data_dir}/{name}.parquet"
    feed = f"stream/feeds/{name}"
    seen = read_table(wh.spark, wh, feed, table.schema).select(*(F.col(k).alias(f"seen_{k}") for k in key))
    same = [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in key]
    new = table.join(seen, same, "left_anti")
    to = hadoop_path(wh.path(feed))
    if not to.getFileSystem(conf).exists(to) or not new.isEmpty():
        new.write.mode("append").parquet(wh.path(feed))
    return wh.path(feed)


def run_to_end(
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    process: Callable[[DataFrame, int], None],
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", wh.path(f"stream/_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, wh: Warehouse, name: str, batch_id: int, rebalance: bool = True) -> DataFrame:
    """Write one micro-batch's rows as the ``batch_id`` partition of a table.

    Returns the written rows read back (empty with the same schema when the
    batch had none).
    """
    wh.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), name, ["batch_id"], rebalance)
    schema = T.StructType([*df.schema.fields, T.StructField("batch_id", T.LongType())])
    return read_table(wh.spark, wh, name, schema).where(
        F.col("batch_id") == F.lit(batch_id)
    ).drop("batch_id")


def read_table(spark: SparkSession, wh: Warehouse, name: str, schema) -> DataFrame:
    """Read a table written by ``write_batch``; empty with ``schema`` if no batch ran."""
    try:
        return spark.read.schema(schema).parquet(wh.path(name))
    except Exception as exc:  # the folder does not exist until the first batch
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
