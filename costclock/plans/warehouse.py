"""Tables written by the jobs.

All tables live under one root folder in the cluster's shared checkpoint
location (``spark.checkpoint.dir``), so they survive the loss of any
executor and cut the lineage of the plans that read them. A table is replaced by
writing a new version beside it and reading that one from then on.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; costclock needs a shared folder")
    return root.rstrip("/")


def tables_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Changes when a table of the folder, or one of ``tables``, gains, loses or replaces a file."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for entry in files.listStatus(folder):
        name = entry.getPath().getName()
        if not tables or name.removesuffix(".parquet") in tables:
            size = files.getContentSummary(entry.getPath())
            found.append((name, entry.getModificationTime(), size.getLength(), size.getFileCount()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def arranged(df: DataFrame, partition_by: list[str] | None, sort_within: list[str] | None) -> DataFrame:
    """Rows laid out for a write: few files per partition, of which adaptive execution splits a skewed one."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*(partition_by or []), *sort_within) if sort_within else df


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, tuple[str, StructType]] = {}

    @classmethod
    def for_streams(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The tables and progress of the streams over an input folder, which later applications continue."""
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/costclock/streams/{digest}")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, version: str = "") -> "Warehouse":
        """A warehouse private to this application, input folder and version of its content."""
        digest = hashlib.sha1((data_dir.rstrip("/") + version).encode()).hexdigest()[:12]
        app = spark.sparkContext.applicationId
        return cls(spark, f"{shared_root(spark)}/costclock/{app}/{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The latest complete version of a table that this instance wrote."""
        version, schema = self._versions[name]
        return self.spark.read.schema(schema).parquet(self.path(version))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of a table and return it read back.

        Earlier versions stay as they are, so ``df`` may read the table it replaces,
        and a write that fails leaves the table unchanged.
        """
        version = f"{name}/{uuid.uuid4().hex}"
        writer = arranged(df, partition_by, sort_within).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        self._versions[name] = version, df.schema
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str], rebalance: bool = True) -> None:
        """Overwrite only the partitions ``df`` has rows for.

        Without ``rebalance`` each task writes its own rows, which spares a shuffle but
        makes a file for every task and partition.
        """
        (
            (df.hint("rebalance", *partition_by) if rebalance else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )
