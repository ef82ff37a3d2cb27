"""Small helpers that the operators share: columns computed from texts, and intermediate tables."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..plans.warehouse import shared_root
from .words import chunks


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[pa.Array], list], text: str = "text"
) -> DataFrame:
    """`docs` with further columns that `compute` makes from the texts, a few megabytes at a time.

    `schema` names the new columns. A column of `docs` that has the name of a new one
    is replaced by it.
    """
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    result = StructType([*kept, *new])
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            made = [pa.array(x, f.type) if not isinstance(x, pa.Array) else x.cast(f.type) for x, f in zip(compute(part.column(text)), arrow)]
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *made], names=[f.name for f in result])

    return docs.mapInArrow(run, result)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


class Scratch:
    """A new folder of Parquet tables in the cluster's shared checkpoint location.

    Results that read these tables are lazy, so the folder stays until the
    application ends, but for tables given back earlier with `drop`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        atexit.register(self._clean)

    def _clean(self) -> None:
        if self._spark.sparkContext._jsc is not None:
            _delete(self._spark, self.path)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a table once and returns it read back, which also cuts its lineage."""
        df.write.parquet(f"{self.path}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Deletes a table that this object wrote and nothing reads any more."""
        _delete(self._spark, f"{self.path}/{name}")
