"""JSON export of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write one JSON object per row, nulls written as null, replacing an earlier export.

    Returns the written records read back with the same schema.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )
    return spark.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(path)
