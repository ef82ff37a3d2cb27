"""Store integrity checks: unique ids, one day per employee and date, no nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULLABLE = {"additional_metadata"}


def _duplicates(df: DataFrame, store: str, problem: str, key: list[str], detail) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(store).alias("store"), F.lit(problem).alias("problem"), detail.alias("detail"), "n_rows")
    )


def _nulls(df: DataFrame, store: str) -> DataFrame:
    cols = [c for c in df.columns if c not in NULLABLE]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("detail"), F.col(c).alias("n_rows")) for c in cols]))
    )
    return stacked.where(F.col("n_rows") > 0).select(
        F.lit(store).alias("store"), F.lit("null_column").alias("problem"), "detail", "n_rows"
    )


def check_keys(days: DataFrame, events: DataFrame) -> DataFrame:
    parts = [
        _duplicates(days, "days", "duplicate_id", ["id"], F.col("id")),
        _duplicates(
            days,
            "days",
            "duplicate_day",
            ["employee_id", "date"],
            F.concat_ws(":", F.col("employee_id").cast("string"), F.col("date").cast("string")),
        ),
        _nulls(days, "days"),
        _duplicates(events, "events", "duplicate_id", ["id"], F.col("id")),
        _nulls(events, "events"),
    ]
    return reduce(DataFrame.unionByName, parts)
