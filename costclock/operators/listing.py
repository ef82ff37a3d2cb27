"""Paging through the store.

Pages are top-k sorts (``TakeOrderedAndProject`` with an offset): each task
keeps only ``offset + limit`` rows, so no full sort or single-partition
window runs over the table. Positions are numbered on the page itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _page(df: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    page = df.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("long"))


def _order(columns: list[Column], seed: int | None) -> list[Column]:
    """The given order, or with a seed a random one that the same seed repeats."""
    return columns if seed is None else [F.xxhash64(F.lit(seed), F.col("id")), F.col("id")]


def list_days(days: DataFrame, on_work: bool = False, offset: int = 0, limit: int = 10, seed: int | None = None, ids_only: bool = False) -> DataFrame:
    """Stored days in (date, employee) or random order, optionally work days or ids only."""
    if on_work:
        days = days.where(F.col("day_category") == "on_work")
    order = _order([F.col("date"), F.col("employee_id")], seed)
    page = _page(days.select("employee_id", "date", "booked_minutes", "day_category", "id"), order, offset, limit)
    return page.select("position", "id") if ids_only else page.select("position", "employee_id", "date", "booked_minutes", "day_category")


EVENT_PAGE_COLUMNS = [
    "employee_id",
    "upload_id",
    "start",
    "end",
    "categories",
    "source",
    "additional_metadata",
]


def list_events(
    events: DataFrame, source: str | None = None, offset: int = 0, limit: int = 10, seed: int | None = None, ids_only: bool = False
) -> DataFrame:
    """Stored events in start or random order, optionally of one feed or ids only."""
    if source is not None:
        events = events.where(F.col("source") == source)
    ev = events.select(*EVENT_PAGE_COLUMNS, "id", F.array_join("categories", ";").alias("_cats"))
    order = [
        F.col("start"),
        F.col("employee_id"),
        F.col("end"),
        F.col("upload_id"),
        F.col("_cats"),
        F.col("additional_metadata").asc_nulls_first(),
    ]
    page = _page(ev, _order(order, seed), offset, limit)
    return page.select("position", "id") if ids_only else page.select("position", *EVENT_PAGE_COLUMNS)


def random_page(events: DataFrame, seed: int = 7, n: int = 10) -> DataFrame:
    """A repeatable uniform random page of distinct stored events.

    Each row's rank is a seeded hash of its id, so the same seed and store
    give the same rows in the same order. Store ids are unique (see
    ``quality.check_keys``), so rows are distinct without a shuffle.
    """
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return (
        events.select(*EVENT_PAGE_COLUMNS, "id")
        .orderBy(key, F.col("id"))
        .limit(n)
    )
