"""Allocation of booked time to cost units: the daily report and its gates.

For each stored day, mapped event minutes are summed per cost unit on the
event's start date, and the unexplained rest of the booked time goes to the
default unit. Plan shape: the events' category occurrences meet the
(broadcast, configuration-sized) mapping without a shuffle, are pivoted to
one column per unit in a single aggregation keyed by (employee, date) with
map-side partial aggregation, and joined to the days on the same key, so the
join reuses the aggregation's partitioning. The days and
events are read from month partitions, and the date range prunes them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costclock.functions.timecalc import duration_minutes

DEFAULT_UNIT = "default_cost_unit"
REPORT_TAIL = [
    "event_minutes",
    "event_minutes_exceed_booked_minutes",
    "non_event_minutes",
    "default_cost_unit_inkl_non_event_minutes",
]


def in_range(date_col: Column, month_col: str | None, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date range, plus the month-partition predicate that prunes files; null is no range."""
    if start is None or end is None:
        return F.lit(True)
    cond = date_col.between(F.lit(start), F.lit(end))
    if month_col is not None:
        cond = cond & F.col(month_col).between(
            F.lit(start.replace(day=1)), F.lit(end.replace(day=1))
        )
    return cond


def mapped_occurrences(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per event category occurrence that a unit maps, with the event's minutes.

    A category listed for two units counts for both; a category repeated in
    an event counts each time.
    """
    occ = events.select(
        "*",
        duration_minutes().alias("minutes"),
        F.to_date("start").alias("date"),
        F.explode("categories").alias("category"),
    )
    return occ.join(mapping, ["source", "category"])


def pivot_unit_minutes(occ: DataFrame, unit_keys: list[str], slots: list[str]) -> DataFrame:
    """One row per (employee, date): each unit's minutes in its own column.

    A single aggregation keyed by (employee, date) with map-side partial
    aggregation: per unit a sum and a presence flag. A unit's value is its
    sum, 0 when it has no mapped occurrence, and 0 when the sum is negative
    while another unit has occurrences that day (the result of a
    ``MAX(CASE WHEN unit = u THEN sum ELSE 0 END)`` pivot).
    """
    agg = occ.groupBy("employee_id", "date").agg(
        *[F.sum(F.when(F.col("cost_unit") == F.lit(k), F.col("minutes"))).alias(f"{s}_sum") for k, s in zip(unit_keys, slots)],
        *[F.max(F.col("cost_unit") == F.lit(k)).alias(f"{s}_has") for k, s in zip(unit_keys, slots)],
    )
    zero = F.lit(0).cast("long")

    def present(s: str) -> Column:
        return F.when(F.coalesce(F.col(f"{s}_has"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))

    n_units = reduce(add, [present(s) for s in slots])
    cols = []
    for s in slots:
        total = F.col(f"{s}_sum").cast("long")
        others = (n_units - present(s)) > 0
        cols.append(
            F.when(total.isNull(), zero).when((total < 0) & others, zero).otherwise(total).alias(s)
        )
    return agg.select("employee_id", "date", *cols)


def daily_cost_report(
    days: DataFrame,
    events: DataFrame,
    mapping: DataFrame,
    unit_keys: list[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
    month_col: str | None = "month",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per stored day in range, booked time split across cost units.

    A unit column holds the day's mapped minutes for that unit; as in a
    ``MAX(CASE ... ELSE 0)`` pivot, a negative sum shows as 0 when another
    unit also has mapped events that day. Days that are not work days
    report 0 throughout. Columns of ``days`` named in ``keep`` follow at the end.
    """
    ev = events.where(in_range(F.to_date("start"), month_col, start, end))
    slots = [f"_u{i}" for i in range(len(unit_keys))]
    pivot = pivot_unit_minutes(
        mapped_occurrences(ev.select("employee_id", "start", "end", "categories", "source"), mapping),
        unit_keys,
        slots,
    )
    d = days.where(in_range(F.col("date"), month_col, start, end)).select(
        "employee_id", "date", "day_category", "booked_minutes", *keep
    )
    on_work = F.col("day_category") == F.lit("on_work")
    zero = F.lit(0).cast("long")
    joined = d.join(pivot, ["employee_id", "date"], "left").select(
        "employee_id",
        "date",
        "day_category",
        F.when(on_work, F.col("booked_minutes")).otherwise(zero).alias("booked_minutes"),
        *[F.when(on_work, F.coalesce(F.col(s), zero)).otherwise(zero).alias(s) for s in slots],
        *keep,
    )
    event_minutes = reduce(add, [F.col(s) for s in slots]) if slots else zero
    default_slot = slots[unit_keys.index(DEFAULT_UNIT)]
    out = joined.withColumn("event_minutes", event_minutes).withColumns(
        {
            "event_minutes_exceed_booked_minutes": F.col("event_minutes") > F.col("booked_minutes"),
            "non_event_minutes": F.col("booked_minutes") - F.col("event_minutes"),
        }
    ).withColumn(
        "default_cost_unit_inkl_non_event_minutes",
        F.col(default_slot) + F.col("non_event_minutes"),
    )
    return out.select(
        "employee_id",
        "date",
        "day_category",
        "booked_minutes",
        *[F.col(s).alias(k) for k, s in zip(unit_keys, slots)],
        *REPORT_TAIL,
        *keep,
    )


def check_overbooked_days(report: DataFrame) -> DataFrame:
    """Report days whose mapped event minutes strictly exceed booked minutes."""
    return report.where(F.col("event_minutes_exceed_booked_minutes"))


def mapped_occurrence_array(mapped: dict[str, list[str]]) -> Column:
    """Per event, its category occurrences that the mapping lists for its feed.

    The mapping is configuration data, so it is inlined as literal arrays and
    the check needs no join and no shuffle.
    """
    listed = None
    for source, cats in mapped.items():
        arr = F.array(*[F.lit(c) for c in cats]) if cats else F.array().cast("array<string>")
        listed = (F.when if listed is None else listed.when)(F.col("source") == F.lit(source), arr)
    listed = listed.otherwise(F.array().cast("array<string>"))
    return F.filter("categories", lambda c: F.coalesce(F.array_contains(listed, c), F.lit(False)))


def check_ambiguous_events(events: DataFrame, mapped: dict[str, list[str]]) -> DataFrame:
    """Stored events with more than one mapped category occurrence."""
    occ = mapped_occurrence_array(mapped)
    return (
        events.select(
            "employee_id", "upload_id", "start", "end", "categories", "source", occ.alias("occ")
        )
        .where(F.size("occ") > 1)
        .select(
            "employee_id",
            "upload_id",
            "start",
            "end",
            "categories",
            "source",
            F.size("occ").cast("long").alias("n_mapped_categories"),
            F.array_join("occ", " | ").alias("invalid_category_combination"),
        )
    )


def blocked_employees(ambiguous: DataFrame, overbooked: DataFrame) -> DataFrame:
    return ambiguous.select("employee_id").unionByName(overbooked.select("employee_id")).distinct()


def gated_report(report: DataFrame, blocked: DataFrame) -> DataFrame:
    """The report without any row of an employee who is blocked."""
    return report.join(blocked, "employee_id", "left_anti")
