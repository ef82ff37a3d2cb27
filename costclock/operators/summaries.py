"""Summaries of the store and the daily report for the people who run it.

All are grouped aggregations with map-side partial aggregation; distinct
counts are computed in two levels (group by the counted key first), so no
exact distinct set is ever held for a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costclock.functions import parsing as P
from costclock.functions.timecalc import duration_minutes, iso_week, iso_year
from costclock.operators.allocation import mapped_occurrence_array, mapped_occurrences
from costclock.sources.raw import TIMESHEET_TEXT

DEFAULT_UNIT = "default_cost_unit"
DAY_CATEGORIES = ["on_work", "off_work", "overtime_leave", "vacation", "sick_leave"]


def _ym(ts_or_date: str):
    return [F.year(ts_or_date).cast("int").alias("year"), F.month(ts_or_date).cast("int").alias("month")]


def top_event_employees(events: DataFrame, k: int = 10) -> DataFrame:
    """Per month of start, the ``k`` employees with the most stored events."""
    counts = events.groupBy(*_ym("start"), "employee_id").agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.partitionBy("year", "month").orderBy(F.col("n_events").desc(), F.col("employee_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "employee_id", "n_events")
    )


def sick_override_days(days: DataFrame, timesheet_lines: DataFrame) -> DataFrame:
    """Stored days the comment rule turned into sick leave, with the original code."""
    marked = timesheet_lines.where(
        F.col("comment").contains(P.SICK_COMMENT)
        & ~F.coalesce(F.lower("day_category") == F.lit("kr"), F.lit(False))
        & ~P.is_blank(*TIMESHEET_TEXT)
    ).select(
        "upload_id",
        P.dmy_date(F.col("date")).alias("date"),
        F.col("day_category").alias("original_code"),
        "comment",
    )
    return days.join(marked, ["upload_id", "date"]).select(
        "employee_id", "date", "upload_id", "original_code", "comment", "booked_minutes"
    )


def unit_minutes_by_source(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month, unit and feed: mapped minutes, category occurrences and events.

    The mapping is configuration data and stands in the query, so each event's units are
    counted within its row and only sums are shuffled.
    """
    units: dict[tuple[str, str], list[str]] = {}
    for row in mapping.select("source", "category", "cost_unit").collect():
        units.setdefault((row.source, row.category), []).append(row.cost_unit)
    nothing = F.array().cast("array<string>")
    listed = [x for (source, category), found in units.items() for x in (F.lit(f"{source}:{category}"), F.array(*map(F.lit, found)))]
    of = lambda category: F.coalesce(F.try_element_at(F.create_map(*listed), F.concat("source", F.lit(":"), category)), nothing) if listed else nothing
    carried = F.flatten(F.transform("categories", of))
    count = lambda unit: F.struct(unit.alias("cost_unit"), F.size(F.filter("units", lambda u: u == unit)).alias("n"))
    per_event = events.select(*_ym("start"), "source", duration_minutes().alias("minutes"), carried.alias("units")).select(
        "year", "month", "source", "minutes", F.inline(F.transform(F.array_distinct("units"), count))
    )
    return per_event.groupBy("year", "month", "cost_unit", "source").agg(
        F.sum(F.col("minutes") * F.col("n")).cast("long").alias("minutes"),
        F.sum("n").cast("long").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_events"),
    )


def approx_event_duration_quantiles(events: DataFrame, mapping: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of mapped event minutes per unit and month.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    10,000 its rank error is at most n/10,000.
    """
    occ = mapped_occurrences(events.select("start", "end", "categories", "source"), mapping)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return occ.groupBy("cost_unit", *_ym("start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "cost_unit",
        "year",
        "month",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def unit_values(report: DataFrame, unit_keys: list[str]) -> DataFrame:
    """Report rows unpivoted to (employee_id, date, cost_unit, minutes, booked_minutes).

    The default unit's value includes the non-event remainder, so a day's
    unit values add up to its booked minutes.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(u).alias("cost_unit"),
                F.col("default_cost_unit_inkl_non_event_minutes" if u == DEFAULT_UNIT else u).alias("minutes"),
            )
            for u in unit_keys
        ]
    )
    return report.select("employee_id", "date", "booked_minutes", F.inline(cells))


def monthly_cost_unit_totals(report: DataFrame, unit_keys: list[str]) -> DataFrame:
    vals = unit_values(report, unit_keys)
    return (
        vals.groupBy("employee_id", *_ym("date"), "cost_unit")
        .agg(F.sum("minutes").cast("long").alias("minutes"), F.sum("booked_minutes").cast("long").alias("booked_minutes"))
        .select(
            "employee_id",
            "year",
            "month",
            "cost_unit",
            "minutes",
            "booked_minutes",
            F.when(F.col("booked_minutes") != 0, F.col("minutes") / F.col("booked_minutes")).alias("share"),
        )
    )


def workforce_cost_unit_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("year", "month", "cost_unit").agg(
        F.sum("minutes").cast("long").alias("minutes"),
        F.count_if(F.col("minutes") != 0).alias("n_employees"),
        F.count(F.lit(1)).alias("n_reporting"),
    )


def approx_active_employees(report: DataFrame, unit_keys: list[str], rsd: float = 0.01) -> DataFrame:
    vals = unit_values(report, unit_keys).where(F.col("minutes") != 0)
    return (
        vals.groupBy(
            iso_year(F.col("date")).alias("iso_year"), iso_week(F.col("date")).alias("iso_week"), "cost_unit"
        )
        .agg(F.approx_count_distinct("employee_id", rsd).cast("double").alias("approx_employees"))
        .where(F.col("approx_employees") > 0)
    )


def weekly_booked_totals(report: DataFrame) -> DataFrame:
    return report.groupBy(
        "employee_id", iso_year(F.col("date")).alias("iso_year"), iso_week(F.col("date")).alias("iso_week")
    ).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("day_category") == "on_work").alias("n_work_days"),
        F.sum("booked_minutes").cast("long").alias("booked_minutes"),
        F.sum("event_minutes").cast("long").alias("event_minutes"),
        F.sum("non_event_minutes").cast("long").alias("non_event_minutes"),
    )


def overbooked_summary(overbooked: DataFrame) -> DataFrame:
    excess = F.col("event_minutes") - F.col("booked_minutes")
    return overbooked.groupBy("employee_id", *_ym("date")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(excess).cast("long").alias("excess_minutes"),
        F.max(excess).cast("long").alias("max_excess_minutes"),
        F.min("date").alias("first_date"),
    )


def day_category_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("employee_id", *_ym("date")).agg(
        F.count(F.lit(1)).alias("n_days"),
        *[F.count_if(F.col("day_category") == c).alias(c) for c in DAY_CATEGORIES],
        F.coalesce(
            F.sum(F.when(F.col("day_category") == "on_work", F.col("booked_minutes"))), F.lit(0)
        ).cast("long").alias("booked_minutes"),
    )


def events_on_non_work_days(days: DataFrame, events: DataFrame) -> DataFrame:
    """Stored non-work days that still have events, with those events' minutes."""
    per_day = events.groupBy("employee_id", F.to_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(duration_minutes()).cast("long").alias("event_minutes")
    )
    return (
        days.where(F.col("day_category") != "on_work")
        .select("employee_id", "date", "day_category", "booked_minutes")
        .join(per_day, ["employee_id", "date"])
        .select("employee_id", "date", "day_category", "booked_minutes", "n_events", "event_minutes")
    )


def negative_duration_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("end") < F.col("start")).select(
        "employee_id", "upload_id", "start", "end", "categories", "source", duration_minutes().alias("minutes")
    )


def billed_punch_minutes(events: DataFrame) -> DataFrame:
    kapow = events.where(F.col("source") == "kapow")
    billed = F.get_json_object("additional_metadata", "$.kapow_billed").try_cast("int") == F.lit(1)
    minutes = duration_minutes()
    return kapow.groupBy("employee_id", *_ym("start"), F.col("categories")[0].alias("project")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.coalesce(F.sum(F.when(billed, minutes)), F.lit(0)).cast("long").alias("billed_minutes"),
        F.coalesce(F.sum(F.when(~F.coalesce(billed, F.lit(False)), minutes)), F.lit(0))
        .cast("long")
        .alias("unbilled_minutes"),
    )


def unmapped_categories(events: DataFrame, mapped: dict[str, list[str]]) -> DataFrame:
    """Categories no unit maps for their feed, with the events that carry them."""
    occ = mapped_occurrence_array(mapped)
    per_event = events.select(
        "source",
        duration_minutes().alias("minutes"),
        (F.size(occ) == 0).alias("only_unmapped"),
        F.explode(F.array_distinct(F.array_except("categories", occ))).alias("category"),
    )
    # array_except drops mapped values; a category is unmapped when it is not in the feed's list
    return per_event.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("minutes").cast("long").alias("minutes"),
        F.count_if("only_unmapped").alias("n_only_unmapped"),
    )


def _fold(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def category_variants(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Stored categories that differ from a mapped one only by case or outer spaces."""
    occ = (
        events.select("source", F.explode("categories").alias("category"))
        .groupBy("source", "category")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    mapped = mapping.select(
        "source", F.col("category").alias("mapped_category"), "cost_unit", _fold(F.col("category")).alias("folded")
    ).distinct()
    return (
        occ.withColumn("folded", _fold(F.col("category")))
        .join(mapped, ["source", "folded"])
        .where(F.col("category") != F.col("mapped_category"))
        .select("source", "category", "mapped_category", "cost_unit", "n_occurrences")
    )
