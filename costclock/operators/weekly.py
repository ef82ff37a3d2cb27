"""ISO-week presentation of the daily report.

Each employee's month of daily rows is transposed into weekly tables in long
form: one row per date and metric, metrics in display order. The transpose is
a per-row ``inline`` of literal metric descriptors, so it needs no shuffle;
only the week numbering looks at a whole (employee, month), a window of at
most 31 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costclock.functions.timecalc import floor_hours_text, iso_week, iso_year

DEFAULT_UNIT = "default_cost_unit"
OVERHEAD_UNIT = "overhead"
WEEKLY_COLUMNS = [
    "employee_id",
    "report_year",
    "report_month",
    "week_order",
    "iso_year",
    "iso_week",
    "week_title",
    "date",
    "metric_ordinal",
    "metric",
    "label",
    "highlighted",
    "value",
]


def metric_layout(units: list[tuple[str, str | None]]) -> list[tuple[str, str, bool]]:
    """(metric, label, highlighted) in display order.

    Order: day category, default unit including the remainder, the other
    units in configuration order, default unit, overhead, then booked, event
    and non-event minutes.
    """
    labels = {k: (lbl if lbl is not None else k) for k, lbl in units}
    default_label = labels.get(DEFAULT_UNIT, DEFAULT_UNIT)
    user_units = [k for k, _ in units if k not in (DEFAULT_UNIT, OVERHEAD_UNIT)]
    layout = [
        ("day_category", "day_category", False),
        (
            "default_cost_unit_inkl_non_event_minutes",
            f"{default_label} (incl. non-event minutes)",
            True,
        ),
    ]
    layout += [(k, labels[k], True) for k in user_units]
    layout += [
        (DEFAULT_UNIT, f"{default_label} (only event minutes)", False),
        (OVERHEAD_UNIT, labels.get(OVERHEAD_UNIT, OVERHEAD_UNIT), False),
        ("booked_minutes", "booked_minutes", False),
        ("event_minutes", "event_minutes", False),
        ("non_event_minutes", "non_event_minutes", False),
    ]
    return layout


def weekly_long(report: DataFrame, units: list[tuple[str, str | None]], hours: bool = False, decimal_mark: str = ",") -> DataFrame:
    """One row per report date and metric, with ISO week, title and label.

    With ``hours``, minute values become hours floored to two places with the
    given decimal mark, and labels say hours instead of minutes.
    """
    layout = metric_layout(units)
    base = report.select(
        "*",
        F.year("date").alias("report_year"),
        F.month("date").alias("report_month"),
        iso_year(F.col("date")).alias("iso_year"),
        iso_week(F.col("date")).alias("iso_week"),
    )
    w = Window.partitionBy("employee_id", "report_year", "report_month").orderBy("iso_year", "iso_week")
    base = base.withColumn("week_order", F.dense_rank().over(w).cast("int"))

    def value(metric: str):
        if metric == "day_category":
            return F.col("day_category")
        c = F.col(metric)
        return floor_hours_text(c, decimal_mark) if hours else c.cast("string")

    def label(text: str) -> str:
        return text.replace("minutes", "hours") if hours else text

    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("metric_ordinal"),
                F.lit(m).alias("metric"),
                F.lit(label(lbl)).alias("label"),
                F.lit(hl).alias("highlighted"),
                value(m).alias("value"),
            )
            for i, (m, lbl, hl) in enumerate(layout)
        ]
    )
    title = F.concat(
        F.lit("Calendar Week "),
        F.col("iso_week").cast("string"),
        F.when(F.col("iso_year") > F.col("report_year"), F.lit(" (following year)")).otherwise(F.lit("")),
    )
    return base.select(
        "employee_id",
        F.col("report_year").cast("int").alias("report_year"),
        F.col("report_month").cast("int").alias("report_month"),
        "week_order",
        "iso_year",
        "iso_week",
        title.alias("week_title"),
        "date",
        F.inline(cells),
    ).select(*WEEKLY_COLUMNS)


def weekly_nested(long: DataFrame) -> DataFrame:
    """One row per employee, month, week and metric with the week's dates and values."""
    keys = [
        "employee_id",
        "report_year",
        "report_month",
        "iso_year",
        "iso_week",
        "metric",
        "week_order",
        "week_title",
        "metric_ordinal",
        "label",
        "highlighted",
    ]
    cells = F.sort_array(F.collect_list(F.struct("date", "value")))
    return (
        long.groupBy(*keys)
        .agg(cells.alias("cells"))
        .select(
            "employee_id",
            "report_year",
            "report_month",
            "week_order",
            "iso_year",
            "iso_week",
            "week_title",
            "metric_ordinal",
            "metric",
            "label",
            "highlighted",
            F.transform("cells", lambda c: c["date"]).alias("dates"),
            F.transform("cells", lambda c: c["value"]).alias("values"),
        )
    )
