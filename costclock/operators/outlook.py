"""Forward-looking and anomaly views of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_MONTHS = 3
Z_LIMIT = 3.0


def forecast_booked_minutes(days: DataFrame) -> DataFrame:
    """Forecast each employee's booked minutes for the month after their latest stored month.

    The forecast is the mean booked minutes per work day over the latest
    ``HISTORY_MONTHS`` stored months, times the weekdays of the coming month.
    """
    monthly = days.groupBy("employee_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.when(F.col("day_category") == "on_work", F.col("booked_minutes"))).alias("booked"),
        F.count_if(F.col("day_category") == "on_work").alias("work_days"),
    )
    latest = monthly.groupBy("employee_id").agg(F.max("month").alias("latest"))
    recent = monthly.join(latest, "employee_id").where(
        F.col("month") > F.add_months(F.col("latest"), -HISTORY_MONTHS)
    )
    per_emp = recent.groupBy("employee_id", "latest").agg(
        F.count(F.lit(1)).alias("n_history_months"),
        F.coalesce(F.sum("booked"), F.lit(0)).alias("booked"),
        F.sum("work_days").alias("work_days"),
    )
    nxt = F.add_months(F.col("latest"), 1)
    weekdays = F.size(F.filter(F.sequence(nxt, F.last_day(nxt)), lambda d: F.dayofweek(d).between(2, 6)))
    per_day = F.when(F.col("work_days") > 0, F.col("booked") / F.col("work_days")).otherwise(F.lit(0.0))
    return per_emp.select(
        "employee_id",
        F.year(nxt).cast("int").alias("year"),
        F.month(nxt).cast("int").alias("month"),
        F.col("n_history_months").cast("long").alias("n_history_months"),
        F.round(per_day, 2).alias("avg_booked_per_work_day"),
        weekdays.cast("long").alias("expected_work_days"),
        F.round(per_day * weekdays).cast("long").alias("forecast_booked_minutes"),
    )


def detect_unusual_days(report: DataFrame) -> DataFrame:
    """Work days whose booked or event minutes lie far from the employee's usual values.

    Per-employee means and deviations come from one grouped aggregation
    (partial aggregation keeps a busy employee's group small) and meet the
    days again in a join.
    """
    work = report.where(F.col("day_category") == "on_work").select(
        "employee_id", "date", "booked_minutes", "event_minutes"
    )
    stats = work.groupBy("employee_id").agg(
        F.avg("booked_minutes").alias("b_mean"),
        F.stddev_pop("booked_minutes").alias("b_sd"),
        F.avg("event_minutes").alias("e_mean"),
        F.stddev_pop("event_minutes").alias("e_sd"),
        F.count(F.lit(1)).alias("n_work_days"),
    )
    bz = F.when(F.col("b_sd") > 0, (F.col("booked_minutes") - F.col("b_mean")) / F.col("b_sd"))
    ez = F.when(F.col("e_sd") > 0, (F.col("event_minutes") - F.col("e_mean")) / F.col("e_sd"))
    scored = work.join(stats, "employee_id").select(
        "employee_id", "date", "booked_minutes", "event_minutes", "n_work_days",
        F.round(bz, 3).alias("booked_z"), F.round(ez, 3).alias("event_z"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.abs("booked_z") > Z_LIMIT, F.lit("booked_minutes")),
        F.when(F.abs("event_z") > Z_LIMIT, F.lit("event_minutes")),
        F.when(F.col("event_minutes") > F.col("booked_minutes"), F.lit("overbooked")),
    )
    return scored.withColumn("reason", reason).where(F.col("reason") != "")
