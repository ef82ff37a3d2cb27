"""What changes when data is corrected or another mapping is put in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costclock.functions.timecalc import duration_minutes
from costclock.operators.mapping import cost_unit_map

MONTH = ["employee_id", "year", "month"]


def changed_months(live_then: DataFrame, live_now: DataFrame) -> DataFrame:
    """(employee_id, period_year, period_month, then_id, now_id) where another upload is live by now.

    then_id is null where none was.
    """
    scope = ["employee_id", "period_year", "period_month"]
    then, now = live_then.select(*scope, F.col("upload_id").alias("then_id")), live_now.select(*scope, F.col("upload_id").alias("now_id"))
    return now.join(then, scope, "left").where(~F.col("then_id").eqNullSafe(F.col("now_id")))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report days of ``after`` that ``before`` lacks ('added') or that differ there ('changed')."""
    keys = ["employee_id", "date"]
    values = [f"`{c}`" for c in after.columns if c not in keys]
    return (
        after.join(before.select(*keys, F.struct(*values).alias("_before")), keys, "left")
        .where(~F.col("_before").eqNullSafe(F.struct(*values)))
        .select(*keys, F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change"), *values)
    )


def restated_totals(then: DataFrame, now: DataFrame, corrected: DataFrame) -> DataFrame:
    """Cost-unit totals that differ between two states of the corrected months.

    ``then`` and ``now`` hold (employee_id, year, month, cost_unit, minutes).
    """
    keys = [*MONTH, "cost_unit"]
    both = then.select(*keys, F.col("minutes").alias("minutes_then"), F.lit(0).cast("long").alias("minutes_now")).unionByName(
        now.select(*keys, F.lit(0).cast("long").alias("minutes_then"), F.col("minutes").alias("minutes_now"))
    )
    totals = both.groupBy(*keys).agg(F.sum("minutes_then").alias("minutes_then"), F.sum("minutes_now").alias("minutes_now"))
    live = corrected.select("employee_id", F.col("period_year").alias("year"), F.col("period_month").alias("month"), F.col("now_id").alias("upload_id"))
    return (
        totals.where("minutes_then <> minutes_now")
        .join(live, MONTH)
        .select(*keys, "minutes_then", "minutes_now", (F.col("minutes_now") - F.col("minutes_then")).alias("difference"), "upload_id")
    )


def mapping_impact(events: DataFrame, unit_configs: DataFrame, in_force: int) -> DataFrame:
    """Mapped minutes per month and unit that differ between each configuration and the one in force.

    Events are summed per month, feed and category once; only these sums meet the
    configurations, whatever their number.
    """
    sums = (
        events.select("source", F.year("start").alias("year"), F.month("start").alias("month"), duration_minutes().alias("minutes"), F.explode("categories").alias("category"))
        .groupBy("source", "category", "year", "month")
        .agg(F.sum("minutes").alias("minutes"))
    )
    listed = cost_unit_map(unit_configs).select("config_id", "cost_unit", "source", "category")
    others = [r.config_id for r in unit_configs.select("config_id").distinct().collect() if r.config_id != in_force]
    # what is in force stands beside every other configuration, which may list nothing
    current = listed.where(F.col("config_id") == in_force).withColumn("config_id", F.explode(F.lit(others).cast("array<bigint>")))
    compared = listed.where(F.col("config_id") != in_force).withColumn("proposed", F.lit(True)).unionByName(current.withColumn("proposed", F.lit(False)))
    total = lambda flag: F.coalesce(F.sum(F.when(flag, F.col("minutes"))), F.lit(0)).cast("long")
    return (
        sums.join(compared, ["source", "category"])
        .groupBy("config_id", "year", "month", "cost_unit")
        .agg(total(~F.col("proposed")).alias("minutes_in_force"), total(F.col("proposed")).alias("minutes_proposed"))
        .where("minutes_in_force <> minutes_proposed")
        .withColumn("difference", F.col("minutes_proposed") - F.col("minutes_in_force"))
    )
