"""Approximate queries against exact answers on whole tables."""

import pytest
from pyspark.sql import functions as F

from costclock.operators import allocation, attendees
from costclock.plans import jobs
from costclock.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_attendees_within_five_percent(spark, sf):
    approx = jobs.approx_distinct_attendees(spark, sf)
    lines = jobs._live_lines(spark, sf)
    exact = (
        lines.select("employee_id", F.year("start").alias("year"), F.month("start").alias("month"),
                     F.explode(attendees.attendee_addresses(F.col("attendees"))).alias("a"))
        .groupBy("employee_id", "year", "month").agg(F.countDistinct("a").alias("exact"))
    )
    joined = approx.join(exact, ["employee_id", "year", "month"], "left").fillna(0, ["exact"]).collect()
    assert joined
    for r in joined:
        assert abs(r["approx_distinct_attendees"] - r["exact"]) <= 0.05 * r["exact"]


def test_live_lines_are_joined_without_a_shuffle(spark, data_root, monkeypatch):
    p = Pipeline(spark, f"{data_root}/sf0.001")
    p.stored()
    monkeypatch.setattr(p.wh, "write", lambda df, name: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = p.live_calendar_lines()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_attendees_are_trimmed_and_counted_once(spark):
    texts = ["\u3000A@x.org\t;a@X.org; b c@x.org\xa0;;", " ; ", None, "a@x.org"]
    lines = spark.createDataFrame([(1, t) for t in texts], "employee_id long, attendees string").withColumn("start", F.lit("2024-09-02 08:00:00").cast("timestamp_ntz"))
    assert [r.a for r in lines.select(attendees.attendee_addresses(F.col("attendees")).alias("a")).collect()] == [["a@x.org", "b c@x.org"], [], [], ["a@x.org"]]
    assert [tuple(r) for r in attendees.distinct_attendees(lines).collect()] == [(1, 2024, 9, 4, 2.0)]


def test_active_employees_within_five_percent(spark, sf):
    approx = jobs.approx_active_employees(spark, sf)
    from costclock.operators.summaries import unit_values
    from costclock.functions.timecalc import iso_week, iso_year

    vals = unit_values(jobs.daily_cost_report(spark, sf), Pipeline.of(spark, sf).unit_keys).where("minutes != 0")
    exact = vals.groupBy(iso_year(F.col("date")).alias("iso_year"), iso_week(F.col("date")).alias("iso_week"), "cost_unit").agg(
        F.countDistinct("employee_id").alias("exact")
    )
    rows = approx.join(exact, ["iso_year", "iso_week", "cost_unit"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["approx_employees"] is not None
        assert abs(r["approx_employees"] - r["exact"]) <= 0.05 * r["exact"]


def test_duration_quantiles_rank_error(spark, sf):
    p = Pipeline.of(spark, sf)
    approx = {(r["cost_unit"], r["year"], r["month"]): r for r in jobs.approx_event_duration_quantiles(spark, sf).collect()}
    occ = allocation.mapped_occurrences(p.stored().events.select("start", "end", "categories", "source"), p.unit_map)
    groups = occ.groupBy("cost_unit", F.year("start").alias("year"), F.month("start").alias("month")).agg(
        F.sort_array(F.collect_list("minutes")).alias("v")
    ).collect()
    assert groups
    for g in groups:
        values = g["v"]
        n = len(values)
        a = approx[(g["cost_unit"], g["year"], g["month"])]
        assert a["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = a[col]
            lo = values.index(x) + 1
            hi = n - values[::-1].index(x)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (g["cost_unit"], q, x)
