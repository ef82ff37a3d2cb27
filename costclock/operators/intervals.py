"""Interval analysis of stored events: overlaps, busy time, punch matching.

Events of an employee that share start and end are one interval with a count, so
the number of intervals is bounded by distinct times, however many events a shared
calendar holds. An interval lies in the buckets of a width that fits its length, at
most a few dozen whatever its end date; another one overlaps it if it starts inside,
which is looked up in the bucket of that start. Busy time is computed per
(employee, date) with a sorted window (gaps and islands), never by pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costclock.functions.timecalc import epoch_seconds

#: Bucket widths in seconds, from an hour on; an interval takes the first that is at least a 32nd of its length.
WIDTHS = [3600 * 32**k for k in range(6)]


def _positive(events: DataFrame) -> DataFrame:
    """Events that end after they start, with both times in seconds as ``s`` and ``e``."""
    return events.where(F.col("end") > F.col("start")).withColumns({"s": epoch_seconds(F.col("start")), "e": epoch_seconds(F.col("end"))})


def _covering(intervals: DataFrame) -> DataFrame:
    """``intervals`` (s, e) once for each bucket (width, bucket) that they cover."""
    width = F.coalesce(*[F.when(F.col("e") - F.col("s") <= 32 * w, F.lit(w)) for w in WIDTHS], F.lit(WIDTHS[-1])).cast("long")
    number = lambda t: F.floor(t / F.col("width")).cast("long")
    return intervals.withColumn("width", width).withColumn("bucket", F.explode(F.sequence(number(F.col("s")), number(F.col("e") - 1))))


def _starting(intervals: DataFrame) -> DataFrame:
    """``intervals`` (s, e) with the bucket of their start in every width."""
    return intervals.withColumn("width", F.explode(F.array(*[F.lit(w).cast("long") for w in WIDTHS]))).withColumn(
        "bucket", F.floor(F.col("s") / F.col("width")).cast("long")
    )


def _named(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in columns})


def event_overlaps(events: DataFrame) -> DataFrame:
    """Per employee and date of the earlier start: overlapping pairs and shared seconds."""
    same = _positive(events).groupBy("employee_id", "s", "e").agg(F.count("*").alias("n"))
    day = lambda s: F.date_from_unix_date(F.floor(s / 86400).cast("int")).alias("date")
    equal = same.where("n > 1").select(
        "employee_id", day(F.col("s")), F.expr("n * (n - 1) div 2").alias("pairs"), (F.col("e") - F.col("s")).alias("shared")
    )
    first, later = _named(_covering(same), "a_", "s", "e", "n"), _named(_starting(same), "b_", "s", "e", "n")
    starts_later = (F.col("b_s") > F.col("a_s")) | ((F.col("b_s") == F.col("a_s")) & (F.col("b_e") > F.col("a_e")))
    different = first.join(later, ["employee_id", "width", "bucket"]).where(starts_later & (F.col("b_s") < F.col("a_e"))).select(
        "employee_id", day(F.col("a_s")), (F.col("a_n") * F.col("b_n")).alias("pairs"), (F.least("a_e", "b_e") - F.col("b_s")).alias("shared")
    )
    return equal.unionByName(different).groupBy("employee_id", "date").agg(
        F.sum("pairs").cast("long").alias("n_pairs"), F.sum(F.col("pairs") * F.col("shared")).cast("long").alias("overlap_seconds")
    )


def busy_seconds_per_day(events: DataFrame) -> DataFrame:
    """Per employee and date: union of event time within the day, beside the plain sum.

    Events that start in the same second of a day are one row before the window, which
    thus sorts at most 86,400 rows for an employee's day.
    """
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    per_day = _positive(events).select("employee_id", "s", "e", F.explode(F.sequence(F.to_date("start"), last_day)).alias("date"))
    midnight = F.unix_date("date").cast("long") * 86400
    starts = (
        per_day.select("employee_id", "date", F.greatest("s", midnight).alias("s"), F.least("e", midnight + 86400).alias("e"))
        .groupBy("employee_id", "date", "s")
        .agg(F.max("e").alias("e"), F.sum(F.col("e") - F.col("s")).alias("total"))
    )
    before = Window.partitionBy("employee_id", "date").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    # what an event adds to the time covered by those that start earlier
    added = F.greatest(F.col("e") - F.greatest("s", F.coalesce("reach", "s")), F.lit(0))
    return (
        starts.withColumn("reach", F.max("e").over(before))
        .groupBy("employee_id", "date")
        .agg(F.sum(added).cast("long").alias("busy_seconds"), F.sum("total").cast("long").alias("event_seconds"))
        .where(F.col("busy_seconds") > 0)
    )


def match_punch_to_calendar(events: DataFrame) -> DataFrame:
    """Each stored punch session with the calendar event overlapping it most."""
    ev, times = _positive(events), ["employee_id", "s", "e"]
    sessions = ev.where(F.col("source") == "kapow")
    distinct = sessions.select(*times).distinct().withColumns({"k_s": F.col("s"), "k_e": F.col("e")})
    # of calendar events at the same time, the first by categories is the match
    label = F.struct(F.array_join("categories", ";").alias("text"), F.col("categories").alias("list"))
    calendar = ev.where(F.col("source") == "outlook").groupBy(*times).agg(F.min(label).alias("label")).withColumns({"o_s": F.col("s"), "o_e": F.col("e")})
    keys, own, other = ["employee_id", "width", "bucket"], ["k_s", "k_e"], ["o_s", "o_e", "label"]
    join = lambda left, right: left.select(*keys, *(c for c in left.columns if c in own + other)).join(
        right.select(*keys, *(c for c in right.columns if c in own + other)), keys
    )
    pairs = (
        join(_covering(distinct), _starting(calendar)).where("o_s >= k_s and o_s < k_e").select("employee_id", *own, *other)
        .unionByName(join(_covering(calendar), _starting(distinct)).where("k_s > o_s and k_s < o_e").select("employee_id", *own, *other))
    )
    shared = F.least("k_e", "o_e") - F.greatest("k_s", "o_s")
    best = pairs.groupBy("employee_id", *own).agg(F.min(F.struct((-shared).alias("negative"), "o_s", "o_e", "label")).alias("m"))
    at = lambda seconds: F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return sessions.join(best.withColumnsRenamed({"k_s": "s", "k_e": "e"}), times, "left").select(
        "employee_id",
        "upload_id",
        "start",
        "end",
        F.col("categories")[0].alias("project"),
        at(F.col("m.o_s")).alias("matched_start"),
        at(F.col("m.o_e")).alias("matched_end"),
        F.col("m.label.list").alias("matched_categories"),
        F.coalesce(-F.col("m.negative"), F.lit(0)).cast("long").alias("overlap_seconds"),
    )
