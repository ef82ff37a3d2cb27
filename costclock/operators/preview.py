"""Preview of staged uploads before a decision.

For each accepted upload and feed: the row count and a small repeatable
random sample. The sample is a per-group top-3 by a seeded hash, which Spark
plans as a window group limit: each task keeps at most three rows per group
before the shuffle, so no upload's rows are ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costclock.operators.closing import PERIOD
from costclock.operators.ingest import punch_details

SAMPLE_SIZE = 3
REQUIRED_FEEDS = ("timesheet", "outlook")
# Full precision for upload times in the sampled JSON rows.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreNullFields": "false",
}


def feed_rows(days: DataFrame, events: DataFrame) -> DataFrame:
    """Staged rows of all feeds as (upload_id, employee_id, feed, id, row JSON without ids)."""
    ts = days.select(
        "upload_id",
        "employee_id",
        F.lit("timesheet").alias("feed"),
        "id",
        F.to_json(F.struct("uploaded_at", "date", "booked_minutes", "day_category"), JSON_OPTIONS).alias("row"),
    )
    ev = events.select(
        "upload_id",
        "employee_id",
        F.col("source").alias("feed"),
        "id",
        F.to_json(
            F.struct("start", "end", "categories", "source", "additional_metadata"), JSON_OPTIONS
        ).alias("row"),
    )
    return ts.unionByName(ev)


def sample_batches(rows: DataFrame, seed: int, size: int = SAMPLE_SIZE) -> DataFrame:
    """Per (upload, feed): row count and ``size`` rows picked by a seeded hash."""
    pick = F.xxhash64(F.lit(seed), F.col("id"))
    w = Window.partitionBy("upload_id", "feed").orderBy(pick, F.col("id"))
    top = (
        rows.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= size)
        .groupBy("upload_id", "feed")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "row"))).alias("picked"))
    )
    counts = rows.groupBy("upload_id", "employee_id", "feed").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(top, ["upload_id", "feed"]).select(
        "upload_id",
        "employee_id",
        "feed",
        "n_rows",
        F.transform("picked", lambda p: p["row"]).alias("sample"),
    )


def import_preview(status: DataFrame, days: DataFrame, events: DataFrame, seed: int) -> DataFrame:
    accepted = status.where(F.col("status") == "accepted").select("upload_id")
    rows = feed_rows(days, events).join(accepted, "upload_id", "left_semi")
    return sample_batches(rows, seed)


def preview_batch(staged_days: DataFrame, staged_events: DataFrame, upload_id: int, seed: int) -> DataFrame:
    """Preview of one staged batch; reads only that batch's rows.

    Raises when the batch lacks timesheet days or calendar events, which the
    preview refuses.
    """
    one = F.col("upload_id") == F.lit(upload_id)
    days, events = staged_days.where(one), staged_events.where(one)
    feeds = {r["feed"] for r in feed_rows(days, events).select("feed").distinct().collect()}
    missing = [f for f in REQUIRED_FEEDS if f not in feeds]
    if missing:
        raise ValueError(f"staged batch {upload_id} has no rows for: {', '.join(missing)}")
    return sample_batches(feed_rows(days, events), seed)


def check_batch_complete(status: DataFrame, days: DataFrame, events: DataFrame) -> DataFrame:
    """Accepted uploads lacking timesheet days or calendar events."""
    accepted = status.where(F.col("status") == "accepted").select("upload_id", "employee_id")
    present = days.select("upload_id", F.lit("timesheet").alias("feed")).unionByName(
        events.where(F.col("source") == "outlook").select("upload_id", F.lit("outlook").alias("feed"))
    ).distinct()
    wanted = accepted.select(
        "upload_id", "employee_id", F.explode(F.array(*[F.lit(f) for f in REQUIRED_FEEDS])).alias("feed")
    )
    return wanted.join(present, ["upload_id", "feed"], "left_anti").select(
        F.lit("incomplete_batch").alias("check"), "upload_id", "employee_id", "feed"
    )


def missing_feeds(days: DataFrame, events: DataFrame) -> list[str]:
    """Required feeds that have no rows in the batch."""
    has = {"timesheet": not days.isEmpty(), "outlook": not events.where(F.col("source") == "outlook").isEmpty()}
    return [feed for feed in REQUIRED_FEEDS if not has[feed]]


def all_rows(days: DataFrame, events: DataFrame) -> DataFrame:
    """Every row of one batch, feed by feed, with the number of rows of its feed."""
    rows = days.select(F.lit("timesheet").alias("feed"), "date", "booked_minutes", "day_category").unionByName(
        events.select(
            F.col("source").alias("feed"), F.to_date("start").alias("date"), "start", "end", "categories", "additional_metadata"
        ),
        allowMissingColumns=True,
    )
    counts = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(counts, "feed").select(
        "feed", "n_rows", "date", "booked_minutes", "day_category", "start", "end", "categories", "additional_metadata"
    )


def replaced_uploads(accepted: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(upload_id, employee_id, stored_id): whose rows the store held for the month when an upload arrived.

    That is the last commit decided before ``uploaded_at``. Arrivals and commits of a month
    stand in one order of time, so none is compared with every other.
    """
    arrivals = accepted.select(*PERIOD, F.col("uploaded_at").alias("at"), F.lit(False).alias("is_commit"), "upload_id")
    commits = outcomes.where(F.col("outcome") == "committed").select(*PERIOD, F.col("decided_at").alias("at"), F.lit(True).alias("is_commit"), "upload_id")
    # at the same instant an arrival comes first, since only earlier commits count
    so_far = Window.partitionBy(*PERIOD).orderBy("at", "is_commit", "upload_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored = F.last(F.when(F.col("is_commit"), F.col("upload_id")), ignorenulls=True).over(so_far)
    return arrivals.unionByName(commits).withColumn("stored_id", stored).where("not is_commit and stored_id is not null").select("upload_id", "employee_id", "stored_id")


def preview_replacement(replaced: DataFrame, days: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct rows of which a confirm would change the number of copies, for each row of ``replaced``.

    n_stored copies are in the store when the upload arrives, n_staged after its confirm.
    """
    columns = ["feed", "date", "booked_minutes", "day_category", "start", "end", "categories", "kapow_billed", "kapow_note"]
    rows = days.select("upload_id", F.lit("timesheet").alias("feed"), "date", "booked_minutes", "day_category").unionByName(
        events.withColumn("details", punch_details()).select(
            "upload_id", F.col("source").alias("feed"), F.to_date("start").alias("date"), "start", "end", "categories",
            F.col("details.kapow_billed").try_cast("long").alias("kapow_billed"), "details.kapow_note",
        ),
        allowMissingColumns=True,
    )
    # equal rows of an upload become one before they go to every upload that would replace them
    copies = rows.groupBy("upload_id", *columns).agg(F.count("*").alias("n")).withColumnRenamed("upload_id", "from_id")
    sides = F.inline(F.array(F.struct(F.col("stored_id").alias("from_id"), F.lit(True).alias("is_stored")), F.struct(F.col("upload_id").alias("from_id"), F.lit(False).alias("is_stored"))))
    count = lambda side: F.sum(F.when(side, F.col("n")).otherwise(0))
    return (
        copies.join(replaced.select("upload_id", "employee_id", sides), "from_id")
        .groupBy("upload_id", "employee_id", *columns)
        .agg(count(F.col("is_stored")).alias("n_stored"), count(~F.col("is_stored")).alias("n_staged"))
        .where("n_stored <> n_staged")
    )
