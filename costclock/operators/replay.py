"""Replay of preview decisions.

Decisions apply in ``decided_at`` order (ties: upload, then discard before
confirm). Two facts make the replay a pair of aggregations instead of a
sequential loop:

* An upload's fate depends only on its own decisions: the first *effective*
  one wins. A discard is effective on a staged upload at any time; a
  confirm only within 20 minutes of the upload. Later decisions, repeats
  and retries change nothing.
* A commit replaces its employee's whole period month, and an accepted
  upload only carries rows of that month. So the final store of an
  (employee, month) is exactly the rows of its last committed upload.

Both are order-independent minima/maxima, so decisions may arrive in any
order and in any number of copies (see ``streaming.decisions``). The first
aggregation shuffles by upload, the second by (employee, month); neither
builds a group larger than an upload's decisions or a scope's uploads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFIRM_WINDOW_MINUTES = 20
OUTCOME_COLUMNS = [
    "upload_id",
    "employee_id",
    "period_year",
    "period_month",
    "outcome",
    "decided_at",
    "live",
]


def _effective(decisions: DataFrame, accepted: DataFrame) -> DataFrame:
    window = F.expr(f"INTERVAL {CONFIRM_WINDOW_MINUTES} MINUTES")
    joined = decisions.select("upload_id", "decision", "decided_at").join(
        accepted.select("upload_id", "uploaded_at"), "upload_id"
    )
    staged = F.col("decided_at") >= F.col("uploaded_at")
    valid = (F.col("decision") == "discard") | (
        (F.col("decision") == "confirm") & (F.col("decided_at") <= F.col("uploaded_at") + window)
    )
    return joined.where(staged & valid)


def first_decisions(
    decisions: DataFrame, accepted: DataFrame, until: Column | None = None
) -> DataFrame:
    """The decision that settles each staged upload: (upload_id, decision, decided_at)."""
    eff = _effective(decisions, accepted)
    if until is not None:
        eff = eff.where(F.col("decided_at") <= until)
    order = F.struct(
        F.col("decided_at"),
        F.when(F.col("decision") == "discard", F.lit(0)).otherwise(F.lit(1)).alias("rank"),
        F.col("decision"),
    )
    return (
        eff.groupBy("upload_id")
        .agg(F.min(order).alias("first"))
        .select(
            "upload_id",
            F.col("first.decision").alias("decision"),
            F.col("first.decided_at").alias("decided_at"),
        )
    )


def outcomes(uploads: DataFrame, status: DataFrame, decisions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Fate of every upload: rejected, committed, discarded or expired, and liveness."""
    first = first_decisions(decisions, accepted)
    base = (
        uploads.select("upload_id", "employee_id", "period_year", "period_month")
        .join(status.select("upload_id", "status"), "upload_id")
        .join(first, "upload_id", "left")
    )
    outcome = (
        F.when(F.col("status") == "rejected", F.lit("rejected"))
        .when(F.col("decision") == "confirm", F.lit("committed"))
        .when(F.col("decision") == "discard", F.lit("discarded"))
        .otherwise(F.lit("expired"))
    )
    settled = base.select(
        "upload_id",
        "employee_id",
        "period_year",
        "period_month",
        outcome.alias("outcome"),
        F.when(F.col("status") == "accepted", F.col("decided_at")).alias("decided_at"),
    )
    live = live_uploads(settled)
    return settled.join(live.select("upload_id", F.lit(True).alias("is_live")), "upload_id", "left").select(
        "upload_id",
        "employee_id",
        "period_year",
        "period_month",
        "outcome",
        "decided_at",
        F.coalesce("is_live", F.lit(False)).alias("live"),
    )


def live_uploads(settled: DataFrame) -> DataFrame:
    """Per (employee, period month), the committed upload whose rows are stored.

    The last commit wins: latest ``decided_at``, then the larger upload id.
    """
    last = F.max(F.struct("decided_at", "upload_id"))
    return (
        settled.where(F.col("outcome") == "committed")
        .groupBy("employee_id", "period_year", "period_month")
        .agg(last.alias("last"))
        .select(
            "employee_id",
            "period_year",
            "period_month",
            F.col("last.upload_id").alias("upload_id"),
            F.col("last.decided_at").alias("decided_at"),
        )
    )


def expired_at(accepted: DataFrame, decisions: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged uploads that the cleanup at ``now`` removes.

    Uploaded before ``now``, not settled by a decision made by ``now``, and
    older than the confirm window (an upload exactly 20 minutes old stays).
    """
    now_lit = F.lit(now).cast("timestamp")
    settled = first_decisions(decisions, accepted, until=now_lit).select("upload_id")
    cutoff = now_lit - F.expr(f"INTERVAL {CONFIRM_WINDOW_MINUTES} MINUTES")
    return (
        accepted.where((F.col("uploaded_at") < now_lit) & (F.col("uploaded_at") < cutoff))
        .join(settled, "upload_id", "left_anti")
        .select("upload_id", "employee_id", "uploaded_at")
    )


def reimport_history(uploads: DataFrame, status: DataFrame, upload_outcomes: DataFrame) -> DataFrame:
    """Per employee and period month: uploads, acceptances, commits and the live upload."""
    joined = uploads.select(
        "upload_id", "employee_id", "period_year", "period_month", "uploaded_at"
    ).join(status.select("upload_id", "status"), "upload_id").join(
        upload_outcomes.select("upload_id", "outcome", "live"), "upload_id"
    )
    return joined.groupBy("employee_id", "period_year", "period_month").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_if(F.col("status") == "accepted").alias("n_accepted"),
        F.count_if(F.col("outcome") == "committed").alias("n_committed"),
        F.max(F.when(F.col("live"), F.col("upload_id"))).alias("live_upload_id"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
