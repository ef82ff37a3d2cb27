"""Upload checks.

Each check returns a DataFrame of offending rows instead of raising, so a
whole workforce's uploads are judged in one pass and every problem is
reported. An upload is accepted only when no check reports anything for it
(see ``operators.imports``).

All checks are keyed by ``upload_id``: their shuffles spread over uploads,
never over a single employee, so one employee with many uploads does not
form a hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costclock.functions import parsing as P
from costclock.operators.ingest import read_calendar_lines
from costclock.sources.raw import CALENDAR_TEXT, TIMESHEET_TEXT

# Header names each feed's file must carry.
TIMESHEET_REQUIRED = ["date", "time_worked", "day_category", "comment"]
CALENDAR_REQUIRED = ["Betreff", "Beginnt am", "Beginnt um", "Endet am", "Endet um", "Kategorien"]

VIOLATION_COLUMNS = ["check", "upload_id", "employee_id", "feed", "field", "detail", "n_lines"]

INVALID_VALUE = "invalid_value"
MONTH_CHECKS = ("missing_date", "repeated_date", "unexpected_date")


def _header_names(header: Column, sep: str, quoted: bool) -> Column:
    text = F.regexp_replace(header, "^\ufeff", "")
    names = F.split(text, sep, -1)
    if quoted:
        names = F.transform(names, lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1"))
    return names


def check_required_columns(uploads: DataFrame) -> DataFrame:
    """One row per upload, feed and required column missing from its header.

    Empty files (null header) are left to ``check_empty_files``.
    """
    feeds = [
        ("timesheet", "timesheet_header", ";", False, TIMESHEET_REQUIRED),
        ("calendar", "calendar_header", ",", True, CALENDAR_REQUIRED),
    ]
    parts = []
    for feed, col, sep, quoted, required in feeds:
        required_lit = F.array(*[F.lit(c) for c in required])
        parts.append(
            uploads.where(F.col(col).isNotNull()).select(
                F.lit("missing_column").alias("check"),
                "upload_id",
                "employee_id",
                F.lit(feed).alias("feed"),
                F.explode(F.array_except(required_lit, _header_names(F.col(col), sep, quoted))).alias(
                    "detail"
                ),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _uploads_with_lines(lines: DataFrame, text_cols: list[str]) -> DataFrame:
    return (
        lines.where(~P.is_blank(*text_cols))
        .select("upload_id")
        .distinct()
        .withColumn("has_line", F.lit(True))
    )


def check_empty_files(
    uploads: DataFrame, timesheet_lines: DataFrame, calendar_lines: DataFrame
) -> DataFrame:
    """One row per upload and feed whose file holds no data."""
    parts = []
    for feed, lines, text_cols in (
        ("timesheet", timesheet_lines, TIMESHEET_TEXT),
        ("calendar", calendar_lines, CALENDAR_TEXT),
    ):
        with_lines = _uploads_with_lines(lines, text_cols)
        parts.append(
            uploads.select("upload_id", "employee_id", f"{feed}_bytes", f"{feed}_file")
            .join(with_lines, "upload_id", "left")
            .where((F.col(f"{feed}_bytes") == 0) | F.col("has_line").isNull())
            .select(
                F.lit("empty_file").alias("check"),
                "upload_id",
                "employee_id",
                F.lit(feed).alias("feed"),
                F.col(f"{feed}_file").alias("detail"),
            )
        )
    parts.append(
        uploads.where(F.col("punch_file").isNotNull() & (F.col("punch_bytes") == 0)).select(
            F.lit("empty_file").alias("check"),
            "upload_id",
            "employee_id",
            F.lit("punch").alias("feed"),
            F.col("punch_file").alias("detail"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def _field_problems(df: DataFrame, feed: str, problems: list[tuple[str, Column]]) -> DataFrame:
    """Explode (field, bad) pairs into one row per offending field.

    The conditions are computed once in a projection (whole-stage codegen,
    common subexpressions shared); the explode only reads the flags. Most rows
    have no bad field and leave before any list is made for them.
    """
    any_bad = reduce(Column.__or__, [F.coalesce(bad, F.lit(False)) for _, bad in problems])
    flags = df.where(any_bad).select(
        "upload_id",
        "employee_id",
        *[F.col(field).alias(f"_v{i}") for i, (field, _) in enumerate(problems)],
        *[F.coalesce(bad, F.lit(False)).alias(f"_b{i}") for i, (_, bad) in enumerate(problems)],
    )
    flagged = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_b{i}"), F.struct(F.lit(field).alias("field"), F.col(f"_v{i}").alias("value")))
                for i, (field, _) in enumerate(problems)
            ]
        )
    )
    return flags.select("upload_id", "employee_id", F.explode(flagged).alias("p")).select(
        F.lit(INVALID_VALUE).alias("check"),
        "upload_id",
        "employee_id",
        F.lit(feed).alias("feed"),
        F.col("p.field").alias("field"),
        F.col("p.value").alias("value"),
    )


def timesheet_problems(timesheet_lines: DataFrame) -> DataFrame:
    lines = timesheet_lines.where(~P.is_blank(*TIMESHEET_TEXT))
    return _field_problems(
        lines,
        "timesheet",
        [
            ("date", P.dmy_date(F.col("date")).isNull()),
            ("time_worked", P.hm_minutes(F.col("time_worked")).isNull()),
            (
                "day_category",
                ~F.coalesce(F.lower("day_category").isin(*P.DAY_CODES), F.lit(False)),
            ),
        ],
    )


def _line_hash() -> Column:
    return F.xxhash64("upload_id", *CALENDAR_TEXT)


def repeated_line_hashes(calendar_lines: DataFrame) -> DataFrame:
    """Hashes that two or more lines have, so all that may be copies of each other.

    Only hashes are shuffled, not the lines' long texts.
    """
    hashes = calendar_lines.select(_line_hash().alias("line_hash"))
    return hashes.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_hash")


def dedup_calendar(calendar_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per distinct calendar line within an upload, with its copy count.

    Calendar synchronisation repeats lines; equal means every text column
    matches, null equal to null. Lines of different uploads never collapse.
    ``repeated`` may hold the ``repeated_line_hashes``: other lines then pass
    as they are, and only lines that share a hash are compared in full. Partial
    aggregation collapses copies before the shuffle.
    """
    columns = ["upload_id", "employee_id", *CALENDAR_TEXT]
    compared = calendar_lines.select(*columns)
    if repeated is not None:
        hashed = compared.withColumn("line_hash", _line_hash())
        single = hashed.join(repeated, "line_hash", "left_anti").select(*columns, F.lit(1).cast("long").alias("n_copies"))
        compared = hashed.join(repeated, "line_hash", "left_semi")
    grouped = compared.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return grouped if repeated is None else single.unionByName(grouped)


def calendar_problems(distinct_lines: DataFrame) -> DataFrame:
    # A start and an end that can be read have no bad field; only other lines are looked at closely.
    unread = F.col("start").isNull() | F.col("end").isNull()
    lines = read_calendar_lines(distinct_lines).where(unread & F.col("id").isNotNull())
    return _field_problems(
        lines,
        "calendar",
        [
            ("start_date", P.dmy_date(F.col("start_date")).isNull()),
            ("start_time", P.hms_text(F.col("start_time")).isNull()),
            ("end_date", P.dmy_date(F.col("end_date")).isNull()),
            ("end_time", P.hms_text(F.col("end_time")).isNull()),
        ],
    )


def with_period(df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach the upload's month bounds (``period_first``, ``period_last``)."""
    first = F.make_date("period_year", "period_month", F.lit(1))
    periods = uploads.select(
        "upload_id",
        first.alias("period_first"),
        F.last_day(first).alias("period_last"),
    )
    return df.join(periods, "upload_id")


def punch_problems(punch_sessions: DataFrame, uploads: DataFrame) -> DataFrame:
    sessions = with_period(punch_sessions, uploads)
    d = P.iso_date(F.col("session_date"))
    in_month = F.coalesce(d.between(F.col("period_first"), F.col("period_last")), F.lit(False))
    return _field_problems(
        sessions,
        "punch",
        [
            ("child_tag", ~F.coalesce(F.col("child_tag") == F.lit("session"), F.lit(False))),
            ("session_date", d.isNull()),
            ("start", in_month & P.hms_text(F.col("start")).isNull()),
            ("stop", in_month & P.hms_text(F.col("stop")).isNull()),
            ("billed", in_month & ~P.is_integer_text(F.col("billed"))),
            ("note", in_month & F.col("note").isNull()),
        ],
    )


def check_row_validity(
    uploads: DataFrame,
    timesheet_lines: DataFrame,
    distinct_calendar_lines: DataFrame,
    punch_sessions: DataFrame,
) -> DataFrame:
    """One row per field of a raw line that cannot be parsed or is out of domain."""
    return (
        timesheet_problems(timesheet_lines)
        .unionByName(calendar_problems(distinct_calendar_lines))
        .unionByName(punch_problems(punch_sessions, uploads))
    )


def check_month_complete(
    uploads: DataFrame,
    timesheet_lines: DataFrame,
    empty_files: DataFrame,
) -> DataFrame:
    """Missing, repeated and unexpected dates of each timesheet.

    Only timesheets that are not empty and whose dates all parse are judged.
    Each eligible upload meets its month's calendar (at most 31 rows) in a
    full outer join keyed by (upload, date).
    """
    lines = timesheet_lines.where(~P.is_blank(*TIMESHEET_TEXT)).select(
        "upload_id", P.dmy_date(F.col("date")).alias("d")
    )
    bad_dates = lines.where(F.col("d").isNull()).select("upload_id")
    empty_ts = empty_files.where(F.col("feed") == "timesheet").select("upload_id")
    eligible = (
        uploads.select("upload_id", "employee_id", "period_year", "period_month")
        .join(bad_dates, "upload_id", "left_anti")
        .join(empty_ts, "upload_id", "left_anti")
    )
    first = F.make_date("period_year", "period_month", F.lit(1))
    spine = eligible.select(
        "upload_id",
        "employee_id",
        F.explode(F.sequence(first, F.last_day(first))).alias("date"),
        F.lit(True).alias("expected"),
    )
    counts = (
        lines.join(eligible.select("upload_id", "employee_id"), "upload_id")
        .groupBy("upload_id", "employee_id", F.col("d").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    joined = spine.join(counts, ["upload_id", "employee_id", "date"], "full_outer")
    n = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    check = (
        F.when(F.col("expected").isNull(), F.lit("unexpected_date"))
        .when(n == 0, F.lit("missing_date"))
        .when(n > 1, F.lit("repeated_date"))
    )
    return (
        joined.select(
            check.alias("check"),
            "upload_id",
            "employee_id",
            F.lit("timesheet").alias("feed"),
            "date",
            n.alias("n_lines"),
        )
        .where(F.col("check").isNotNull())
    )


def as_violations(
    required: DataFrame, empty: DataFrame, validity: DataFrame, month: DataFrame
) -> DataFrame:
    """The four checks in one table: check, upload, feed, field and detail."""
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("long")
    return (
        required.select(
            "check", "upload_id", "employee_id", "feed",
            null_str.alias("field"), "detail", null_long.alias("n_lines"),
        )
        .unionByName(
            empty.select(
                "check", "upload_id", "employee_id", "feed",
                null_str.alias("field"), "detail", null_long.alias("n_lines"),
            )
        )
        .unionByName(
            validity.select(
                "check", "upload_id", "employee_id", "feed", "field",
                F.col("value").alias("detail"), null_long.alias("n_lines"),
            )
        )
        .unionByName(
            month.select(
                "check", "upload_id", "employee_id", "feed", null_str.alias("field"),
                F.col("date").cast("string").alias("detail"), "n_lines",
            )
        )
    )


def unreadable_as_violations(unreadable_files: DataFrame) -> DataFrame:
    """Files that could not be read, in the columns of ``as_violations``."""
    return unreadable_files.select(
        F.lit("unreadable_file").alias("check"), "upload_id", "employee_id", "feed",
        F.lit(None).cast("string").alias("field"), F.col("path").alias("detail"),
        F.lit(None).cast("long").alias("n_lines"),
    )
