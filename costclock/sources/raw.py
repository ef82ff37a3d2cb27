"""Reading the raw upload tables.

The upload tables hold files that have already been split into rows and bound
by header name; every field is raw text. Reads go through ``spark.read`` so
Catalyst prunes columns and pushes filters into the Parquet scan; nothing is
read eagerly here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESHEET_TEXT = ["date", "time_worked", "day_category", "comment"]
CALENDAR_TEXT = [
    "subject",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "all_day",
    "categories",
    "location",
    "organizer",
    "attendees",
    "description",
]
PUNCH_TEXT = ["project_name", "child_tag", "session_date", "start", "stop", "billed", "note"]

# Uploads whose ids a query names one by one.
FEW_UPLOADS = 1000

TABLES = (
    "uploads",
    "timesheet_lines",
    "calendar_lines",
    "punch_sessions",
    "upload_decisions",
    "unit_configs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class RawTables:
    """The six input tables of one data folder, as lazy DataFrames.

    ``unreadable_files`` lists files whose content could not be read, where the
    line tables were made from the original files.
    """

    uploads: DataFrame
    timesheet_lines: DataFrame
    calendar_lines: DataFrame
    punch_sessions: DataFrame
    upload_decisions: DataFrame
    unit_configs: DataFrame
    unreadable_files: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(**{name: spark.read.parquet(table_path(data_dir, name)) for name in TABLES})

    def of_uploads(self, uploads: DataFrame) -> "RawTables":
        """The same tables with only the rows of ``uploads``.

        The ids of a few uploads stand in the query, so that files and row groups without
        them are not read.
        """
        ids = uploads.select("upload_id").distinct()
        few = [r.upload_id for r in ids.limit(FEW_UPLOADS + 1).collect()]
        if len(few) <= FEW_UPLOADS:
            own = lambda lines: lines.where(F.col("upload_id").isin(few))
        else:
            own = lambda lines: lines.join(ids, "upload_id", "left_semi")
        lines = ("timesheet_lines", "calendar_lines", "punch_sessions") + (("unreadable_files",) if self.unreadable_files is not None else ())
        return replace(self, uploads=uploads, **{name: own(getattr(self, name)) for name in lines})
