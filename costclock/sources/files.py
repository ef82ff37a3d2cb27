"""Reading original upload files into the raw line tables.

An upload is a timesheet CSV (``;``-separated), a calendar CSV export
(``,``-separated, German headers) and optionally a punch-clock XML file.
Files arrive as a table that holds each upload's files byte for byte, or as a
folder plus a manifest of paths, which ``read_contents`` turns into such a table.

Each file is one row, so headers, encodings and quoted line breaks are dealt with
inside the task that holds the file, in any order and mix. Records leave the task in
small batches; neither paths nor rows pass through Spark's driver.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costclock.sources.raw import CALENDAR_TEXT, PUNCH_TEXT, TIMESHEET_TEXT

# Calendar export headers and the line-table columns they fill.
CALENDAR_HEADERS = {
    "Betreff": "subject",
    "Beginnt am": "start_date",
    "Beginnt um": "start_time",
    "Endet am": "end_date",
    "Endet um": "end_time",
    "Ganztägiges Ereignis": "all_day",
    "Kategorien": "categories",
    "Ort": "location",
    "Besprechungsorganisator": "organizer",
    "Erforderliche Teilnehmer": "attendees",
    "Beschreibung": "description",
}
TIMESHEET_HEADERS = {c: c for c in TIMESHEET_TEXT}
# Attributes of a punch-clock child element, in the order of the columns they fill.
PUNCH_ATTRIBUTES = ["date", "start", "stop", "billed", "note"]

FEEDS = {"timesheet": TIMESHEET_TEXT, "calendar": CALENDAR_TEXT, "punch": PUNCH_TEXT}
RECORDS_PER_BATCH = 10_000


def decoded(content: bytes) -> str:
    """UTF-8 without its byte-order mark if the bytes are valid UTF-8, else ISO-8859-1."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("iso-8859-1")


def csv_records(content: bytes, sep: str, headers: dict[str, str]) -> Iterator[list[str | None]]:
    """The file's records as values in the order of ``headers``; what a line lacks is null."""
    csv.field_size_limit(1 << 31)
    lines = csv.reader(io.StringIO(decoded(content), newline=""), delimiter=sep)
    names = next(lines, [])
    places = [names.index(name) if name in names else None for name in headers]
    for line in lines:
        if line:
            yield [line[i] if i is not None and i < len(line) else None for i in places]


def punch_records(content: bytes) -> Iterator[list[str | None]]:
    """One record per child of each project below the root; none if the XML is malformed."""
    try:
        root = ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return
    for project in root.findall("project"):
        for child in project:
            yield [project.get("name"), child.tag, *(child.get(a) for a in PUNCH_ATTRIBUTES)]


_PARSERS: dict[str, Callable[[bytes], Iterator[list[str | None]]]] = {
    "timesheet": lambda content: csv_records(content, ";", TIMESHEET_HEADERS),
    "calendar": lambda content: csv_records(content, ",", CALENDAR_HEADERS),
    "punch": punch_records,
}


def file_records(files: DataFrame, feed: str) -> DataFrame:
    """(upload_id, employee_id, row_number, text columns) of one feed's files.

    ``row_number`` counts a file's records from 1. Lines without any character are
    skipped, lines of empty fields are records. A missing file has no records.
    """
    columns = FEEDS[feed]
    fields = [("upload_id", pa.int64()), ("employee_id", pa.int64()), ("row_number", pa.int64())]
    schema = pa.schema(fields + [(c, pa.string()) for c in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one file at a time
                upload, employee, content = (column[i].as_py() for column in batch.columns)
                records = enumerate(_PARSERS[feed](content), start=1)
                while part := list(islice(records, RECORDS_PER_BATCH)):
                    rows = zip(*((upload, employee, n, *values) for n, values in part))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

    text = ", ".join(f"`{c}` string" for c in columns)
    given = files.where(F.col(f"{feed}_content").isNotNull())
    return given.select("upload_id", "employee_id", f"{feed}_content").mapInArrow(
        parse, f"upload_id long, employee_id long, row_number long, {text}"
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """(upload_id, employee_id, feed, path) of punch-clock files with content that is not well-formed XML.

    Every sequence of bytes is a readable CSV.
    """

    def malformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for content in batch.column("punch_content"):
                try:
                    ElementTree.fromstring(content.as_py())
                    bad.append(False)
                except ElementTree.ParseError:
                    bad.append(True)
            yield batch.select(["upload_id", "employee_id", "path"]).filter(pa.array(bad, pa.bool_()))

    given = files.where(F.octet_length("punch_content") > 0)
    found = given.select("upload_id", "employee_id", F.col("punch_path").alias("path"), "punch_content").mapInArrow(
        malformed, "upload_id long, employee_id long, path string"
    )
    return found.select("upload_id", "employee_id", F.lit("punch").alias("feed"), "path")


def _header(content: str) -> Column:
    """A CSV file's first line as text, null for an empty file."""
    raw = F.col(content).cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode(F.col(content), "ISO-8859-1"))
    return F.when(F.octet_length(content) > 0, F.regexp_replace(F.substring_index(text, "\n", 1), r"\r\z", ""))


def uploads_of(files: DataFrame) -> DataFrame:
    """The ``uploads`` table of the files: names, header lines and sizes."""
    name = lambda feed: F.regexp_extract(f"{feed}_path", r"([^/]+)\z", 1).alias(f"{feed}_file")
    size = lambda feed: F.octet_length(f"{feed}_content").cast("long")
    return files.select(
        "upload_id", "employee_id", "period_year", "period_month", "uploaded_at",
        name("timesheet"), _header("timesheet_content").alias("timesheet_header"),
        F.coalesce(size("timesheet"), F.lit(0)).alias("timesheet_bytes"),
        name("calendar"), _header("calendar_content").alias("calendar_header"),
        F.coalesce(size("calendar"), F.lit(0)).alias("calendar_bytes"),
        name("punch"), size("punch").alias("punch_bytes"),
    )


def read_contents(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """``manifest`` with the bytes of its files, which lie anywhere below ``folder``.

    ``manifest`` has one row per upload: ``upload_id``, ``employee_id``,
    ``period_year``, ``period_month``, ``uploaded_at`` and the paths
    ``timesheet_path``, ``calendar_path`` and ``punch_path`` (null without such a file).
    """
    plain = lambda path: F.regexp_replace(path, "^file:/+", "/")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = manifest
    for feed in FEEDS:
        content = found.select(plain(F.col("path")).alias("_path"), F.col("content").alias(f"{feed}_content"))
        files = files.join(content, plain(F.col(f"{feed}_path")) == F.col("_path"), "left").drop("_path")
    return files


def save_tables(folder: str, **tables: DataFrame) -> str:
    """Write tables as ``<folder>/<name>.parquet`` so the jobs can read the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return folder


def save_upload_tables(files: DataFrame, folder: str) -> str:
    """Read all files and write ``uploads``, the three line tables and ``unreadable_files``.

    Each feed is read on its own, from its own column of contents.
    """
    lines = {"timesheet": "timesheet_lines", "calendar": "calendar_lines", "punch": "punch_sessions"}
    return save_tables(
        folder,
        uploads=uploads_of(files),
        unreadable_files=unreadable_files(files),
        **{table: file_records(files, feed) for feed, table in lines.items()},
    )
