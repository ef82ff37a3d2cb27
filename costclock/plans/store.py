"""Tables that outlive an application and change together.

A table is a set of Parquet files, and a manifest names the files of every table. Nothing
is changed in place: new rows go into new files, and rows are deleted by writing anew only
the files that hold some of them. The next manifest then puts all changes in force at
once, so no reader ever sees one table's change without another's, whenever a job stops.
Readers keep the files of the manifest they started from.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costclock.plans.warehouse import arranged, shared_root


class StoreChanged(RuntimeError):
    """Another job has changed the store since this one read it."""


class Store:
    """The tables of one data folder; every table that rows are deleted from has a column ``upload_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reload()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Store":
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/costclock/store/{digest}")

    # manifests -------------------------------------------------------------

    def _path(self, name: str):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(conf), path

    def reload(self) -> None:
        """Go back to what the latest complete manifest says."""
        files, folder = self._path("manifests")
        names = sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []
        self._number = int(names[0].split(".")[0]) if names else 0
        self.notes, self._tables = {}, {}
        for name in names:
            files, path = self._path(f"manifests/{name}")
            stream = files.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                found = json.loads(text)
            except ValueError:  # its writer stopped, or is still writing
                continue
            self.notes, self._tables = found["notes"], found["tables"]
            return

    def publish(self, **notes: str) -> None:
        """Put all changes since the last manifest in force, or raise ``StoreChanged``."""
        self.notes |= notes
        files, path = self._path(f"manifests/{self._number + 1:012d}.json")
        try:
            stream = files.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" not in str(error):
                raise
            raise StoreChanged(f"{self.root} has changed meanwhile") from error
        stream.write(bytearray(json.dumps({"notes": self.notes, "tables": self._tables}).encode()))
        stream.close()
        self._number += 1

    # tables ------------------------------------------------------------------

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def _scan(self, schema: StructType, parts: dict[str, list[str] | None]) -> DataFrame:
        """The rows of some parts: of all their files (null) or of those listed."""
        rows = f"{self.root}/rows"
        paths = [f"{rows}/{path}" for part, files in parts.items() for path in ([part] if files is None else files)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", rows).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """A table with the changes made so far."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self._scan(schema, self._tables[name]["parts"]).select(*schema.names)

    def add(self, name: str, rows: DataFrame, partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
        """Write rows into new files of a table and return them read back."""
        table = self._tables.setdefault(name, {"schema": json.loads(rows.schema.json()), "parts": {}, "layout": [partition_by, sort_within]})
        part = f"part={uuid.uuid4().hex}x"
        writer = arranged(rows, *table["layout"]).write
        if table["layout"][0]:
            writer = writer.partitionBy(*table["layout"][0])
        writer.parquet(f"{self.root}/rows/{part}")
        table["parts"][part] = None
        schema = StructType.fromJson(table["schema"])
        return self._scan(schema, {part: None}).select(*schema.names)

    def share(self, name: str, source: str) -> None:
        """Give a table the files that ``source`` has got since the last manifest; no row is copied."""
        latest = next(reversed(self._tables[source]["parts"]))
        table = self._tables.setdefault(name, {**self._tables[source], "parts": {}})
        table["parts"][latest] = None

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a whole table anew; ``rows`` may come from the table itself."""
        before = self._tables.pop(name, None)
        try:
            return self.add(name, rows)
        except Exception:
            if before:
                self._tables[name] = before
            raise

    def forget(self, *names: str) -> None:
        for name in names:
            self._tables.pop(name, None)

    def remove(self, name: str, uploads: DataFrame, among: Column | None = None) -> int:
        """Delete the rows of some uploads and return how many files held any.

        Only these files are written anew. ``among`` may name a condition that all rows to
        delete fulfil, so that fewer files are searched.
        """
        table = self._tables[name]
        schema, ids = StructType.fromJson(table["schema"]), uploads.select("upload_id")
        found = self._scan(schema, table["parts"])
        if not table["parts"]:
            return 0
        own = found if among is None else found.where(among)
        held = own.select("upload_id", F.col("_metadata.file_path").alias("file")).join(ids, "upload_id", "left_semi")
        # names of files, not rows
        touched = {r.file.split("/rows/", 1)[1] for r in held.select("file").distinct().collect()}
        if not touched:
            return 0
        parts: dict[str, list[str]] = {}
        for path in touched:
            parts.setdefault(path.split("/")[0], []).append(path)
        rest = self._scan(schema, parts).select(*schema.names).join(ids, "upload_id", "left_anti")
        for part in parts:
            files = table["parts"][part]
            if files is None:
                files = [f.split("/rows/", 1)[1] for f in self._scan(schema, {part: None}).inputFiles()]
            table["parts"][part] = [f for f in files if f not in touched]
            if not table["parts"][part]:
                del table["parts"][part]
        self.add(name, rest)
        return len(touched)
