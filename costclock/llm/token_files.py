"""Token ids in Arrow files that training jobs can map into memory.

The corpus becomes one stream of ids in the order of the documents' keys, cut into
sequences of equal length. Each task writes its range of documents as one Arrow file of
record batches with two fixed-size-list columns: `ids`, and `mask`, whose bits are 0 on padding.
Any sequence can be read without copying or decoding what lies before it. A second
small file beside it says where each document begins.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import encoder
from .words import chunks

#: Sequences in a record batch.
BATCH_SEQUENCES = 256


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", uri))


class TokenFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        files, name = _open(path)
        source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("ids").type.list_size

    def batch(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of a record batch, one row for each sequence. The ids are a view of the file; the mask's bits are unpacked."""
        ids, mask = (self._reader.get_batch(i).column(c).flatten() for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True).reshape(-1, self.length), mask.to_numpy(zero_copy_only=False).reshape(-1, self.length)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of sequence i."""
        ids, mask = (self._reader.get_batch(i // BATCH_SEQUENCES).column(c)[i % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """`count` ids from position `start` of the file's stream."""
        size, parts = self.length * BATCH_SEQUENCES, []
        while count:
            whole = self._reader.get_batch(start // size).column("ids").flatten()
            ids = whole.to_numpy(zero_copy_only=True)[start % size :][:count]
            parts.append(ids)
            start, count = start + len(ids), count - len(ids)
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Writes the files into `folder` and returns (part, path, index_path, n_docs, n_tokens), one row for each.

    Each text, a null one as empty, is followed by `end_id`. Rows that repeat a key are
    documents of their own. A file appears under its name only when it is complete, so a
    task that is run again replaces it with the same content. Evaluate the result once.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = named.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), encoder(tokenizer)
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        names = [f"{root}/{kind}-{part:06d}.arrow" for kind in ("tokens", "documents")]
        drafts = [f"{name}.{uuid.uuid4().hex}" for name in names]
        number = pa.uint16() if coder.vocabulary <= 1 << 16 else pa.uint32()
        schema = pa.schema([("ids", pa.list_(number, length)), ("mask", pa.list_(pa.bool_(), length))])
        left, total, rows = np.zeros(0, number.to_pandas_dtype()), 0, 0
        index = None

        def sequences(ids: np.ndarray, real: int) -> pa.RecordBatch:
            mask = np.arange(len(ids)) < real
            return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)], schema=schema)

        with files.open_output_stream(drafts[0]) as out, files.open_output_stream(drafts[1]) as starts, pa.ipc.new_file(out, schema) as writer:
            for batch in chunks(batches, limit=4 << 20):
                new, first, _, _ = coder.encode(batch.column("text"))
                ends = first[1:] + np.arange(1, batch.num_rows + 1)
                begin = np.append(0, ends[:-1]) + total
                place = pa.RecordBatch.from_arrays([batch.column("key"), pa.array(begin), pa.array(np.diff(ends, prepend=0))], names=["key", "start", "n_tokens"])
                index = index or pa.ipc.new_file(starts, place.schema)
                index.write_batch(place)
                total, rows = total + int(ends[-1]), rows + batch.num_rows
                left = np.concatenate([left, np.insert(new, first[1:], end_id).astype(left.dtype)])
                size = length * BATCH_SEQUENCES
                for at in range(0, len(left) - size + 1, size):
                    writer.write_batch(sequences(left[at : at + size], size))
                left = left[len(left) // size * size :]
            if len(left):
                writer.write_batch(sequences(np.pad(left, (0, -len(left) % length)), len(left)))
            if index:
                index.close()
        if rows:
            for draft, name in zip(drafts, names):
                files.move(draft, name)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/tokens-{part:06d}.arrow"], "index_path": [f"{folder}/documents-{part:06d}.arrow"], "n_docs": [rows], "n_tokens": [total]})
        else:
            for draft in drafts:
                files.delete_file(draft)

    return ordered.mapInArrow(run, "part int, path string, index_path string, n_docs long, n_tokens long")


def read_documents(written: DataFrame, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """(key, start, n_tokens, token_ids) of every document, from the files that `written` lists.

    `start` counts the ids of all documents before it in all files; token_ids are
    little-endian 32-bit numbers.
    """
    # one row for each file, not for each document
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = written.select("path", "index_path", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens, (where, name) = TokenFile(row["path"]), _open(row["index_path"])
            with where.open_input_file(name) as source:
                index = pa.ipc.open_file(source)
                for place in (index.get_batch(i) for i in range(index.num_record_batches)):
                    starts, sizes = place.column("start").to_numpy(), place.column("n_tokens").to_numpy()
                    ids = tokens.tokens(int(starts[0]), int(sizes.sum())).astype("<u4")
                    offsets = np.append(0, np.cumsum(sizes)) * 4
                    made = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays([place.column("key"), pa.array(starts + row["before"]), place.column("n_tokens"), made], names=["key", "start", "n_tokens", "token_ids"])

    spread = files.repartition(written.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(run, f"key {key_type}, start long, n_tokens long, token_ids binary").withColumnRenamed("key", key)

