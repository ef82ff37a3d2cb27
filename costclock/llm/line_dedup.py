"""Removal of lines that many documents repeat, with two Bloom filters.

A first pass over the texts fills one filter with the hashes of lines seen once and a
second with those seen again. Only lines that the second filter suspects of a repeat
take part in the exact count, so a line that occurs in one document never leaves its
task. Filters can only raise false suspicion, which the exact count clears.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .frames import Scratch
from .words import ASCII_LOWER, WHITE_SPACE, chunks, find_words, hash_spans, mix, text_bytes

#: 64-bit words of a filter that travel together between tasks.
_BLOCK = 4096
#: A filter's limits in bits: 128 KiB to 128 MiB. A fuller filter suspects more lines; results stay the same.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30


class _Lines:
    """The lines of many texts that are long enough: text, key span and hash of each."""

    def __init__(self, texts: pa.Array, least_chars: int):
        raw, offsets = text_bytes(texts)
        self.data = ASCII_LOWER[raw]
        # a line ends at its line break or with its text
        ends = np.union1d(np.flatnonzero(raw == 10), offsets[1:])
        words = find_words(raw, offsets)
        lines = np.searchsorted(ends, words.starts, side="right")
        first = np.flatnonzero(np.diff(lines, prepend=-1))
        last = np.append(first[1:], len(lines))[: len(first)] - 1
        starts, stops = words.starts[first], words.ends[last]
        points = np.append(0, np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64))
        long = points[stops] - points[starts] >= least_chars
        self.starts, self.stops = starts[long], stops[long]
        self.texts = np.searchsorted(offsets, self.starts, side="right") - 1
        self.hashes = hash_spans(self.data, self.starts, self.stops)

    def digest(self, i: int) -> bytes:
        return hashlib.blake2b(self.data[self.starts[i] : self.stops[i]].tobytes(), digest_size=16).digest()


def _slots(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash and its four bits in it."""
    bits, spread = np.zeros(len(hashes), dtype=np.uint64), mix(hashes)
    for k in range(4):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
    return (hashes % np.uint64(words)).astype(np.int64), bits


def _repeat_filter(docs: DataFrame, least_chars: int, words: int) -> np.ndarray:
    """The filter of lines seen in a second document."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(words, dtype=np.uint64), np.zeros(words, dtype=np.uint64)
        for part in chunks(batches):
            lines = _Lines(part.column("text"), least_chars)
            own = pd.DataFrame({"text": lines.texts, "hash": lines.hashes}).drop_duplicates()
            hashes, counts = np.unique(own["hash"].to_numpy(), return_counts=True)
            at, bits = _slots(hashes, words)
            again = (counts > 1) | ((once[at] & bits) == bits)
            np.bitwise_or.at(twice, at[again], bits[again])
            np.bitwise_or.at(once, at, bits)
        yield from _pack({b: (once[b * _BLOCK :][:_BLOCK], twice[b * _BLOCK :][:_BLOCK]) for b in np.flatnonzero(once.reshape(-1, _BLOCK).any(axis=1)).tolist()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[c], dtype=np.uint64) for c in ("once", "twice"))
                if row["block"] in merged:
                    a, b = merged[row["block"]]
                    once, twice = a | once, b | twice | (a & once)
                merged[row["block"]] = once, twice
        yield from _pack(merged)

    schema = "block int, once binary, twice binary"
    # the once-seen half stays on the executors
    merged = docs.mapInArrow(fill, schema).repartition("block").mapInArrow(merge, schema).select("block", "twice")
    result = np.zeros(words, dtype=np.uint64)
    for row in merged.toLocalIterator():
        result[row.block * _BLOCK :][:_BLOCK] = np.frombuffer(row.twice, dtype=np.uint64)
    return result


def _pack(blocks: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for block, (once, twice) in blocks.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """`docs` without the lines that many documents repeat, and with n_lines and n_dropped.

    Lines are compared without white space at their ends and without regard to ASCII
    case. One of at least `least_chars` characters that occurs in at least `least_docs`
    documents stays only in the document with the largest key among them; there every
    copy stays. n_lines counts lines before the removal. A null text stays null and
    counts as one empty line. Every row counts as a document; rows that repeat a key keep
    and lose the same lines. Columns named n_lines or n_dropped are replaced.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(1 << (8 * size // least_chars).bit_length(), LEAST_BITS), MOST_BITS)
    seen_again = spark.sparkContext.broadcast(_repeat_filter(named.select("text"), least_chars, bits // 64))
    key_type = named.schema["key"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = seen_again.value
        for part in chunks(batches):
            lines = _Lines(part.column("text"), least_chars)
            at, bits = _slots(lines.hashes, len(repeats))
            own = {(t, lines.digest(i)) for i, t in ((i, lines.texts[i]) for i in np.flatnonzero((repeats[at] & bits) == bits))}
            rows = pa.array([int(t) for t, _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("key").take(rows), pa.array([d for _, d in own], pa.binary())], names=["key", "line"])

    # Written tables: the texts are searched once, and the join can split a line that very many documents hold
    scratch = Scratch(spark, "line-dedup")
    found = scratch.write(named.mapInArrow(suspects, f"key {key_type}, line binary"), "suspects")
    keepers = found.groupBy("line").agg(F.count("*").alias("n"), F.max("key").alias("keeper"))
    repeated = scratch.write(keepers.where(F.col("n") >= least_docs).select("line", "keeper"), "repeated")
    # a document without a key can't be the keeper of a line that one with a key holds
    dropped = found.join(repeated, "line").where(~F.col("key").eqNullSafe(F.col("keeper"))).groupBy("key").agg(F.collect_set("line").alias("lines"))

    kept = [f for f in docs.schema if f.name.lower() not in ("n_lines", "n_dropped")]
    result = StructType([*kept, *StructType.fromDDL("n_lines long, n_dropped long")])
    mark = "lines to drop"
    joined = docs.select(*(F.col(f.name) for f in kept)).join(dropped.select(F.col("key").alias("key of " + mark), F.col("lines").alias(mark)), F.col(key).eqNullSafe(F.col("key of " + mark)), "left").drop("key of " + mark)
    arrow = to_arrow_schema(result)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strip = WHITE_SPACE.decode()
        lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
        for part in chunks(batches, text):
            texts, lines, lost = part.column(text).to_pylist(), [], []
            for i, drop in enumerate(part.column(mark).to_pylist()):
                own = (texts[i] or "").split("\n") if drop else None
                lines.append(len(own) if drop else (texts[i] or "").count("\n") + 1)
                if drop:
                    gone = set(drop)
                    left = [x for x in own if hashlib.blake2b(x.strip(strip).translate(lower).encode(), digest_size=16).digest() not in gone]
                    texts[i] = "\n".join(left)
                lost.append(len(own) - len(left) if drop else 0)
            made = {text: texts, "n_lines": lines, "n_dropped": lost}
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) if f.name in made else part.column(f.name) for f in arrow], names=arrow.names)

    return joined.mapInArrow(cut, result)
