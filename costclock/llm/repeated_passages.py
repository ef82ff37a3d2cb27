"""Removal of passages that occur earlier in the corpus, by longest-previous-factor arrays.

A suffix array puts equal passages next to each other. For every suffix, the nearest
suffixes before and after it in that order which start earlier in the corpus give the
longest match that starts earlier. Wherever that match is long enough, its bytes go, so
the first occurrence of a passage stays and later ones are removed.

No machine could sort all suffixes, so they are dealt out by content. Every passage of
the wanted length holds a least hash among its short substrings, its anchor, which
depends on its bytes alone: equal passages have equal anchors and meet in one task. Only
passages whose anchor occurs in two places, or twice in one text, are sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .frames import Scratch
from .words import chunks, eight_bytes, mix, text_bytes

#: Runs of passages with one anchor that meet in one task; the rest of a common anchor's runs meet in others.
SHARED_RUNS = 4096
#: Passages that a task sorts at once, unless one group alone has more.
SORTED_AT_ONCE = 150_000
#: The new columns of a result.
COLUMNS = "n_bytes long, n_removed long, n_spans long, removed array<struct<start: long, stop: long>>, kept binary"


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` bytes (8 at least) from each position on."""
    spread = np.uint64(0x9E3779B97F4A7C15)
    hashes, covered = mix(eight_bytes(data)[: max(len(data) - 7, 0)]), 8
    while covered < size:
        step = min(covered, size - covered)
        hashes, covered = hashes[: max(len(hashes) - step, 0)] * spread + hashes[step:], covered + step
    return mix(hashes)


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each position on."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[: max(len(values) - step, 0)], values[step:]), covered + step
    return values


class _Runs:
    """The passages of many texts as runs of neighbouring starts that share an anchor."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        size = max(8, length // 3)
        width = length - size + 1
        hashes = _substring_hashes(self.data, size)
        anchors = _least_ahead(hashes, width)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))[: len(anchors)]
        starts = np.arange(len(anchors))
        fits = starts + length <= self.offsets[owner + 1]
        new = np.ones(len(anchors), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(new)
        stops = np.append(first[1:], len(anchors))[: len(first)]
        first, stops = first[fits[first]], stops[fits[first]]
        # a text that repeats itself has one anchor all along; its runs are cut, so that none is long
        pieces = -(-(stops - first) // width)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.starts = np.repeat(first, pieces) + nth * width
        self.stops = np.minimum(self.starts + width, np.repeat(stops, pieces))
        self.texts, self.anchors = owner[self.starts], anchors[self.starts].view(np.int64)
        # an anchor that its run goes on with after the first substring of that hash occurs twice in it
        twice = np.flatnonzero((hashes[: len(anchors)] == anchors)[:-1] & ~new[1:] & fits[:-1])
        self.repeats = np.zeros(len(self.starts), dtype=bool)
        self.repeats[np.searchsorted(self.starts, twice, side="right") - 1] = True


def _anchors(named: DataFrame, length: int) -> DataFrame:
    """(anchor, doc, n): how many runs of each text have an anchor; one that may repeat a passage counts twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            runs = _Runs(part.column("text"), length)
            order = np.lexsort((runs.anchors, runs.texts))
            texts, anchors = runs.texts[order], runs.anchors[order]
            first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (anchors[1:] != anchors[:-1]))[: len(order)])
            total = np.append(0, np.cumsum(1 + runs.repeats[order]))
            counts = np.diff(total[np.append(first, len(order))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[first]), part.column("doc").take(pa.array(texts[first])), pa.array(counts)], names=["anchor", "doc", "n"])

    return named.select("doc", "text").mapInArrow(run, "anchor long, doc long, n int")


def _shared_passages(sources: DataFrame, length: int, key_type: str) -> DataFrame:
    """The runs whose anchor is among those the text shares: (anchor, part, key, doc, start, count, bytes, split)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            runs, shared = _Runs(part.column("text"), length), part.column("shared")
            anchors, parts = (shared.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("anchor", "parts"))
            bounds = np.append(0, np.cumsum(pc.list_value_length(shared).to_numpy(zero_copy_only=False)))
            edges = np.searchsorted(runs.texts, np.arange(part.num_rows + 1))
            chosen, dealt = [], []
            for i in range(part.num_rows):
                own, order = anchors[bounds[i] : bounds[i + 1]], np.argsort(anchors[bounds[i] : bounds[i + 1]])
                wanted = runs.anchors[edges[i] : edges[i + 1]]
                at = order[np.minimum(np.searchsorted(own, wanted, sorter=order), len(own) - 1)]
                found = np.flatnonzero(own[at] == wanted)
                chosen.append(found + edges[i])
                dealt.append(parts[bounds[i] : bounds[i + 1]][at[found]])
            chosen, dealt = np.concatenate(chosen), np.concatenate(dealt).astype(np.int64)
            starts, counts, texts = runs.starts[chosen], (runs.stops - runs.starts)[chosen], runs.texts[chosen]
            rows = pa.array(texts)
            docs = part.column("doc").take(rows)
            spread = mix(docs.to_numpy().astype(np.uint64) + starts.astype(np.uint64)) % dealt.astype(np.uint64)
            raw = runs.data.tobytes()
            made = {
                "anchor": pa.array(runs.anchors[chosen]), "part": pa.array(spread.astype(np.int32)), "key": part.column("key").take(rows), "doc": docs,
                "start": pa.array(starts - runs.offsets[texts]), "count": pa.array(counts.astype(np.int32)),
                "bytes": pa.array([raw[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())], pa.binary()), "split": pa.array(dealt > 1),
            }
            yield pa.RecordBatch.from_pydict(made)

    return sources.mapInArrow(run, f"anchor long, part int, key {key_type}, doc long, start long, count int, bytes binary, split boolean")


def longest_previous_factors(position: np.ndarray, common: np.ndarray, least: int = 1) -> np.ndarray:
    """For each suffix in suffix order, the length of its longest match that starts earlier in the text.

    `position` says where each suffix starts, and common[i] how many characters suffix i
    shares with the one before it in the order. Matches shorter than `least` count as 0.
    The nearest smaller positions on both sides are found by jumps that double in length.
    """

    def one_side(position: np.ndarray, common: np.ndarray) -> np.ndarray:
        nearest, shared = np.arange(-1, len(position) - 1), common.copy()
        shared[:1] = 0
        open_ = np.arange(len(position))
        while len(open_ := open_[(shared[open_] >= least) & (position[nearest[open_]] >= position[open_])]):
            over = nearest[open_]
            shared[open_] = np.minimum(shared[open_], shared[over])
            nearest[open_] = nearest[over]
        return np.where(shared >= least, shared, 0)

    before = one_side(position, common)
    after = one_side(position[::-1], np.append(0, common[:0:-1])[: len(common)])[::-1]
    return np.maximum(before, after)


def _positions(table: pa.Table, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers that order starts by the key of their row (none first), then its text, then the place."""
    order = pc.sort_indices(table, [("key", "ascending"), ("doc", "ascending")], null_placement="at_start")
    keys = table.select(["key", "doc"]).take(order)
    same = np.ones(max(len(keys) - 1, 0), dtype=bool)
    for column in (keys.column(0), keys.column(1)):
        a, b = column.slice(0, len(keys) - 1), column.slice(1)
        both = pc.and_(pc.is_null(a), pc.is_null(b))
        same &= pc.or_(pc.fill_null(pc.equal(a, b), False), both).to_numpy()
    rank = np.zeros(len(keys), dtype=np.int64)
    rank[order.to_numpy()] = np.append(0, np.cumsum(~same))
    return (rank[rows] << 40) + starts


def _earlier_matches(table: pa.Table, length: int) -> pa.RecordBatch:
    """(key, doc, start, stop, passage) of what occurs earlier among the runs of `table`.

    Where an anchor's runs are split over tasks, the first occurrences found here are
    returned too, with a digest of the passage, since one may lie earlier elsewhere.
    """
    counts = table.column("count").to_numpy()
    texts = table.column("bytes").to_pylist()
    data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = table.column("start").to_numpy()[rows] + within
    passages = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[rows] + within].reshape(-1).view(f"S{length}")
    order = np.argsort(passages)
    ordered = passages[order]
    common = np.full(len(order), length)
    common[:1] = 0
    differ = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    letters = ordered.view(np.uint8).reshape(-1, length)
    common[differ] = (letters[differ] != letters[differ - 1]).argmax(axis=1)
    factors = np.zeros(len(order), dtype=np.int64)
    factors[order] = longest_previous_factors(_positions(table, starts, rows)[order], common, length)
    gone = factors >= length
    # neighbouring starts of one run become one span
    begins, ends = gone.copy(), gone.copy()
    edge = rows[1:] != rows[:-1]
    begins[1:] &= ~gone[:-1] | edge
    ends[:-1] &= ~gone[1:] | edge
    a, b = np.flatnonzero(begins), np.flatnonzero(ends)
    open_ = np.flatnonzero(~gone & table.column("split").to_numpy()[rows])
    digests = [blake2b(x.ljust(length, b"\0"), digest_size=16).digest() for x in passages[open_].tolist()]
    at = np.append(a, open_)
    chosen = pa.array(rows[at])
    columns = [table.column(c).combine_chunks().take(chosen) for c in ("key", "doc")]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(starts[at]), pa.array(np.append(starts[b], starts[open_]) + length), pa.array([None] * len(a) + digests, pa.binary())],
        names=["key", "doc", "start", "stop", "passage"],
    )


def _match(shared: DataFrame, length: int, key_type: str) -> DataFrame:
    """Compares the runs that share an anchor and part, many such groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            total += pc.sum(batch.column("count")).as_py()
            if total >= SORTED_AT_ONCE:
                table = pa.Table.from_batches(waiting)
                groups = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("anchor", "part")])
                # the last group may go on in the next batch
                cut = int(np.flatnonzero((groups != groups[:, -1:]).any(axis=0)).max(initial=-1)) + 1
                if cut:
                    yield from _pieces(table.slice(0, cut), length)
                    waiting = table.slice(cut).combine_chunks().to_batches()
                    total = pc.sum(table.slice(cut).column("count")).as_py()
        if waiting:
            yield from _pieces(pa.Table.from_batches(waiting), length)

    ordered = shared.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return ordered.mapInArrow(run, f"key {key_type}, doc long, start long, stop long, passage binary")


def _pieces(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Whole groups of `table`, as many at a time as a task sorts at once."""
    counts = np.cumsum(table.column("count").to_numpy())
    groups = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("anchor", "part")])
    ends = np.append(np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1, table.num_rows)
    at = 0
    while at < table.num_rows:
        before = counts[at - 1] if at else 0
        fitting = ends[(ends > at) & (counts[ends - 1] <= before + SORTED_AT_ONCE)]
        to = int(fitting[-1] if len(fitting) else ends[ends > at][0])
        yield _earlier_matches(table.slice(at, to - at), length)
        at = to


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """`docs` with what is left of each text once passages that occur earlier are gone.

    A passage is any string of `length` bytes (8 at least) of a text's UTF-8. All bytes of
    one that also starts earlier are removed: in a row with a smaller key, or at an
    earlier place of the same text. Matches are judged on the texts as they come. New
    columns: n_bytes of the text, n_removed bytes in n_spans runs, the runs `removed` and
    the bytes `kept`, which need not be whole characters at a cut. Columns of these names
    are replaced. A null text counts as empty. Rows without a key come before all others.
    Rows that repeat a key and its text give equal results; different texts of one key
    follow each other in a fixed order.
    """
    if length < 8:
        raise ValueError("passages have 8 bytes at least")
    scratch = Scratch(docs.sparkSession, "passages")
    content = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(key).alias("key"), F.xxhash64(content).alias("doc"), content.alias("text")).where(F.octet_length("text") >= length)
    key_type = named.schema["key"].dataType.simpleString()
    same_row = lambda a, b: a["key"].eqNullSafe(b["key"]) & (a["doc"] == b["doc"])

    # of equal texts only the first is compared with others; the rest are wholly repeated
    rows = scratch.write(named.select("key", "doc", F.unhex(F.sha2("text", 256)).alias("same")), "rows")
    firsts = scratch.write(rows.groupBy("same").agg(F.min(F.struct("key", "doc")).alias("first"), F.count("*").alias("n")).select("same", "first.*", "n"), "firsts")
    copied = firsts.where("n > 1").select("same", F.struct("key").alias("first"))
    copies = rows.join(copied, "same").where(F.struct("key") > F.col("first")).select("key", "doc").distinct()

    anchors = _anchors(named, length)
    met = anchors.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.max("n").alias("most"), F.sum("n").alias("n"))
    repeated = scratch.write(met.where("a <> b or most > 1").select("anchor", F.ceil(F.col("n") / SHARED_RUNS).cast("int").alias("parts")), "repeated")
    sharing = anchors.join(repeated, "anchor").groupBy("doc").agg(F.collect_set(F.struct("anchor", "parts")).alias("shared"))
    wanted = scratch.write(sharing.join(firsts.select("key", "doc"), "doc"), "wanted")
    sources = named.join(wanted, same_row(named, wanted)).select(named["key"], named["doc"], "text", "shared")
    found = scratch.write(_match(_shared_passages(sources, length, key_type), length, key_type), "found")

    # the first occurrences of passages whose anchor was split meet by their digests
    place = F.struct("key", "doc", "start")
    loose = found.where("passage is not null")
    earliest = scratch.write(loose.groupBy("passage").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "earliest")
    later = loose.join(earliest, "passage").where(place > F.col("earliest"))
    spans = found.where("passage is null").select("key", "doc", "start", "stop").union(later.select("key", "doc", "start", "stop"))
    cuts = spans.groupBy("key", "doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("stop")))
    plan = scratch.write(cuts.union(copies.select("key", "doc", whole)), "plan")
    return _cut(docs, plan, key, text)


def _cut(docs: DataFrame, plan: DataFrame, key: str, text: str) -> DataFrame:
    """`docs` without the bytes that `plan` (key, doc, spans) lists; a span without stop is the whole text."""
    new = StructType.fromDDL(COLUMNS)
    kept = [f for f in docs.schema if f.name.lower() not in {n.name for n in new}]
    result = StructType([*kept, *new])
    arrow = to_arrow_schema(new)
    # numbered names can't clash with those of the table
    own = docs.select(*(F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)))
    names = [f.name for f in kept]
    key_at, text_at = f"c{names.index(key)}", f"c{names.index(text)}"
    content = F.coalesce(F.col(text_at), F.lit(""))
    joined = own.withColumn("hash", F.xxhash64(content)).join(plan, F.col(key_at).eqNullSafe(F.col("key")) & (F.col("hash") == F.col("doc")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text_at):
            made = {f.name: [] for f in new}
            for value, spans in zip(part.column(text_at).to_pylist(), part.column("spans").to_pylist()):
                raw, gone = (value or "").encode(), []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    stop = len(raw) if span["stop"] is None else span["stop"]
                    if gone and span["start"] <= gone[-1]["stop"]:
                        gone[-1]["stop"] = max(gone[-1]["stop"], stop)
                    else:
                        gone.append({"start": span["start"], "stop": stop})
                edges = [0, *(x for s in gone for x in (s["start"], s["stop"])), len(raw)]
                left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for name, x in zip(made, (len(raw), len(raw) - len(left), len(gone), gone, left)):
                    made[name].append(x)
            yield pa.RecordBatch.from_arrays([*(part.column(f"c{i}") for i in range(len(kept))), *(pa.array(made[f.name], f.type) for f in arrow)], names=result.names)

    return joined.select(*own.columns, "spans").mapInArrow(run, result)
