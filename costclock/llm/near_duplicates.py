"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find.

A document is the set of its word shingles. SuperMinHash gives each element one
permutation of the signature's positions instead of independent hashes, which
lowers the variance of the similarity estimate, and stops once no later rank can
change the signature. Documents that agree on a band of the signature are
candidates; only pairs whose full shingle sets are similar enough become links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import Scratch
from .words import ASCII_LOWER, chunks, find_words, hash_spans, mix, text_bytes

#: Signature positions, a prime: the maps x -> a * x + b then are permutations whose ranks at two positions are as independent as those of random ones.
POSITIONS = 127
#: Rows of a band; 31 bands miss a pair of similarity 0.8 once in ten million times.
BAND_ROWS = 4
#: Documents of a bucket that one task compares with each other.
BLOCK = 512
_RANK_BITS = 25


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): text i has the sorted distinct shingle hashes[first[i] : first[i + 1]].

    A text with fewer than `size` words has one shingle of all its words.
    """
    data, offsets = text_bytes(texts)
    data = ASCII_LOWER[data]
    words = find_words(data, offsets)
    hashes, counts = hash_spans(data, words.starts, words.ends), np.diff(words.first)
    shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(shingles))
    owner = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(first[-1]) - first[owner] + words.first[owner]
    joined = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(hashes, np.zeros(size, dtype=np.uint64))
    for k in range(size):
        joined = np.where(at + k < words.first[owner + 1], mix(joined * np.uint64(5) + padded[at + k]), joined)
    sets = [np.unique(joined[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def super_min_hash(elements: np.ndarray, first: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """One row of `positions` values for each set; the values of empty sets are the largest number."""
    signature = np.full((len(first) - 1, positions), 0xFFFFFFFF, dtype=np.uint32)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = mix(elements + np.uint64(1))
    step = (place >> np.uint64(32)) % np.uint64(positions - 1) + np.uint64(1)
    place = (place & np.uint64(0xFFFFFFFF)) % np.uint64(positions)
    for rank in range(positions):
        draw = mix(elements + np.uint64(0x9E3779B97F4A7C15 * (rank + 2) & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(64 - _RANK_BITS)
        np.minimum.at(signature.reshape(-1), owner * positions + place.astype(np.int64), (draw + np.uint64(rank << _RANK_BITS)).astype(np.uint32))
        # a set is done when every position holds a value that later ranks cannot beat
        open_sets = signature.max(axis=1) >= (rank + 1) << _RANK_BITS if rank + 1 < positions else np.zeros(len(signature), dtype=bool)
        still = open_sets[owner]
        if not still.any():
            break
        elements, owner, place, step = elements[still], owner[still], place[still], step[still]
        place = (place + step) % np.uint64(positions)
    return signature


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    count = signature.shape[1] // BAND_ROWS
    rows = signature[:, : count * BAND_ROWS].reshape(len(signature), count, BAND_ROWS).astype(np.uint64)
    joined = np.tile(np.arange(count, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_ROWS):
        joined = mix(joined * np.uint64(5) + rows[:, :, k])
    return joined


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, same, bands); `same` is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=4 << 20):
            elements, first = shingle_sets(part.column("text"), size)
            bands = _bands(super_min_hash(elements, first))
            full, counts = np.flatnonzero(np.diff(first)), np.diff(first)
            same = np.zeros((len(counts), 2), dtype=np.uint64)
            for k in range(2):
                if len(full):
                    same[full, k] = np.add.reduceat(mix(elements ^ np.uint64(0xA5A5A5A5 + k)), first[full])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * bands.shape[1], pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
            keys = pa.array([row.tobytes() for row in same], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), keys, lists], names=["id", "n_shingles", "same", "bands"])

    return docs.mapInArrow(run, "id long, n_shingles long, same binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=4 << 20):
            elements, first = shingle_sets(part.column("text"), size)
            sets = [elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "elements"])

    return docs.mapInArrow(run, "id long, elements binary")


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = ([np.frombuffer(x, dtype=np.uint64) for x in batch.column(c).to_pylist()] for c in ("x", "y"))
            sizes = np.array([[len(x), len(y)] for x, y in zip(one, other)]).reshape(-1, 2)
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)], dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_similar(common, sizes[:, 0], sizes[:, 1], percent)))

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _confirm_rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one bucket that are in different components so far.

    `members` has (bucket, id, component). Within a bucket, each document outside the
    component that most belong to is compared with all others. The sets of a block
    are compared through an inverted index, and of the links between a document and a
    component only one is returned. Buckets beyond a block are split, so no task holds
    more than two blocks.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
    rows = members.join(buckets, "bucket").withColumns({"outside": F.ceil((F.col("n") - F.col("main.n")) / BLOCK), "all": F.ceil(F.col("n") / BLOCK)})
    block = lambda blocks: F.pmod(F.xxhash64("id"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    left = rows.where("component <> main.component").select("bucket", "id", "component", block("outside").alias("i"), every("all").alias("j"), F.lit(True).alias("left"))
    right = rows.select("bucket", "id", "component", every("outside").alias("i"), block("all").alias("j"), F.lit(False).alias("left"))

    def compare(table: pa.Table) -> pa.Table:
        is_left = table.column("left").to_numpy()
        component, ids = table.column("component").to_numpy(), table.column("id").to_numpy()
        elements = [np.frombuffer(x, dtype=np.uint64) for x in table.column("elements").to_pylist()]
        sizes = np.array([len(x) for x in elements])
        lefts, found = np.flatnonzero(is_left), []
        if len(lefts):
            flat, owner = np.concatenate([elements[i] for i in lefts]), np.repeat(np.arange(len(lefts)), sizes[lefts])
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            for k in np.flatnonzero(~is_left):
                begin, end = np.searchsorted(flat, elements[k]), np.searchsorted(flat, elements[k], side="right")
                runs = end - begin
                hits = owner[np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())]
                common = np.bincount(hits, minlength=len(lefts))
                good = lefts[_similar(common, sizes[lefts], sizes[k], percent) & (component[lefts] != component[k])]
                found += [(component[i], component[k], ids[i], ids[k]) for i in good]
        one = {(a, b): (x, y) for a, b, x, y in found}  # enough to join the two components
        return pa.table({"a": pa.array([x for x, _ in one.values()], pa.int64()), "b": pa.array([y for _, y in one.values()], pa.int64())})

    return left.union(right).join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, least_percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id, kept) of each row of `docs`; kept is true for the least key of a component.

    Keys are whole numbers. Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `least_percent` percent. Documents without words have no shingles and no links. Rows
    that repeat a key share a component; of different texts the least is compared. Rows without a key are kept, outside any component.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = scratch.write(_signatures(named, shingle_words), "signatures")
    full = signed.where("n_shingles > 0 and id is not null")

    # equal sets are linked without a comparison, and one of them stands for all
    copies = scratch.write(full.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first"), "copies")
    equal = full.join(copies, "same").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    single = full.join(equal.select(F.col("a").alias("id")), "id", "left_anti").select("id", F.explode("bands").alias("bucket"))
    leads = single.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id").alias("order"), "id")).alias("lead"), F.count("*").alias("n"))
    shared = leads.where("n > 1").select(F.col("bucket").alias("led"), F.col("lead.id").alias("lead"))
    # inverted, so that the leaders are dealt anew and a large bucket can be split
    members = scratch.write(single.join(shared, F.bitwise_not("bucket") == F.bitwise_not("led")).select("bucket", "id", "lead"), "members")
    chosen = named.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    sets = scratch.write(_full_sets(chosen, shingle_words), "sets")

    # first each member with its bucket's leader, then what that leaves apart
    pairs = members.where("id <> lead").select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct()
    links = scratch.write(_confirm(pairs, sets, least_percent), "links")
    found = connected_components(links, scratch, "led")
    labelled = members.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")).distinct()
    more = _confirm_rest(scratch.write(labelled, "labelled"), sets, least_percent)
    groups = connected_components(equal.union(found).union(more), scratch, "groups")

    result = signed.join(groups, "id", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """The rows of `docs` but those that are near-duplicates of a document with a lesser key."""
    groups = near_duplicates(docs, key, text, shingle_words, least_percent)
    gone = groups.where("not kept").select(key).distinct()
    return docs.alias("own").join(gone.alias("gone"), F.col(f"own.{key}") == F.col(f"gone.{key}"), "left_anti")
