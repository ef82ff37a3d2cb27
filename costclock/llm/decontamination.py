"""Finds benchmark passages in documents by greedy string tiling.

Windows of a few words that a document shares with a benchmark item are seeds. Seeds
grow into matches, and the longest match that touches nothing marked yet is marked
again and again. The marked share of the item does not depend on the order of its
parts, so a passage whose sentences were moved about is found as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, ASCII_LOWER, Words, chunks, find_words, hash_spans, text_bytes

#: Benchmark text that one pass over the documents looks for, in bytes.
BLOCK_BYTES = 16 << 20


def _windows(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, the starts of all windows of `size` words, and each window's Karp-Rabin hash."""
    data, offsets = text_bytes(texts)
    data = ASCII_LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    hashes, sums = hash_spans(data, words.starts, words.ends), np.zeros(max(len(words.starts) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(sums)]
    ends = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(sums)) + size <= ends[: len(sums)])
    return words, starts, sums[starts]


def tile(hits: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (document word, item word, length) from the starts of shared windows of `size` words.

    The longest match is marked first, of equally long ones the first in the document.
    What marked words leave of a match counts as a new match if `size` words remain.
    """
    runs: list[list[int]] = []
    for a, b in sorted(hits, key=lambda hit: (hit[0] - hit[1], hit[0])):
        if runs and runs[-1][0] - runs[-1][1] == a - b and runs[-1][0] + runs[-1][2] - size + 1 == a:
            runs[-1][2] += 1
        else:
            runs.append([a, b, size])
    heap = [(-n, a, b) for a, b, n in runs]
    heapq.heapify(heap)
    in_document: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [a + k not in in_document and b + k not in in_item for k in range(-n)]
        if all(free):
            tiles.append((a, b, -n))
            in_document.update(range(a, a - n))
            in_item.update(range(b, b - n))
            continue
        begin = 0
        for k in range(-n + 1):
            if k == -n or not free[k]:
                if k - begin >= size:
                    heapq.heappush(heap, (begin - k, a + begin, b + begin))
                begin = k + 1
    return tiles


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    least_match: int = 5, least_coverage: float = 0.5,
) -> DataFrame:
    """(key, item, coverage, n_tiles, passages) for each document that holds at least `least_coverage` of an item's words.

    Words are runs of letters and digits without regard to ASCII case. Tiles have at
    least `least_match` words, so shorter items can't be found. Null and empty texts match
    nothing. Repeated rows give repeated results. The benchmark is broadcast in blocks of
    bounded size, each for one pass over the documents.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    key_type, item_type = named.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"key {key_type}, item {item_type}, coverage double, n_tiles int, passages array<string>"
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))

    def search(block: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        words, starts, hashes = _windows(table.column("text").combine_chunks(), least_match)
        order = np.argsort(hashes, kind="stable")
        owners = np.searchsorted(words.first, starts, side="right") - 1
        shared = spark.sparkContext.broadcast((hashes[order], owners[order], (starts - words.first[owners])[order], np.diff(words.first), table.column("item").to_pylist()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds, seed_item, seed_at, sizes, names = shared.value
            sieve = np.zeros(1 << 22, dtype=bool)
            sieve[(seeds >> np.uint64(42)).astype(np.int64)] = True
            for part in chunks(batches):
                words, starts, hashes = _windows(part.column("text"), least_match)
                likely = np.flatnonzero(sieve[(hashes >> np.uint64(42)).astype(np.int64)])
                begin, end = (np.searchsorted(seeds, hashes[likely], side=side) for side in ("left", "right"))
                hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
                for at, a, b in zip(starts[likely[end > begin]].tolist(), begin[end > begin].tolist(), end[end > begin].tolist()):
                    owner = int(np.searchsorted(words.first, at, side="right")) - 1
                    for k in range(a, b):
                        hits.setdefault((owner, int(seed_item[k])), []).append((at, int(seed_at[k])))
                rows, raw = [], text_bytes(part.column("text"))[0]
                for (owner, i), own in hits.items():
                    tiles = tile(own, least_match)
                    coverage = sum(n for _, _, n in tiles) / int(sizes[i])
                    if coverage >= least_coverage:
                        passages = [raw[words.starts[a] : words.ends[a + n - 1]].tobytes().decode() for a, _, n in sorted(tiles)]
                        rows.append((owner, names[i], coverage, len(tiles), passages))
                columns = list(zip(*rows)) or [()] * 5
                keys = part.column("key").take(pa.array(columns[0], pa.int64()))
                made = [pa.array(c, t) for c, t in zip(columns[1:], (table.schema.field("item").type, pa.float64(), pa.int32(), pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays([keys, *made], names=["key", "item", "coverage", "n_tiles", "passages"])

        return named.mapInArrow(run, schema)

    found = reduce(DataFrame.union, map(search, range(blocks)))
    return found.withColumnsRenamed({"key": key, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` whose key no contaminated document has."""
    found = find_contamination(docs, benchmark, key, **options).select(key).distinct()
    return docs.alias("own").join(found.alias("found"), F.col(f"own.{key}").eqNullSafe(F.col(f"found.{key}")), "left_anti")
