"""Which tokens of one tokenizer stand for which tokens of another, in every text and overall.

Both tokenizers encode the whole text. Where a token of each ends at the same byte and the
next ones begin with a space, nothing reaches across, so these anchors split a document
into short windows of token ids. Natural text repeats most of its windows, so of every few megabytes
each distinct pair of id tuples is aligned once, and its alignment serves all the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import Scratch
from .tokens import PieceEncoder, _byte_alphabet
from .words import chunks, hash_spans, mix, text_bytes

#: Pairs of ids whose counts go to every task; the occurrences of rarer ones are joined with theirs.
COMMON_PAIRS = 1_000_000
#: Distinct pieces that a worker remembers.
_MEMORY = 150_000
_SPACE = 32


class _Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The tokens' bytes one after another."""
        sizes = self.sizes[ids]
        return self.letters[np.repeat(self.begins[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class ByteLevel(PieceEncoder):
    """A byte-level tokenizer that reads the names of special tokens as plain text."""

    def __init__(self, path: str):
        super().__init__(path, memory=2 * _MEMORY)
        self._tokenizer.encode_special_tokens = True
        letters = {char: byte for byte, char in _byte_alphabet().items()}
        spell = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.spelling = _Spelling([spell(self._tokenizer.id_to_token(i)) for i in range(self.vocabulary)])


class SentencePieces:
    """A SentencePiece model of which no piece has a space behind another character.

    So no token reaches over a space that follows another character. The text between
    two such places is encoded once and remembered.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._whole = any("▁" in p.lstrip("▁") for p in pieces)
        byte = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in pieces]
        self.spelling = _Spelling([bytes.fromhex(b[1]) if b else p.replace("▁", " ").encode() for b, p in zip(byte, pieces)])
        self._known: dict[int, np.ndarray] = {}
        self._before = self._model.encode("a")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): text i, which begins with the space that the model adds, has ids[first[i] : first[i + 1]]."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        cut = np.zeros(len(data), dtype=bool)
        if not self._whole:
            cut[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(hash_spans(data, starts, ends))
        if len(self._known) + len(distinct) > _MEMORY:
            self._known = {}
        keys, example = distinct.tolist(), np.zeros(len(distinct), dtype=np.int64)
        example[codes] = np.arange(len(codes))
        new = [i for i, key in enumerate(keys) if key not in self._known]
        raw = data.tobytes()
        # behind another word a piece keeps all its spaces
        found = self._model.encode(["a" + raw[starts[example[i]] : ends[example[i]]].decode() for i in new], num_threads=1) if new else []
        self._known.update((keys[i], np.array(ids[len(self._before) :], dtype=np.int64)) for i, ids in zip(new, found))
        ids = [self._known[key] for key in keys]
        sizes, flat = np.array([len(x) for x in ids], dtype=np.int64), np.concatenate(ids)
        begins, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        done = np.cumsum(counts)
        return flat[np.repeat(begins - done + counts, counts) + np.arange(done[-1])], np.append(0, done)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, SentencePieces]:
    """One of each for every worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteLevel(byte_level), SentencePieces(pieces)


@lru_cache(maxsize=1)
def _spellings(byte_level: str, pieces: str) -> tuple[_Spelling, _Spelling]:
    """The tokens' bytes alone; a worker that aligns gives up its tokenizers and the pieces they remember."""
    one, other = _tokenizers(byte_level, pieces)
    _tokenizers.cache_clear()
    return one.spelling, other.spelling


@lru_cache(maxsize=1)
def _digits(count: int = 1 << 17) -> _Spelling:
    """Ids in decimal."""
    return _Spelling([str(i).encode() for i in range(count)])


def _spelled_right(ids: np.ndarray, first: np.ndarray, spelling: _Spelling, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' bytes joined are its bytes."""
    sizes = np.append(0, np.cumsum(spelling.sizes[ids]))[first]
    right = np.diff(sizes) == np.diff(offsets)
    same = spelling.join(ids[np.repeat(right, np.diff(first))]) == data[np.repeat(right, np.diff(offsets))]
    good, bounds = np.append(0, np.cumsum(same)), np.append(0, np.cumsum(np.diff(offsets)[right]))
    right[right] = np.diff(good[bounds]) == np.diff(bounds)
    return right


def _id_type(spelling: _Spelling) -> np.dtype:
    """The little-endian numbers in which a vocabulary's ids are kept: 16 bits if all fit, which halves every batch."""
    return np.dtype("<u2" if len(spelling.sizes) <= 1 << 16 else "<u4")


def _tokenized(named: DataFrame, byte_level: str, pieces: str, key_type: str) -> DataFrame:
    """(key, a, b): both tokenizers' ids of each text, as numbers of their `_id_type`; none where bytes are lost."""

    def lists(ids: np.ndarray, first: np.ndarray, right: np.ndarray, spelling: _Spelling) -> pa.Array:
        kept = ids[np.repeat(right, np.diff(first))].astype(_id_type(spelling))
        ends = np.cumsum(np.diff(first) * right * kept.itemsize)
        return pa.BinaryArray.from_buffers(pa.binary(), len(right), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(kept.tobytes())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = _tokenizers(byte_level, pieces)
        for part in chunks(batches, limit=1 << 20):
            texts = part.column("text").cast(pa.large_string()).fill_null("")
            full = pc.greater(pc.binary_length(texts), 0)
            spaced = pc.if_else(full, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), texts)
            data, offsets = text_bytes(spaced)
            a, first_a, _, _ = one.encode(spaced)
            b, first_b = other.encode(spaced)
            right = _spelled_right(a, first_a, one.spelling, data, offsets) & _spelled_right(b, first_b, other.spelling, data, offsets)
            yield pa.RecordBatch.from_arrays([part.column("key"), lists(a, first_a, right, one.spelling), lists(b, first_b, right, other.spelling)], names=["key", "a", "b"])
            pa.default_memory_pool().release_unused()  # else it keeps what earlier batches took

    return named.mapInArrow(run, f"key {key_type}, a binary, b binary")


class _Windows:
    """The windows of many tokenised texts; each distinct pair of id tuples is aligned once.

    Text i has windows first[i] to first[i + 1], and `codes` says which distinct one each
    is. Distinct window w has sizes[w] of the `links`, pairs of ids as a << 32 | b. Both
    sides of a window cover the same bytes, so ends can be compared over all windows at once.
    """

    def __init__(self, a: pa.Array, b: pa.Array, one: _Spelling, other: _Spelling):
        (ids_a, first_a), (ids_b, first_b) = self._ids(a, one), self._ids(b, other)
        self.count_a, self.count_b = np.diff(first_a), np.diff(first_b)
        ends_a, ends_b = np.cumsum(one.sizes[ids_a]), np.cumsum(other.sizes[ids_b])
        stops_a, stops_b = self._anchors(ids_a, first_a, ends_a, one, ends_b), self._anchors(ids_b, first_b, ends_b, other, ends_a)
        self.codes, distinct = pd.factorize(self._hashes(ids_a, stops_a) * np.uint64(3) + self._hashes(ids_b, stops_b))
        self.first = np.searchsorted(stops_a, first_a, side="right")
        example = np.zeros(len(distinct), dtype=np.int64)
        example[self.codes] = np.arange(len(self.codes))

        self._a, self._b = self._tokens_of(ids_a, stops_a, example), self._tokens_of(ids_b, stops_b, example)
        self._ends_a, self._ends_b = np.cumsum(one.sizes[self._a]), np.cumsum(other.sizes[self._b])
        total = int(self._ends_a[-1]) if len(self._a) else 0
        in_a, in_b = np.zeros(total + 1, dtype=bool), np.zeros(total + 1, dtype=bool)
        in_a[self._ends_a], in_b[self._ends_b] = True, True
        # between two ends that follow each other lies one token of each, and every overlap is one such place
        ends, self._shared = np.flatnonzero(in_a | in_b), np.flatnonzero(in_a & in_b)
        self.links = (self._a[np.searchsorted(self._ends_a, ends)].astype(np.int64) << 32) | self._b[np.searchsorted(self._ends_b, ends)]
        begins = np.append(0, stops_a)
        self._stops = np.append(0, self._ends_a)[np.cumsum(np.append(0, begins[example + 1] - begins[example]))]
        self.sizes = np.diff(np.searchsorted(ends, self._stops, side="right"))
        self.group_counts = np.diff(np.searchsorted(self._shared, self._stops, side="right"))

    def groups(self, digits: _Spelling) -> list[str]:
        """The groups between shared ends of each distinct window, written as "a1,a2|b1;a3|b2"."""
        group_a, group_b = np.searchsorted(self._shared, self._ends_a), np.searchsorted(self._shared, self._ends_b)
        place_a = np.arange(len(self._a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(self._b)) + np.searchsorted(group_a, group_b, side="right")
        ids, marks = np.zeros(len(self._a) + len(self._b), dtype=np.int64), np.zeros(len(self._a) + len(self._b), dtype=np.uint8)
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        ids[place_a], marks[place_a] = self._a, np.where(last(group_a), ord("|"), ord(","))
        ids[place_b], marks[place_b] = self._b, np.where(last(group_b), ord(";"), ord(","))
        sizes = digits.sizes[ids]
        ends = np.cumsum(sizes + 1)
        letters = np.ones(int(ends[-1]) if len(ends) else 0, dtype=bool)
        letters[ends - 1] = False
        written = np.empty(len(letters), dtype=np.uint8)
        written[letters], written[ends - 1] = digits.join(ids), marks
        text = written.tobytes().decode("ascii")
        tokens = np.searchsorted(self._ends_a, self._stops, side="right") + np.searchsorted(self._ends_b, self._stops, side="right")
        bounds = np.append(0, ends)[tokens].tolist()
        return [text[x : y - 1] for x, y in zip(bounds, bounds[1:])]

    @staticmethod
    def _tokens_of(ids: np.ndarray, stops: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The ids of some windows one after another."""
        begins = np.append(0, stops)
        sizes = begins[windows + 1] - begins[windows]
        return ids[np.repeat(begins[windows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    @staticmethod
    def _ids(lists: pa.Array, spelling: _Spelling) -> tuple[np.ndarray, np.ndarray]:
        kind = _id_type(spelling)
        sizes = pc.binary_length(lists).to_numpy(zero_copy_only=False) // kind.itemsize
        return np.frombuffer(b"".join(lists.to_pylist()), dtype=kind).astype(np.uint32), np.append(0, np.cumsum(sizes))

    @staticmethod
    def _anchors(ids: np.ndarray, first: np.ndarray, ends: np.ndarray, spelling: _Spelling, others: np.ndarray) -> np.ndarray:
        """Where windows end: at shared ends before a token with a space, and with the text."""
        ended = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=bool)
        ended[others] = True
        anchor = ended[ends]
        anchor[:-1] &= spelling.spaced[ids[1:]]
        anchor[first[1:][np.diff(first) > 0] - 1] = True
        return np.flatnonzero(anchor) + 1

    @staticmethod
    def _hashes(ids: np.ndarray, stops: np.ndarray) -> np.ndarray:
        begins = np.append(0, stops)[:-1]
        within = np.arange(len(ids)) - np.repeat(begins, stops - begins)
        spread = mix(ids.astype(np.uint64) + (within.astype(np.uint64) << np.uint64(32)) + np.uint64(1))
        return np.add.reduceat(spread, begins) if len(begins) else np.zeros(0, dtype=np.uint64)

    def per_window(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value for each link, for each distinct window."""
        return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(self.sizes))])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value for each distinct window, for each text."""
        return np.diff(np.append(0, np.cumsum(values[self.codes]))[self.first])


def _over_windows(tokens: DataFrame, byte_level: str, pieces: str, schema: str, make: Callable[[pa.RecordBatch, _Windows], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = _spellings(byte_level, pieces)
        for part in chunks(batches, "a", _id_type(one).itemsize << 18):
            yield make(part, _Windows(part.column("a"), part.column("b"), one, other))
            pa.default_memory_pool().release_unused()

    return tokens.mapInArrow(run, schema)


def align_tokenizers(
    docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each row of `docs`.

    `byte_level` (A) and `pieces` (B) are the files of a byte-level and a SentencePiece
    tokenizer. Both encode the text behind one space; the names of special tokens are plain
    text. Bytes at which tokens of both end cut the text into groups, written as
    "a1,a2|b1;a3|b2,b3". Tokens whose bytes overlap are linked. A pair of ids counts as
    often as it is linked in the whole table: count_sum adds these counts over the text's
    links, and n_best is the number of links whose count is the highest of their B id.
    A text that is null or empty, or that a tokenizer does not give back byte for byte, has
    no tokens: zeros and an empty `groups`. Repeated rows count each time.

    The counts of the `common_pairs` most frequent pairs go to every task.
    """
    scratch, spark = Scratch(docs.sparkSession, "alignment"), docs.sparkSession
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = named.schema["key"].dataType.simpleString()
    tokens = scratch.write(_tokenized(named, byte_level, pieces, key_type).withColumn("row", F.monotonically_increasing_id()), "tokens")

    def count(part: pa.RecordBatch, found: _Windows) -> pa.RecordBatch:
        times = np.repeat(np.bincount(found.codes, minlength=len(found.sizes)), found.sizes)
        codes, pairs = pd.factorize(found.links)
        n = np.bincount(codes, weights=times, minlength=len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n)], names=["pair", "n"])

    counted = _over_windows(tokens, byte_level, pieces, "pair long, n long", count)
    counts = scratch.write(counted.groupBy("pair").agg(F.sum("n").alias("n")), "counts")
    # one number for each id of a vocabulary, and a bounded number of pairs
    highest = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(max(highest.column("b").to_pylist(), default=0) + 1, dtype=np.int64)
    best[highest.column("b").to_numpy()] = highest.column("n").to_numpy()
    common = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    known_pairs, known_counts = (common.column(c).to_numpy() for c in ("pair", "n"))
    table = spark.sparkContext.broadcast((np.append(known_pairs, np.int64(2**63 - 1)), np.append(known_counts, 0), best))

    def look_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, rare) of each pair; the count of a rare one is 0."""
        keys, values, _ = table.value
        at = np.searchsorted(keys, pairs)
        rare = keys[at] != pairs
        return np.where(rare, 0, values[at]), rare

    def rare_links(part: pa.RecordBatch, found: _Windows) -> pa.RecordBatch:
        rare = look_up(found.links)[1]
        begins = np.append(0, np.cumsum(found.sizes))
        windows = np.flatnonzero((found.per_window(rare) > 0)[found.codes])
        links = [found.links[begins[w] : begins[w + 1]][rare[begins[w] : begins[w + 1]]] for w in found.codes[windows].tolist()]
        texts = np.repeat(np.searchsorted(found.first, windows, side="right") - 1, [len(x) for x in links])
        return pa.RecordBatch.from_arrays([part.column("row").take(pa.array(texts, pa.int64())), pa.array(np.concatenate([*links, np.zeros(0, dtype=np.int64)]))], names=["row", "pair"])

    rare = _over_windows(tokens, byte_level, pieces, "row long, pair long", rare_links).groupBy("row", "pair").agg(F.count("*").alias("times"))
    top = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("top"))
    valued = counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).join(top, "b").select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_best"))
    sums = rare.join(valued, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("rare_sum"), F.sum(F.col("times") * F.col("is_best")).alias("rare_best"))
    if common.num_rows == common_pairs:
        tokens = tokens.join(scratch.write(sums, "rare"), "row", "left")
    else:  # every pair is among the common ones
        tokens = tokens.withColumns({"rare_sum": F.lit(None).cast("long"), "rare_best": F.lit(None).cast("long")})

    def score(part: pa.RecordBatch, found: _Windows) -> pa.RecordBatch:
        n, is_rare = look_up(found.links)
        is_best = ~is_rare & (n == table.value[2][found.links & 0xFFFFFFFF])
        more = [pc.fill_null(part.column(c), 0).to_numpy(zero_copy_only=False) for c in ("rare_best", "rare_sum")]
        written, codes = found.groups(_digits()), found.codes.tolist()
        groups = [";".join([written[w] for w in codes[a:b]]) for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist())]
        made = [found.count_a, found.count_b, found.per_text(found.group_counts), found.per_text(found.sizes), found.per_text(found.per_window(is_best)) + more[0], found.per_text(found.per_window(n)) + more[1]]
        return pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, made), pa.array(groups, pa.string())], names=names)

    names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    scored = _over_windows(tokens, byte_level, pieces, f"key {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string", score)
    return scored.withColumnRenamed("key", key)
