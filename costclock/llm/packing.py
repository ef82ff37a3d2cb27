"""Packs tokenised documents into fixed windows, in order, with little padding.

The token stream of consecutive documents is cut into windows. Dynamic programming
chooses the cuts: each window costs its padding, and a cut inside a document costs a
penalty, less at the end of a sentence than elsewhere. The best predecessor of each
cut is the front of a monotone queue, so the work grows with the number of sentences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder
from .words import chunks, text_bytes

#: What a cut costs, in tokens of padding.
SENTENCE_CUT, FORCED_CUT = 2, 12
#: A sentence that is longer than the window may also be cut inside, at this distance.
INNER_CUTS = 24
_ENDS_SENTENCE = np.array([b in b".!?\n" for b in range(256)])


def choose_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> np.ndarray:
    """The cheapest cuts of a stream that begins at 0, from the ascending `places` where it may be cut.

    Neighbouring places are at most `window` apart. The last cut lies less than a window
    before the last place; what follows it is left for later windows.
    """
    at, extra = [0, *places.tolist()], [0, *costs.tolist()]
    best, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + place, cut), ascending
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - window:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = total = value + window - place + extra[j]
        total += place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    last = int(np.searchsorted(at, at[-1] - window, side="right"))
    j = min(range(last, len(at)), key=lambda k: (best[k], -at[k])) if at[-1] >= window else 0
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return np.array(cuts[::-1], dtype=np.int64)


def _candidates(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, at most `window` apart, and what each cut costs."""
    step = min(INNER_CUTS, window)
    natural = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(natural, prepend=0)
    inner = [np.arange(end - gap + step, end, step) for end, gap in zip(natural[gaps > window], gaps[gaps > window])]
    forced = np.concatenate([*inner, np.zeros(0, dtype=np.int64)])
    places = np.concatenate([natural, forced])
    costs = np.concatenate([np.where(np.isin(natural, doc_ends), 0, SENTENCE_CUT), np.full(len(forced), FORCED_CUT)])
    order = np.argsort(places)
    return places[order], costs[order]


def _powers_of_two(length: int) -> np.ndarray:
    """Cuts a rest into lengths that are powers of two, which need no padding."""
    parts = [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]
    return np.cumsum(parts)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row for each piece of a document: key, start, length, token_ids, doc_tokens, sequence_id, offset.

    Documents are taken in the order of their keys, each followed by `end_id`; a null text
    is empty. A piece is the part of a document in one sequence of at most `window` tokens:
    `start` counts the document's tokens before it, `offset` the sequence's. token_ids are
    little-endian 32-bit numbers. Rows that repeat a key are documents of their own. Where a
    task's stream ends, the rest becomes sequences whose lengths are powers of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(tokenizer).encode, TaskContext.get().partitionId() << 32
        # of the documents that are not packed yet: token ids, ends of documents and sentences, keys, sizes, tokens packed before
        ids, doc_ends, sentence_ends = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, sizes, packed = None, np.zeros(0, np.int64), 0

        def emit(cuts: np.ndarray) -> pa.RecordBatch:
            nonlocal ids, doc_ends, sentence_ends, keys, sizes, packed, sequence
            to = int(cuts[-1])
            starts = np.union1d(np.append(0, cuts[:-1]), doc_ends[doc_ends < to])
            ends = np.append(starts[1:], to)
            doc, number = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
            before = np.append(-packed, doc_ends)[doc]
            offsets = pa.array(np.append(starts, to) * 4, pa.int64())
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(ids[:to].astype("<u4").tobytes())])
            columns = [keys.take(pa.array(doc)), starts - before, ends - starts, pieces.cast(pa.binary()), sizes[doc], sequence + number, starts - np.append(0, cuts)[number]]
            sequence += len(cuts)
            done = int(np.searchsorted(doc_ends, to, side="right"))
            packed = to - int(doc_ends[done - 1]) if done else packed + to
            ids, doc_ends, sentence_ends, keys, sizes = ids[to:], doc_ends[done:] - to, sentence_ends[sentence_ends > to] - to, keys.slice(done), sizes[done:]
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["key", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        for part in chunks(batches, limit=4 << 20):
            new, first, piece_ends, piece_tokens = encode(part.column("text"))
            data = text_bytes(part.column("text"))[0]
            closing = np.flatnonzero(_ENDS_SENTENCE[data[piece_ends - 1]]) if len(piece_ends) else np.zeros(0, np.int64)
            inside = piece_tokens[closing]
            inside = inside + np.searchsorted(first[1:], inside, side="left")  # end ids of the documents before
            ends = first[1:] + np.arange(1, part.num_rows + 1)
            at = len(ids)
            ids = np.concatenate([ids, np.insert(new, first[1:], end_id)])
            doc_ends, sentence_ends = np.append(doc_ends, ends + at), np.append(sentence_ends, inside + at)
            sizes = np.append(sizes, np.diff(ends, prepend=0))
            own = part.column("key")
            keys = own if keys is None else pa.concat_arrays([keys, own])
            cuts = choose_cuts(*_candidates(doc_ends, sentence_ends[sentence_ends > 0], window), window)
            if len(cuts):
                yield emit(cuts)
        if len(ids):
            yield emit(_powers_of_two(len(ids)))

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = named.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    schema = f"key {named.schema['key'].dataType.simpleString()}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return ordered.mapInArrow(run, schema).withColumnRenamed("key", key)
