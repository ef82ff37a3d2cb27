"""Vectorised access to the words of many texts at once, for use inside Spark tasks.

A word is a run of bytes that a 256-entry class table marks as word bytes.
All functions work on the UTF-8 bytes of an Arrow string array, so cost is a
few NumPy passes over the text, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 4 << 20


def byte_class(separators: bytes) -> np.ndarray:
    """Table that is true for every byte but the separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


NOT_WHITE = byte_class(WHITE_SPACE)
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices each batch so that a slice holds about `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offset at which each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Word spans of many texts; text i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = NOT_WHITE) -> Words:
    """Spans of the words; a word never crosses from one text into the next."""
    inside = word_byte[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one number."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


#: Masks that keep the first 0 to 8 bytes of such a number.
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    loads, left = eight_bytes(data), ends - starts
    hashes = mix((loads[starts] & KEEP[np.minimum(left, 8)]) ^ (left.astype(np.uint64) << np.uint64(56)))
    active, at = np.flatnonzero(left > 8), 8
    while len(active):
        more = loads[starts[active] + at] & KEEP[np.minimum(left[active] - at, 8)]
        hashes[active] = mix(hashes[active] * np.uint64(3) + more)
        at += 8
        active = active[left[active] > at]
    return hashes
