"""Token ids of whole texts, exactly as the tokenizers library gives them, at several times its speed.

Byte-pair tokenizers never merge across the white space that their pre-tokenizer
splits at, nor between a letter and a comma. So a text can be cut in front of each
single space or line break that a plain character follows, and between an ASCII
letter or digit and common punctuation. Each distinct piece is then encoded once:
natural text repeats most of its pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from .words import ASCII_LOWER, hash_spans, text_bytes

#: First bytes of characters that are surely not white space: printable ASCII and lead bytes of blocks without spaces.
_PLAIN = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xDF or 0xE4 <= b <= 0xF4 for b in range(256)])
_BREAK = np.array([b in b" \n" for b in range(256)])
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_POINT = np.array([b in b",.;:!?" for b in range(256)])


#: A piece that every pre-tokenizer leaves whole, but for the space in front.
_LETTERS = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def _byte_alphabet() -> dict[int, str]:
    """How byte-level models write each byte: printable Latin-1 as itself, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


class PieceEncoder:
    """Encodes texts by their distinct pieces; remembers at most `memory` pieces."""

    def __init__(self, path: str, memory: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        same = lambda a, b: self._ids_of(a) == self._ids_of(b)
        self._drops_space, self._drops_case = same("a", " a"), same("A", "a")
        self._memory = memory
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._index: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)  # piece i ends at _ends[i + 1]

    def _encode_piece(self, piece: str) -> list[int]:
        word = _LETTERS.fullmatch(piece)
        if not word:
            return self._ids_of(piece)
        text = word[2] if self._drops_space else piece
        text = text.lower() if self._drops_case else text
        return [t.id for t in self._model.tokenize(text.encode().decode("latin-1").translate(_ALPHABET))]

    def _learn(self, pieces: list[str], keys: list[int]) -> None:
        count, used = len(self._index), int(self._ends[len(self._index)])
        found = [self._encode_piece(piece) for piece in pieces]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        total = int(sizes.sum())
        while len(self._ids) < used + total:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._ends) < count + len(found) + 1:
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used : used + total] = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=total)
        self._ends[count + 1 : count + len(found) + 1] = used + np.cumsum(sizes)
        self._index.update(zip(keys, range(count, count + len(found))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first, piece_ends, piece_tokens) of the texts; nulls count as empty.

        Text i has ids[first[i] : first[i + 1]]. Piece j ends at byte piece_ends[j] of
        the joined texts and at token piece_tokens[j].
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64), none, none
        cut = np.zeros(len(data), dtype=bool)
        breaks = _BREAK[data]
        cut[:-1] = breaks[:-1] & _PLAIN[data[1:]]
        cut[1:] |= _ALNUM[data[:-1]] & _POINT[data[1:]]
        edges = offsets[offsets < len(data)]
        before = edges[edges > 0] - 1  # a text's last byte has no successor of its own
        cut[before[breaks[before]]] = False
        cut[edges] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if self._drops_space:
            spans = hash_spans(ASCII_LOWER[data] if self._drops_case else data, starts + breaks[starts], ends)
        else:
            spans = hash_spans(data, starts, ends)
        codes, distinct = pd.factorize(spans)
        if len(self._index) + len(distinct) > self._memory:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._index]
        if new:
            example = np.zeros(len(distinct), dtype=np.int64)
            example[codes] = np.arange(len(codes))
            raw, spots = data.tobytes(), example[new]
            pieces = [raw[a:b].decode() for a, b in zip(starts[spots].tolist(), ends[spots].tolist())]
            self._learn(pieces, [keys[i] for i in new])
        known = np.fromiter(map(self._index.__getitem__, keys), dtype=np.int64, count=len(keys))[codes]
        begin = self._ends[known]
        sizes = self._ends[known + 1] - begin
        done = np.cumsum(sizes)
        ids = self._ids[np.repeat(begin - done + sizes, sizes) + np.arange(int(done[-1]))]
        first = np.append(0, done)[np.searchsorted(starts, offsets)]
        return ids, first, ends, done


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and file."""
    return PieceEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
