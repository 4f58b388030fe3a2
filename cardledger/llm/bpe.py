"""Byte-level BPE encoding of a text column, remembering the ids of pieces seen before.

Byte-level BPE first splits a text and then merges within each piece. Two places always
start a new piece: an ASCII letter followed by any other ASCII character, and a space
after a character that is not white space. Cutting there and encoding each distinct piece
once gives the ids of the whole text at a fraction of the time. Pieces are recognised by a
64-bit hash.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.llm.textbytes import piece_hashes, slices, utf8

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Offsets at which a piece starts, every row's first byte included."""
    start = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    start[1:] = _LETTER[before] & ~_LETTER[here] & (here < 128)
    solid = (before > 32) & (before < 127)
    solid[1:] |= (before[1:] >= 128) & (before[:-1] >= 0xC3)  # two-byte characters from U+00C0 on
    solid[2:] |= (before[2:] >= 128) & (before[:-2] >= 0xE4)  # three-byte characters from U+4000 on
    start[1:] |= solid & (here == 32)
    start[rows[:-1][rows[:-1] < len(data)]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes text columns; ``slots`` bounds the number of remembered pieces.

    Texts are either encoded or only counted. Counting remembers four times as many pieces in less
    memory. A change from one to the other forgets the pieces of the first.
    """

    def __init__(self, path: str, slots: int = 1 << 19):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [str(t.content).encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.slots, self.counting = slots, False
        self._forget()

    def _forget(self) -> None:
        n = self.slots * (4 if self.counting else 1)
        self.key = self.start = self.length = self.ids = None  # freed before the new ones are made
        self.mask, self.key, self.length = np.uint64(n - 1), np.zeros(n, np.uint64), np.zeros(n, np.uint32)
        if not self.counting:
            self.start, self.ids, self.used = np.zeros(n, np.int64), np.empty(1 << 20, np.uint32), 0

    def _switch(self, counting: bool) -> None:
        if self.counting != counting:
            self.counting = counting
            self._forget()

    def _store(self, found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        length = np.fromiter(map(len, found), np.int64, len(found))
        total = int(length.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(self.used + total, np.uint32)])
        self.ids[self.used:self.used + total] = np.fromiter((i for x in found for i in x), np.uint32, total)
        start = self.used + np.cumsum(length) - length
        self.used += total
        return start, length

    def _special(self, raw: bytes, rows: np.ndarray) -> list | None:
        """The encoded rows if any has a special token: these are found before the text is split."""
        if any(s in raw for s in self.special):
            return self._encoded(raw, rows[:-1], rows[1:])
        return None

    def _encoded(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> list:
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _looked_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The slot of each piece, the places of unknown ones, the first place of each of these and which one each is."""
        slot = (h & self.mask).astype(np.int64)
        new = np.flatnonzero(self.key[slot] != h)
        _, one, which = np.unique(h[new], return_index=True, return_inverse=True)
        return slot, new, new[one], which

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and the number of ids of each row (NULL has none)."""
        data, rows = utf8(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(rows) - 1, np.int64)
        raw = data.tobytes()
        whole = self._special(raw, rows)
        if whole is not None:
            found = [e.ids for e in whole]
            return (np.fromiter((i for x in found for i in x), np.uint32),
                    np.fromiter(map(len, found), np.int64, len(found)))
        self._switch(counting=False)
        if self.used > 8 * len(self.key):
            self._forget()
        cut = piece_starts(data, rows)
        h = piece_hashes(data, cut)
        slot, new, one, which = self._looked_up(h)
        start, length = self.start[slot], self.length[slot].astype(np.int64)
        if len(new):
            s, n = self._store([e.ids for e in self._encoded(raw, cut[one], np.append(cut, len(data))[one + 1])])
            self.key[slot[one]], self.start[slot[one]], self.length[slot[one]] = h[one], s, n
            start[new], length[new] = s[which], n[which]
        end = np.cumsum(length)
        ids = self.ids[np.repeat(start - end + length, length) + np.arange(end[-1])]
        return ids, np.diff(np.append(0, end)[np.searchsorted(cut, rows)])

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each row (NULL has none)."""
        data, rows = utf8(column)
        if not len(data):
            return np.zeros(len(rows) - 1, np.int64)
        raw = data.tobytes()
        whole = self._special(raw, rows)
        if whole is not None:
            return np.fromiter(map(len, whole), np.int64, len(whole))
        self._switch(counting=True)
        cut = piece_starts(data, rows)
        h = piece_hashes(data, cut)
        slot, new, one, which = self._looked_up(h)
        length = self.length[slot].astype(np.int64)
        if len(new):
            n = np.fromiter(map(len, self._encoded(raw, cut[one], np.append(cut, len(data))[one + 1])), np.int64, len(one))
            self.key[slot[one]], self.length[slot[one]] = h[one], n
            length[new] = n[which]
        return np.diff(np.append(0, np.cumsum(length))[np.searchsorted(cut, rows)])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it lives as long as the Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of ids of each text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([np.empty(0, np.int64), *(encoder(tokenizer).count(p.column(0)) for p in parts)]))

    return count(text)
