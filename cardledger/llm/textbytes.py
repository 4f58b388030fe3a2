"""Array views of text columns: words, word hashes and n-gram hashes of a whole batch at once.

Words are maximal runs of ASCII letters, digits and all non-ASCII characters,
with A-Z lower-cased. In UTF-8 those are exactly the bytes 0-9, a-z and 128-255,
so a batch is split without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges with at most ``limit`` bytes of text (or one row)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, NULL as empty, and the offsets of its rows."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word in reading order, and per row the offset of its first word."""
    data, rows = utf8(column)
    data = _LOWER[data]
    inside = _IS_WORD[data]
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(rows), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = rows[:-1][rows[:-1] < len(data)]
    first[edge] = inside[edge]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(first[at])
    return piece_hashes(data[at], starts), np.searchsorted(at[starts], rows)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece of ``data``; pieces begin at ``starts`` and fill it."""
    length = np.diff(np.append(starts, len(data)))
    power = np.cumprod(np.full(int(length.max()), _BASE, np.uint64), dtype=np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, length)
    return mix(np.add.reduceat(_BYTE_CODE[data] * power[place], starts) + length.astype(np.uint64))


def extend(run: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of runs lengthened by one more hash each."""
    return mix(run * _BASE + following)


def ngrams(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive hashes (runs may cross rows; see ``starts_within``)."""
    if len(h) < n:
        return np.empty(0, np.uint64)
    out = h[:len(h) - n + 1].copy()
    for i in range(1, n):
        out = extend(out, h[i:len(h) - n + 1 + i])
    return out


def starts_within(rows: np.ndarray, n: int) -> np.ndarray:
    """For each run of ``n`` words of a batch, whether it lies within one row."""
    total = max(0, int(rows[-1]) - n + 1)
    ok = np.zeros(total + 1, np.int64)
    length = np.diff(rows)
    own = length >= n
    np.add.at(ok, rows[:-1][own], 1)
    np.add.at(ok, np.minimum(rows[1:][own] - n + 1, total), -1)
    return np.cumsum(ok[:-1]) > 0
