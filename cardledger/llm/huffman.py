"""Canonical length-limited Huffman codes over integer ids, packed and unpacked as arrays."""

from __future__ import annotations

import numpy as np

STEP = 256  # ids between two stored bit offsets


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code length per id, none above ``max_bits``; ids that never occur get 0 (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.int64)
    packages, leaf_marks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        level = np.concatenate([weight, packages])
        by = np.argsort(level, kind="stable")
        leaf_marks.append(by < len(weight))
        level = level[by][:len(level) // 2 * 2]
        packages = level[::2] + level[1::2]
    take, found = 2 * len(weight) - 2, np.zeros(len(weight), np.uint8)
    for marks in reversed(leaf_marks):
        leaves = int(marks[:take].sum())
        found[:leaves] += 1
        take = 2 * (take - leaves)
    lengths[order] = found
    return lengths


class Code:
    """The canonical code of given lengths: codes rise with length, then with id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.bits = int(self.lengths.max(initial=1))
        span = np.int64(1) << (self.bits - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(span) - span) >> (self.bits - self.lengths[order])
        self.table = np.zeros(1 << self.bits, np.uint32)  # the id that any next ``bits`` bits begin with
        self.table[:span.sum()] = np.repeat(order, span)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit offset of every STEP-th id."""
        if not len(ids):
            return b"", np.empty(0, np.uint64)
        n = self.lengths[ids]
        at = np.cumsum(n) - n
        word = at >> 5
        value = self.codes[ids] << (64 - n - (at & 31)).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        both = np.add.reduceat(value, first)  # codes never share a bit, so the sum joins them
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[first]] += both >> np.uint64(32)
        out[word[first] + 1] += both & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), at[::STEP].astype(np.uint64)

    def unpack(self, stream: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a stream; all stretches between stored offsets are read side by side."""
        if not count:
            return np.empty(0, np.uint32)
        words = np.append(np.frombuffer(stream, ">u4").astype(np.uint64), np.uint64(0))
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, out = offsets.astype(np.int64), np.zeros((len(offsets), STEP), np.uint32)
        last = count - (len(offsets) - 1) * STEP
        for i in range(STEP):
            if i == last:
                at = at[:-1]
            got = self.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)]
            out[:len(at), i] = got
            at = at + self.lengths[got]
        return out.reshape(-1)[:count]
