"""Exact duplicates through a minimal perfect hash over the distinct texts already seen.

Texts are equal when the same after white space is removed, and are compared by SHA-256. Of equal
texts the longest original stays, then the one with the smallest id. Every distinct digest of the
history gets one slot of its own: a minimal perfect hash numbers the digests without gaps, and the
slot holds the whole digest, the id that stays and the size of the group. A lookup computes the slot
and compares all 32 bytes, so unknown texts are told from known ones with certainty. Digests are
dealt into shards of bounded size, one file each in the shared folder, and lookups of a shard are
spread over several tasks, so a text repeated in a third of all rows is no task's burden.

NULL texts count as empty. Among equally long texts a row without an id comes last. An empty history
has no entries.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.storage import file_system, python_tasks, stored, work_dir
from cardledger.llm.textbytes import mix

WHITE_SPACE = " \t\n\v\f\r"
SPREAD = 16  # tasks that may share the lookups of one shard


class PerfectHash:
    """Numbers distinct 64-bit keys 0, 1, 2 ... in about three bits a key.

    Each level offers twice as many places as keys are left; keys alone on their place stay there,
    the others go on to the next level. The few left after the last level are listed.
    """

    LEVELS = 40

    def __init__(self, keys: np.ndarray):
        left, marks, self.sizes = keys, [], []
        while len(left) and len(self.sizes) < self.LEVELS:
            size = (2 * len(left) + 63) // 64 * 64
            at = self._place(left, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            marks.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            left = left[~alone[at]]
        self.marks = np.concatenate([np.empty(0, "<u8"), *marks])
        ones = np.bitwise_count(self.marks).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.rest, self.placed = np.sort(left), int(ones.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; keys it was not built from get any number."""
        out = self.placed + np.searchsorted(self.rest, keys)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._place(keys[open_], level, size)
            word, bit = base + at // 64, (at % 64).astype(np.uint64)
            here = (self.marks[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(self.marks[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[here]] = (self.before[word] + below)[here]
            open_, base = open_[~here], base + size // 64
        return out


def _digests(column: pa.Array) -> np.ndarray:
    """A column of 32-byte values as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _key(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, 8:16]).view("<u8").reshape(-1)


class Shard:
    """One file of the index."""

    def __init__(self, digests: np.ndarray, keep: np.ndarray, size: np.ndarray):
        self.hash = PerfectHash(_key(digests))
        keys, order = _key(digests), np.arange(len(digests))
        slot = self.hash.slots(keys)
        if len(self.hash.rest):  # equal keys of different digests share a number: give them neighbouring ones
            tail = np.flatnonzero(slot >= self.hash.placed)
            slot[tail[np.argsort(keys[tail], kind="stable")]] = self.hash.placed + np.arange(len(tail))
        order[slot] = np.arange(len(digests))
        self.digests, self.keep, self.size = digests[order], keep[order], size[order]

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for digests the shard does not hold."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        slot = self.hash.slots(_key(digests))
        found = np.full(len(digests), -1)
        for step in range(1 + len(self.hash.rest)):
            at = np.minimum(slot + step, len(self.digests) - 1)
            same = (found < 0) & (self.digests[at] == digests).all(1)
            found[same] = at[same]
        return found


def digest(text: Column) -> Column:
    """The SHA-256 of a text without its white space, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(docs[text_column], F.lit(""))
    return docs.select(docs[id_column].cast("long").alias("doc_id"), digest(text).alias("digest"), F.length(text).alias("chars"))


def _shard(shards: int) -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % shards


def build_index(rows: DataFrame, folder: str, shard_size: int = 1 << 20) -> list[str]:
    """Index the distinct digests of ``rows`` (``doc_id, digest, chars``); returns the path of each shard."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("none"), "doc_id"))
    distinct = stored(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("size"))
                      .select("digest", F.col("best.doc_id").alias("keep_id"), "size"), f"{folder}/distinct")
    shards = 1 + distinct.count() // shard_size

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def close() -> pa.RecordBatch:
            keep = pa.concat_arrays([b.column("keep_id") for b in held])
            shard = Shard(np.concatenate([_digests(b.column("digest")) for b in held]),
                          np.ma.array(keep.fill_null(0).to_numpy(), mask=keep.is_null().to_numpy(zero_copy_only=False)),
                          np.concatenate([b.column("size").to_numpy() for b in held]))
            path = f"{folder}/shards/{uuid.uuid4().hex}.npz"
            fs, local = file_system(path)
            fs.create_dir(local.rpartition("/")[0], recursive=True)
            data, h = io.BytesIO(), shard.hash
            np.savez(data, digests=shard.digests, keep=shard.keep.data, none=np.ma.getmaskarray(shard.keep), size=shard.size,
                     sizes=h.sizes, marks=h.marks, before=h.before, rest=h.rest, placed=h.placed)
            with fs.open_output_stream(local) as out:
                out.write(data.getbuffer())
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([path])], ["shard", "path"])

        for batch in batches:
            shard = batch.column("shard").to_numpy()
            for a, b in zip(edges := np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else [],
                            np.append(edges[1:], len(shard)) if len(shard) else []):
                if current is not None and shard[a] != current:
                    yield close()
                    held = []
                current = int(shard[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield close()

    python_tasks(rows.sparkSession, rows=100_000)
    files = stored(distinct.withColumn("shard", _shard(shards)).repartition(shards, "shard").sortWithinPartitions("shard")
                   .mapInArrow(write, "shard long, path string"), f"{folder}/paths")
    paths = {r["shard"]: r["path"] for r in files.collect()}  # one path per ``shard_size`` distinct texts
    return [paths.get(k, "") for k in range(shards)]


_open: dict[str, Shard] = {}


def _load(path: str) -> Shard:
    """A shard from its file; the worker keeps only the latest."""
    if path not in _open:
        _open.clear()
        shard, shard.hash = Shard.__new__(Shard), PerfectHash.__new__(PerfectHash)
        if path:
            fs, local = file_system(path)
            with fs.open_input_file(local) as f, np.load(io.BytesIO(f.read())) as z:
                shard.digests, shard.keep, shard.size = z["digests"], np.ma.array(z["keep"], mask=z["none"]), z["size"]
                shard.hash.__dict__ = {k: z[k] for k in ("sizes", "marks", "before", "rest", "placed")}
        else:
            shard.digests = np.empty((0, 32), np.uint8)
        _open[path] = shard
    return _open[path]


def look_up(rows: DataFrame, index: list[str]) -> DataFrame:
    """``rows`` with ``known``, ``keep_id`` and ``group_size`` as the index has them (NULL where it has none)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, digests = batch.column("shard").to_numpy(), _digests(batch.column("digest"))
            for k in np.unique(shard).tolist():
                own = np.flatnonzero(shard == k)
                held = _load(index[k])
                slot = held.find(digests[own])
                known = slot >= 0
                keep, size = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
                none = ~known
                if known.any():
                    keep[known], size[known] = held.keep.data[slot[known]], held.size[slot[known]]
                    none[known] = np.ma.getmaskarray(held.keep)[slot[known]]
                part = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "digest", "chars")), pa.array(known), pa.array(keep, mask=none),
                     pa.array(size, mask=~known)], ["doc_id", "digest", "chars", "known", "keep_id", "group_size"])

    spark = rows.sparkSession
    python_tasks(spark, rows=100_000)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
    return (rows.select("doc_id", "digest", "chars", _shard(max(1, len(index))).alias("shard")).repartition(n, "shard", spread)
            .sortWithinPartitions("shard")
            .mapInArrow(find, "doc_id long, digest binary, chars int, known boolean, keep_id long, group_size long"))


def deduplicate(docs: DataFrame, history: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` with the id that stays: that of the history, or of its own group if the text is new."""
    rows = stored(_rows(docs, id_column, text_column), f"{folder}/rows")
    found = stored(look_up(rows, build_index(_rows(history, id_column, text_column), f"{folder}/history")), f"{folder}/found")
    new = found.where("not known").select("doc_id", "digest", "chars")
    return found.where("known").union(
        look_up(new, build_index(new, f"{folder}/new")).withColumn("known", F.lit(False)))


def run_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, after indexing the whole table as history."""
    folder = work_dir(spark, "exact-dedup")
    rows = stored(_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"), f"{folder}/rows")
    return look_up(rows, build_index(rows, folder)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
