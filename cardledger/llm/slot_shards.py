"""Shards of equal size through fixed virtual slots.

A record belongs to one of a fixed number of slots for good, by a hash of its id. A small table, the map,
says which shard holds each slot. Shards are balanced by editing the map: the bytes of every slot are
counted, and slots move from the fullest to the emptiest shard, as few as needed. Each edit is stored as a
new version beside the old ones, so a reader can follow any version to its end.

A record's size is the UTF-8 length of its text plus 8 for its id. With thousands of slots the shards'
sizes differ by about one small slot; a single text larger than a shard's share can't be split. Records
without an id are hashed by their text. A NULL text has no bytes. Records with equal ids share a slot.
An empty table gives an empty result and a map that spreads the slots evenly. Records keep their columns
in the shards' files, except that columns named ``shard`` or ``slot`` aren't stored.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.storage import work_dir

SLOTS = 4096
SHARDS = 24
MAP_SCHEMA = "slot int, shard int"


def slot_of(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; it never changes while the number of slots stays."""
    return F.pmod(F.when(record_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(record_id)), F.lit(slots)).cast("int")


def size_of(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def slot_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> np.ndarray:
    """Bytes held by each slot."""
    text, total = docs[text_column], np.zeros(slots, np.int64)
    for r in docs.groupBy(slot_of(docs[id_column], text, slots).alias("slot")).agg(F.sum(size_of(text)).alias("bytes")).collect():
        total[r["slot"]] = r["bytes"]  # one row per slot
    return total


def rebalanced(shard: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """A map with even shards that moves few slots; slots of no shard (-1) or of one that is gone are placed anew."""
    shard = np.where(shard < shards, shard, -1)
    load = np.bincount(shard[shard >= 0], size[shard >= 0], shards)
    lightest = [(load[k], k) for k in range(shards)]
    heapq.heapify(lightest)
    for slot in np.flatnonzero((shard < 0) & (size > 0))[np.argsort(-size[(shard < 0) & (size > 0)], kind="stable")]:
        held, k = heapq.heappop(lightest)
        shard[slot] = k
        heapq.heappush(lightest, (held + size[slot], k))
    load = np.bincount(shard[shard >= 0], size[shard >= 0], shards)
    while True:
        full, free = int(load.argmax()), int(load.argmin())
        own = np.flatnonzero((shard == full) & (size > 0) & (size < load[full] - load[free]))
        if not len(own):
            break
        slot = own[np.abs(size[own] - (load[full] - load[free]) / 2).argmin()]  # the move that evens the two out best
        shard[slot] = free
        load[full] -= size[slot]
        load[free] += size[slot]
    held = np.bincount(shard[shard >= 0], minlength=shards)
    for slot in np.flatnonzero(shard < 0):  # empty slots, spread so that later records are
        shard[slot] = held.argmin()
        held[shard[slot]] += 1
    return shard


def map_versions(spark: SparkSession, folder: str) -> list[int]:
    """The complete versions of a stored map, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or [])


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``slot, shard`` of one version of the map, the latest by default."""
    version = map_versions(spark, folder)[-1] if version is None else version
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def edit_map(spark: SparkSession, folder: str, size: np.ndarray, shards: int = SHARDS) -> int:
    """Store a rebalanced map as the next version and return its number; an even map is left as it is."""
    versions, shard = map_versions(spark, folder), np.full(len(size), -1)
    for r in read_map(spark, folder).collect() if versions else []:
        shard[r["slot"]] = r["shard"]
    new = rebalanced(shard, size, shards)
    if versions and (new == shard).all():
        return versions[-1]
    version = versions[-1] + 1 if versions else 1
    rows = [(k, int(s)) for k, s in enumerate(new)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/version={version}")
    return version


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                 slots: int = SLOTS) -> DataFrame:
    """Write the records in one folder per shard and return them as read from there, with ``slot`` and ``shard``."""
    slot = slot_of(docs[id_column], docs[text_column], slots)
    kept = [docs[c] for c in docs.columns if c.lower() not in ("slot", "shard")]
    placed = docs.select(*kept, slot.alias("slot")).join(F.broadcast(slot_map), "slot")
    spread = F.pmod(F.xxhash64(id_column), F.lit(16))  # a slot of a very large table is written by several tasks
    placed.repartition("slot", spread).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` (with ``shard`` and ``slot``) and the ``place`` of each within its shard, without gaps from 0."""
    within = Window.partitionBy("slot").orderBy(order)
    before = Window.partitionBy("shard").orderBy("slot")
    starts = rows.groupBy("shard", "slot").agg(F.count("*").alias("n")).select("slot", (F.sum("n").over(before) - F.col("n")).alias("start"))
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(starts), "slot")
            .withColumn("place", F.col("place") + F.col("start")).drop("start"))


def run_slot_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard of nearly equal bytes and its place there, read back from the written shards."""
    folder = work_dir(spark, "slot-shards")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    edit_map(spark, f"{folder}/map", slot_bytes(docs))
    held = write_shards(docs, read_map(spark, f"{folder}/map"), f"{folder}/shards")
    crc = F.crc32(F.coalesce(held["text"], F.lit("")).cast("binary"))
    rows = held.select("doc_id", size_of(held["text"]).alias("size"), crc.alias("text_crc32"), "shard", "slot")
    return numbered(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
