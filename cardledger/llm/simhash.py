"""Near-duplicate groups by SimHash: equal or almost equal fingerprints, linked through shared blocks.

A text's fingerprint has a bit set when more than half of the hashes of its word shingles have it.
Fingerprints are cut into ``blocks`` parts. Two that differ in at most ``max_bits`` bits agree on at
least ``blocks - max_bits`` whole parts, so joining on every choice of that many parts misses no
close pair; the distance is then checked. Work is done on distinct fingerprints, so copies cost one
row each. Where more than ``crowd`` fingerprints share a part key, pairs would multiply; there,
fingerprints meet at every value within ``max_bits / 2`` bits of them instead (two values are within
``max_bits`` bits exactly if they have such a value in common), which links each to one member of a
small group. Links then merge into groups by repeated joins whose tables stay in the shared folder.

NULL and empty texts have fingerprint zero and link like any other. A NULL id never names a group
that has another id. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.components import components
from cardledger.llm.storage import python_tasks, stored, work_dir


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text; words are split at ASCII white space, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    flat = b" ".join(words)
    start = np.cumsum([0] + [len(w) + 1 for w in words])
    end = start[min(shingle, len(words)):] - 1
    ones = np.zeros(64, np.int64)
    spans = list(zip(start[:n].tolist(), end.tolist()))
    for i in range(0, n, 1 << 16):  # bounded memory for very long texts
        h = np.array([xxhash.xxh64_intdigest(flat[a:b], 42) for a, b in spans[i:i + (1 << 16)]], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each text as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def _keys(blocks: int, agree: int) -> Column:
    """One struct ``(part, key)`` for every choice of ``agree`` blocks of column ``f``."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), agree)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("part"), F.col("f").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])


def close_links(values: DataFrame, max_bits: int, folder: str, blocks: int = 5, crowd: int = 50) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct 64-bit values ``f`` within ``max_bits`` bits of each other."""
    keyed = stored(values.select("f", F.explode(_keys(blocks, blocks - max_bits)).alias("k")).select("f", "k.*"),
                   f"{folder}/keys")
    size = stored(keyed.groupBy("part", "key").count().where("count > 1"), f"{folder}/sizes")
    shared = stored(keyed.join(size, ["part", "key"]), f"{folder}/shared")
    few = shared.where(F.col("count") <= crowd)
    pairs = (few.select("part", "key", F.col("f").alias("a")).join(few.select("part", "key", F.col("f").alias("b")), ["part", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b"))
    reach = [sum(1 << b for b in chosen) for k in range(max_bits // 2 + 1) for chosen in combinations(range(64), k)]
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in reach])
    met = (shared.where(F.col("count") > crowd).select("f").distinct()
           .select("f", F.explode(flips).alias("flip")).select(F.col("f").bitwiseXOR(F.col("flip")).alias("at"), "f"))
    hub = met.groupBy("at").agg(F.min("f").alias("a"), F.collect_set("f").alias("all")).where(F.size("all") > 1)
    crowded = hub.select("a", F.explode("all").alias("b")).where("a < b")
    return pairs.union(crowded).distinct()


def simhash_groups(docs: DataFrame, folder: str, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document ``doc_id``, its fingerprint ``f`` and ``component_id``, the smallest id of its group."""
    python_tasks(docs.sparkSession)
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle).alias("f")),
                    f"{folder}/prints")
    first = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first")), f"{folder}/first")
    links = stored(close_links(first.select("f"), max_bits, folder), f"{folder}/links")
    roots = components(links, f"{folder}/components")  # value -> smallest linked value
    root = F.coalesce("root", "f")
    placed = first.join(roots.withColumnRenamed("node", "f"), "f", "left").select("f", "first", root.alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    of_value = stored(placed.join(smallest, "root").select("f", "component_id"), f"{folder}/groups")
    return prints.join(of_value, "f").select("doc_id", "f", "component_id")


def one_per_group(docs: DataFrame, folder: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, all columns as they are.

    Exact repetitions of a row are dropped too. Rows without an id lose nothing but those.
    """
    groups = simhash_groups(docs, folder, shingle, max_bits)
    kept = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("id"), F.lit(True).alias("stays")).distinct(),
                  f"{folder}/kept")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"),
                       F.xxhash64(docs["text"]).alias("text_hash"))
    return (rows.join(kept, "id", "left").where("stays or id is null").dropDuplicates(["id", "text_hash"]).select("row.*"))


def run_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and its near-duplicate group."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return simhash_groups(docs, work_dir(spark, "simhash")).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
