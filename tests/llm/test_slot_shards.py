import zlib

import numpy as np
from pyspark.sql import functions as F

from cardledger.llm import slot_shards as s


def test_query_covers_all_documents_evenly(spark, sf001):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = s.run_slot_shards(spark, sf001).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in docs.items()}
    assert len(got) == len(docs)
    places = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(s.SHARDS)}
    assert all(p == list(range(len(p))) for p in places.values())
    sizes = [sum(r["size"] for r in got if r["shard"] == k) for k in range(s.SHARDS)]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in got)


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark, folder):
    size = np.random.default_rng(0).integers(0, 1000, 512)
    assert s.edit_map(spark, folder, size, 4) == 1 == s.edit_map(spark, folder, size, 4)
    old = np.array([r[1] for r in s.read_map(spark, folder).orderBy("slot").collect()])
    grown = size.copy()
    grown[:20] *= 3
    assert s.edit_map(spark, folder, grown, 4) == 2
    new = np.array([r[1] for r in s.read_map(spark, folder).orderBy("slot").collect()])
    load = np.bincount(new, grown)
    assert load.max() - load.min() < 1000 and 0 < (new != old).sum() < 40
    assert s.edit_map(spark, folder, grown, 5) == 3
    wider = np.array([r[1] for r in s.read_map(spark, folder).orderBy("slot").collect()])
    assert (wider[wider != new] == 4).mean() > 0.8 and 0.15 < grown[wider != new].sum() / grown.sum() < 0.25
    assert [r[1] for r in s.read_map(spark, folder, 1).orderBy("slot").collect()] == old.tolist()
    fewer = s.rebalanced(wider, grown, 3)
    assert set(fewer) == {0, 1, 2}


def test_odd_rows(spark, folder):
    docs = spark.createDataFrame([(1, None, 5), (1, "a", 6), (1, "a", 6), (None, "é" * 400_000, 7), (None, None, 8)], "doc_id long, text string, slot int")
    s.edit_map(spark, f"{folder}/map", s.slot_bytes(docs, slots=8), 3)
    held = s.write_shards(docs, s.read_map(spark, f"{folder}/map"), f"{folder}/out", slots=8)
    assert sorted(r[0] for r in held.select(s.size_of(F.col("text"))).collect()) == [8, 8, 9, 9, 800_008]
    assert held.select("slot").where("doc_id = 1").distinct().count() == 1


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    s.edit_map(spark, f"{folder}/map", s.slot_bytes(docs), 3)
    assert s.read_map(spark, f"{folder}/map").groupBy("shard").count().select("count").distinct().count() == 2
    assert s.numbered(s.write_shards(docs, s.read_map(spark, f"{folder}/map"), f"{folder}/out"), "doc_id").count() == 0
