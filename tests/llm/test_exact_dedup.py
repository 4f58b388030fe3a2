import numpy as np

from cardledger.llm.exact_dedup import PerfectHash, Shard, deduplicate


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000, dtype=np.uint64))
    assert sorted(PerfectHash(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_shard_tells_digests_with_equal_keys_apart():
    digests = np.random.default_rng(1).integers(0, 256, (50, 32), dtype=np.uint8)
    digests[:4, 8:16] = 7
    shard = Shard(digests[1:], np.ma.array(np.arange(1, 50)), np.ones(49))
    slots = shard.find(digests)
    assert slots[0] == -1 and shard.keep[slots[1:]].tolist() == list(range(1, 50))


def test_known_and_new_texts(documents, folder):
    history = documents([(1, "a b"), (2, "a  b"), (3, "ab"), (9, None)])
    docs = documents([(10, "a\tb"), (11, "new"), (12, "ne w"), (13, ""), (None, "n e w x"), (14, "newx"), (14, "newx")])
    got = {(r["doc_id"], r["known"], r["keep_id"], r["group_size"]) for r in deduplicate(docs, history, folder).collect()}
    assert got == {(10, True, 2, 3), (11, False, 12, 2), (12, False, 12, 2), (13, True, 9, 1), (None, False, None, 3), (14, False, None, 3)}


def test_empty_tables(documents, folder):
    assert deduplicate(documents([]), documents([]), f"{folder}/a").count() == 0
    assert deduplicate(documents([(1, "a")]), documents([]), f"{folder}/b").first()["keep_id"] == 1
