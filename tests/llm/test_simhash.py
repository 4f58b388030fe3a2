import random

import numpy as np
import xxhash

from cardledger.llm.components import components
from cardledger.llm.simhash import close_links, fingerprint, one_per_group, simhash_groups


def groups(values, near):
    """Smallest member per value, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(root[b] for b in values if near(a, b))
            if low < root[a]:
                root[a], changed = low, True
    return root


def test_fingerprint_counts_shingles():
    h = [xxhash.xxh64_intdigest(s, 42) for s in ("a b é".encode(), "b é d".encode())]
    want = sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in h) > 2)
    assert fingerprint("A  b\té\n D".encode()) == want
    assert fingerprint(b"") == 0 and fingerprint(b"x Y") == xxhash.xxh64_intdigest(b"x y", 42)


def test_links_join_all_close_values_in_thin_and_crowded_blocks(spark, folder):
    rng = random.Random(1)
    values = {0, 1, 3, 7, (1 << 64) - 1, (1 << 63)}
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(8):
            values.add(v)
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    want = groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    table = spark.createDataFrame([(v,) for v in values], "f long")
    for crowd in (1, 50):
        roots = components(close_links(table, 2, f"{folder}/{crowd}", crowd=crowd), f"{folder}/{crowd}/c")
        got = {r["node"]: r["root"] for r in roots.collect()}
        assert {v: got.get(v, v) for v in values} == want


def test_groups_and_representatives(documents, folder):
    docs = documents([(4, "one two three four"), (2, "One two  three four"), (9, None), (8, ""), (7, "other words here now"),
                      (7, "other words here now"), (None, "no id")])
    got = {(r["doc_id"], r["component_id"]) for r in simhash_groups(docs, f"{folder}/a").collect()}
    assert got == {(4, 2), (2, 2), (9, 8), (8, 8), (7, 7), (None, None)}
    kept = one_per_group(docs, f"{folder}/b")
    assert kept.columns == docs.columns and sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 8]
    assert one_per_group(documents([]), f"{folder}/c").count() == 0
