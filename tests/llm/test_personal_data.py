import time

import numpy as np
from pyspark.sql import functions as F

from cardledger.llm.boosting import BoostedTrees
from cardledger.llm.personal_data import Detector, Taken, find, proposals, redact, strict_spans, train

# Made up for the tests.
TEXT = "Mail ann.b+1@mail.example.com or x@y, host 10.0.0.255 not 10.0.0.256, card 4111 1111-1111 1111 not 4111111111111112, +1 (469) 555-3334."


def test_strict_forms():
    got = {k: [TEXT[a:b] for a, b in v] for k, v in strict_spans(TEXT).items()}
    assert got == {"email": ["ann.b+1@mail.example.com"], "ip": ["10.0.0.255"], "card": ["4111 1111-1111 1111"], "phone": ["+1 (469) 555-3334"]}
    assert [TEXT[0:0]] == [""] and strict_spans("a@b.c_d@e.f")["email"] == [(0, 5), (5, 11)]


def test_proposes_numbers_inside_a_chain():
    text = "client 10.0.0.1 469-555-3334 469-555-3335"  # made up for the test
    assert {"469-555-3334", "469-555-3335"} <= {text[a:b] for a, b in proposals(text)}
    assert len(proposals("1 " * 5000)) < 5000 * 25 and not proposals("12 345")


def test_taken_parts_tell_overlaps():
    rng = np.random.default_rng(5)
    for _ in range(50):
        spans = [(a, a + n) for a, n in rng.integers(1, 12, (8, 2)).tolist()]
        taken = Taken(spans[:5])
        for a, b in spans[5:]:
            assert taken.overlaps((a, b)) == any(a < d and c < b for c, d in spans[:5])
    taken.add((50, 60))
    assert taken.overlaps((59, 61)) and not taken.overlaps((60, 61)) and not taken.overlaps((49, 50))


def test_many_spans_in_one_text_take_seconds():
    text = " ".join(f"m{i}@mail.example.com 469-555-{i % 10_000:04}" for i in range(50_000))  # made up for the test
    trees = BoostedTrees().fit(np.random.default_rng(0).random((50, 22)), np.arange(50) % 2)
    start = time.monotonic()
    strict = strict_spans(text)
    more = Detector({"phone": (trees, 0.0)}).added(text, strict)
    assert len(strict["email"]) == 50_000 and len(more["phone"]) >= 50_000 and time.monotonic() - start < 60


def test_learns_looser_spellings(spark, documents):
    rng = np.random.default_rng(2)
    number = lambda: f"+1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)}"
    docs = documents([(i, f"reach me {number()} soon, order {rng.integers(10**9, 10**10)}") for i in range(300)])
    detector = train(docs)
    odd = documents([(1, "reach me (469) 555-3334 soon"), (2, None), (3, ""), (4, "nothing 12 here"), (5, TEXT),
                     (6, "client 10.0.0.1 (469) 555-3334")])  # made up for the test
    got = {r["doc_id"]: r["s"] for r in odd.select("doc_id", find(F.col("text"), detector).alias("s")).collect()}
    assert got[1]["spans"] == "phone:9:23" and got[1]["n_phone"] == 0
    assert got[2] == got[3] == got[4] and got[2]["spans"] == ""
    assert got[6]["spans"] == "ip:7:15,phone:16:30"
    assert redact("reach me (469) 555-3334 soon", got[1]["spans"]) == "reach me [phone] soon"


def test_nothing_to_learn_from(documents):
    assert train(documents([])).models == {} == Detector({}).models


def test_boosted_trees_find_an_interaction():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.3)).astype(float)
    trees = BoostedTrees().fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
