import random

import pytest

from cardledger.llm.overlap import bit_table, overlap


def brute(text, items):
    words, hit, found = (text or "").lower().split(), set(), set()
    for item, t in items:
        w = (t or "").lower().split()
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            for p in range(len(words) - n + 1):
                if words[p:p + n] == w[k:k + n]:
                    hit.update(range(p, p + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


@pytest.mark.parametrize("most_bits", [28, 10])
def test_equals_brute_force_however_full_the_bit_table(spark, documents, folder, monkeypatch, most_bits):
    monkeypatch.setattr("cardledger.llm.overlap.bit_table", lambda windows: bit_table(windows, most_bits))
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice("ab cd éf G9".split()) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([13, 14, 30, 12, 5, 8, 40, 600])] + [(7, None), (8, ""), (None, "lone item"), (2, "again 2")]
    texts = [None, "", "!!", "lone item", "again 2 again 2", items[7][1] + " and again " + items[7][1]]
    texts += [f"{say(rng.randrange(20))} {rng.choice(items)[1] or ''} {say(rng.randrange(20))}" for _ in range(40)]
    docs = documents([*enumerate(texts), (4, texts[4])])
    found = overlap(docs, spark.createDataFrame(items, "item_id long, text string"), folder).collect()
    assert sorted(r["doc"]["doc_id"] for r in found) == sorted([*range(len(texts)), 4])
    for r in found:
        text = r["doc"]["text"]
        assert (r["n_words"], r["n_hit"], r["items"]) == brute("" if text == "!!" else text, items)


def test_a_passage_shared_by_all_documents_and_items(spark, documents, folder):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = documents([(k, f"start{k} {passage} end") for k in range(3000)])
    items = spark.createDataFrame([(k, passage + f" q{k}") for k in range(300)], "item_id long, text string")
    found = overlap(docs, items, folder).select("n_words", "n_hit", "items").distinct().collect()
    assert [(r["n_words"], r["n_hit"], len(r["items"])) for r in found] == [(22, 20, 300)]


def test_columns_named_like_the_results_are_kept(spark, documents, folder):
    docs = documents([(1, "a b c")]).selectExpr("doc_id", "text", "5 as n_words", "'x' as runs", "7 as row", "'y' as doc")
    found = overlap(docs, spark.createDataFrame([(1, "b c")], "item_id long, text string"), folder)
    assert tuple(found.select("doc.*").first()) == (1, "a b c", 5, "x", 7, "y")
    assert tuple(found.select("n_words", "n_hit", "items").first()) == (3, 2, ["1"])


def test_empty_tables(spark, documents, folder):
    none = spark.createDataFrame([], "item_id long, text string")
    assert tuple(overlap(documents([(1, "a b")]), none, f"{folder}/items").select("n_words", "n_hit", "items").first()) == (2, 0, [])
    assert overlap(documents([]), none, f"{folder}/docs").collect() == []
