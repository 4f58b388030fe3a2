import numpy as np
from pyspark.sql import functions as F

from cardledger.llm.mixing import largest_total, mixture, rake


def test_rake_meets_feasible_targets_and_never_overdraws():
    have = np.random.default_rng(0).integers(50, 100, (3, 4, 2)).astype(float)
    goals = [np.array([0.3, 0.4, 0.3]), np.array([0.2, 0.3, 0.25, 0.25]), np.array([0.5, 0.5])]
    take = rake(have, goals, 0.4 * have.sum()) * have
    for k, goal in enumerate(goals):
        assert np.allclose(take.sum(tuple(a for a in range(3) if a != k)) / take.sum(), goal, atol=1e-6)
    greedy = rake(have, [np.array([1, 0, 0.0]), goals[1], goals[2]], have.sum())
    assert greedy.max() <= 1 and not greedy[1:].any()
    assert not rake(np.zeros((2, 2)), [np.ones(2), np.ones(2)], 0).any()


def test_shares_move_to_targets(spark, folder):
    rows = [(i, f"word{i % 50} some text of a page", ("en", "de")[i % 2], "big" if i % 10 else "small", i, "t") for i in range(4000)]
    rows += [(None, None, None, None, None, None), (1, "", "en", "big", 0, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, topic string")
    out = mixture(docs, {"small": 0.3}, {"en": 0.5}, topics=2, topic_power=1.0, share=0.3).toPandas()
    kept = out[out["kept"]]
    source = kept["doc"].map(lambda d: d["source"])
    assert len(out) == len(rows) and 0.25 < kept["n_tokens"].sum() / out["n_tokens"].sum() < 0.35
    assert 0.26 < kept["n_tokens"][source == "small"].sum() / kept["n_tokens"].sum() < 0.34
    assert mixture(docs.limit(0)).count() == 0


def test_unlisted_languages_can_be_kept(spark, folder):
    langs = ["en"] * 6 + ["de", "fr", "es", "it", None]
    docs = spark.createDataFrame([(i, f"word{i % 50} some text of a page", langs[i % 11], "s") for i in range(1100)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r["lang"] for r in mixture(docs).where("kept").select("doc.lang").distinct().collect()}
    assert kept == set(langs)
    assert mixture(docs.where("lang = 'it'")).where("kept").count() > 0


def test_a_dominant_source_of_any_name_is_cut(spark, folder):
    docs = spark.createDataFrame([(i, f"word{i % 50} some text of a page", "en", "huge" if i % 10 < 7 else f"s{i % 10}") for i in range(2000)],
                                 "doc_id long, text string, lang string, source string")
    chance = {r["source"]: r["p"] for r in mixture(docs, topic_power=1.0).groupBy("doc.source").agg(F.avg("probability").alias("p")).collect()}
    assert len(chance) == 4 and all(chance["huge"] < 0.8 * p for s, p in chance.items() if s != "huge")


def test_takes_as_much_as_the_targets_allow(spark, folder):
    half = np.array([0.5, 0.5])
    assert np.isclose(largest_total(np.array([[30.0, 30], [20, 20]]), [half, half]), 80)
    assert np.isclose(largest_total(np.array([[60.0, 0], [0, 40]]), [half, np.array([0.6, 0.4])]), 80)  # no total meets both
    docs = spark.createDataFrame([(i, f"word{i % 50} some text of a page", "en", f"s{i % 4}") for i in range(1000)],
                                 "doc_id long, text string, lang string, source string")
    assert mixture(docs, topic_power=1.0).where("kept").count() > 980
