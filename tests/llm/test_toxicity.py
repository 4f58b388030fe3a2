from pyspark.sql import functions as F

from cardledger.llm.toxicity import fit, held_out, score


def test_learns_telling_words_and_scores_odd_texts(spark, documents):
    docs = documents([(i, f"plain words number{i} here" + (" rotten apple" if i % 3 == 0 else "")) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    weights = fit(docs, labels)
    got = docs.where(held_out(F.col("doc_id"))).select("doc_id", score(F.col("text"), weights).alias("p")).collect()
    assert len(got) > 50 and all((r["p"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in got)
    odd = documents([(1, None), (2, ""), (None, "x " * 50_000), (4, "ROTTEN apple"), (4, "ROTTEN apple")])
    p = [r[0] for r in odd.select(score(F.col("text"), weights)).collect()]
    assert p[0] == p[1] and p[3] == p[4] >= 0.3 and all(0 <= x <= 1 for x in p)


def test_no_labels_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    weights = fit(documents([(1, "a")]), none)
    assert weights == {} and documents([(1, "a")]).select(score(F.col("text"), weights)).first()[0] == 0.5
    assert documents([]).select(score(F.col("text"), weights)).count() == 0
