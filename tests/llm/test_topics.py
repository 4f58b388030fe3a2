import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardledger.llm.topics import UNIT, fit_topics, packed_word_use, word_use


def test_every_document_counts(spark, folder):
    texts = [f"word{i % 70} of page {i % 9}" for i in range(10000)]
    langs = [f"rare{i}" if i % 200 == 0 else "en" for i in range(10000)]
    docs = spark.createDataFrame(list(zip(texts, langs)), "text string, lang string").select("lang", packed_word_use(F.col("text")).alias("use"))
    model = fit_topics(docs, topics=2, rounds=2)
    assert set(model.means) == {*langs, ""}
    use = word_use(pa.array(texts)).astype(float)
    assert np.allclose(model.means["en"], use[np.array(langs) == "en"].mean(0), atol=UNIT * 1e-6)
    assert np.allclose(model.means["rare200"], use[200])
