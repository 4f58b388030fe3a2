"""The stages from documents to token files, each on what the one before it kept."""

import pytest

import corpus_pipeline
from cardledger.llm.storage import stored

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture()
def tables(spark, folder, data_root):
    """Test tables with NULLs and repeated rows, and beside them copies without any rows."""
    for name in TABLES:
        table = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        table.write.parquet(f"{folder}/odd/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    passage = spark.read.parquet(f"{folder}/odd/benchmark.parquet").where("length(text) > 200").first()["text"]
    docs = spark.read.parquet(f"{folder}/odd/documents.parquet")
    # Made up for the test: a benchmark passage, a text three times over, and texts without words.
    more = [(10**6, passage, "en", "src0", 1)] + [(10**6 + k, "a plain text about gardens and rivers in spring", None, None, None) for k in (1, 2, 3)]
    more += [(10**6 + 4, "", "en", "src0", 0), (10**6 + 5, None, None, None, None)]
    typed = [f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in docs.schema]
    (spark.createDataFrame(more, "doc_id long, text string, lang string, source string, n_chars long").selectExpr(*typed)
     .write.mode("append").parquet(f"{folder}/odd/documents.parquet"))
    return folder


def test_each_stage_decides_over_what_the_one_before_kept(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/odd/documents.parquet"), {}
    before = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stored(stage(spark, docs, f"{tables}/odd"), f"{tables}/kept/{k}")
        assert found.columns == docs.columns
        kept[name] = {r["doc_id"] for r in found.select("doc_id").collect()}
        assert kept[name] <= before and len(kept[name]) > len(before) / 3
        docs, before = found, kept[name]
    copies = {10**6 + k for k in (1, 2, 3)}
    assert copies <= kept["toxicity"] and kept["near-duplicates"] & copies == {10**6 + 1}
    assert 10**6 in kept["near-duplicates"] and 10**6 not in kept["benchmark decontamination"]
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, f"{tables}/odd")
    assert blocks.count() > 0


def test_empty_tables_give_an_empty_result(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
