"""From raw documents to token-id files, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is what the stage before it kept and
``sf_dir`` the folder with the other tables. All stages but the last return the columns of
``documents``.

A text that is NULL or empty counts as a text without words: it isn't toxic and repeats no benchmark, and of
all such documents one stays as near-duplicates of each other. The same holds for repeated rows. Empty tables
give an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import mixing, overlap, simhash, token_files, toxicity
from cardledger.llm.storage import stored, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents scored 0.3 or more by a model learnt from the labelled ones."""
    weights = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), weights) < 0.3)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return simhash.one_per_group(docs, work_dir(spark, "near-duplicates"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark passages."""
    found = overlap.overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), work_dir(spark, "benchmark-overlap"))
    return found.where(~overlap.contaminated()).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of tokens."""
    return mixing.mixture(docs).where("kept").select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token-id files and list their blocks."""
    return token_files.write_token_files(docs, work_dir(spark, "corpus-tokens"),
                                         f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read by the next."""
    folder = work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
