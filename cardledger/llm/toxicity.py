"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text is the set of its words, word pairs and word pairs with one word between, hashed into a
fixed number of features. Training follows the gradient with a learning rate per feature and an L1
penalty that leaves only telling features with a weight, so the model is a short list that every
task gets by broadcast. It learns from at most ``max_rows`` labelled rows, picked by a hash of the
id; as their number is bounded, one task visits them in turn.

NULL and empty texts have no features and get the score of the bias alone. Rows with a NULL label
or id teach nothing. Without any usable label the score is 0.5 for every text. Repeated rows get
equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.storage import python_tasks
from cardledger.llm.textbytes import mix, slices, words

BITS = 20  # log2 of the number of features; the one above them is the bias
PARTS = {"word": 0x51ED, "pair": 0xA1B2, "skip": 0xC3D4}


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature number of every word, pair and skip pair of a text column."""
    h, rows = words(column)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    row, found = [], []
    for gap, salt in enumerate(PARTS.values()):
        a, b = (h, 0) if gap == 0 else (h[:-gap] if len(h) > gap else h[:0], h[gap:])
        same = slice(None) if gap == 0 else owner[:-gap] == owner[gap:] if len(h) > gap else slice(0)
        row.append(owner[:len(a)][same])
        found.append((mix(a * np.uint64(3) + b + np.uint64(salt))[same] & np.uint64((1 << BITS) - 1)).astype(np.int64))
    return np.concatenate(row), np.concatenate(found)


class Ftrl:
    """One learner: ``alpha`` and ``beta`` set each feature's rate, ``l1`` and ``l2`` the penalties."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, at: np.ndarray, label: int) -> None:
        w, n = self.weights(at), self.n[at]
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def train(labelled: DataFrame, text: str = "text", label: str = "label", id_column: str = "doc_id", epochs: int = 10,
          **rates: float) -> dict[int, float]:
    """The non-zero weights learnt from a bounded table of labelled texts."""
    python_tasks(labelled.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = features(part.column("text"))
                pairs = np.unique(row << (BITS + 1) | found)
                ends = np.searchsorted(pairs >> (BITS + 1), np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs & ((2 << BITS) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), sets],
                                                 ["id", "label", "at"])

    def learn(sets: pd.DataFrame) -> pd.DataFrame:
        model, bias = Ftrl(**rates), np.array([1 << BITS])
        rows = [(np.append(at, bias), y) for at, y in zip(sets["at"], sets["label"])]
        order = np.random.default_rng(1)
        rows = [rows[i] for i in np.argsort(sets["id"].to_numpy(), kind="stable")]
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        w = model.weights()
        return pd.DataFrame({"at": np.flatnonzero(w), "w": w[w != 0]})

    sets = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(label).cast("int").alias("label"),
                           F.col(text).alias("text")).where("label is not null and id is not null").mapInArrow(
        extract, "id string, label int, at array<int>")
    found = sets.groupBy(F.lit("all")).applyInPandas(learn, "at long, w double").toPandas()
    return dict(zip(found["at"].tolist(), found["w"].tolist()))


def score(text: Column, weights: dict[int, float]) -> Column:
    """The probability that a text is toxic."""
    w = np.zeros(1 << BITS)
    at = np.array([k for k in weights if k < 1 << BITS], np.int64)
    value, bias = np.array([weights[k] for k in at.tolist()]), weights.get(1 << BITS, 0.0)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        w[at] = value
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            row, found = features(part.column("text"))
            telling = w[found] != 0
            pairs = np.unique(row[telling] << (BITS + 1) | found[telling])
            total = np.bincount(pairs >> (BITS + 1), w[pairs & ((2 << BITS) - 1)], part.num_rows) + bias
            out.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return probability(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, never used for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> dict[int, float]:
    """Learn from at most ``max_rows`` labelled documents outside the held-out quarter."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most max_rows small rows


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; scores of 0.3 and more are predicted toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    weights = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
