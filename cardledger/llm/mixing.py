"""Mixing sources to target weights: rake token weights to shares by source, language and topic.

Iterative proportional fitting scales a table of token counts, one cell per combination of source,
language and topic, until its totals match every list of target shares. The ratio of fitted to
available tokens is the probability with which a cell's documents are taken; a hash of the document
decides, so a repeated task decides the same. No probability exceeds 1: where targets ask for more
than there is, all is taken and the others are raked around it.

Every source has a target. Sources and topics above the mean size aim at less than their own share, the
larger the less, and smaller ones keep theirs, so none crowds out the others. Targets can also be given;
the others then share what these leave. Languages without a given target, NULL too, are pooled. Where given
targets leave nothing, the others keep their own share of the tokens and the targets divide the remainder.
As much is taken as the targets allow: the largest total that meets them all. A scarce language with a
large given target therefore limits the total, unless the caller sets ``share``. Targets that no total
meets together, as when each source has a language of its own, are approached at the largest total that each list allows.
The driver holds one number per source, language and topic that occur together. NULL texts weigh nothing. Equal rows are taken or left together.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.bpe import token_count
from cardledger.llm.storage import python_tasks, stored, work_dir
from cardledger.llm.topics import fit_topics, packed_word_use, topic

REST = "(other)"
SOURCE_POWER = 0.6  # sources above the mean size grow with this power of it: 1 keeps their share, 0 cuts them to the mean
LANG_SHARES = {"en": 0.55, "de": 0.18, "fr": 0.15, "es": 0.12}
TOPICS = 6
TOPIC_POWER = 0.6  # the same for topics


def _others(tokens: np.ndarray) -> list[tuple[int, ...]]:
    """Per axis all the others."""
    return [tuple(a for a in range(tokens.ndim) if a != k) for k in range(tokens.ndim)]


def _reachable(tokens: np.ndarray, targets: list[np.ndarray]) -> list[np.ndarray]:
    """Targets that add up to 1 over the values with tokens."""
    found = [np.where(tokens.sum(o) > 0, t, 0.0) for o, t in zip(_others(tokens), targets)]
    return [t / t.sum() if t.sum() else t for t in found]


def rake(tokens: np.ndarray, targets: list[np.ndarray], total: float, rounds: int = 500) -> np.ndarray:
    """Fit an array of available tokens to target shares along each axis; returns the share to take per cell.

    Targets of values without tokens go to the others in proportion.
    """
    fitted, others = tokens.astype(float), _others(tokens)
    goals = [total * t for t in _reachable(tokens, targets)]
    for _ in range(rounds):
        before = fitted
        for k, goal in enumerate(goals):
            now = fitted.sum(others[k])
            factor = np.divide(goal, now, out=np.ones_like(goal), where=now > 0)
            fitted = np.minimum(fitted * np.expand_dims(factor, others[k]), tokens)
        if np.allclose(fitted, before, rtol=1e-9, atol=1e-6):
            break
    return np.divide(fitted, tokens, out=np.zeros_like(fitted), where=tokens > 0)


def largest_total(tokens: np.ndarray, targets: list[np.ndarray], tolerance: float = 0.002) -> float:
    """The most tokens that can be taken with every target met, up to ``tolerance`` of the total."""
    others, shares = _others(tokens), _reachable(tokens, targets)
    most = min([float(tokens.sum()), *(float((tokens.sum(o)[t > 0] / t[t > 0]).min()) for o, t in zip(others, shares) if t.any())])

    def met(total: float) -> bool:
        taken = rake(tokens, targets, total) * tokens
        return all(np.abs(taken.sum(o) - total * t).sum() <= tolerance * total for o, t in zip(others, shares))

    if met(most):
        return most
    low, high = 0.0, most
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (middle, high) if met(middle) else (low, middle)
    return low or most


def _pooled(value: Column, shares: dict[str, float]) -> Column:
    return F.when(value.isin(list(shares)), value).otherwise(REST)


def damped(tokens: np.ndarray, power: float) -> np.ndarray:
    """Sizes with those above the mean cut to a power of their ratio to it."""
    mean = tokens.sum() / max(1, (tokens > 0).sum())
    return np.where(tokens > mean, mean * (tokens / max(1, mean)) ** power, tokens)


def shares_of(values: list, tokens: np.ndarray, given: dict[str, float], power: float = 1.0) -> np.ndarray:
    """A target per value: the given one, or a part by damped size of what these leave.

    If they leave nothing, the others keep their own share.
    """
    targets, free = np.array([given.get(v, 0.0) for v in values]), np.array([v not in given for v in values], bool)
    left = 1 - targets.sum()
    if left < 1e-9:
        left = tokens[free].sum() / max(1, tokens.sum())
        targets *= (1 - left) / targets.sum()
    sizes = np.where(free, damped(tokens, power), 0.0)
    return targets + left * sizes / max(1, sizes.sum())


def mixture(docs: DataFrame, sources: dict[str, float] | None = None, langs: dict[str, float] = LANG_SHARES,
            source_power: float = SOURCE_POWER, topics: int = TOPICS, topic_power: float = TOPIC_POWER, share: float | None = None,
            tokenizer: str | None = None, seed: int = 1) -> DataFrame:
    """``docs`` as a struct ``doc`` with ``topic``, ``n_tokens``, ``probability`` and the decision ``kept``."""
    python_tasks(docs.sparkSession)
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), packed_word_use(docs["text"]).alias("use"),
                         token_count(docs["text"], tokenizer).alias("n_tokens"),
                         F.coalesce(docs["source"], F.lit(REST)).alias("source"), _pooled(docs["lang"], langs).alias("lang"))
    marked = stored(marked, f"{work_dir(docs.sparkSession, 'mixture')}/marked")  # so that texts are tokenized once
    model = fit_topics(marked.select("doc.lang", "use"), topics)
    marked = marked.withColumn("topic", topic(F.col("use"), F.col("doc.lang"), model))
    rows = marked.groupBy("source", "lang", "topic").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n")).collect()  # one per cell
    axes = [sorted({r["source"] for r in rows}), [*langs, REST], list(range(topics))]
    place = [{v: i for i, v in enumerate(a)} for a in axes]
    cells = [tuple(p[v] for p, v in zip(place, row)) for row in rows]
    available = np.zeros([len(a) for a in axes])
    for cell, row in zip(cells, rows):
        available[cell] = row["n"]
    targets = [shares_of(axes[0], available.sum((1, 2)), sources or {}, source_power), shares_of(axes[1], available.sum((0, 2)), langs),
               shares_of(axes[2], available.sum((0, 1)), {}, topic_power)]
    take = rake(available, targets, largest_total(available, targets) if share is None else share * available.sum())
    # An Arrow table needs no Python workers, which would stay in the executors' memory.
    chances = docs.sparkSession.createDataFrame(pa.table({
        "source": pa.array([r["source"] for r in rows], pa.string()), "lang": pa.array([r["lang"] for r in rows], pa.string()),
        "topic": pa.array([r["topic"] for r in rows], pa.int32()), "probability": pa.array([take[cell] for cell in cells], pa.float64())}))
    draw = F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)).cast("double") / 2.0**64 + 0.5
    return (marked.join(F.broadcast(chances), ["source", "lang", "topic"])  # one row per cell
            .select("doc", "topic", "n_tokens", "probability", (draw < F.col("probability")).alias("kept")))


def run_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its topic, its weight in tokens, the chance to be taken and the decision."""
    return mixture(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability", "kept")
