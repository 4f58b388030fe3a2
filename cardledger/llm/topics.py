"""Topics of texts: clusters of word use that language alone does not explain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.storage import python_tasks
from cardledger.llm.textbytes import slices, words

WIDTH = 256  # hashed word counts per text
UNIT = 65535  # word use is kept in whole numbers up to this, so that sums don't depend on the order of rows


def word_use(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed words, one row of length ``UNIT`` per text (zeros without words)."""
    out = [np.empty((0, WIDTH), np.uint16)]
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        h, rows = words(part.column(0))
        at = np.repeat(np.arange(part.num_rows), np.diff(rows)) * WIDTH + (h % np.uint64(WIDTH)).astype(np.int64)
        use = np.log1p(np.bincount(at, minlength=part.num_rows * WIDTH).reshape(-1, WIDTH)).astype(np.float32)
        out.append(np.rint(use * (UNIT / np.maximum(np.linalg.norm(use, axis=1, keepdims=True), 1e-9))).astype(np.uint16))
    return np.concatenate(out)


def packed_word_use(text: Column) -> Column:
    """The word use of each text as bytes, to be stored and read many times."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([use.tobytes() for use in word_use(texts)], pa.binary())

    return pack(text)


def _unpacked(use: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(use.to_pylist()), np.uint16).reshape(-1, WIDTH).astype(np.float32)


class Topics:
    """``means`` holds the usual word use per language ("" for none), ``centers`` the clusters around it."""

    def __init__(self, means: dict[str, np.ndarray], centers: np.ndarray):
        self.means, self.centers = means, centers

    def of(self, use: np.ndarray, names: list[str], lang: np.ndarray) -> np.ndarray:
        """The topic of each text; ``lang`` is the place of its language in ``names``."""
        usual = np.array([self.centers @ self.means.get(x, self.means[""]) for x in names]).reshape(-1, len(self.centers))
        return np.argmax(use @ self.centers.T - usual[lang], axis=1)


def _numbered(langs: pa.Array) -> tuple[list[str], np.ndarray]:
    coded = langs.fill_null("").dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def _totals(docs: DataFrame, model: Topics | None = None) -> dict[tuple[int, str], tuple[int, np.ndarray]]:
    """Number of texts and summed word use per topic and language; without a model all texts are of topic 0."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, str], np.ndarray] = {}
        for batch in batches:
            use, (names, lang) = _unpacked(batch.column("use")), _numbered(batch.column("lang"))
            groups, own = np.unique((model.of(use, names, lang) if model else 0) * len(names) + lang, return_inverse=True)
            member = (own == np.arange(len(groups))[:, None]).astype(np.float64)
            found = np.column_stack([member.sum(1), member @ use])
            for group, row in zip(groups, found):
                key = (int(group) // len(names), names[group % len(names)])
                sums[key] = sums.get(key, 0) + row
        yield pa.RecordBatch.from_pydict({"topic": pa.array([k for k, _ in sums], pa.int32()), "lang": pa.array([x for _, x in sums], pa.string()),
                                          "sums": pa.array([row.astype(np.int64) for row in sums.values()], pa.list_(pa.int64()))})

    parts = docs.select("lang", "use").mapInArrow(add_up, "topic int, lang string, sums array<long>")
    none = F.array_repeat(F.lit(0).cast("long"), WIDTH + 1)
    total = F.reduce(F.collect_list("sums"), none, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))  # of one row per task
    rows = parts.groupBy("topic", "lang").agg(total.alias("sums")).collect()
    return {(r["topic"], r["lang"]): (r["sums"][0], np.array(r["sums"][1:], np.float64)) for r in rows}


def fit_topics(docs: DataFrame, topics: int = 6, rounds: int = 20) -> Topics:
    """Cluster all documents, given as ``lang`` and packed word ``use``, around the usual word use of their language.

    Each round is one pass over ``docs``, which should therefore be stored. The driver holds ``WIDTH`` numbers per
    topic and language. The first clusters lie in random directions; the rounds end when the fit hardly improves.
    """
    python_tasks(docs.sparkSession)
    found = _totals(docs)
    everything = sum((s for _, s in found.values()), np.zeros(WIDTH)) / max(1, sum(n for n, _ in found.values()))
    means = {lang: s / n for (_, lang), (n, s) in found.items()} | {"": everything}
    centers = np.random.default_rng(3).standard_normal((topics, WIDTH))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    fit = 0.0
    for _ in range(rounds if found else 0):
        sums = np.zeros((topics, WIDTH))
        for (k, lang), (n, s) in _totals(docs, _model(means, centers)).items():
            sums[k] += s - n * means[lang]
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 0, sums / np.maximum(size, 1e-9), centers)
        if size.sum() <= fit * 1.001:
            break
        fit = size.sum()
    return _model(means, centers)


def _model(means: dict[str, np.ndarray], centers: np.ndarray) -> Topics:
    return Topics({lang: m.astype(np.float32) for lang, m in means.items()}, centers.astype(np.float32))


def topic(use: Column, lang: Column, model: Topics) -> Column:
    """The number of each text's topic, from its packed word use."""
    @F.arrow_udf("int")
    def nearest(uses: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array(model.of(_unpacked(uses), *_numbered(langs)), pa.int32())

    return nearest(use, lang)
