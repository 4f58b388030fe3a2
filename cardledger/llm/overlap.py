"""Benchmark decontamination by winnowing: find every benchmark passage that a text repeats.

Among each run of WINDOW - GRAM + 1 consecutive word k-grams, winnowing keeps the smallest hash, the
run's fingerprint. Two texts that share WINDOW words in a row have the same fingerprint there, so a join
of fingerprints misses no shared run of that length. The join also extends each hit: it compares the hash of
the run's whole window, and every word of an equal window is hit. Items shorter than a window are one
window of their own length, with that window's hash as fingerprint.

Most runs of a text occur in no benchmark. A bit table of bounded size, made from the benchmark's hashes,
leaves them out before the join; what it lets through wrongly finds no partner there. So the shuffles
carry little more than real hits, however large both sides are.

NULL texts and texts without words have no windows and no hits. Repeated item ids count once, and an item
without an id marks words but is not listed. An empty benchmark hits nothing; empty tables give empty results.
Texts are read whole, in slices of bounded size. Columns of the documents may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.storage import python_tasks, stored, work_dir
from cardledger.llm.textbytes import extend, ngrams, slices, starts_within, words

WINDOW = 13
GRAM = 8
SALTS = 8  # tasks among which the documents that repeat one passage are divided
KEY = ["size", "fingerprint", "window"]


def fingerprints(h: np.ndarray) -> np.ndarray:
    """For each run of WINDOW words, the smallest hash among its k-grams."""
    grams, span = ngrams(h, GRAM), WINDOW - GRAM + 1
    out = grams[:max(0, len(grams) - span + 1)]
    for i in range(1, span):
        out = np.minimum(out, grams[i:i + len(out)])
    return out


def benchmark_windows(items: DataFrame, folder: str, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every distinct window of ``items`` with its fingerprint and the ids of the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                h, rows = words(part.column("text"))
                n, prints = np.diff(rows), fingerprints(h)
                for size in range(1, WINDOW + 1):
                    at = np.flatnonzero(starts_within(rows, size)) if size == WINDOW else rows[:-1][n == size]
                    if len(at):
                        window = ngrams(h, size)[at]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), size, np.int32)), pa.array((prints[at] if size == WINDOW else window).view(np.int64)),
                             pa.array(window.view(np.int64)), part.column("item").take(pa.array(np.searchsorted(rows, at, "right") - 1))],
                            [*KEY, "item"])

    python_tasks(items.sparkSession)
    items = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    found = items.mapInArrow(cut, "size int, fingerprint long, window long, item string")
    return stored(found.groupBy(KEY).agg(F.collect_set("item").alias("items")), f"{folder}/windows")


def bit_table(windows: DataFrame, most_bits: int = 28) -> np.ndarray:
    """Bits set at the leading bits of every hash in ``windows``: 16 to 32 bits a hash, up to ``2**most_bits`` (32 MB)."""
    width = min(most_bits, max(10, int(32 * windows.count()).bit_length()))
    hashes = windows.select(F.explode(F.array("fingerprint", "window")).alias("hash"))
    cells = (hashes.select(F.shiftrightunsigned("hash", 64 - width).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())  # at most 2**(width - 6) rows
    table = np.zeros(1 << (width - 6), np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - 6 - (len(table).bit_length() - 1))
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def likely_windows(text: Column, windows: DataFrame) -> Column:
    """Per text a struct: ``n_words`` and the ``runs`` of words that may be one of ``windows``, with their places."""
    spark = windows.sparkSession
    table = spark.sparkContext.broadcast(bit_table(windows))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most WINDOW rows
    run_type = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())])
    out_type = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run_type))])

    @F.arrow_udf("n_words long, runs array<struct<at: int, size: int, fingerprint: long, window: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            h, rows = words(part.column("text"))
            found = [np.empty((4, 0), np.int64)]
            for size in sizes:
                at = np.flatnonzero(starts_within(rows, size))
                if size == WINDOW:
                    prints = fingerprints(h)
                    at = at[_may_hold(table.value, prints[at])]
                window = h[at]
                for i in range(1, size):
                    window = extend(window, h[at + i])
                held = _may_hold(table.value, window)
                at, window = at[held], window[held]
                own = prints[at] if size == WINDOW else window
                found.append(np.stack([at, np.full(len(at), size), own.view(np.int64), window.view(np.int64)]))
            at, size, own, window = (runs := np.concatenate(found, axis=1))[:, np.argsort(runs[0], kind="stable")]
            row = np.searchsorted(rows, at, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array((at - rows[row]).astype(np.int32)), pa.array(size.astype(np.int32)),
                                               pa.array(own), pa.array(window)], fields=list(run_type))
            ends = pa.array(np.searchsorted(at, rows).astype(np.int32))
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(rows)), pa.ListArray.from_arrays(ends, runs)], fields=list(out_type)))
        return pa.concat_arrays(out) if out else pa.array([], out_type)

    return scan(text)


def _covered(spans: Column) -> Column:
    """How many words lie in at least one span of an array of (at, size)."""
    def add(seen: Column, span: Column) -> Column:
        end = span["at"] + span["size"]
        return F.struct((seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["at"]))).alias("n"),
                        F.greatest(seen["end"], end).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen["n"].cast("long"))


def overlap(docs: DataFrame, items: DataFrame, folder: str, text_column: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc`` (of ``columns``, or all) with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts words inside benchmark passages; ``items`` lists the sorted ids of the items they come from.
    Intermediate tables are written below ``folder``. Only rows that may repeat a passage are shuffled.
    """
    windows = benchmark_windows(items, folder)
    doc = F.struct(*[docs[c] for c in columns or docs.columns]).alias("doc")
    scanned = stored(docs.select(doc, likely_windows(docs[text_column], windows).alias("scan"))
                     .select("doc", "scan.*", F.monotonically_increasing_id().alias("row")), f"{folder}/scanned")
    likely = scanned.where(F.size("runs") > 0)
    salted = windows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    hits = (likely.select("row", F.pmod("row", F.lit(SALTS)).cast("int").alias("salt"), F.inline("runs")).join(salted, [*KEY, "salt"])
            .groupBy("row").agg(_covered(F.collect_list(F.struct("at", "size"))).alias("n_hit"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = F.array().cast("array<string>")
    found = likely.join(hits, "row", "left").select("doc", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                                                    F.coalesce("items", none).alias("items"))
    return scanned.where(F.size("runs") == 0).select("doc", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items")).union(found)


def contaminated() -> Column:
    """Whether at least a twentieth of a text's words lie in benchmark passages; for results of ``overlap``."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def run_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words in benchmark passages and the items they come from."""
    found = overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                    work_dir(spark, "benchmark-overlap"), columns=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
