"""Hard negatives for contrastive training: rows of another label that score close to a true match.

Every anchor is compared with all rows, in blocks. The anchors of a label are dealt into blocks of bounded
size and joined to a spanning tree of short edges. For a block of rows the tree's first anchor is scored in
full. From there on bounds decide: an anchor's score with a row differs from that of its parent in the tree by
at most the edge's length times the row's length, so only rows whose range of possible scores overlaps a
window that still takes rows are scored again. Results are exact, whatever the bounds leave out.

Two such searches follow each other. The first gives each anchor its positives, the best rows of its own
label. The second gives each positive its negatives, the best rows of other labels with a score between
two shares of the positive's score.

Components are rounded down to multiples of 1/256 and scores are their whole-number products, exact up to
2^53, with ties in the order of ids. Rows with a NULL id, a NULL label, a NULL vector, or a component
that is NULL, infinite or not a number take no part. Shorter vectors count as filled up with zeros. Of
rows with equal ids, one takes part: the smallest by label, then vector. Only the named columns are read. An empty table
or one with a single label has no result.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.storage import file_system, python_tasks, stored

STEPS = 256  # per unit of a component
ANCHORS = 256  # anchors of a block, on average
ROWS = 1 << 13  # rows scored at a time
BLOCK = 1 << 22  # components of the rows that meet one reading of the anchors
SLACK = 1e-9  # covers rounding in lengths and distances


def prepare(rows: DataFrame, folder: str, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """The rows that take part, as ``id, label, vector`` of whole numbers, one per id."""
    vector = rows[vector_column].cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(x * STEPS).cast("double"))
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = stored(rows.where(rows[id_column].isNotNull() & rows[label_column].isNotNull() & vector.isNotNull() & fit)
                  .select(rows[id_column].cast("long").alias("id"), rows[label_column].cast("long").alias("label"),
                          whole.alias("vector")), f"{folder}/used")
    repeated = stored(used.groupBy("id").count().where("count > 1").select("id"), f"{folder}/repeated")
    if repeated.isEmpty():
        return used
    one = used.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    return stored(used.join(repeated, "id", "left_anti").union(one), f"{folder}/distinct")


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over all vectors: an order from its first on, and per vector its parent and the distance to it."""
    n = len(vectors)
    nearest, parent = np.full(n, np.inf), np.zeros(n, np.int64)
    order, left, at = np.zeros(n, np.int64), np.ones(n, bool), 0
    for k in range(n):
        order[k], left[at] = at, False
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.where(left, nearest, np.inf).argmin())
    return order, parent, nearest


def write_anchors(anchors: DataFrame, folder: str, width: int) -> list[str]:
    """Deal anchors (``id, label, vector, low, high``) into blocks of one label, a file with a tree each; returns the paths.

    ``low`` and ``high`` hold the limits of the score windows that the anchor wants rows for.
    """
    def write(table: pa.Table) -> pa.Table:
        vectors = padded(table.column("vector").combine_chunks(), width)
        order, parent, distance = spanning_tree(vectors)
        path, data = f"{folder}/{uuid.uuid4().hex}.npz", io.BytesIO()
        low, high = (np.array(table.column(c).to_pylist(), float).reshape(len(vectors), -1) for c in ("low", "high"))
        np.savez(data, ids=table.column("id").to_numpy(), label=table.column("label")[0].as_py(), vectors=vectors, order=order,
                 parent=parent, distance=distance, low=low, high=high)
        fs, local = file_system(path)
        fs.create_dir(local.rpartition("/")[0], recursive=True)
        with fs.open_output_stream(local) as out:
            out.write(data.getbuffer())
        return pa.table({"path": [path]})

    windows = F.size("low")
    counts = anchors.groupBy("label", windows.alias("windows")).agg(F.ceil(F.count("*") / ANCHORS).alias("blocks"))
    dealt = anchors.withColumn("windows", windows).join(counts, ["label", "windows"])
    files = stored(dealt.groupBy("label", "windows", F.pmod(F.xxhash64("id"), "blocks")).applyInArrow(write, "path string"), f"{folder}/paths")
    return [r["path"] for r in files.collect()]  # one path per ``ANCHORS`` anchors


def padded(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as a matrix, short vectors filled up with zeros."""
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def walk(tree: dict[str, np.ndarray], ids: np.ndarray, vectors: np.ndarray, length: np.ndarray, keep: int,
         best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]) -> None:
    """Bring ``best``, the ``keep`` best ids and scores per anchor and window, up to date with more rows."""
    low, high = np.empty((2, len(tree["ids"]), len(ids)))
    for a in tree["order"]:
        if a == tree["order"][0]:
            near = np.arange(len(ids))
        else:
            reach = tree["distance"][a] * length * (1 + SLACK) + SLACK
            low[a], high[a] = low[tree["parent"][a]] - reach, high[tree["parent"][a]] + reach
            floor = [max(lo, best[a, w][1][-1]) if (a, w) in best and len(best[a, w][1]) == keep else lo
                     for w, lo in enumerate(tree["low"][a])]
            open_ = [(lo, hi) for lo, hi in zip(floor, tree["high"][a]) if lo <= hi]
            if not open_:
                continue
            near = np.flatnonzero((high[a] >= min(lo for lo, _ in open_)) & (low[a] <= max(hi for _, hi in open_)))
        score = (vectors if len(near) == len(ids) else vectors[near]) @ tree["vectors"][a]
        low[a][near] = high[a][near] = score
        near, score = near[ids[near] != tree["ids"][a]], score[ids[near] != tree["ids"][a]]
        for w, (lo, hi) in enumerate(zip(tree["low"][a], tree["high"][a])):
            inside = (score >= lo) & (score <= hi)
            if not inside.any():
                continue
            found, own = score[inside], ids[near[inside]]
            if len(found) > keep:  # all that tie with the last one stay in the race
                top = found >= np.partition(found, -keep)[-keep]
                found, own = found[top], own[top]
            if (a, w) in best:
                own, found = np.append(best[a, w][0], own), np.append(best[a, w][1], found)
            order = np.lexsort((own, -found))[:keep]
            best[a, w] = own[order], found[order]


def search(rows: DataFrame, paths: list[str], width: int, keep: int, same_label: bool, folder: str) -> DataFrame:
    """The ``keep`` best rows per anchor and window: ``anchor, window, rank, id, score``.

    Rows are those of the anchor's label, or with ``same_label`` false all others.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows * width
            if size >= BLOCK:
                yield from scored(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from scored(pa.Table.from_batches(held))

    def scored(block: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, label = block.column("id").to_numpy(), block.column("label").to_numpy()
        vectors = padded(block.column("vector").combine_chunks(), width)
        length = np.sqrt((vectors ** 2).sum(1))
        for path in paths:
            fs, local = file_system(path)
            with fs.open_input_file(local) as f, np.load(io.BytesIO(f.read())) as z:
                tree = dict(z)
            own, best = np.flatnonzero((label == tree["label"]) == same_label), {}
            for k in range(0, len(own), ROWS):
                part = own[k:k + ROWS]
                walk(tree, ids[part], vectors[part], length[part], keep, best)
            if best:
                count = [len(i) for i, _ in best.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([tree["ids"][a] for a, _ in best], count)), pa.array(np.repeat([w for _, w in best], count)),
                     pa.array(np.concatenate([i for i, _ in best.values()])),
                     pa.array(np.concatenate([s for _, s in best.values()]).astype(np.int64))], ["anchor", "window", "id", "score"])

    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = stored(rows.select("id", "label", "vector").mapInArrow(find, "anchor long, window long, id long, score long"), folder)
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep)


def mine(rows: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """The best negatives of each anchor and positive that score ``least`` to ``most`` percent of the positive's score."""
    python_tasks(rows.sparkSession)
    used = prepare(rows, folder, id_column, vector_column, label_column)
    width = used.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = rows.where(is_anchor).select(F.col(id_column).cast("long").alias("id"))
    anchors = stored(used.join(chosen, "id", "left_semi"), f"{folder}/anchors")
    every = [F.array(F.lit(float(x))).alias(c) for c, x in (("low", "-inf"), ("high", "inf"))]
    best = stored(search(used, write_anchors(anchors.select("*", *every), f"{folder}/first", width), width, positives, True,
                         f"{folder}/same").select("anchor", F.col("rank").alias("nth"), F.col("id").alias("positive_id"),
                                                  F.col("score").alias("positive_score")), f"{folder}/positives")
    limits = (best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("nth", "positive_score"))).alias("p"))  # ``positives`` at most
              .select(F.col("anchor").alias("id"),
                      F.transform("p", lambda p: F.ceil(p["positive_score"] * F.lit(least) / 100).cast("double")).alias("low"),
                      F.transform("p", lambda p: F.floor(p["positive_score"] * F.lit(most) / 100).cast("double")).alias("high")))
    found = search(used, write_anchors(anchors.join(limits, "id"), f"{folder}/second", width), width, negatives, False, f"{folder}/others")
    return (found.withColumn("nth", F.col("window") + 1).join(best, ["anchor", "nth"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
