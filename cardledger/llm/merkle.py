"""A Merkle manifest of a table: one root hash for all rows, and for every row the proof that it belongs.

Each row is a leaf, the SHA-256 of its columns. The rows of one group (a language, say) form a tree in
the order of their ids: two neighbours are hashed into one parent, a last one without a neighbour alone,
until one node is left. The groups' top nodes, in the order of the groups, form the last tree, whose top
is the root. A proof lists the neighbours on the way from leaf to root.

Proofs are made for many leaves at once. A block of leaves works out which neighbours it can't derive
from its own leaves, the smallest such set for all its proofs together; these are looked up in the stored
nodes in one join. The block then hashes the nodes its proofs share once and reads every proof off them.
Where all leaves are asked for, a block looks up no more than the nodes beside its path to the top.

Rows are placed by a range sort, so a group may hold any share of the table. NULL columns have a leaf form
of their own; a NULL group is a group that comes first and a NULL id comes first in its group. Rows with
equal ids are ordered by their leaves; equal rows are leaves like others. Texts of any length are hashed
by Spark and never reach Python. Only the columns named are read, so others may have any name. An empty table has no
rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cardledger.llm.storage import python_tasks, stored

BLOCK_LEVELS = 12  # a task hashes up to 2^12 neighbouring nodes at a time
ROW_BITS = 33  # of monotonically_increasing_id, those that count rows within a partition


def leaf(values: list[Column]) -> Column:
    """The hash of a row: each value as byte count, colon and text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(start: Column, siblings: Column, at: Column) -> Column:
    """The top node that a node at place ``at`` of its level and its proof lead to."""
    def up(state: Column, other: Column) -> Column:
        node, place = state["node"], state["at"]
        return F.struct(F.sha2(F.when(place % 2 == 1, F.concat(other, node)).otherwise(F.concat(node, other)), 256).alias("node"),
                        F.shiftright(place, 1).alias("at"))
    return F.aggregate(siblings, F.struct(start.alias("node"), at.cast("long").alias("at")), up, lambda state: state["node"])


def placed(rows: DataFrame, folder: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` within their ``tree``, ordered by ``order``, and its size ``n``."""
    columns = rows.columns
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("line", F.monotonically_increasing_id()), folder)
    part = F.shiftright("line", ROW_BITS).alias("part")
    tree = Window.partitionBy("tree")
    starts = (rows.groupBy("tree", part).agg(F.min("line").alias("first"), F.count("*").alias("rows"))
              .select("tree", "part", "first", F.sum("rows").over(tree).alias("n"),
                      (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before")))
    return (rows.withColumn("part", part).join(starts, ["tree", "part"])
            .select(*columns, (F.col("line") - F.col("first") + F.col("before")).alias("at"), "n"))


def _width(n: int | Column, level: int | Column) -> int | Column:
    """Nodes at a level of a tree with ``n`` leaves."""
    if isinstance(n, Column):
        return F.ceil(n / F.pow(F.lit(2.0), level))
    return (n + (1 << level) - 1) >> level


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[k:k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]


def build(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes ``tree, n, level, at, node`` of the trees over ``leaves`` (``tree, n, at, node``), leaves included."""
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, n, level, at = (block.column(c)[0].as_py() for c in ("tree", "n", "level", "at"))
        nodes, levels, places, found = block.column("node").to_pylist(), [], [], []
        for _ in range(BLOCK_LEVELS):
            if _width(n, level) == 1:
                break
            nodes, level, at = _parents(nodes), level + 1, at >> 1
            levels += [level] * len(nodes)
            places += range(at, at + len(nodes))
            found += nodes
        return pa.table({"tree": pa.array([tree] * len(found), pa.string()), "n": pa.array([n] * len(found), pa.int64()),
                         "level": pa.array(levels, pa.int32()), "at": pa.array(places, pa.int64()), "node": pa.array(found, pa.string())})

    base = leaves.select("tree", "n", F.lit(0).alias("level"), "at", "node")
    nodes, level = base, 0
    while True:
        above = stored(base.where(_width(F.col("n"), F.col("level")) > 1)
                       .groupBy("tree", F.shiftright("at", BLOCK_LEVELS)).applyInArrow(climb, base.schema), f"{folder}/{level}")
        if above.isEmpty():
            return nodes
        nodes, level = nodes.union(above), level + BLOCK_LEVELS
        base = above.where(F.col("level") == level)


def _missing(key: tuple, block: pa.Table) -> pa.Table:
    """The nodes that the proofs of a block's leaves need and that don't follow from these leaves."""
    tree, part = (k.as_py() for k in key)
    n, known = block.column("n")[0].as_py(), np.unique(block.column("at").to_numpy())
    levels, places, level = [], [], 0
    while _width(n, level) > 1:
        beside = known ^ 1
        beside = beside[(beside < _width(n, level)) & ~np.isin(beside, known)]
        levels += [level] * len(beside)
        places += beside.tolist()
        known, level = np.unique(known >> 1), level + 1
    return pa.table({"tree": pa.array([tree] * len(places), pa.string()), "part": pa.array([part] * len(places), pa.int64()),
                     "level": pa.array(levels, pa.int32()), "at": pa.array(places, pa.int64())})


def _proofs(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """The block's leaves with their ``siblings`` from the bottom up; an empty text stands for none."""
    n, at = block.column("n")[0].as_py(), block.column("at").to_numpy()
    levels, beside = fetched.column("level").to_numpy(), fetched.column("at").to_numpy()
    others = np.array(fetched.column("node").to_pylist(), object)
    known, first = np.unique(at, return_index=True)
    nodes = np.array(block.column("node").to_pylist(), object)[first]
    siblings, level = [], 0
    while _width(n, level) > 1:
        here = levels == level
        places, values = np.append(known, beside[here]), np.append(nodes, others[here])
        order = np.argsort(places)
        places, values = np.append(places[order], -1), np.append(values[order], "")
        want = (at >> level) ^ 1
        siblings.append(values[np.where(want < _width(n, level), np.searchsorted(places[:-1], want), len(places) - 1)])
        known = np.unique(known >> 1)
        left = np.searchsorted(places[:-1], 2 * known)
        right = np.where(places[left + 1] == 2 * known + 1, left + 1, len(places) - 1)
        nodes = np.array([sha256((values[a] + values[b]).encode()).hexdigest() for a, b in zip(left, right)], object)
        level += 1
    flat = np.stack(siblings, 1).ravel() if siblings else np.empty(0, object)
    offsets = pa.array(np.arange(len(at) + 1) * level, pa.int32())
    return block.append_column("siblings", pa.ListArray.from_arrays(offsets, pa.array(flat, pa.string())))


def prove(leaves: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (``tree, n, at, node`` and others; any part of a tree) with the ``siblings`` of each."""
    part = F.shiftright("at", BLOCK_LEVELS)
    wanted = leaves.select("tree", "n", "at").groupBy("tree", part).applyInArrow(_missing, "tree string, part long, level int, at long")
    fetched = stored(wanted.join(nodes.select("tree", "level", "at", "node"), ["tree", "level", "at"]), folder)
    schema = StructType([*leaves.schema.fields, StructField("siblings", ArrayType(StringType()))])
    return leaves.groupBy("tree", part).cogroup(fetched.groupBy("tree", "part")).applyInArrow(_proofs, schema)


def audit(docs: DataFrame, folder: str, columns: list[str], received: dict[str, Column] | None = None,
          id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """Per row its leaf, the tops above it, its proof, and whether the row as received still fits the root.

    ``received`` gives columns as the copy under check holds them, where they may differ from ``docs``.
    ``proof_sha256`` is the hash of the proof's nodes, bottom up; ``folded_root`` is what the received
    row and the proof lead to.
    """
    python_tasks(docs.sparkSession, rows=100_000)
    held = [docs[c] for c in columns]
    copy = [(received or {}).get(c, docs[c]) for c in columns]
    group = F.coalesce(F.concat(F.lit("="), docs[group_column].cast("string")), F.lit(""))  # NULL sorts before all others
    rows = stored(docs.select(docs[id_column].alias("id"), group.alias("tree"), leaf(held).alias("node"), leaf(copy).alias("received")),
                  f"{folder}/leaves")
    rows = stored(placed(rows, f"{folder}/sorted", ["id", "node"]), f"{folder}/placed")
    nodes = build(rows, f"{folder}/nodes")
    tops = (nodes.where(_width(F.col("n"), F.col("level")) == 1)
            .select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"))
    tops = stored(placed(tops, f"{folder}/sorted-tops", ["group"]), f"{folder}/tops")
    upper = build(tops, f"{folder}/upper")
    root = upper.where(_width(F.col("n"), F.col("level")) == 1).select("tree", F.col("node").alias("root"))
    above = prove(tops, upper, f"{folder}/upper-beside").join(F.broadcast(root), "tree").select(
        F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", F.col("at").alias("top_at"), F.col("siblings").alias("top_siblings"))
    top = fold(fold(F.col("received"), F.col("siblings"), F.col("at")), F.col("top_siblings"), F.col("top_at"))
    return (prove(rows, nodes, f"{folder}/beside").join(stored(above, f"{folder}/above"), "tree")
            .select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root",
                    F.sha2(F.concat(F.array_join("siblings", ""), F.array_join("top_siblings", "")), 256).alias("proof_sha256"),
                    top.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
