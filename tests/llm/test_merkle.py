import itertools
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardledger.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def way(nodes, at):
    """Top of a tree and the neighbours on the way to it, level by level."""
    proof = []
    while len(nodes) > 1:
        run = nodes[at // 2 * 2:at // 2 * 2 + 2]
        proof += [x for k, x in enumerate(run) if k != at % 2]
        nodes, at = [H(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], at // 2
    return nodes[0], proof


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r)))
    trees = [list(g) for _, g in itertools.groupby(rows, key=lambda r: r[1])]
    tops = [way([leaf(r) for r in g], 0)[0] for g in trees]
    return sorted((str(r[0]), leaf(r), tops[k], way(tops, 0)[0], H(*way([leaf(x) for x in g], at)[1], *way(tops, k)[1]))
                  for k, g in enumerate(trees) for at, r in enumerate(g))


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, node string, at int")


ROWS = [
    [(1, "en", "alone")],
    [(k, "en", f"text {k}") for k in range(37)] + [(k, None, None) for k in range(5)] + [(100, "", ""), (101, "é", "漢字"), (101, "é", "漢字"),
     (None, "de", "no id"), (7, "de", "x" * 300_000), (7, "de", "same id")] + [(k, "z", "t") for k in range(3)],
]


@pytest.mark.parametrize("rows", ROWS)
def test_matches_a_tree_built_row_by_row(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 3)
    got = merkle.audit(table(spark, rows), folder, COLUMNS).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changed_rows_do_not_fit_the_root(spark, folder):
    docs = table(spark, [(k, "en" if k % 3 else None, f"text {k}" if k % 4 else None) for k in range(41)])
    copy = {"text": F.when(docs["doc_id"] % 5 == 0, F.concat(docs["text"], F.lit("!"))).otherwise(docs["text"])}
    for r in merkle.audit(docs, folder, COLUMNS, copy).join(docs, "doc_id").collect():
        assert r["verified"] == (r["doc_id"] % 5 != 0 or r["text"] is None)


def test_proofs_of_a_few_leaves(spark, folder):
    leaves = merkle.placed(spark.createDataFrame([("t", k, H(str(k))) for k in range(70)], "tree string, id long, node string"),
                           f"{folder}/s", ["id"]).checkpoint()
    nodes = merkle.build(leaves, folder)
    top = nodes.where("level = 7").first()["node"]
    some = merkle.prove(leaves.where("id in (3, 64, 69)"), nodes, f"{folder}/beside")
    assert [r[0] for r in some.select(merkle.fold(F.col("node"), F.col("siblings"), F.col("at"))).collect()] == [top] * 3


def test_empty_table(spark, folder):
    assert merkle.audit(table(spark, []), folder, COLUMNS).count() == 0
