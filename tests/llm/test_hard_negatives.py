import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.llm import hard_negatives
from cardledger.llm.hard_negatives import mine, spanning_tree, walk

SCHEMA = "vec_id long, embedding array<double>, label int, id int, vector string"


def brute_force(rows, anchors):
    q = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, q[a][1])) for i, (_, v) in q.items() if i != a}
        first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in first if q[i][0] == q[a][0]][:5]:
            fit = [i for i in first if q[i][0] != q[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:3])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)


@pytest.mark.parametrize("clusters", [1, 12])
def test_matches_brute_force(spark, folder, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 6))
    rows = [(i, (centres[i % clusters] + rng.normal(size=6) * (0.05 if clusters > 1 else 1)).round(1).tolist(), int(rng.integers(0, 3)))
            for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i + 1][2]) for i in range(30)]  # equal vectors, so scores tie
    got = mine(table(spark, rows), F.col("vec_id") % 10 == 0, folder)
    want = brute_force(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_bounds_spare_most_scores(monkeypatch):
    rng = np.random.default_rng(3)
    centres = np.eye(8) * 1000
    anchors, rows = (np.repeat(centres, n, 0) + rng.integers(-2, 3, (8 * n, 8)) for n in (10, 200))
    order, parent, distance = spanning_tree(anchors)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    tree = {"ids": np.arange(80), "order": order, "parent": parent, "distance": distance, "vectors": anchors,
            "low": np.full((80, 1), 500_000.0), "high": np.full((80, 1), np.inf)}
    best = {}
    walk(tree, np.arange(100, 1700), rows.view(Counted), np.sqrt((rows ** 2).sum(1)), 3, best)
    full = rows @ anchors.T
    assert all(best[a, 0][1].tolist() == np.sort(full[:, a])[::-1][:3].tolist() for a in range(80))
    assert sum(scored) < 0.4 * full.size


def test_odd_rows(spark, folder):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9, 5.0, 0.0], 2), (2, [0.9, 5.0, 0.0], 2), (3, [nan, 1.0], 2), (4, [inf], 2), (5, None, 2),
            (6, [1.0, None], 2), (7, [0.9], None), (None, [0.9], 2), (8, [], 2)]
    got = mine(table(spark, rows), F.col("vec_id") == 0, folder).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 230 * 256)]


def test_empty_table_and_single_label(spark, folder):
    assert mine(table(spark, []), F.lit(True), f"{folder}/a").count() == 0
    assert mine(table(spark, [(1, [1.0], 1), (2, [1.0], 1)]), F.lit(True), f"{folder}/b").count() == 0


def test_many_blocks(spark, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=4).round(1).tolist(), i % 2) for i in range(200)]
    got = mine(table(spark, rows), F.col("vec_id") % 3 == 0, folder)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, range(0, 200, 3))
