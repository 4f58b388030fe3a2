"""Sketch accuracy against exact counts, and the activity model's held-out quality."""

from pyspark.sql import functions as F

from cardledger.plans import activity, silver


def auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_activity_model_auc(spark, data_root):
    d = f"{data_root}/sf0.1"
    scores = activity.run_member_activity_model(spark, d)
    from cardledger.plans.staging import current_members
    labels = current_members(spark, d).select("member_id", F.col("is_active").cast("int").alias("y")).distinct()
    pairs = [(r["score"], r["y"]) for r in scores.join(labels, "member_id").collect()]
    assert all(int(m) % 5 == 0 for m, in scores.select("member_id").collect())
    assert auc(pairs) >= 0.75
