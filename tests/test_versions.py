"""The two upsert semantics on hand-written edge cases, and against a brute-force fold."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardledger.operators.upsert import ORIGIN, not_held, upsert_latest, upsert_newer
from cardledger.operators.versions import latest_load_wins, newer_wins

COLS = ["k", "u", "v", "ym"]
SCHEMA = "k string, u timestamp, v string, ym string, _loaded_at timestamp, _source_file string, _line_no bigint"


def t(day):
    return None if day is None else dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def rows(spark, data):
    return spark.createDataFrame(
        [(k, t(u), v, ym, t(load), f"f{load}", line) for k, u, v, ym, load, line in data], SCHEMA)


def as_dict(df):
    return {r["k"]: (r["u"].day if r["u"] else None, r["v"], r["ym"]) for r in df.collect()}


def test_edge_cases_newer_and_latest(spark):
    target = [("a", 10, "t", "202601"), ("b", 10, "t", "202601"), ("c", 10, "t", "202601"),
              ("d", 10, "t", "202601"), ("e", None, "t", "202601"), ("f", 10, "t", "202601"),
              ("i", 10, "t", "202601")]
    source = [("a", 11, "s", "202601"), ("b", 10, "s", "202601"), ("c", 9, "s", "202601"),
              ("d", None, "s", "202601"), ("e", 11, "s", "202601"), ("g", 1, "s", "202601"),
              ("i", 11, "s", "202602")]
    data = [(k, u, v, ym, 1, n) for n, (k, u, v, ym) in enumerate(target)] + \
           [(k, u, v, ym, 2, n) for n, (k, u, v, ym) in enumerate(source)]
    df = rows(spark, data)
    newer = as_dict(newer_wins(df, "k", "u", COLS))
    assert newer == {"a": (11, "s", "202601"), "b": (10, "t", "202601"), "c": (10, "t", "202601"),
                     "d": (10, "t", "202601"), "e": (None, "t", "202601"), "f": (10, "t", "202601"),
                     "g": (1, "s", "202601"), "i": (11, "s", "202602")}
    latest = as_dict(latest_load_wins(df, "k", "u", COLS))
    assert {k: v[1] for k, v in latest.items()} == {"a": "s", "b": "s", "c": "s", "d": "s", "e": "s", "f": "t",
                                                   "g": "s", "i": "s"}


def test_later_load_with_older_version(spark):
    df = rows(spark, [("h", 12, "x", "202601", 2, 1), ("h", 11, "y", "202601", 3, 1)])
    assert as_dict(newer_wins(df, "k", "u", COLS)) == {"h": (12, "x", "202601")}
    assert as_dict(latest_load_wins(df, "k", "u", COLS)) == {"h": (11, "y", "202601")}


def test_null_keys_are_each_kept(spark):
    df = rows(spark, [(None, 10, "a", "202601", 1, 1), (None, 11, "b", "202601", 2, 1)])
    assert newer_wins(df, "k", "u", COLS).count() == 2


def fold_newer(records):
    """Apply loads one at a time: per load best row, then the strictly-newer guard."""
    state = {}
    for load in sorted({r[4] for r in records}):
        batch = [r for r in records if r[4] == load]
        best = {}
        for r in sorted(batch, key=lambda r: (r[1] is None, -(r[1] or 0), r[5])):
            best.setdefault(r[0], r)
        for k, r in best.items():
            s = state.get(k)
            if s is None or (s[1] is not None and r[1] is not None and r[1] > s[1]):
                state[k] = r
    return {k: (r[1], r[2]) for k, r in state.items()}


def test_newer_wins_equals_sequential_fold(spark):
    rnd = random.Random(7)
    records = []
    for n in range(400):
        k = f"k{rnd.randrange(40)}"
        u = rnd.choice([None, 1, 2, 3, 4, 5, 6])
        records.append((k, u, f"v{n}", "202601", rnd.randrange(1, 6), n))
    df = rows(spark, [(k, u, v, ym, load, line) for k, u, v, ym, load, line in records])
    got = {r["k"]: (r["u"].day if r["u"] else None, r["v"]) for r in newer_wins(df, "k", "u", COLS).collect()}
    assert got == fold_newer(records)


def test_pure_upserts(spark):
    schema = "k string, u timestamp, v string"
    target = spark.createDataFrame([("a", t(10), "t"), ("b", t(10), "t"), ("c", None, "t")], schema)
    source = spark.createDataFrame([("a", t(9), "s"), ("b", t(11), "s"), ("c", t(12), "s"), ("d", t(1), "s")], schema)
    newer = {r["k"]: r["v"] for r in upsert_newer(target, source, "k", "u").collect()}
    assert newer == {"a": "t", "b": "s", "c": "t", "d": "s"}
    latest = {r["k"]: r["v"] for r in upsert_latest(target, source, "k").collect()}
    assert latest == {"a": "s", "b": "s", "c": "s", "d": "s"}
    assert upsert_latest(target, source.where(F.lit(False)), "k").count() == 3


def test_rows_with_a_key_stay_spread_when_those_without_are_matched(spark):
    origin = {c: F.when(F.col("id") < 2, F.lit(1)) for c in ORIGIN}
    rows = spark.range(0, 4000, 1, 4).withColumns(origin).select(F.when(F.col("id") > 2, F.col("id")).alias("_key"), F.struct("id", *ORIGIN).alias("fresh"))
    held = spark.range(1).select(*[F.lit(1).alias(f"_held{c}") for c in ORIGIN])
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in not_held(rows, held).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 3998 and max(sizes) <= 1000
