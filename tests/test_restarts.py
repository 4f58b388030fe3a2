"""Loads and merges that are repeated, split differently or stopped half-way leave the same tables."""

import base64
import datetime as dt
import gzip
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from cardledger import session
from cardledger.jobs import build, daily, replay
from cardledger.operators import upsert
from cardledger.operators.upsert import LATEST_WINS, NEWER_WINS, merge_into
from cardledger.operators.versions import latest_load_wins
from cardledger.plans.staging import TRANSACTIONS, stage
from cardledger.session import new_work_dir
from cardledger.sources.feeds import read_bronze
from cardledger.streaming import merge
from tests.helpers import ts, write_feed

ROW = "id string, updated_at timestamp, v long, ym string, _loaded_at timestamp, _source_file string, _line_no long"
COLUMNS = ["id", "updated_at", "v", "ym"]


def fold(loads):
    """Apply loads one by one: strictly newer versions replace, the best row of a load counts."""
    table = {}
    for load in loads:
        best = {}
        for k, u, v, ym in load:
            if k not in best or (u is not None and (best[k][0] is None or u > best[k][0])):
                best[k] = (u, v, ym)
        for k, row in best.items():
            old = table.get(k)
            if old is None or (old[0] is not None and row[0] is not None and row[0] > old[0]):
                table[k] = row
    return {(k, v) for k, (_, v, _) in table.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_of_several_loads_equal_single_loads(spark, seed):
    rng, n = random.Random(seed), 0
    loads = []
    for _ in range(6):
        load = []
        for _ in range(12):
            n += 1
            version = None if rng.random() < 0.3 else dt.datetime(2026, 1, rng.randrange(1, 20), tzinfo=dt.timezone.utc)
            load.append((f"k{rng.randrange(9)}", version, n, rng.choice(["202601", "202602"])))
        loads.append(load)
    root = new_work_dir(spark, "test-merge")
    for a, b in ((0, 2), (2, 3), (3, 6)):
        rows = [(*r, dt.datetime(2026, 2, 1 + i, tzinfo=dt.timezone.utc), "f", j) for i in range(a, b) for j, r in enumerate(loads[i])]
        merge_into(spark, f"{root}/t", f"{root}/staging", spark.createDataFrame(rows, ROW), "id", "updated_at", COLUMNS, NEWER_WINS)
    assert {(r["id"], r["v"]) for r in spark.read.parquet(f"{root}/t").collect()} == fold(loads)
    assert not any(files for _, _, files in os.walk(f"{root}/staging".removeprefix("file:")))


def test_a_large_merge_is_spread_over_more_tasks(spark, monkeypatch):
    settings = {f"spark.sql.adaptive.{k}": "1b" for k in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for k, v in settings.items():  # so that small partitions stay apart
        spark.conf.set(k, v)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 20)
    tasks, stored = [], upsert.stored
    monkeypatch.setattr(upsert, "stored", lambda df, path: tasks.append(df.rdd.getNumPartitions()) or stored(df, path))
    root, stamp = new_work_dir(spark, "test-merge"), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(f"k{i}", stamp, i, "202602", stamp, "f", i) for i in range(400)], ROW)
    try:
        merge_into(spark, f"{root}/t", f"{root}/s", rows, "id", "updated_at", COLUMNS, NEWER_WINS)
    finally:
        for k in (*settings, initial):
            spark.conf.unset(k)
    assert tasks[0] > 10  # the session has 4 shuffle partitions
    assert spark.read.parquet(f"{root}/t").count() == 400


@pytest.mark.parametrize("policy", [NEWER_WINS, LATEST_WINS])
def test_a_first_load_is_not_matched_with_the_empty_table(spark, monkeypatch, policy):
    monkeypatch.setattr(upsert, "_matched", None)
    root, stamp = new_work_dir(spark, "test-merge"), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("a", stamp, 1, "202601", stamp, "f", 1), ("a", None, 2, "202602", stamp, "f", 2), ("b", None, 3, None, stamp, "f", 3)]
    touched = merge_into(spark, f"{root}/t", f"{root}/s", spark.createDataFrame(rows, ROW), "id", "updated_at", COLUMNS, policy)
    assert set(touched) == {"202601", None}
    assert {(r["id"], r["v"], r["ym"]) for r in spark.read.parquet(f"{root}/t").collect()} == {("a", 1, "202601"), ("b", 3, None)}


def test_incremental_null_keys_equal_a_rebuild(spark):
    root, rows = new_work_dir(spark, "test-null"), []
    for day in (1, 2):
        new = [(k, None, 10 * day + i, "202601", dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc), "f", i) for i, k in enumerate([None, None, "a"])]
        merge_into(spark, f"{root}/t", f"{root}/s", spark.createDataFrame(new, ROW), "id", "updated_at", COLUMNS, LATEST_WINS)
        rows += new
    want = latest_load_wins(spark.createDataFrame(rows, ROW), "id", "updated_at", COLUMNS)
    assert sorted(r["v"] for r in spark.read.parquet(f"{root}/t").collect()) == sorted(r["v"] for r in want.collect()) == [20, 22]


def mock_key(n):
    return base64.b64encode(n.to_bytes(16, "big")).decode()


def line(n, quantity=1, updated="2026-02-10T01:00:00Z"):
    """A made-up receipt line."""
    return json.dumps({"_id": {"$binary": {"base64": mock_key(n), "subType": "04"}}, "transaction_id": n, "item_index": 1, "unit_price": 100,
                       "quantity": quantity, "card_number": "c", "transaction_date": {"$date": "2026-02-09T03:00:00Z"},
                       "updated_at": {"$date": updated}})


@pytest.fixture()
def late_feed(spark, feed_dir):
    rows = [(f"ym=202602/ymd=202602{d}/transactions.json.gz", 1, line(n), dt.date(2026, 2, d), ts(f"2026-02-{d}T16:00:00Z"))
            for n, d in ((1, 10), (2, 11), (3, 18))]
    write_feed(spark, feed_dir, "txn_feed", rows)
    return feed_dir


def test_every_load_is_merged_whatever_its_date(spark, late_feed):
    assert replay.run_merge_transactions_stream(spark, late_feed).count() == 3
    assert replay.run_streaming_monthly_sales(spark, late_feed).first()["transaction_count"] == 3
    assert replay.run_streaming_load_month_counts(spark, late_feed).agg(F.sum("lines")).first()[0] == 3
    assert replay.run_incremental_transactions(spark, late_feed).count() == 3


@pytest.fixture()
def keyless_bronze(spark):
    """Bronze with three loads, each with a keyed line and two equal lines without a key."""
    state = daily.PipelineState(new_work_dir(spark, "test-keyless"))
    keyless = json.dumps({**json.loads(line(9)), "_id": None})
    rows = [(f"f{d}", n, text, dt.date(2026, 2, d), ts(f"2026-02-{d}T16:00:00Z"))
            for d in (10, 11, 12) for n, text in enumerate([line(1, d, f"2026-02-{d}T02:00:00Z"), keyless, keyless], 1)]
    spark.createDataFrame(rows, merge.BRONZE_SCHEMA).write.partitionBy("load_date").parquet(f"{state.bronze}/transactions")
    return state


def silver_rows(spark, state):
    return sorted((r["_id_str"] or "", r["quantity"], r["loaded_at"]) for r in spark.read.parquet(state.silver("transactions")).collect())


def merge_all(spark, state, checkpoint="one", **options):
    merge.run_merge_stream(spark, f"{state.bronze}/transactions", state.silver("transactions"), state.checkpoint(checkpoint),
                           state.staging, TRANSACTIONS, **options)


def test_merging_again_adds_rows_without_a_key_once(spark, keyless_bronze, monkeypatch):
    publish = upsert.publish

    def stop(*args):
        publish(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "publish", stop)
    with pytest.raises(Exception, match="stopped"):
        merge_all(spark, keyless_bronze)
    monkeypatch.undo()
    merge_all(spark, keyless_bronze)
    rows = silver_rows(spark, keyless_bronze)
    assert len(rows) == 7 and rows[-1][1] == 12
    merge_all(spark, keyless_bronze, "two")  # a new checkpoint hands out every line again
    assert silver_rows(spark, keyless_bronze) == rows


def test_a_stop_while_publishing_is_made_good(spark, keyless_bronze, monkeypatch):
    merge_all(spark, keyless_bronze)
    rows = silver_rows(spark, keyless_bronze)
    more = [("f13", n, line(n, 5, "2026-03-01T02:00:00Z"), dt.date(2026, 2, 13), ts("2026-02-13T16:00:00Z")) for n in (1, 2)]
    spark.createDataFrame(more, merge.BRONZE_SCHEMA).write.mode("append").partitionBy("load_date").parquet(f"{keyless_bronze.bronze}/transactions")

    def lose(spark, table_path, *_):  # as a stop after the old month is deleted and before the new one is in place
        shutil.rmtree(f"{table_path}/ym=202602".removeprefix("file:"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "publish", lose)
    with pytest.raises(Exception, match="stopped"):
        merge_all(spark, keyless_bronze)
    monkeypatch.undo()
    merge_all(spark, keyless_bronze)
    assert [r[:2] for r in silver_rows(spark, keyless_bronze)] == [r[:2] for r in rows[:-1]] + [(rows[-1][0], 5), (mock_key(2), 5)]
    assert upsert.finish_publishing(spark, keyless_bronze.silver("transactions"), keyless_bronze.staging) == 0


def test_a_long_history_is_merged_a_few_loads_at_a_time(spark, keyless_bronze, monkeypatch):
    sizes, whole = [], merge.merge_into
    monkeypatch.setattr(merge, "merge_into", lambda spark, table, staging, batch, *rest: (
        sizes.append(batch.count()), whole(spark, table, staging, batch, *rest))[1])
    merge_all(spark, keyless_bronze, lines_per_merge=6)
    assert sizes == [6, 3]
    rows = silver_rows(spark, keyless_bronze)
    assert len(rows) == 7 and rows[-1][1] == 12


def test_a_stop_before_the_gold_refresh_is_made_good(spark, late_feed):
    state = daily.PipelineState(new_work_dir(spark, "test-stop"))
    bronze, silver = f"{state.bronze}/transactions", state.silver("transactions")
    read_bronze(spark, late_feed, "transactions").write.partitionBy("load_date").parquet(bronze)
    seen = []

    def stop(_, months):
        raise RuntimeError("stopped")

    def run(checkpoint, then):
        merge.run_merge_stream(spark, bronze, silver, state.checkpoint(checkpoint), state.staging, TRANSACTIONS, on_touched=then)

    with pytest.raises(Exception, match="stopped"):
        run("one", stop)
    run("one", lambda _, months: seen.extend(months))
    assert seen == ["202602"]
    more = spark.createDataFrame([("f", 1, line(1, 7, "2026-03-01T00:00:00Z"), dt.date(2026, 3, 1), ts("2026-03-01T16:00:00Z"))], merge.BRONZE_SCHEMA)
    more.write.mode("append").partitionBy("load_date").parquet(bronze)
    run("two", lambda _, months: None)  # a new checkpoint starts at batch 0 again
    assert spark.read.parquet(silver).where("quantity = 7").count() == 1


def test_incremental_runs_read_only_new_loads(spark):
    path = new_work_dir(spark, "test-push")
    spark.createDataFrame([("f", 1, line(1), dt.date(2026, 2, 1), ts("2026-02-01T00:00:00Z"))], merge.BRONZE_SCHEMA).write.parquet(path)
    plan = spark.read.parquet(path).where(F.col("loaded_at") > F.timestamp_micros(F.lit(5)))._jdf.queryExecution().toString()
    assert "GreaterThan(loaded_at" in plan


def test_unfinished_history_versions_are_ignored(spark):
    root = new_work_dir(spark, "test-history")
    spark.range(1).write.parquet(f"{root}/versions/run=1")
    os.makedirs(f"{root}/versions/run=2".removeprefix("file:"))
    assert [v.rpartition("/")[2] for v in build._history_versions(spark, root)] == ["run=1"] and not build._history_versions(spark, f"{root}/none")


def test_exponent_dates_are_numbers(spark):
    from cardledger.functions.documents import extended_date, extended_date_form
    doc = F.parse_json(F.lit('{"a":{"$date":1.7698716E12}}'))
    assert spark.range(1).select(F.unix_millis(extended_date(doc, "a")), extended_date_form(doc, "a")).first()[:] == (1769871600000, "epoch_ms")
