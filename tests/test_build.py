"""The model-path build, its gate, and the stored member history."""

import datetime as dt
import glob
import json
import os

import pytest

from cardledger.jobs import build
from cardledger.plans.history import current_versions, history_of
from cardledger.plans.quality import differing_rows, reconcile
from cardledger.session import new_work_dir
from tests.helpers import ts, write_feed


def stamp(day):
    return {"$date": f"2026-02-{day:02}T00:00:00Z"}


def dump(day, *members):
    """Made-up member lines of one day's export."""
    docs = [{"_id": k, "email": "m@example.com", "is_active": True, "member_rank": rank, "registered_at": stamp(1), "updated_at": stamp(at)}
            for k, rank, at in members]
    return [(f"ymd=202602{day}/members", n, json.dumps(d), dt.date(2026, 2, day), ts(f"2026-02-{day}T16:00:00Z")) for n, d in enumerate(docs, 1)]


@pytest.fixture()
def feeds(spark, feed_dir):
    day, at = dt.date(2026, 2, 10), ts("2026-02-10T16:00:00Z")
    write_feed(spark, feed_dir, "member_feed", dump(10, ("1", "GOLD", 2), ("2", "SILVER", 3)) + dump(11, ("1", "PLATINUM", 4), ("3", "odd", 5)) + dump(
        12, ("1", "PLATINUM", 4), ("3", "GOLD", 6)))
    sale = {"_id": {"$binary": {"base64": "AA==", "subType": "04"}}, "card_number": "c", "unit_price": 100, "quantity": 2, "transaction_date": stamp(9)}
    write_feed(spark, feed_dir, "txn_feed", [("t", 1, json.dumps(sale), day, at), ("t", 2, json.dumps({**sale, "_id": None}), day, at)])
    visit = {"_id": "1-2026-02-09", "member_id": 1, "summary_date": stamp(9), "created_at": stamp(9), "has_purchased": True, "has_returned": False}
    write_feed(spark, feed_dir, "member_day_feed", [("d", 1, json.dumps(visit), day, at)])
    return feed_dir


def test_a_failed_test_stops_only_dependants(spark, feeds):
    got = {r["node"]: (r["kind"], r["status"], r["detail"]) for r in build.run_model_build(spark, feeds).collect()}
    assert got["not_null:transactions._id_str"] == ("test", "error", 1)
    assert got["monthly_sales_summary"] == ("model", "skipped", 0)
    assert got["monthly_active_members"] == ("model", "success", 1) and got["unique:monthly_active_members.ym"][1] == "pass"
    assert got["member_purchase_summary"] == ("model", "success", 1)
    assert got["member_snapshot"] == ("snapshot", "success", 5) and got["transactions"] == ("model", "success", 2)


def test_closed_versions_are_written_once(spark, feeds):
    root = new_work_dir(spark, "test-history")
    history = build.run_member_snapshot(spark, feeds, root)
    rows = [(r["member_rank"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history_of(history, "1").collect()]
    assert len(rows) == 2 and [r[0] for r in rows] == ["GOLD", "PLATINUM"] and rows[0][2] == rows[1][1] and rows[1][2] is None
    assert {(r["member_id"], r["member_rank"]) for r in current_versions(history).collect()} == {("1", "PLATINUM"), ("2", "SILVER"), ("3", "GOLD")}
    files = sorted(glob.glob(f"{root}/versions/*/is_open=false/*.parquet".removeprefix("file:")))
    before = [(f, os.stat(f).st_mtime_ns) for f in files]
    build.run_member_snapshot(spark, feeds, root)  # every dump again: nothing new
    assert build.read_history(spark, root).count() == 5 and [(f, os.stat(f).st_mtime_ns) for f in files] == before


def test_only_rows_in_differing_buckets_are_compared(spark):
    left = spark.createDataFrame([(k, None if k % 3 else k, "x") for k in range(1000)], "k long, a long, b string")
    right = spark.createDataFrame([(k, None if k % 3 else k, "y" if k == 7 else "x") for k in range(1, 1000)] + [(7, 7, "x")], left.schema)
    sides = differing_rows(left, right, "k")
    assert all({0, 7} <= {r["k"] for r in s.collect()} | {0} and s.count() < 10 for s in sides)
    assert [tuple(r) for r in reconcile({"t": (left, right)}, {"t": "k"}).collect()] == [tuple(r) for r in reconcile({"t": (left, right)}).collect()] == [
        ("t", 1000, 1000, 2, 2)]
    swapped = left.selectExpr("k", "nullif(a, 3) a", "b")
    assert reconcile({"t": (left, swapped)}, {"t": "k"}).first()["only_native"] == 1
