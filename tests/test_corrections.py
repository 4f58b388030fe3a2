"""Corrected tables equal those that were never wrong."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from cardledger.jobs import build, corrections
from cardledger.operators.versions import newer_wins
from cardledger.plans.staging import TRANSACTIONS, stage
from cardledger.sources.feeds import bronze_lines, read_feed
from tests.helpers import  ts, write_feed

DAYS = [dt.date(2026, 2, d) for d in (10, 11)]


def sale(key, day, quantity=1, card="c1", **fields):
    """A made-up receipt line."""
    return json.dumps({"_id": key and {"$binary": {"base64": key, "subType": "04"}}, "transaction_id": 1, "card_number": card, "unit_price": 100,
                       "quantity": quantity, "transaction_date": {"$date": f"2026-{day}T00:00:00Z"}, "updated_at": {"$date": f"2026-{day}T01:00:00Z"}, **fields})


def test_withdrawal_equals_merging_the_other_exports(spark, sf0001):
    got = {r["_id_str"]: r for r in corrections.run_withdraw_load(spark, sf0001).collect()}
    rows = stage(bronze_lines(read_feed(spark, sf0001, "transactions")), TRANSACTIONS, keep_lineage=True)
    state = lambda df: {r["_id_str"]: r for r in newer_wins(df, "_id_str", "updated_at", TRANSACTIONS.columns).where("_id_str is not null").collect()}
    before, after = state(rows), state(rows.where(F.col("load_date") != F.lit(corrections.WRONG_EXPORT)))
    assert {k: "replaced" if k in after else "removed" for k in before if before[k] != after.get(k)} == {k: r["change"] for k, r in got.items()}
    assert all(r["new_quantity"] == (after[k]["quantity"] if k in after else None) and r["ym"] == before[k]["ym"] for k, r in got.items()) and got


@pytest.fixture()
def feeds(spark, feed_dir):
    member = lambda k, card: json.dumps({"_id": k, "card_number": card, "registered_at": {"$date": 0}, "updated_at": {"$date": 0}})  # made up
    day = lambda k, m, at: json.dumps({"_id": k, "member_id": m, "has_purchased": True, "created_at": {"$date": at}, "updated_at": {"$date": at}})
    rows = lambda name, d, lines: [(f"{name}{d}", n, x, DAYS[d], ts(f"{DAYS[d]}T16:00:00Z")) for n, x in enumerate(lines, 1)]
    write_feed(spark, feed_dir, "member_feed", rows("m", 0, [member("1", "c1"), member("2", "c2"), member("3", "c3"), member("x", "c2")])
               + rows("m", 1, [member("1", "c1"), member("4", "c3")]))
    write_feed(spark, feed_dir, "txn_feed", rows("t", 0, [sale("a", "01-05"), sale("b", "01-06", card="c2"), sale("d", "01-06", card="c3")])
               + rows("t", 1, [sale("b", "01-07", 2, card="c2")]))
    write_feed(spark, feed_dir, "member_day_feed", rows("d", 0, [day("1-a", 1, 0), day("2-a", "2", 0), day("3-a", 3, 0)]) + rows("d", 1, [day("2-a", 2, 1)]))
    return feed_dir
