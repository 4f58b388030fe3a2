"""Scores, forecasts and offers, against plain counts over the same tables."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardledger.functions.periods import business_date
from cardledger.operators.ranks import rows_below
from cardledger.plans import customers as c
from cardledger.plans.silver import current_transactions
from cardledger.plans.staging import current_members
from tests.helpers import bag, duck, ts


@pytest.mark.parametrize("query, sql", [(c.run_rfm_scores, c.RFM_SCORES_SQL), (c.run_purchase_day_audit, c.PURCHASE_DAY_AUDIT_SQL)])
def test_matches_duckdb(spark, sf001, query, sql):
    got = query(spark, sf001).collect()
    assert bag(got) == bag(duck(sf001, sql)) and got


def test_rows_below(spark):
    rows = spark.createDataFrame([(x,) for x in [5, 5, None, 1, 9, 9, 9, 2]], "x int")
    assert {r["x"]: r["below"] for r in rows_below(rows, "x").collect()} == {None: 0, 1: 1, 2: 2, 5: 3, 9: 5}


def sales(spark, rows):
    return spark.createDataFrame(rows, "card_number string, jan_code long, transaction_id long, store_code long, transaction_date timestamp")


def test_offers_are_the_most_popular_unbought_products(spark):
    day = ts("2026-01-01T00:00:00Z")
    rows = [(card, jan, 1, 1, day) for card, jans in {"a": [1, 2], "b": [1, 3], "c": [3, 4, 1], "x": [1, 2, 3, 4, 5]}.items() for jan in jans]
    rows += [("a", 2, 2, 1, day), ("b", 5, 3, 1, ts("2026-03-01T00:00:00Z")), (None, 9, 1, 1, day), ("a", None, 1, 1, day), ("a", 1, 1, 1, None)]
    members = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,), ("none",), ("x",)], "card_number string")
    got = {(r["card_number"], r["rank"]): r["jan_code"] for r in c.product_offers(sales(spark, rows), members, c.LEARNT_UNTIL, 2).collect()}
    assert got == {("a", 1): 3, ("a", 2): 4, ("b", 1): 2, ("b", 2): 4, ("c", 1): 2, ("c", 2): 5}


def test_offers_hit_later_purchases(spark, data_root):
    folder = f"{data_root}/sf0.1"
    tx = current_transactions(spark, folder, ["card_number", "jan_code", "transaction_date"]).where("card_number is not null and jan_code is not null")
    offers = collections.defaultdict(set)
    for r in c.run_product_offers(spark, folder).collect():
        offers[r["card_number"]].add(r["jan_code"])
    before, after = collections.defaultdict(set), collections.defaultdict(set)
    late = F.col("transaction_date") >= F.timestamp_micros(F.lit(int(c.LEARNT_UNTIL.timestamp()) * 10**6))
    for card, jan, held_out in tx.select("card_number", "jan_code", late).distinct().collect():
        (after if held_out else before)[card].add(jan)
    known = set().union(*before.values())
    cards = {r[0] for r in current_members(spark, folder).select("card_number").collect() if r[0]} & set(before)
    assert set(offers) == cards and all(len(offers[k]) == min(10, len(known - before[k])) and not offers[k] & before[k] for k in cards)
    found = [bool(offers[k] & after[k]) for k in cards if after[k] & known - before[k]]
    assert sum(found) >= 0.75 * len(found) > 0


def test_forecast_is_close_to_held_out_receipts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = c.run_receipt_forecast(spark, folder).collect()
    tx = current_transactions(spark, folder, ["store_code", "transaction_id", "transaction_date"])
    days = tx.select("store_code", "transaction_id", business_date("transaction_date").alias("d")).where("d between '2026-01-20' and '2026-02-16'")
    actual = collections.Counter({r[0]: r[1] for r in days.groupBy("store_code").agg(F.sum(F.lit(0)) + F.count_distinct("transaction_id", "d")).collect()})
    stores = {r["store_code"] for r in rows}
    assert len(rows) == 28 * len(stores) and {r["date"] for r in rows} == {dt.date(2026, 1, 20) + dt.timedelta(k) for k in range(28)}
    assert all(r["forecast"] >= 0 for r in rows)
    error = sum(abs(sum(r["forecast"] for r in rows if r["store_code"] == s) - actual[s]) for s in stores)
    assert error <= 0.15 * sum(actual[s] for s in stores) + sum(math.sqrt(max(1, actual[s])) for s in stores)


def test_forecast_follows_trend_and_weekdays(spark):
    rows = [("c", 1, 1000 * n + k, 7, c.LEARNT_UNTIL - dt.timedelta(days=n, hours=1)) for n in range(84) for k in range(30 - n // 7 + 10 * (n % 7 == 0))]
    got = {r["date"].day: r["forecast"] for r in c.receipt_forecast(sales(spark, rows), c.LEARNT_UNTIL, 7).collect()}
    assert got[26] == max(got.values()) > 38 and 29 < got[20] < 34
    assert c.receipt_forecast(sales(spark, []), c.LEARNT_UNTIL).count() == 0
