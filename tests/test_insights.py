"""Reports that combine tables, on rows small enough to work out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger.operators.upsert import read_partitioned, upsert_columns, upsert_newer
from cardledger.operators.versions import batch_best
from cardledger.plans import insights, loads
from cardledger.plans.marts import monthly_sales_summary
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, staged
from cardledger.session import matching_paths, new_work_dir
from tests.helpers import bag, spark_rows_utc, ts, write_feed


def test_dashboard_never_bridges_a_gap(spark):
    active = spark.createDataFrame([("202512", 3), ("202601", 4), (None, 1)], "ym string, active_member_count long")
    sales = spark.createDataFrame([("202512", 1, 1, 100), ("202601", 1, 1, 150), ("202603", 1, 1, 80), (None, 1, 1, 5)],
                                  "ym string, buyer_count long, transaction_count long, total_sales long")
    got = [(r["ym"], r["active_member_count"], r["total_sales"], r["sales_change"]) for r in insights.monthly_dashboard(active, sales).collect()]
    assert got == [("202512", 3, 100, None), ("202601", 4, 150, 50), ("202603", None, 80, None), (None, 1, 5, None)]


def test_baskets(spark):
    tx = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 20), (2, 10), (3, 10), (3, 30), (None, 20), (4, None)], "transaction_id long, jan_code long")
    assert bag(insights.products_bought_together(tx).collect()) == bag([(10, 20, 2, 3, 2), (10, 30, 1, 3, 1)])


def test_cohorts(spark):
    members = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "a"), ("x", "a"), ("3", None)], "member_id string, ym string")
    days = spark.createDataFrame([(1, True, "m"), (1, True, "m"), (2, False, "m"), (3, True, None), (9, True, "m")], "member_id long, has_purchased boolean, ym string")
    assert bag(insights.member_cohort_activity(members, days).collect()) == bag([("a", "m", 3, 1), (None, None, 1, 1)])


def test_changes_and_rank_at_purchase(spark):
    t = [ts(f"2026-01-0{d}T00:00:00Z") for d in (1, 2, 3, 4)]
    history = spark.createDataFrame(
        [("1", "c", "REGULAR", "z", t[0], t[1]), ("1", "c", None, "z", t[1], t[2]), ("1", "c", None, "Z", t[2], None), ("2", "c", "GOLD", "z", t[2], None)],
        "member_id string, card_number string, member_rank string, zip_code string, valid_from timestamp, valid_to timestamp")
    got = spark_rows_utc(spark, insights.member_attribute_changes(history))
    assert bag(got) == bag([("1", t[1], "member_rank", "REGULAR", None), ("1", t[2], "zip_code", "z", "Z")])
    before = t[0] - dt.timedelta(seconds=1)
    tx = spark.createDataFrame([("c", t[0], 10, 1), ("c", t[1], 10, 2), ("c", t[3], 10, 3), ("c", before, 1, 1), ("d", t[1], 1, None), (None, t[1], 1, 1)],
                               "card_number string, transaction_date timestamp, unit_price long, quantity long").selectExpr("*", "'m' as ym")
    assert bag(insights.sales_by_rank_at_purchase(tx, history).collect()) == bag(
        [("m", True, "REGULAR", 1, 10), ("m", True, None, 2, 50), ("m", False, None, 3, 2)])


def test_load_calendar_shows_gaps_failures_and_late_loads(spark, feed_dir):
    d = [dt.date(2026, 2, x) for x in (10, 11, 12)]
    good, cut = '{"a":1}', '{"a":'  # the second is cut short on purpose
    write_feed(spark, feed_dir, "txn_feed", [("a", 1, good, d[0], ts("2026-02-10T16:00:00Z")), ("c", 1, cut, d[2], ts("2026-02-12T16:00:00Z")),
                                             ("c", 1, good, d[2], ts("2026-02-13T02:00:00Z"))])
    write_feed(spark, feed_dir, "member_feed", [("b", 1, cut, d[0], ts("2026-02-10T16:00:00Z"))])
    write_feed(spark, feed_dir, "member_day_feed", [])
    got = {(r["collection_name"], r["load_date"].day): (r["status"], r["status_same_day"], r["attempts"]) for r in insights.run_load_log_by_date(spark, feed_dir).collect()}
    assert len(got) == 9 and got["transactions", 10] == ("LOADED", "LOADED", 1) and got["transactions", 12] == ("LOADED", "FAILED", 2)
    assert got["members", 10] == ("FAILED", "FAILED", 1) and got["transactions", 11] == got["daily_member_summary", 12] == ("MISSING", "MISSING", 0)


def test_upsert_of_listed_columns(spark):
    make = lambda *rows: spark.createDataFrame(rows, "k string, a long, b long")
    got = upsert_columns(make(("x", 1, 1), (None, 2, 2), ("y", 3, 3)), make(("x", None, 9), (None, 8, 9), ("z", 7, 9)), "k", ["a"])
    assert bag(got.collect()) == bag([("x", None, 1), (None, 8, 2), ("y", 3, 3), ("z", 7, 9)])


def test_field_inventory(spark):
    d = [dt.date(2026, 2, x) for x in (10, 11, 12)]
    docs = spark.createDataFrame(
        [("a", d[0], '{"k":"5","n":1}'), ("a", d[1], '{"k":5.5,"n":null}'), ("a", d[1], '{"k":1e300,"K":[1]}'), ("a", d[2], "{}"),
         ("b", d[0], '{"k":{"n":true},"":false}')], "collection_name string, load_date date, raw_data string")
    assert bag(loads.field_inventory(docs).collect()) == bag([
        ("a", "k", "string", 1, d[0], d[0]), ("a", "k", "number", 2, d[1], d[1]), ("a", "k", "missing", 1, d[2], d[2]),
        ("a", "n", "number", 1, d[0], d[0]), ("a", "n", "null", 1, d[1], d[1]), ("a", "n", "missing", 2, d[1], d[2]),
        ("a", "K", "array", 1, d[1], d[1]), ("a", "K", "missing", 3, d[0], d[2]),
        ("b", "k", "object", 1, d[0], d[0]), ("b", "", "boolean", 1, d[0], d[0])])
    assert loads.field_inventory(docs.limit(0)).count() == 0


def test_field_inventory_reads_documents_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        parsed.add(1)
        return text

    docs = spark.range(20).select(F.lit("a").alias("collection_name"), F.lit(dt.date(2026, 2, 10)).alias("load_date"),
                                  read(F.concat(F.lit('{"k":'), "id", F.lit("}"))).alias("raw_data"))
    assert [r["documents"] for r in loads.field_inventory(docs).collect()] == [20]
    assert parsed.value == 20


def test_gold_is_recomputed_in_touched_months_only(spark):
    make = lambda *rows: spark.createDataFrame(rows, "_id string, ym string, card_number string, unit_price long, quantity long")
    before = make(("a", "01", "x", 5, 1), ("b", "02", "x", 5, 1), ("c", "03", "y", 7, 1), ("d", None, "y", 7, 1), ("e", "04", "z", 1, 1))
    after = make(("a", "01", "x", 5, 1), ("b", "03", "x", 5, 2), ("c", "03", "y", 7, 1), ("d", None, "y", 9, 1), ("e", "04", "z", 1, 1), ("f", "05", None, 2, 2))
    folder = new_work_dir(spark, "gold-months")
    gold = monthly_sales_summary(before)
    gold.write.partitionBy("ym").parquet(f"{folder}/gold")
    untouched = matching_paths(spark, f"{folder}/gold/ym=0[14]/*.parquet")
    touched = loads.touched_months(before, after, "_id", before.columns)
    assert bag(touched.collect()) == bag([("02", 1), ("03", 1), (None, 1), ("05", 1)])
    loads.recompute_gold_months(after, touched, f"{folder}/gold", f"{folder}/staging")
    got = read_partitioned(spark, f"{folder}/gold", gold.schema).select(gold.columns)
    assert bag(got.collect()) == bag(monthly_sales_summary(after).collect())
    assert len(untouched) == 2 and matching_paths(spark, f"{folder}/gold/ym=0[14]/*.parquet") == untouched


def test_stored_upsert_equals_the_pure_one(spark, sf0001):
    spec = DAILY_MEMBER_SUMMARY
    rows = staged(spark, sf0001, spec.name, keep_lineage=True)
    first = "load_date = date'2026-02-10'"
    target, source = (batch_best(rows.where(w), spec.key, spec.version, spec.columns).select(*spec.columns) for w in (first, f"not {first}"))
    assert bag(loads.run_upsert_newer(spark, sf0001).collect()) == bag(upsert_newer(target, source, spec.key, spec.version).collect())
