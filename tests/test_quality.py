"""Each check finds planted defects and passes clean rows."""

import datetime as dt


from cardledger.plans import quality as q
from cardledger.plans.reports import member_spend_join

NOW = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)


def members(spark, *rows):
    base = {"member_id": "1", "email": "e", "is_active": True, "member_rank": "GOLD", "registered_at": NOW, "updated_at": NOW,
            "_source_file": "f", "_line_no": 1, "_loaded_at": NOW}
    return spark.createDataFrame([tuple((base | r).values()) for r in rows],
                                 "member_id string, email string, is_active boolean, member_rank string, registered_at timestamp, "
                                 "updated_at timestamp, _source_file string, _line_no long, _loaded_at timestamp")


def test_each_kind_of_check(spark):
    m = members(spark, {}, {"member_id": "2", "email": None}, {"member_id": "2", "member_rank": "gold"}, {"member_id": None, "member_rank": None},
                {"member_id": "x"})
    assert [tuple(r) for r in q.check_unique(m, "member_id").collect()] == [("2", 2)]
    assert q.check_not_null(m, "email").count() == 1
    assert [r["member_rank"] for r in q.check_accepted_values(m, "member_rank", q.ACCEPTED_RANKS).collect()] == ["gold"]
    child = spark.createDataFrame([("a", 1), ("b", 7), ("c", None)], "_id string, member_id long")
    assert [tuple(r) for r in q.orphan_summary_report(child, m).collect()] == [("b", 7)]
    dates = spark.createDataFrame([(NOW,), (NOW + dt.timedelta(seconds=1),), (None,)], "d timestamp")
    assert q.check_no_future_dates(dates, "d", NOW).count() == 1
    assert {(r["column_name"], r["line_no"]) for r in q.null_key_report({"members": m}).collect()} == {("email", 1), ("member_id", 1)}


def test_declared_tests_report_failures_by_severity(spark):
    tests = [t for t in q.declared_tests() if t.table_name == "members"]
    assert len(q.declared_tests()) == 32
    bad = members(spark, {}, {"member_rank": "gold"}, {"member_id": "3", "email": None})
    got = {(r["test"], r["column_name"]): (r["failures"], r["status"]) for r in q.run_tests(tests, {"members": bad}, NOW).collect()}
    assert got.pop(("unique", "member_id")) == (1, "error") and got.pop(("not_null", "email")) == (1, "error")
    assert got.pop(("accepted_values", "member_rank")) == (1, "warn") and set(got.values()) == {(0, "pass")}


def test_counts_and_freshness(spark):
    def loaded(*hours):
        return spark.createDataFrame([(NOW - dt.timedelta(hours=h),) for h in hours], "loaded_at timestamp")

    tables = {"a": loaded(90, 1), "b": loaded(36), "c": loaded(48), "d": loaded()}
    assert {r["source"]: r["status"] for r in q.source_freshness(tables, NOW).collect()} == {"a": "pass", "b": "warn", "c": "error", "d": "error"}
    assert {(r["table_name"], r["row_count"], r["status"]) for r in q.check_row_counts(tables, NOW).collect()} == {
        ("a", 2, "OK"), ("b", 1, "OK"), ("c", 1, "OK"), ("d", 0, "ALERT")}


def test_reconcile_counts_repeated_rows_and_nulls(spark):
    make = lambda *v: spark.createDataFrame([(x, None) for x in v], "a long, b string")
    got = q.reconcile({"t": (make(1, 1, 2), make(1, 3, 3)), "none": (make(), make())}).collect()
    assert {tuple(r) for r in got} == {("t", 3, 3, 2, 2), ("none", 0, 0, 0, 0)}


def test_spend_is_attributed_to_every_holder_of_a_card(spark):
    tx = spark.createDataFrame([("c", t, 10, 1) for t in range(40)] + [("counter", 99, 5, 1), (None, 98, 5, 1)],
                               "card_number string, transaction_id long, unit_price long, quantity long")
    holders = spark.createDataFrame([("1", "c"), ("1", "c"), ("2", "c"), ("3", None)], "member_id string, card_number string")
    assert {tuple(r) for r in member_spend_join(tx, holders).collect()} == {("1", 40, 40, 400), ("2", 40, 40, 400)}


def test_mart_differences_pair_null_keys_and_show_absent_rows(spark):
    def marts(active, people):
        return {"monthly_active_members": spark.createDataFrame(active, "ym string, active_member_count long"),
                "monthly_sales_summary": spark.createDataFrame([("m", 1, 2, None)], "ym string, buyer_count long, transaction_count long, total_sales long"),
                "member_purchase_summary": spark.createDataFrame(people, "member_id long, member_name string, total_days long, purchase_days long, return_days long")}

    got = q.mart_differences(marts([("a", 1), (None, 2), ("b", 3)], [(1, None, 5, 1, 0), (1, "x", 5, 1, 0)]),
                             marts([("a", 1), (None, 4)], [(1, None, 5, 2, 0), (1, "x", 5, 1, 0)])).collect()
    assert {tuple(r) for r in got} == {
        ("monthly_active_members", None, None, "active_member_count", 2, 4), ("monthly_active_members", "b", None, "active_member_count", 3, None),
        ("member_purchase_summary", "1", None, "purchase_days", 1, 2)}


def test_both_date_rules_type_alike(spark, sf0001):
    for r in q.run_reconcile_date_rules(spark, sf0001).collect():
        assert r["plain_rows"] == r["macro_rows"] > 0 and r["only_plain"] == r["only_macro"] == 0
