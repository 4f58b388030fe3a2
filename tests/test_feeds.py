"""Attempt validity, bronze, and load reports on small hand-made feeds with odd rows."""

import datetime as dt

from cardledger.plans import loads, reports
from cardledger.sources.feeds import attempt_summary, bronze_lines, read_feed
from tests.helpers import ts, write_feed

D10, D11 = dt.date(2026, 2, 10), dt.date(2026, 2, 11)
L10, L11, L11B = ts("2026-02-10T16:00:00Z"), ts("2026-02-11T16:00:00Z"), ts("2026-02-12T02:00:00Z")
F10 = "ym=202602/ymd=20260210/transactions.json.gz"
F11 = "ym=202602/ymd=20260211/transactions.json.gz"


def doc(key, q, upd, day="2026-01-31T15:00:00Z"):
    # made-up receipt line for the test
    return ('{"_id":{"$binary":{"base64":"%s","subType":"04"}},"transaction_id":1,"item_index":1,'
            '"card_number":"c1","store_code":1,"unit_price":100,"quantity":%s,'
            '"transaction_date":{"$date":"%s"},"jan_code":{"$numberLong":"49"},'
            '"created_at":{"$date":"%s"},"updated_at":{"$date":"%s"}}' % (key, q, day, upd, upd))


def make(spark, folder):
    rows = [
        (F10, 1, doc("A", 1, "2026-02-01T00:00:00Z"), D10, L10),
        (F10, 2, "", D10, L10),
        (F10, 3, doc("B", 2, "2026-02-01T00:00:00Z"), D10, L10),
        (F10, 4, doc("B", 2, "2026-02-01T00:00:00Z"), D10, L10),  # exact repeat
        (F11, 1, doc("A", 5, "2026-02-05T00:00:00Z"), D11, L11),
        (F11, 2, '{"_id":', D11, L11),  # cut short: the whole attempt fails
        (F11, 1, doc("A", 5, "2026-02-05T00:00:00Z"), D11, L11B),
        (F11, 2, doc("C", 7, "2026-02-05T00:00:00Z", "2026-01-01T00:00:00Z"), D11, L11B),
    ]
    write_feed(spark, folder, "txn_feed", rows)
    write_feed(spark, folder, "member_feed", [])
    write_feed(spark, folder, "member_day_feed", [])


def test_attempts_and_bronze(spark, feed_dir):
    make(spark, feed_dir)
    feed = read_feed(spark, feed_dir, "transactions")
    att = attempt_summary(feed).collect()
    valid = sorted((r["lines"], r["blank_lines"], r["valid"], r["first_bad_line"] or 0) for r in att)
    assert valid == [(2, 0, False, 2), (2, 0, True, 0), (4, 1, True, 0)]
    bronze = bronze_lines(feed)
    assert bronze.count() == 5


def test_duplicates_and_resends(spark, feed_dir):
    make(spark, feed_dir)
    dup = loads.run_exact_duplicate_lines(spark, feed_dir).collect()
    assert [(r["lines"], r["distinct_lines"], r["repeated"]) for r in dup] == [(3, 2, 1)]
    resend = reports.run_stale_resend_report(spark, feed_dir).collect()
    assert [(r["resent"], r["newer"], r["not_newer"]) for r in resend] == [(1, 1, 0)]
    late = reports.run_late_arrival_report(spark, feed_dir).collect()
    assert [(r["new_keys"], r["late_keys"], r["max_days_late"]) for r in late] == [(1, 1, 41)]
