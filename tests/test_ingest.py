"""Landed files become bronze tables whole or not at all."""

import datetime as dt
import gzip
import json
import os

import pytest

from cardledger.jobs import replay
from cardledger.plans.staging import SPECS, stage, staging_sql
from cardledger.sources.feeds import read_bronze
from tests.helpers import bag, spark_rows_utc, ts

DAY = dt.date(2026, 2, 16)


def member(n, **fields):
    """A made-up member."""
    return json.dumps({"_id": str(n), "is_active": True, "updated_at": {"$date": f"2026-02-{10 + n}T00:00:00Z"}, **fields})


@pytest.mark.parametrize("collection", SPECS)
def test_the_view_reads_documents_as_staging_does(spark, sf0001, collection):
    lines = read_bronze(spark, sf0001, collection)
    lines.createOrReplaceTempView("lines")
    assert bag(spark_rows_utc(spark, spark.sql(staging_sql(SPECS[collection], "lines")))) == bag(
        spark_rows_utc(spark, stage(lines, SPECS[collection])))


def test_one_view_follows_every_dump(spark, feed_dir):
    from tests.helpers import write_feed
    rows = [("f1", 1, '{"cut":', DAY, ts("2026-02-16T16:00:00Z")), ("f1", 1, member(1), DAY, ts("2026-02-17T02:00:00Z")),
            ("f2", 1, member(1), DAY, ts("2026-02-17T16:00:00Z")), ("f2", 2, " ", DAY, ts("2026-02-17T16:00:00Z")),
            ("f2", 3, member(2, is_active=None), DAY, ts("2026-02-17T16:00:00Z")), ("f3", 1, "x", DAY, ts("2026-02-18T16:00:00Z"))]
    write_feed(spark, feed_dir, "member_feed", rows)
    got = spark_rows_utc(spark, replay.run_live_member_view(spark, feed_dir).orderBy("loaded_at"))
    assert [(r["source_file"], r["member_rows"], r["active_members"], r["latest_update"] and r["latest_update"].day) for r in got] == [
        ("f1", 0, 0, None), ("f1", 1, 1, 11), ("f2", 2, 1, 12), ("f3", 2, 1, 12)]
