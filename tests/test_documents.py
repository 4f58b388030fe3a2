"""Extended-JSON decoding, strict line validation and Tokyo period keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.functions.documents import (
    document_instant,
    extended_date,
    extended_date_form,
    integer,
    is_blank,
    is_one_object,
)
from cardledger.functions.periods import business_date, previous_business_date, ym_of, ymd_of
from tests.helpers import UTC


def test_line_validation(spark):
    rows = [
        ('{"a":1}', True), ('  {"a":1}  ', True), ('{"a":{"b":[1,2]}}', True),
        ('{"a":1,"a":2}', False),  # repeated key
        ('{"a":', False),  # cut short
        ('{"a":1} x', False), ('{"a":1}}', False), ('{"a":1}]', False),  # trailing text
        ('{"a":1},{"b":2}', False), ('{"a":1} {"b":2}', False),
        ('[1,2]', False), ('3', False), ('"text"', False), ('null', False),
    ]
    df = spark.createDataFrame(rows, "raw string, expected boolean")
    got = df.select("raw", "expected", is_one_object("raw").alias("ok")).collect()
    for r in got:
        assert r["ok"] == r["expected"], r["raw"]


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), ("{}",)], "raw string")
    assert [r[0] for r in df.select(is_blank("raw")).collect()] == [True, True, True, False]


def test_date_forms_decode_to_one_instant(spark):
    docs = [
        '{"d":{"$date":"2026-02-01T00:00:00+09:00"}}',
        '{"d":{"$date":1769871600000}}',
        '{"d":{"$date":{"$numberLong":"1769871600000"}}}',
        '{"d":{"$date":"2026-01-31T15:00:00.000Z"}}',
        '{"d":{"$date":"2026-01-31T15:00:00"}}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "raw string").select(F.parse_json("raw").alias("v"))
    out = df.select(F.unix_micros(extended_date("v", "d")).alias("m"), extended_date_form("v", "d").alias("f")).collect()
    want = int(dt.datetime(2026, 1, 31, 15, tzinfo=UTC).timestamp()) * 1_000_000
    assert {r["m"] for r in out} == {want}
    assert [r["f"] for r in out] == ["iso_offset", "epoch_ms", "number_long", "iso_utc", "iso_offset"]


def test_absent_dates(spark):
    docs = ['{"d":null}', '{"x":1}', '{"d":{"$date":null}}', '{"d":{}}']
    df = spark.createDataFrame([(d,) for d in docs], "raw string").select(F.parse_json("raw").alias("v"))
    out = df.select(extended_date("v", "d").alias("t"), extended_date_form("v", "d").alias("f")).collect()
    assert all(r["t"] is None for r in out)
    assert all(r["f"] == "absent" for r in out)


def test_integers_round_half_away_from_zero(spark):
    docs = ['{"q":"12"}', '{"q":2.5}', '{"q":-2.5}', '{"q":152.5}', '{"q":null}', '{"q":3}']
    df = spark.createDataFrame([(d,) for d in docs], "raw string").select(F.parse_json("raw").alias("v"))
    assert [r[0] for r in df.select(integer("v", "q")).collect()] == [12, 3, -3, 153, None, 3]


def test_bad_integer_text_raises(spark):
    df = spark.createDataFrame([('{"q":"abc"}',)], "raw string").select(F.parse_json("raw").alias("v"))
    with pytest.raises(Exception):
        df.select(integer("v", "q")).collect()


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_tokyo_keys_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1769871599,), (1769871600,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        got = df.select(ym_of("t"), ymd_of("t"), previous_business_date("t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [("202601", "20260131", "2026-01-30"), ("202602", "20260201", "2026-01-31")]


def test_business_date_before_epoch(spark):
    df = spark.createDataFrame([(-1,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    assert df.select(business_date("t").cast("string")).first()[0] == "1970-01-01"


def test_instant_from_text_equals_instant_from_variant(spark):
    dates = ['"2026-01-31T15:00:00.000Z"', '"2026-02-01T00:00:00+09:00"', '"2026-01-31T15:00:00"', "1769871600000", "1.7698716E12",
             '{"$numberLong":"1769871600000"}', "-1", "null"]
    rows = [('{"d":{"$date":%s}}' % d,) for d in dates] + [('{"d":null}',), ("{}",)]
    got = spark.createDataFrame(rows, "raw string").select(
        F.unix_micros(document_instant("raw", "d")), F.unix_micros(extended_date(F.parse_json("raw"), "d"))).collect()
    assert [r[0] for r in got] == [r[1] for r in got] == [1769871600000000] * 6 + [-1000, None, None, None]
