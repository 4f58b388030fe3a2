"""Stateful jobs end where the one-pass batch plans say: streams, incremental models, history."""

from pyspark.sql import functions as F

from cardledger.jobs import build, replay
from cardledger.plans import history, silver
from tests.helpers import bag, spark_rows_utc


def test_streaming_merge_equals_batch(spark, sf0001):
    streamed = replay.run_merge_transactions_stream(spark, sf0001)
    batch = silver.current_transactions(spark, sf0001).select(*streamed.columns)
    assert bag(spark_rows_utc(spark, streamed)) == bag(spark_rows_utc(spark, batch))


def test_incremental_equals_full_refresh(spark, sf0001):
    inc = replay.run_incremental_summaries(spark, sf0001)
    full = silver.model_summaries(spark, sf0001).select(*inc.columns)
    assert bag(spark_rows_utc(spark, inc)) == bag(spark_rows_utc(spark, full))


def test_snapshot_runs_equal_one_pass_history(spark, sf0001):
    stored = build.run_member_snapshot(spark, sf0001)
    one_pass = history.run_member_history_batch(spark, sf0001).select(*stored.columns)
    assert bag(spark_rows_utc(spark, stored)) == bag(spark_rows_utc(spark, one_pass))
    open_rows = stored.where(F.col("valid_to").isNull()).groupBy("member_id").count()
    assert open_rows.where("count <> 1").count() == 0
    overlaps = stored.alias("a").join(stored.alias("b"), "member_id").where(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0


def test_full_refresh_brings_back_missed_loads(spark, sf0001):
    got = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in build.run_model_full_refresh(spark, sf0001).collect()}
    assert len(got) == 6 and got["stg_members"][0] == got["stg_members"][1]
    for name, table in (("stg_transactions", silver.model_transactions), ("stg_daily_member_summary", silver.model_summaries)):
        assert got[name][0] < got[name][1] == table(spark, sf0001).count()
