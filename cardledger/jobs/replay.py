"""Replaying the recorded load attempts of the feed tables through the stateful jobs.

The feed tables record every read of every landed file. Replaying them in
``loaded_at`` order, day by day, drives the same loaders, streams and
incremental models a production deployment runs daily, and leaves their
tables in the state the last day's run would. Each registered stateful query
works in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.documents import is_blank
from cardledger.jobs.build import incremental_model
from cardledger.jobs.daily import PipelineState, read_gold, silver_schema
from cardledger.jobs.ingest import define_staging_view, replace_table
from cardledger.operators.upsert import read_partitioned
from cardledger.plans.marts import monthly_active_members, monthly_sales_summary
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, MEMBERS, TRANSACTIONS, Collection
from cardledger.session import new_work_dir
from cardledger.sources.feeds import attempt_summary, read_feed
from cardledger.streaming.merge import BRONZE_SCHEMA, load_month_counts, refresh_gold_months, run_merge_stream

UTC = dt.timezone.utc
FIRST_RUN_DATE = dt.date(2026, 2, 10)
LAST_RUN_DATE = dt.date(2026, 2, 16)


@dataclass(frozen=True)
class Attempt:
    """One recorded read of one landed file."""

    collection: str
    source_file: str
    loaded_at_micros: int
    load_date: dt.date
    valid: bool
    lines: int
    docs: int

    @property
    def loaded_at(self) -> dt.datetime:
        return dt.datetime.fromtimestamp(self.loaded_at_micros / 1_000_000, UTC)


def feed_attempts(spark: SparkSession, tables_dir: str, collection: str) -> list[Attempt]:
    """Every attempt of one feed in ``loaded_at`` order (one row per file read: metadata only)."""
    rows = (
        attempt_summary(read_feed(spark, tables_dir, collection))
        .select("source_file", F.unix_micros("loaded_at").alias("m"), "load_date", "valid", "lines",
                (F.col("lines") - F.col("blank_lines")).alias("docs"))
        .orderBy("m", "source_file").collect()
    )
    return [Attempt(collection, r["source_file"], r["m"], r["load_date"], r["valid"], r["lines"], r["docs"])
            for r in rows]


def attempt_lines(spark: SparkSession, tables_dir: str, a: Attempt) -> DataFrame:
    """The recorded lines of one attempt."""
    return read_feed(spark, tables_dir, a.collection).where(
        (F.col("source_file") == a.source_file) & (F.col("loaded_at") == F.timestamp_micros(F.lit(a.loaded_at_micros))))


def append_attempt(spark: SparkSession, tables_dir: str, a: Attempt, bronze_path: str) -> None:
    """Append a valid attempt's non-blank lines to a bronze table (partitioned by ``load_date``)."""
    if not a.valid:
        return
    lines = attempt_lines(spark, tables_dir, a).where(~F.col("raw_data").rlike(r"^\s*$"))
    lines.select(*BRONZE_SCHEMA.fieldNames()).write.mode("append").partitionBy("load_date").parquet(bronze_path)


def run_cutoff(run_date: dt.date) -> int:
    """Epoch micros of 00:00 UTC on the day after ``run_date``: the run sees attempts before it."""
    nxt = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(0, 0), UTC)
    return int(nxt.timestamp()) * 1_000_000


def run_dates(first: dt.date = FIRST_RUN_DATE, last: dt.date = LAST_RUN_DATE) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def loaded_dates(attempts: list[Attempt]) -> list[dt.date]:
    """Every UTC date on which something was loaded."""
    return sorted({a.loaded_at.date() for a in attempts})


def replay_merge(spark: SparkSession, tables_dir: str, spec: Collection, state: PipelineState,
                 with_gold: str | None = None, after_day=None, days: list[dt.date] | None = None) -> None:
    """Append each day's attempts to bronze in load order, then run the merge stream.

    ``days`` defaults to every date with a load.
    """
    attempts = feed_attempts(spark, tables_dir, spec.name)
    bronze = f"{state.bronze}/{spec.name}"
    done = 0
    schema = silver_schema(spark, spec)
    refresh = None
    if with_gold is not None:
        mart = monthly_sales_summary if with_gold == "monthly_sales" else monthly_active_members
        refresh = refresh_gold_months(state.gold(with_gold), state.silver(spec.name), schema, mart, state.staging)
    for day in days or loaded_dates(attempts):
        todo = [a for a in attempts[done:] if a.loaded_at_micros < run_cutoff(day)]
        for a in todo:
            append_attempt(spark, tables_dir, a, bronze)
        done += len(todo)
        if todo:
            run_merge_stream(spark, bronze, state.silver(spec.name), state.checkpoint(f"merge_{spec.name}"),
                             state.staging, spec, on_touched=refresh)
        if after_day is not None:
            after_day(day)


def run_live_member_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one view of the staged members shows after each recorded dump is loaded.

    The view is defined before anything is loaded. A rejected dump leaves bronze, and so the view, as it was.
    """
    state = PipelineState(new_work_dir(spark, "live_member_view"))
    define_staging_view(spark, state.bronze, MEMBERS, "stg_members")
    shown = []
    for a in feed_attempts(spark, tables_dir, "members"):
        if a.valid:
            lines = attempt_lines(spark, tables_dir, a).where(~is_blank("raw_data"))
            replace_table(spark, state.bronze, "members", lines)
        r = spark.table("stg_members").agg(F.count("*"), F.count_if("is_active"), F.max(F.unix_micros("updated_at"))).first()
        shown.append((a.source_file, a.loaded_at_micros, *r))
    rows = spark.createDataFrame(shown, "source_file string, loaded_at long, member_rows long, active_members long, latest_update long")
    return rows.withColumns({c: F.timestamp_micros(c) for c in ("loaded_at", "latest_update")})


def _silver(spark: SparkSession, state: PipelineState, spec: Collection) -> DataFrame:
    return read_partitioned(spark, state.silver(spec.name), silver_schema(spark, spec)).select(*spec.columns)


def run_merge_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions after streaming every recorded load through the newer-wins merge."""
    state = PipelineState(new_work_dir(spark, "merge_transactions"))
    replay_merge(spark, tables_dir, TRANSACTIONS, state)
    return _silver(spark, state, TRANSACTIONS)


def run_merge_summaries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver daily summaries after streaming every recorded load through the newer-wins merge."""
    state = PipelineState(new_work_dir(spark, "merge_summaries"))
    replay_merge(spark, tables_dir, DAILY_MEMBER_SUMMARY, state)
    return _silver(spark, state, DAILY_MEMBER_SUMMARY)


def run_streaming_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly sales kept current from the transaction stream, touched months only."""
    state = PipelineState(new_work_dir(spark, "streaming_monthly_sales"))
    replay_merge(spark, tables_dir, TRANSACTIONS, state, with_gold="monthly_sales")
    return read_gold(spark, state, "monthly_sales")


def run_streaming_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly active members kept current from the summary stream."""
    state = PipelineState(new_work_dir(spark, "streaming_active_members"))
    replay_merge(spark, tables_dir, DAILY_MEMBER_SUMMARY, state, with_gold="monthly_active_members")
    return read_gold(spark, state, "monthly_active_members")


def run_replay_all_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales as they stood after each day's native run of the load week."""
    state = PipelineState(new_work_dir(spark, "replay_all_loads"))
    history = state.p("gold_by_run_date")

    def snapshot(day: dt.date) -> None:
        gold = read_gold(spark, state, "monthly_sales")
        gold.select(F.lit(day).cast("date").alias("run_date"), *gold.columns).write.mode("append").parquet(history)

    replay_merge(spark, tables_dir, TRANSACTIONS, state, with_gold="monthly_sales", after_day=snapshot, days=run_dates())
    return spark.read.parquet(history)


def run_streaming_load_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of loaded transaction lines per load date and month, from the bronze stream."""
    state = PipelineState(new_work_dir(spark, "streaming_load_month_counts"))
    attempts = feed_attempts(spark, tables_dir, "transactions")
    bronze = f"{state.bronze}/transactions"
    out = state.p("load_month_counts")
    done = 0
    for day in loaded_dates(attempts):
        todo = [a for a in attempts[done:] if a.loaded_at_micros < run_cutoff(day)]
        for a in todo:
            append_attempt(spark, tables_dir, a, bronze)
        done += len(todo)
        if todo:
            load_month_counts(spark, bronze, TRANSACTIONS, state.checkpoint("load_month_counts"), out)
    return spark.read.parquet(out)


def replay_incremental(spark: SparkSession, tables_dir: str, spec: Collection, state: PipelineState) -> DataFrame:
    """The model-path incremental table after one run per recorded valid attempt."""
    bronze, table = f"{state.bronze}/{spec.name}", state.silver(spec.name)
    for a in feed_attempts(spark, tables_dir, spec.name):
        if a.valid:
            append_attempt(spark, tables_dir, a, bronze)
            incremental_model(spark, spark.read.schema(BRONZE_SCHEMA).parquet(bronze), spec, table, state.staging)
    return _silver(spark, state, spec)


def run_incremental_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-path transactions maintained incrementally by a load-time high-water mark."""
    return replay_incremental(spark, tables_dir, TRANSACTIONS, PipelineState(new_work_dir(spark, "incr_tx")))


def run_incremental_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-path daily summaries maintained incrementally by a load-time high-water mark."""
    return replay_incremental(spark, tables_dir, DAILY_MEMBER_SUMMARY, PipelineState(new_work_dir(spark, "incr_dms")))
