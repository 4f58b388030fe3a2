"""The native daily job: load, merge both streams, check counts, refresh members and gold.

State lives under one root folder (on the cluster: below ``spark.checkpoint.dir``
or another shared path):

``bronze/``     the three bronze tables            ``silver/``  merged tables (by ``ym``)
``gold/``       marts, English columns (by ``ym``)  ``published/`` marts with Japanese labels
``log/``        load log and quality log           ``checkpoints/``, ``staging/``, ``quarantine/``

Every step can be rerun: loads skip attempts already logged, the streams resume
from their checkpoints, and refreshes overwrite what they produce.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardledger.functions.periods import BUSINESS_UTC_OFFSET_HOURS
from cardledger.jobs.ingest import LOAD_TYPES, load_collection, read_bronze_table, tidy_log
from cardledger.operators.upsert import read_partitioned
from cardledger.plans.marts import labelled, member_purchase_summary, monthly_active_members, monthly_sales_summary
from cardledger.plans.quality import check_row_counts, row_counts
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, TRANSACTIONS, stage_members
from cardledger.streaming.merge import refresh_gold_months, run_merge_stream

MART_OF = {"monthly_sales": monthly_sales_summary, "monthly_active_members": monthly_active_members}


@dataclass(frozen=True)
class PipelineState:
    """Folder layout of one deployment of the pipeline."""

    root: str

    def p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.p("bronze")

    @property
    def load_log(self) -> str:
        return self.p("log", "load_log")

    @property
    def quality_log(self) -> str:
        return self.p("log", "quality_log")

    @property
    def staging(self) -> str:
        return self.p("staging")

    @property
    def quarantine(self) -> str:
        return self.p("quarantine")

    def silver(self, name: str) -> str:
        return self.p("silver", name)

    def gold(self, name: str) -> str:
        return self.p("gold", name)

    def published(self, name: str) -> str:
        return self.p("published", name)

    def checkpoint(self, name: str) -> str:
        return self.p("checkpoints", name)


def load_day(spark: SparkSession, landing_root: str, state: PipelineState, load_date: dt.date | None = None,
             loaded_at: dt.datetime | None = None, collections: tuple[str, ...] = tuple(LOAD_TYPES), again: bool = False) -> dict:
    """Load members (full), then transactions and summaries (append) for one business date.

    Without a date this is the day before the load's local date, as a nightly run wants it.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    local = loaded_at.astimezone(dt.timezone(dt.timedelta(hours=BUSINESS_UTC_OFFSET_HOURS)))
    load_date = load_date or local.date() - dt.timedelta(days=1)
    tidy_log(spark, state.load_log)
    return {c: load_collection(spark, landing_root, c, load_date, state.bronze, state.load_log, state.quarantine,
                               loaded_at, again) for c in collections}


def silver_schema(spark: SparkSession, spec) -> object:
    from cardledger.plans.staging import stage
    from cardledger.streaming.merge import BRONZE_SCHEMA
    return stage(spark.createDataFrame([], BRONZE_SCHEMA), spec).schema


def merge_streams(spark: SparkSession, state: PipelineState, specs: tuple = (TRANSACTIONS, DAILY_MEMBER_SUMMARY)) -> None:
    """Merge new bronze lines of the append-loaded collections; refresh touched gold months."""
    for spec in specs:
        gold = "monthly_sales" if spec is TRANSACTIONS else "monthly_active_members"
        schema = silver_schema(spark, spec)
        refresh = refresh_gold_months(state.gold(gold), state.silver(spec.name), schema, MART_OF[gold],
                                      state.staging)
        run_merge_stream(spark, f"{state.bronze}/{spec.name}", state.silver(spec.name),
                         state.checkpoint(f"merge_{spec.name}"), state.staging, spec, on_touched=refresh)


def check_counts(spark: SparkSession, state: PipelineState, as_of: dt.datetime) -> DataFrame:
    """Append each bronze table's size to the quality log (ALERT when empty); never raises."""
    tables = {c: read_bronze_table(spark, state.bronze, c) for c in LOAD_TYPES}
    rows = check_row_counts(tables, as_of)
    rows.write.mode("append").parquet(state.quality_log)
    return rows


def refresh_members_and_gold(spark: SparkSession, state: PipelineState) -> None:
    """Silver members from the bronze dump, the member mart, and the labelled gold tables."""
    members = stage_members(read_bronze_table(spark, state.bronze, "members"))
    members.write.mode("overwrite").parquet(state.silver("members"))
    members = spark.read.parquet(state.silver("members"))
    summaries = read_partitioned(spark, state.silver(DAILY_MEMBER_SUMMARY.name),
                                 silver_schema(spark, DAILY_MEMBER_SUMMARY))
    member_purchase_summary(summaries, members).write.mode("overwrite").parquet(state.gold("member_purchase_summary"))
    for name in ("monthly_sales", "monthly_active_members", "member_purchase_summary"):
        df = read_gold(spark, state, name)
        labelled(df, name).write.mode("overwrite").parquet(state.published(name))


def read_gold(spark: SparkSession, state: PipelineState, name: str) -> DataFrame:
    """A gold mart with English column names, columns in their published order."""
    if name == "member_purchase_summary":
        return spark.read.parquet(state.gold(name))
    empty = (monthly_sales_summary if name == "monthly_sales" else monthly_active_members)(
        spark.createDataFrame([], silver_schema(spark, TRANSACTIONS if name == "monthly_sales"
                                                else DAILY_MEMBER_SUMMARY)))
    return read_partitioned(spark, state.gold(name), empty.schema).select(*empty.columns)


def propagate(spark: SparkSession, state: PipelineState, as_of: dt.datetime) -> None:
    """Everything after loading: merge, count check, members and gold, in that order."""
    merge_streams(spark, state)
    check_counts(spark, state, as_of)
    refresh_members_and_gold(spark, state)


def table_row_counts(spark: SparkSession, state: PipelineState) -> DataFrame:
    """``table_name, row_count`` over the bronze, silver and gold tables."""
    tables = {f"bronze_{c}": read_bronze_table(spark, state.bronze, c) for c in LOAD_TYPES}
    tables["silver_members"] = spark.read.parquet(state.silver("members"))
    for spec in (TRANSACTIONS, DAILY_MEMBER_SUMMARY):
        tables[f"silver_{spec.name}"] = read_partitioned(spark, state.silver(spec.name), silver_schema(spark, spec))
    tables["gold_monthly_active_members"] = read_gold(spark, state, "monthly_active_members")
    tables["gold_monthly_sales"] = read_gold(spark, state, "monthly_sales")
    tables["gold_member_purchase_summary"] = read_gold(spark, state, "member_purchase_summary")
    return row_counts(tables)
