"""Corrections of stored tables: taking back a wrong export, and erasing the members who left.

Both can be stopped and started again: every table is replaced partition by partition through a staging
folder, and what was done already is found done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cardledger.functions.documents import document, field, integer
from cardledger.jobs.build import history_schema, read_history, run_member_snapshot
from cardledger.jobs.daily import MART_OF, PipelineState, merge_streams, refresh_members_and_gold, silver_schema
from cardledger.jobs.ingest import log_withdrawal, read_bronze_table, replace_table
from cardledger.operators.upsert import ORIGIN, finish_publishing, in_months, read_partitioned, replace_partitions, with_origin
from cardledger.operators.versions import newer_candidates
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, MEMBERS, TRANSACTIONS, Collection, stage, stage_members
from cardledger.session import new_work_dir, stored
from cardledger.sources.feeds import bronze_lines, latest_valid_attempt, read_feed
from cardledger.streaming.merge import BRONZE_SCHEMA, refresh_gold_months

# The export that the registered query takes back.
WRONG_EXPORT = dt.date(2026, 2, 13)
GOLD_OF = {TRANSACTIONS.name: "monthly_sales", DAILY_MEMBER_SUMMARY.name: "monthly_active_members"}


def _refresh_gold(spark: SparkSession, state: PipelineState, spec: Collection, months: list) -> None:
    gold = GOLD_OF[spec.name]
    if months:
        refresh_gold_months(state.gold(gold), state.silver(spec.name), silver_schema(spark, spec), MART_OF[gold], state.staging)(spark, months)


# -- taking back an export ----------------------------------------------------

def withdraw_load(spark: SparkSession, state: PipelineState, spec: Collection, load_date: dt.date) -> None:
    """Leave bronze, silver and gold as if a date's export had never been loaded.

    A key that the export held gets the row that all other loads leave for it, or none. Bronze changes last, so
    a run that stopped finds the export still there and starts over. The date's file can be loaded again afterwards.
    """
    table, bronze_path = state.silver(spec.name), f"{state.bronze}/{spec.name}"
    finish_publishing(spark, table, state.staging)
    finish_publishing(spark, bronze_path, state.staging, ("load_date",))
    bronze, wrong = read_bronze_table(spark, state.bronze, spec.name), F.col("load_date") == F.lit(load_date)
    keys = stage(bronze.where(wrong), spec).select(F.col(spec.key).alias("_k")).where("_k is not null").distinct().checkpoint()
    schema = with_origin(silver_schema(spark, spec))
    key = next(f for f in spec.fields if f.name == spec.key).column(document("raw_data"))
    others = bronze.where(~wrong).withColumn("_key", key).join(keys, F.col("_key") == F.col("_k"), "left_semi")
    others = stage(others, spec, keep_lineage=True)  # only these few lines are typed in full
    others = others.withColumns({c: F.lit(None).cast(schema[c].dataType) for c in ORIGIN})
    left = newer_candidates(others, spec.key, spec.version, schema.names).select("fresh.*").checkpoint()

    silver = read_partitioned(spark, table, schema)
    gone = F.col("_k").isNotNull() | (F.col(spec.key).isNull() & wrong)
    marked = silver.join(keys, F.col(spec.key) == F.col("_k"), "left").withColumn("_gone", F.coalesce(gone, F.lit(False)))
    months = [r["ym"] for r in marked.where("_gone").select("ym").union(left.select("ym")).distinct().collect()]
    if months:
        kept = marked.where(in_months(months) & ~F.col("_gone")).select(*schema.names)
        replace_partitions(spark, table, state.staging, kept.unionByName(left), ["ym"], [(m,) for m in months])
    _refresh_gold(spark, state, spec, months)
    if not bronze.where(wrong).isEmpty():
        replace_partitions(spark, bronze_path, state.staging, bronze.where(F.lit(False)), ["load_date"], [(load_date,)])
    log_withdrawal(spark, state.load_log, spec.name, load_date)


def run_withdraw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines whose current row changes when the export of 2026-02-13 is taken back, before and after."""
    state, spec = PipelineState(new_work_dir(spark, "withdraw_load")), TRANSACTIONS
    bronze_lines(read_feed(spark, tables_dir, spec.name)).write.partitionBy("load_date").parquet(f"{state.bronze}/{spec.name}")
    merge_streams(spark, state, (spec,))
    silver = lambda: read_partitioned(spark, state.silver(spec.name), silver_schema(spark, spec)).where(F.col(spec.key).isNotNull())
    before = stored(silver(), state.p("before"))
    withdraw_load(spark, state, spec, WRONG_EXPORT)
    row = F.struct(*spec.columns)
    old, new = before.select(F.col(spec.key).alias("k"), row.alias("old")), silver().select(F.col(spec.key).alias("k"), row.alias("new"))
    return old.join(new, "k", "left").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("k").alias(spec.key), F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change"),
        *[F.col(f"old.{c}") for c in ("ym", "quantity", "updated_at")],
        *[F.col(f"new.{c}").alias(f"new_{c}") for c in ("ym", "quantity", "updated_at")])


# -- erasing members ----------------------------------------------------------

def departed_members(dumps: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of any dump who aren't in the latest, and their cards, except those that a present member holds."""
    gone = dumps.where("member_id is not null").select("member_id").distinct().join(latest, "member_id", "left_anti")
    cards = (dumps.where("card_number is not null").select("member_id", "card_number").distinct()
             .join(gone, "member_id", "left_semi").join(latest, "card_number", "left_anti"))
    return gone, cards


def erase(spark: SparkSession, path: str, staging_root: str, schema: StructType, by: list[str], key: Column, keys: DataFrame,
          blank: dict[str, Column] | None = None) -> tuple[DataFrame, list[tuple]]:
    """Delete the rows of a stored table whose ``key`` is listed, or with ``blank`` only overwrite columns of them.

    Returns the number of such rows per key (``k, rows``) and the partitions that held them; only these are rewritten.
    """
    finish_publishing(spark, path, staging_root, tuple(by))
    rows = read_partitioned(spark, path, schema).withColumn("_key", key)
    keys = keys.select(F.col(keys.columns[0]).alias("k")).where("k is not null").distinct()
    found = rows.join(keys, F.col("_key") == F.col("k")).groupBy("k", *by).agg(F.count("*").alias("rows")).checkpoint()
    touched = [tuple(r) for r in found.select(*by).distinct().collect()]
    if touched:
        parts = F.broadcast(spark.createDataFrame(touched, StructType([StructField(f"_{c}", schema[c].dataType) for c in by])))
        marked = (rows.join(parts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], "left_semi")
                  .join(keys, F.col("_key") == F.col("k"), "left"))
        if blank is None:
            kept = marked.where("k is null")
        else:
            kept = marked.withColumns({c: F.when(F.col("k").isNull(), F.col(c)).otherwise(v) for c, v in blank.items()})
        replace_partitions(spark, path, staging_root, kept.select(*schema.names), by, touched)
    return found.groupBy("k").agg(F.sum("rows").alias("rows")), touched


def forget_members(spark: SparkSession, state: PipelineState, history_root: str, gone: DataFrame, cards: DataFrame) -> DataFrame:
    """Erase members from history, bronze and silver, and bring gold up to date; rows erased per member.

    Receipt lines stay without their card number, so sales don't change. Old member dumps kept in bronze
    lose the members' lines too.
    """
    gone, cards = gone.checkpoint(), cards.checkpoint()
    numbers = gone.select(F.col("member_id").try_cast("bigint").alias("number"), "member_id").where("number is not null")
    doc, staging = document("raw_data"), state.staging
    no_card = {"raw_data": F.regexp_replace("raw_data", r'("card_number"\s*:\s*)"[^"]*"', "$1null")}
    by_dump = StructType([*BRONZE_SCHEMA.fields, StructField("dump", StringType())])
    by_run = StructType([*history_schema(spark).fields, StructField("run", StringType()), StructField("is_open", BooleanType())])
    summaries, lines = DAILY_MEMBER_SUMMARY, TRANSACTIONS

    erase(spark, f"{state.bronze}/members", staging, by_dump, ["dump"], field(doc, "_id", "string"), gone)
    versions = read_history(spark, history_root).join(gone, "member_id").groupBy("member_id").agg(F.count("*").alias("history_versions")).checkpoint()
    erase(spark, f"{history_root}/versions", staging, by_run, ["run", "is_open"], F.col("member_id"), gone)
    bronze_days, _ = erase(spark, f"{state.bronze}/{summaries.name}", staging, BRONZE_SCHEMA, ["load_date"], integer(doc, "member_id"), numbers)
    bronze_lines_, _ = erase(spark, f"{state.bronze}/{lines.name}", staging, BRONZE_SCHEMA, ["load_date"], field(doc, "card_number", "string"),
                             cards.select("card_number"), no_card)
    silver_days, day_months = erase(spark, state.silver(summaries.name), staging, with_origin(silver_schema(spark, summaries)), ["ym"],
                                    F.col("member_id"), numbers)
    silver_lines, line_months = erase(spark, state.silver(lines.name), staging, with_origin(silver_schema(spark, lines)), ["ym"],
                                      F.col("card_number"), cards.select("card_number"), {"card_number": F.lit(None).cast("string")})
    _refresh_gold(spark, state, summaries, [m for (m,) in day_months])
    _refresh_gold(spark, state, lines, [m for (m,) in line_months])
    refresh_members_and_gold(spark, state)

    def per_member(found: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
        return found.join(ids, F.col("k") == F.col(key)).groupBy("member_id").agg(F.sum("rows").alias(name))

    report, names = gone, ["history_versions", "bronze_summaries", "silver_summaries", "bronze_lines", "silver_lines"]
    counts = [versions, per_member(bronze_days, numbers, "number", names[1]),
              per_member(silver_days, numbers, "number", names[2]), per_member(bronze_lines_, cards, "card_number", names[3]),
              per_member(silver_lines, cards, "card_number", names[4])]
    for part in counts:
        report = report.join(part, "member_id", "left")
    return report.na.fill(0).select("member_id", *names)


def run_forget_departed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything, then erase the members that the latest dump no longer has."""
    state = PipelineState(new_work_dir(spark, "forget_members"))
    for spec in (TRANSACTIONS, DAILY_MEMBER_SUMMARY):
        bronze_lines(read_feed(spark, tables_dir, spec.name)).write.partitionBy("load_date").parquet(f"{state.bronze}/{spec.name}")
    merge_streams(spark, state)
    feed = read_feed(spark, tables_dir, MEMBERS.name)
    replace_table(spark, state.bronze, MEMBERS.name, latest_valid_attempt(feed))
    run_member_snapshot(spark, tables_dir, state.p("snapshots", "members"))
    latest = stage_members(read_bronze_table(spark, state.bronze, MEMBERS.name))
    return forget_members(spark, state, state.p("snapshots", "members"), *departed_members(stage_members(bronze_lines(feed)), latest))
