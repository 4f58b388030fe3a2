"""Reports about load attempts: inventory, load log, rejects, repeats, marks, and one-off upserts.

An attempt is the set of feed rows sharing ``(source_file, loaded_at)``. All
reports here aggregate per attempt first (a map-side combined aggregate that
shrinks each file read to one row), so only per-attempt rows are windowed or
joined afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.documents import is_blank
from cardledger.operators.upsert import in_months, merge_into, read_partitioned, replace_partitions, upsert_latest
from cardledger.operators.versions import batch_best, latest_load_wins, newer_wins
from cardledger.plans.marts import monthly_sales_summary
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, TRANSACTIONS, staged
from cardledger.session import new_work_dir, stored
from cardledger.sources.feeds import COLLECTIONS, attempt_summary, bronze_lines, read_feed

LOAD_TYPES = {"members": "FULL", "transactions": "DAILY", "daily_member_summary": "DAILY"}
INITIAL_LOAD_DATE = dt.date(2026, 2, 10)
# Load date up to which the registered high-water-mark report counts loads as processed.
MARK_LOAD_DATE = dt.date(2026, 2, 13)


def _per_collection(spark: SparkSession, tables_dir: str, build) -> DataFrame:
    out = None
    for c in COLLECTIONS:
        part = build(read_feed(spark, tables_dir, c)).withColumn("collection_name", F.lit(c))
        out = part if out is None else out.unionByName(part)
    return out


def load_attempt_inventory(feed: DataFrame) -> DataFrame:
    """Every read of every file: size, blanks, validity and which read of the path it was."""
    per_path = Window.partitionBy("source_file").orderBy("loaded_at")
    return (
        attempt_summary(feed)
        .withColumn("read_no", F.row_number().over(per_path).cast("int"))
        .select("source_file", "loaded_at", "load_date", "lines", "blank_lines", "valid", "read_no")
    )


def load_log_rows(feed: DataFrame, collection: str) -> DataFrame:
    """One audit row per attempt: type, date, time, outcome and documents loaded."""
    return attempt_summary(feed).select(
        F.lit(collection).alias("collection_name"),
        F.lit(LOAD_TYPES[collection]).alias("load_type"),
        "load_date",
        F.col("loaded_at").alias("executed_at"),
        F.when(F.col("valid"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(F.col("valid"), F.col("lines") - F.col("blank_lines")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_loaded"),
    )


def rejected_attempts(feed: DataFrame, collection: str) -> DataFrame:
    """Attempts a strict parse rejects, with their bad-line count and first bad line."""
    return attempt_summary(feed).where(~F.col("valid")).select(
        F.lit(collection).alias("collection_name"), "source_file", "loaded_at", "bad_lines", "first_bad_line")


def exact_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Attempts whose non-blank lines repeat verbatim, with line and distinct-line counts.

    Lines are compared through their SHA-256 digest, so the shuffle carries 32
    bytes per distinct line instead of the text.
    """
    docs = feed.where(~is_blank("raw_data")).select("source_file", "loaded_at", F.sha2("raw_data", 256).alias("h"))
    per_line = docs.groupBy("source_file", "loaded_at", "h").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("source_file", "loaded_at")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_lines"))
        .where(F.col("repeated") > 0)
    )


def high_water_mark(bronze: DataFrame, up_to: dt.date) -> DataFrame:
    """The load-time mark after loads up to ``up_to`` and the lines still above it (one row)."""
    mark = bronze.where(F.col("load_date") <= F.lit(up_to)).agg(F.max("loaded_at").alias("mark"))
    pending = bronze.crossJoin(F.broadcast(mark)).agg(
        F.count_if(F.col("mark").isNull() | (F.col("loaded_at") > F.col("mark"))).alias("pending_rows"))
    return mark.crossJoin(pending)


def initial_and_later(rows: DataFrame, initial: dt.date) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("load_date") == F.lit(initial)), rows.where(F.col("load_date") > F.lit(initial))


def touched_months(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Months whose rows a merge inserts or changes: ``ym, rows_changed`` (keys touching it)."""
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in columns])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    j = a.join(b, F.col(f"a_{key}") == F.col(f"b_{key}"), "left").where(F.col(f"b_{key}").isNull() | ~same)
    months = j.select(F.col(f"a_{key}").alias("k"), F.array_distinct(F.filter(
        F.array(F.struct(F.col(f"a_ym").alias("ym"), F.lit(True).alias("x")),
                F.when(F.col(f"b_{key}").isNotNull(), F.struct(F.col("b_ym").alias("ym"), F.lit(True).alias("x")))),
        lambda s: s.isNotNull())).alias("ms"))
    return (months.select("k", F.explode("ms").alias("m")).select("k", "m.ym")
            .groupBy("ym").agg(F.count(F.lit(1)).alias("rows_changed")))


def recompute_gold_months(transactions: DataFrame, touched: DataFrame, gold_path: str, staging_root: str) -> None:
    """Compute stored monthly sales anew for the months in ``touched``; files of all other months stay as they are."""
    months = [r["ym"] for r in touched.select("ym").collect()]
    if months:
        fresh = monthly_sales_summary(transactions.where(in_months(months)))
        replace_partitions(transactions.sparkSession, gold_path, staging_root, fresh, ["ym"], [(m,) for m in months])


def field_inventory(documents: DataFrame) -> DataFrame:
    """Which top-level keys the documents of each collection hold, in which JSON types and since when.

    A document without a field counts as ``missing`` for it. Documents are parsed once and reduced to
    counts per load date, which are kept; what is missing follows from these counts alone.
    """
    kind = lambda value: F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    fields = F.map_entries(F.transform_values(F.variant_get(F.parse_json("raw_data"), "$", "map<string,variant>"),
                                              lambda _, value: kind(value)))
    document = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("DOCUMENT").alias("value")))
    counts = (
        documents.select("collection_name", "load_date", F.inline(F.concat(fields, document)).alias("field", "kind"))
        .groupBy("collection_name", "load_date", "field", "kind").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    )
    json_type = (F.when(F.col("kind") == "VOID", "null").when(F.col("kind").isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
                                                              F.lower("kind")).otherwise("number"))
    held = counts.where(F.col("field").isNotNull()).withColumn("json_type", json_type)
    dates = counts.where(F.col("field").isNull()).select("collection_name", "load_date", F.col("documents").alias("all"))
    per_date = held.groupBy("collection_name", "load_date", "field").agg(F.sum("documents").alias("with"))
    missing = (
        held.select("collection_name", "field").distinct().join(dates, "collection_name")
        .join(per_date, ["collection_name", "load_date", "field"], "left")
        .withColumn("documents", F.col("all") - F.coalesce("with", F.lit(0)))
        .where(F.col("documents") > 0).withColumn("json_type", F.lit("missing"))
    )
    columns = ["collection_name", "field", "json_type"]
    return (
        held.select(*columns, "load_date", "documents").unionByName(missing.select(*columns, "load_date", "documents"))
        .groupBy(*columns).agg(F.sum("documents").alias("documents"), F.min("load_date").alias("first_load_date"),
                               F.max("load_date").alias("last_load_date"))
    )


# -- (spark, tables_dir) entry points -----------------------------------------

def run_load_attempt_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read of every landed file across the three feeds."""
    return _per_collection(spark, tables_dir, load_attempt_inventory).drop("collection_name")


def run_load_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log: one row per attempt with its outcome, appended to a log table and read from there."""
    out = None
    for c in COLLECTIONS:
        part = load_log_rows(read_feed(spark, tables_dir, c), c)
        out = part if out is None else out.unionByName(part)
    return stored(out, new_work_dir(spark, "load-log"), "append")


def run_reject_malformed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts a strict parse rejects; their lines are copied to a quarantine folder and the attempts logged as failed."""
    out, folder = None, new_work_dir(spark, "rejected-files")
    for c in COLLECTIONS:
        feed = read_feed(spark, tables_dir, c)
        part = stored(rejected_attempts(feed, c), f"{folder}/attempts/{c}")
        feed.join(F.broadcast(part), ["source_file", "loaded_at"], "left_semi").write.parquet(f"{folder}/quarantine/{c}")
        load_log_rows(feed, c).where("status = 'FAILED'").write.mode("append").parquet(f"{folder}/load_log")
        out = part if out is None else out.unionByName(part)
    return out


def run_exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated verbatim within one file read."""
    return _per_collection(spark, tables_dir, exact_duplicate_lines).drop("collection_name")


def run_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the documents of every valid load, to notice added, renamed or retyped ones."""
    return field_inventory(_per_collection(spark, tables_dir, bronze_lines))


def run_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark after loads up to 2026-02-13 and the bronze lines still to process, per collection."""
    return _per_collection(spark, tables_dir, lambda f: high_water_mark(bronze_lines(f), MARK_LOAD_DATE)) \
        .select("collection_name", "mark", "pending_rows")


def _summaries_split(spark: SparkSession, tables_dir: str):
    rows = staged(spark, tables_dir, DAILY_MEMBER_SUMMARY.name, keep_lineage=True)
    return initial_and_later(rows, INITIAL_LOAD_DATE)


def run_upsert_newer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored initial summaries upserted with every later document, a strictly newer version winning.

    The upsert rewrites only the months that it changes.
    """
    spec, folder = DAILY_MEMBER_SUMMARY, new_work_dir(spark, "summaries-upsert")
    for rows in _summaries_split(spark, tables_dir):
        one_per_key = batch_best(rows, spec.key, spec.version, spec.columns)
        merge_into(spark, f"{folder}/summaries", f"{folder}/staging", one_per_key, spec.key, spec.version, spec.columns)
    return read_partitioned(spark, f"{folder}/summaries", rows.select(*spec.columns).schema).select(*spec.columns)


def run_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial summaries upserted with the latest-loaded later document, unconditionally."""
    spec = DAILY_MEMBER_SUMMARY
    initial, later = _summaries_split(spark, tables_dir)
    target = latest_load_wins(initial, spec.key, spec.version, spec.columns)
    source = latest_load_wins(later, spec.key, spec.version, spec.columns)
    return upsert_latest(target, source, spec.key)


def run_refresh_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose silver transactions the daily merges after the initial load change.

    Gold monthly sales are stored as of the initial load, then brought up to date in these months only.
    """
    spec, folder = TRANSACTIONS, new_work_dir(spark, "touched-months")
    rows = staged(spark, tables_dir, spec.name, keep_lineage=True)
    before = stored(newer_wins(rows.where(F.col("load_date") == F.lit(INITIAL_LOAD_DATE)), spec.key, spec.version,
                               spec.columns), f"{folder}/before")
    after = stored(newer_wins(rows, spec.key, spec.version, spec.columns), f"{folder}/after")
    monthly_sales_summary(before).write.partitionBy("ym").parquet(f"{folder}/gold")
    touched = stored(touched_months(before, after, spec.key, spec.columns), f"{folder}/touched")
    recompute_gold_months(after, touched, f"{folder}/gold", f"{folder}/staging")
    return touched
