"""Data-quality checks: row counts, declared data tests, freshness, reconciliation.

Row-level checks return the violating rows (no rows is a pass). The suite
runner turns them into one count per test with a severity, and the model-path
build stops dependants on an error.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.versions import latest_load_wins
from cardledger.plans.marts import member_purchase_summary, monthly_active_members, monthly_sales_summary
from cardledger.plans.silver import current_summaries, current_transactions, model_summaries, model_transactions
from cardledger.plans.staging import (
    DAILY_MEMBER_SUMMARY,
    MEMBERS,
    TRANSACTIONS,
    current_members,
    stage,
    stage_by_rule,
    staged,
)
from cardledger.session import new_work_dir, stored
from cardledger.sources.feeds import COLLECTIONS, bronze_lines, latest_valid_attempt, read_feed

UTC = dt.timezone.utc
# Check time used by the scheduled checks: midnight UTC after the last load day.
DEFAULT_AS_OF = dt.datetime(2026, 2, 17, 0, 0, tzinfo=UTC)
# Member ranks the member table accepts.
ACCEPTED_RANKS = ("REGULAR", "SILVER", "GOLD", "PLATINUM")
# Source freshness thresholds, hours.
WARN_AFTER_HOURS = 36
ERROR_AFTER_HOURS = 48
# Key buckets whose checksums are compared before any rows are.
BUCKETS = 1 << 14


def ts_literal(t: dt.datetime) -> Column:
    """An instant as a timestamp literal that no session time zone can shift."""
    micros = int(t.astimezone(UTC).timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


# -- row-level checks ---------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once (NULLs ignored), with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside ``values`` (exact comparison)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent; the parent key is read leniently.

    Parent keys that do not convert to the child's type match nothing instead of
    failing the check.
    """
    child_type = child.schema[column].dataType.simpleString()
    keys = parent.select(F.col(parent_column).try_cast(child_type).alias("_k")).where(F.col("_k").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys.distinct(), F.col(column) == F.col("_k"), "left_anti")


def check_no_future_dates(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Rows dated strictly after ``as_of`` (equal passes, NULL is not future)."""
    return df.where(F.col(column) > ts_literal(as_of))


# -- reports built from the checks ------------------------------------------

def duplicate_key_report(members: DataFrame, transactions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Key values occurring more than once per table."""
    parts = [
        check_unique(df, key).select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                                     "occurrences")
        for name, df, key in (("members", members, "member_id"), ("transactions", transactions, "_id_str"),
                              ("daily_member_summary", summaries, "_id"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


NOT_NULL_COLUMNS = {
    "members": ("member_id", "email", "is_active", "registered_at", "updated_at"),
    "transactions": ("_id_str", "transaction_date"),
    "daily_member_summary": ("_id", "member_id", "summary_date"),
}


def null_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, column) holding a NULL where none is allowed, with the line's identity.

    Each table is scanned once: the offending columns of a row are listed in an
    array and exploded, rather than one filtered scan per column.
    """
    out = None
    for name, df in tables.items():
        cols = NOT_NULL_COLUMNS[name]
        offending = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        part = (
            df.select(F.explode(offending).alias("column_name"), "_source_file", "_line_no", "_loaded_at")
            .select(F.lit(name).alias("table_name"), "column_name", F.col("_source_file").alias("source_file"),
                    F.col("_line_no").alias("line_no"), F.col("_loaded_at").alias("loaded_at"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_report(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Values outside the accepted lists, with the number of rows holding each."""
    checks = [
        ("members", members, "member_rank", ACCEPTED_RANKS),
        ("members", members, "is_active", (True, False)),
        ("daily_member_summary", summaries, "has_purchased", (True, False)),
        ("daily_member_summary", summaries, "has_returned", (True, False)),
    ]
    out = None
    for table, df, col, values in checks:
        part = (
            check_accepted_values(df, col, values)
            .groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_summary_report(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Summaries whose member id is in no row of the member dump (a warning, never an error)."""
    return check_relationship(summaries, "member_id", members, "member_id").select("_id", "member_id")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, as one union of global counts."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def check_row_counts(bronze_tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Quality-log rows: each bronze table's size, ALERT when empty, OK otherwise."""
    return (
        row_counts(bronze_tables)
        .withColumn("status", F.when(F.col("row_count") == 0, F.lit("ALERT")).otherwise(F.lit("OK")))
        .withColumn("checked_at", ts_literal(as_of))
    )


def source_freshness(bronze_tables: dict[str, DataFrame], as_of: dt.datetime,
                     warn_after: float = WARN_AFTER_HOURS, error_after: float = ERROR_AFTER_HOURS) -> DataFrame:
    """Age of each source's latest load at ``as_of``: pass, warn or error (error when empty)."""
    out = None
    now = ts_literal(as_of)
    for name, df in bronze_tables.items():
        part = (
            df.where(F.col("loaded_at") <= now)
            .agg(F.max("loaded_at").alias("max_loaded_at"))
            .select(F.lit(name).alias("source"), "max_loaded_at")
        )
        out = part if out is None else out.unionByName(part)
    age = (F.unix_micros(now) - F.unix_micros("max_loaded_at")) / F.lit(3_600_000_000.0)
    return (
        out.withColumn("age_hours", age)
        .withColumn("status", F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
                    .when(F.col("age_hours") >= error_after, F.lit("error"))
                    .when(F.col("age_hours") >= warn_after, F.lit("warn"))
                    .otherwise(F.lit("pass")))
    )


def differing_rows(left: DataFrame, right: DataFrame, key: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables whose key bucket has another checksum on the other side.

    Each task reduces its rows to one count and sum of hashes per bucket, so tables that agree are
    never shuffled. All rows of a key are in one bucket.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))

    def sums(df: DataFrame, side: str) -> DataFrame:
        row = F.xxhash64(*df.columns)  # skips NULLs, so their places are hashed too
        nulls = F.xxhash64(*[F.col(c).isNull() for c in df.columns])
        total = F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.sum(F.xxhash64(row, nulls).cast("decimal(38,0)")))
        return df.groupBy(bucket.alias("bucket")).agg(total.alias(side))

    changed = (sums(left, "l").join(sums(right, "r"), "bucket", "full_outer")
               .where(~F.col("l").eqNullSafe(F.col("r"))).select("bucket").checkpoint())
    return tuple(df.withColumn("bucket", bucket).join(changed, "bucket", "left_semi").drop("bucket") for df in (left, right))


def reconcile(pairs: dict[str, tuple[DataFrame, DataFrame]], keys: dict[str, str] | None = None) -> DataFrame:
    """Row-for-row comparison of two versions of each table (NULLs equal, with multiplicity).

    For stored tables with a key in ``keys``, only rows in buckets with different checksums are compared.
    """
    out = None
    for name, (native, model) in pairs.items():
        cols = native.columns
        model, key = model.select(*cols), (keys or {}).get(name)
        left, right = differing_rows(native, model, key) if key else (native, model)
        sides = (left.select(*cols, F.lit(1).alias("_n"), F.lit(0).alias("_m"))
                 .unionByName(right.select(*cols, F.lit(0).alias("_n"), F.lit(1).alias("_m"))))
        n, m = F.col("_ns"), F.col("_ms")
        part = (
            sides.groupBy(*cols).agg(F.sum("_n").alias("_ns"), F.sum("_m").alias("_ms"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name_) for c, name_ in (
                (n, "native_rows"), (m, "model_rows"), (F.greatest(n - m, F.lit(0)), "only_native"),
                (F.greatest(m - n, F.lit(0)), "only_model"))])
        )
        if key:  # counted over all rows, not only over those compared
            part = part.drop("native_rows", "model_rows").crossJoin(native.agg(F.count("*").alias("native_rows"))) \
                .crossJoin(model.agg(F.count("*").alias("model_rows")))
        part = part.select(F.lit(name).alias("table_name"), "native_rows", "model_rows", "only_native", "only_model")
        out = part if out is None else out.unionByName(part)
    return out


def mart_differences(native: dict[str, DataFrame], model: dict[str, DataFrame]) -> DataFrame:
    """Every mart figure whose two values differ: ``mart, row_key, member_name, measure, native_value, model_value``.

    Both sides are stacked and grouped by key, so NULL keys meet and a row that one side lacks shows as NULL.
    """
    sides = None
    for side, marts in (("native_value", native), ("model_value", model)):
        for mart, (key, measures) in MART_TESTS.items():
            values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                                        for m in measures]))
            name = F.col("member_name") if "member_name" in marts[mart].columns else F.lit(None).cast("string")
            part = marts[mart].select(F.lit(mart).alias("mart"), F.col(key).cast("string").alias("row_key"),
                                      name.alias("member_name"), F.lit(side).alias("side"), values)
            sides = part if sides is None else sides.unionByName(part)
    return (
        sides.groupBy("mart", "row_key", "member_name", "measure")
        .agg(*[F.max(F.when(F.col("side") == s, F.col("value"))).alias(s) for s in ("native_value", "model_value")])
        .where(~F.col("native_value").eqNullSafe(F.col("model_value")))
    )


# -- the declared test suite --------------------------------------------------

@dataclass(frozen=True)
class DataTest:
    """One declared test: which table and column, what kind, and its severity."""

    table_name: str
    test: str
    column_name: str
    severity: str = "error"
    values: tuple = ()


MART_TESTS = {
    "monthly_active_members": ("ym", ("active_member_count",)),
    "monthly_sales_summary": ("ym", ("buyer_count", "transaction_count", "total_sales")),
    "member_purchase_summary": ("member_id", ("total_days", "purchase_days", "return_days")),
}


def declared_tests() -> list[DataTest]:
    """The 32 declared tests over staging tables and marts."""
    t = [
        DataTest("members", "unique", "member_id"),
        *[DataTest("members", "not_null", c) for c in NOT_NULL_COLUMNS["members"]],
        DataTest("members", "accepted_values", "is_active", values=(True, False)),
        DataTest("members", "accepted_values", "member_rank", "warn", ACCEPTED_RANKS),
        DataTest("transactions", "unique", "_id_str"),
        *[DataTest("transactions", "not_null", c) for c in NOT_NULL_COLUMNS["transactions"]],
        DataTest("transactions", "no_future_dates", "transaction_date"),
        DataTest("daily_member_summary", "unique", "_id"),
        *[DataTest("daily_member_summary", "not_null", c) for c in NOT_NULL_COLUMNS["daily_member_summary"]],
        DataTest("daily_member_summary", "relationships", "member_id", "warn"),
        DataTest("daily_member_summary", "accepted_values", "has_purchased", values=(True, False)),
        DataTest("daily_member_summary", "accepted_values", "has_returned", values=(True, False)),
    ]
    for mart, (key, counts) in MART_TESTS.items():
        t.append(DataTest(mart, "unique", key))
        t.extend(DataTest(mart, "not_null", c) for c in (key, *counts))
    return t


def _violation(test: DataTest, as_of: dt.datetime) -> Column:
    c = F.col(test.column_name)
    if test.test == "not_null":
        return c.isNull()
    if test.test == "accepted_values":
        return c.isNotNull() & ~c.isin(*test.values)
    if test.test == "no_future_dates":
        return c > ts_literal(as_of)
    raise ValueError(test.test)


def run_tests(tests: list[DataTest], tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """``table_name, test, column_name, failures, status`` for each test; status pass/warn/error.

    Row-level tests (not_null, accepted_values, no_future_dates) of one table
    are counted together in a single aggregate, so each table is read once for
    all of them; unique and relationships tests each need their own shuffle.
    """
    parts = []
    by_table: dict[str, list[tuple[int, DataTest]]] = {}
    for i, t in enumerate(tests):
        if t.test in ("unique", "relationships"):
            df = tables[t.table_name]
            bad = (check_unique(df, t.column_name) if t.test == "unique"
                   else check_relationship(df, t.column_name, tables["members"], "member_id"))
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(i).alias("i"), "failures"))
        else:
            by_table.setdefault(t.table_name, []).append((i, t))
    for table, items in by_table.items():
        counts = tables[table].agg(*[F.count_if(_violation(t, as_of)).alias(f"t{i}") for i, t in items])
        stacked = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"t{i}").alias("failures"))
                                     for i, _ in items]))
        parts.append(counts.select(stacked))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = failures.sparkSession.createDataFrame(
        [(i, t.table_name, t.test, t.column_name, t.severity) for i, t in enumerate(tests)],
        "i int, table_name string, test string, column_name string, severity string")
    return (
        failures.join(F.broadcast(meta), "i")
        .select("table_name", "test", "column_name", F.col("failures").cast("bigint").alias("failures"),
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))
    )


# What the declared tests and the marts read of the two append-loaded tables.
TESTED_COLUMNS = {
    "transactions": ["_id_str", "transaction_date", "ym", "card_number", "unit_price", "quantity"],
    "daily_member_summary": ["_id", "member_id", "summary_date", "ym", "has_purchased", "has_returned"],
}


def model_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Model-path staging tables, stored once, and the marts computed from them."""
    members = current_members(spark, tables_dir).checkpoint()
    tx = model_transactions(spark, tables_dir, TESTED_COLUMNS["transactions"]).checkpoint()
    dms = model_summaries(spark, tables_dir, TESTED_COLUMNS["daily_member_summary"]).checkpoint()
    return {
        "members": members,
        "transactions": tx,
        "daily_member_summary": dms,
        "monthly_active_members": monthly_active_members(dms),
        "monthly_sales_summary": monthly_sales_summary(tx),
        "member_purchase_summary": member_purchase_summary(dms, members),
    }


def bronze_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Bronze as loads leave it: members hold the latest valid dump, the others every valid attempt."""
    out = {}
    for c in COLLECTIONS:
        feed = read_feed(spark, tables_dir, c)
        out[c] = latest_valid_attempt(feed) if c == "members" else bronze_lines(feed)
    return out


# -- (spark, tables_dir) entry points -----------------------------------------

def run_check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze table sizes with ALERT/OK, appended to a quality log and read from there."""
    return stored(check_row_counts(bronze_tables(spark, tables_dir), DEFAULT_AS_OF), new_work_dir(spark, "quality-log"), "append")


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 declared tests over model-path staging tables and marts."""
    tables = {name: df.checkpoint() if name in MART_TESTS else df for name, df in model_tables(spark, tables_dir).items()}
    return run_tests(declared_tests(), tables, DEFAULT_AS_OF)


def run_source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness of each source at the default check time."""
    tables = {c: bronze_lines(read_feed(spark, tables_dir, c)) for c in COLLECTIONS}
    return source_freshness(tables, DEFAULT_AS_OF)


def run_reconcile_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Native (newer wins) against model (latest load wins) silver tables, row for row."""
    pairs = {
        "transactions": (current_transactions(spark, tables_dir), model_transactions(spark, tables_dir)),
        "daily_member_summary": (current_summaries(spark, tables_dir), model_summaries(spark, tables_dir)),
    }
    stored = {name: tuple(df.checkpoint() for df in pair) for name, pair in pairs.items()}
    return reconcile(stored, {"transactions": TRANSACTIONS.key, "daily_member_summary": DAILY_MEMBER_SUMMARY.key})


def run_mart_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold figures that differ between the newer-wins and the latest-load-wins tables."""
    members = current_members(spark, tables_dir)
    summaries = current_summaries(spark, tables_dir, ["ym", "member_id", "has_purchased", "has_returned"])
    sales = current_transactions(spark, tables_dir, ["ym", "card_number", "unit_price", "quantity"])
    native = {
        "monthly_active_members": monthly_active_members(summaries),
        "monthly_sales_summary": monthly_sales_summary(sales),
        "member_purchase_summary": member_purchase_summary(summaries, members),
    }
    return mart_differences(native, model_tables(spark, tables_dir))


def run_reconcile_date_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging tables against the same tables with dates read from the text by one shared rule."""
    pairs = {"stg_members": (current_members(spark, tables_dir),
                             stage_by_rule(latest_valid_attempt(read_feed(spark, tables_dir, "members")), MEMBERS)
                             .select(*MEMBERS.columns))}
    for spec, plain in ((TRANSACTIONS, model_transactions), (DAILY_MEMBER_SUMMARY, model_summaries)):
        rows = stage_by_rule(bronze_lines(read_feed(spark, tables_dir, spec.name)), spec)
        pairs[f"stg_{spec.name}"] = (plain(spark, tables_dir), latest_load_wins(rows, spec.key, spec.version, spec.columns))
    return reconcile(pairs).toDF("model", "plain_rows", "macro_rows", "only_plain", "only_macro")


def run_duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys in staged members and in the two merged silver tables."""
    return duplicate_key_report(current_members(spark, tables_dir), current_transactions(spark, tables_dir, []),
                                current_summaries(spark, tables_dir, []))


def run_null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a NULL in a never-NULL column, with their line identity; their lines go to a quarantine folder."""
    members = stage(latest_valid_attempt(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    folder = new_work_dir(spark, "null-keys")
    report = stored(null_key_report({
        "members": members,
        "transactions": staged(spark, tables_dir, TRANSACTIONS.name, keep_lineage=True),
        "daily_member_summary": staged(spark, tables_dir, DAILY_MEMBER_SUMMARY.name, keep_lineage=True),
    }), f"{folder}/report")
    for c in COLLECTIONS:
        read_feed(spark, tables_dir, c).join(report.where(F.col("table_name") == c), ["source_file", "line_no", "loaded_at"],
                                             "left_semi").write.parquet(f"{folder}/quarantine/{c}")
    return report


def run_accepted_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ranks and flags outside their accepted lists."""
    return accepted_values_report(current_members(spark, tables_dir),
                                  current_summaries(spark, tables_dir, ["has_purchased", "has_returned"]))


def run_orphan_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged summaries whose member is absent from the latest dump."""
    return orphan_summary_report(current_summaries(spark, tables_dir, ["member_id", "summary_date"]), current_members(spark, tables_dir))


def run_future_dated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged transactions dated after the default check time."""
    return check_no_future_dates(current_transactions(spark, tables_dir, ["transaction_date"]), "transaction_date",
                                 DEFAULT_AS_OF).select("_id_str", "transaction_date")
