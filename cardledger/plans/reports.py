"""Sales reports over the current transactions, and load/arrival reports over bronze.

Every report is a grouped aggregate that Spark plans as partial + final hash
aggregation: the shuffle carries at most one row per group and task, so the
shared counter card (a tenth of all lines) and the two large stores are
combined on the map side rather than skewing one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.documents import extended_date, extended_date_form
from cardledger.functions.periods import business_date, previous_business_date, ym_of
from cardledger.operators.versions import latest_load_wins
from cardledger.plans.marts import line_sales
from cardledger.plans.silver import current_summaries, current_transactions, model_transactions
from cardledger.plans.staging import SPECS, TRANSACTIONS, current_members, staged
from cardledger.sources.feeds import COLLECTIONS, bronze_lines, read_feed

# Business date of the initial export; later dates are daily loads.
INITIAL_LOAD_DATE = dt.date(2026, 2, 10)

CARD_BUCKETS = 16


def _sales() -> Column:
    return F.sum(line_sales())


# -- sales over current transactions ----------------------------------------

def card_monthly_spend(tx: DataFrame) -> DataFrame:
    """Spend per card and Tokyo month (cards compared as exact text)."""
    return (
        tx.where(F.col("card_number").isNotNull() & F.col("ym").isNotNull())
        .groupBy("card_number", "ym")
        .agg(F.count_distinct("transaction_id").alias("receipt_count"),
             F.count(F.lit(1)).alias("line_count"), _sales().alias("sales"))
    )


def member_spend_join(tx: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases attributed to members through their card numbers.

    Lines are first reduced to one row per (card, receipt) so that the join
    carries per-receipt subtotals, not lines; the exact distinct receipt count
    is then taken per member over those rows. Receipts of one card are spread over
    buckets, because one card shared at the counter holds a tenth of all lines.
    """
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(CARD_BUCKETS)).cast("int").alias("bucket")
    per_receipt = (
        tx.where(F.col("card_number").isNotNull())
        .groupBy("card_number", "transaction_id")
        .agg(F.count(F.lit(1)).alias("lines"), _sales().alias("sales"))
    )
    cards = members.where(F.col("card_number").isNotNull()).select("member_id", "card_number").distinct()
    cards = cards.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(CARD_BUCKETS - 1))))
    return (
        per_receipt.select("*", bucket).join(cards, ["card_number", "bucket"], "inner")
        .groupBy("member_id")
        .agg(F.count_distinct("transaction_id").alias("receipt_count"),
             F.sum("lines").cast("bigint").alias("line_count"),
             F.sum("sales").alias("sales"))
    )


def cardless_sales_share(tx: DataFrame) -> DataFrame:
    """Per month: card-less lines and sales, total sales, and the card-less share."""
    no_card = F.col("card_number").isNull()
    out = tx.groupBy("ym").agg(
        F.count_if(no_card).alias("cardless_lines"),
        F.coalesce(F.sum(F.when(no_card, line_sales())), F.lit(0).cast("bigint")).alias("cardless_sales"),
        F.coalesce(_sales(), F.lit(0).cast("bigint")).alias("total_sales"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("total_sales") != 0, F.col("cardless_sales").cast("double") / F.col("total_sales")),
    )


def monthly_sales_by_store(tx: DataFrame) -> DataFrame:
    """Monthly buyers, lines and pre-tax sales per store."""
    return tx.groupBy("ym", "store_code").agg(
        F.count_distinct("card_number").alias("buyer_count"),
        F.count(F.lit(1)).alias("line_count"), _sales().alias("sales"))


def monthly_sales_by_department(tx: DataFrame) -> DataFrame:
    """Monthly lines, items and pre-tax sales per department."""
    return tx.groupBy("ym", "department_code").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("item_count"), _sales().alias("sales"))


def daily_sales_tokyo(tx: DataFrame) -> DataFrame:
    """Receipts, lines and sales per Tokyo business day."""
    return tx.groupBy("ymd").agg(
        F.count_distinct("transaction_id").alias("receipt_count"),
        F.count(F.lit(1)).alias("line_count"), _sales().alias("sales"))


def receipt_totals(tx: DataFrame) -> DataFrame:
    """Per receipt: lines, items, pre-tax sales and the tax-included amount."""
    return (
        tx.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("item_count"),
             _sales().alias("sales"), F.sum("amount_include_tax").alias("amount_include_tax"))
    )


def top_products_by_month(tx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest pre-tax sales per month (ties: smaller code first).

    Sales are aggregated per (month, product) first; the window then ranks
    one row per product and month, never raw lines.
    """
    per_product = (
        tx.where(F.col("ym").isNotNull() & F.col("jan_code").isNotNull())
        .groupBy("ym", "jan_code").agg(_sales().alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    w = Window.partitionBy("ym").orderBy(F.col("sales").desc(), F.col("jan_code").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ym", F.col("rank").cast("int"), "jan_code", "sales")
    )


def summary_month_shift_report(summaries: DataFrame) -> DataFrame:
    """Summaries counted in another month than their business day (months follow ``created_at``)."""
    return (
        summaries.withColumn("summary_ym", ym_of("summary_date"))
        .where(F.col("summary_ym").isNotNull() & F.col("ym").isNotNull() & (F.col("summary_ym") != F.col("ym")))
        .groupBy("summary_ym", "ym").agg(F.count(F.lit(1)).alias("rows"))
    )


def path_divergence_keys(native: DataFrame, model: DataFrame) -> DataFrame:
    """Keys whose current row differs between newer-wins and latest-load-wins."""
    compared = [c for c in TRANSACTIONS.columns if c not in ("_id_str", "load_date", "loaded_at")]
    n = native.alias("n")
    m = model.alias("m")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"m.{c}"))
    return (
        n.join(m, F.col("n._id_str") == F.col("m._id_str"), "inner")
        .where(~same)
        .select(F.col("n._id_str").alias("_id_str"),
                F.col("n.updated_at").alias("native_updated_at"), F.col("m.updated_at").alias("model_updated_at"),
                F.col("n.quantity").alias("native_quantity"), F.col("m.quantity").alias("model_quantity"))
    )


# -- bronze and arrival reports ---------------------------------------------

def latest_per_key(staged_rows: DataFrame) -> DataFrame:
    """The latest-loaded version of each receipt line (the model path's ranking)."""
    return latest_load_wins(staged_rows, "_id_str", "updated_at",
                            ["_id_str", "loaded_at", "updated_at", "quantity", "ym"])


def period_keys_tokyo(staged_rows: DataFrame) -> DataFrame:
    """Tokyo month and day keys of every distinct transaction instant."""
    return (
        staged_rows.where(F.col("transaction_date").isNotNull())
        .select(F.col("transaction_date").alias("ts")).distinct()
        .select("ts", ym_of("ts").alias("ym"), F.date_format(business_date("ts"), "yyyyMMdd").alias("ymd"))
    )


def late_arrival_report(staged_rows: DataFrame, initial_load_date: dt.date = INITIAL_LOAD_DATE) -> DataFrame:
    """Per daily load: first-seen receipt lines, how many belong to earlier Tokyo days, the latest delay."""
    first = (
        staged_rows.where(F.col("_id_str").isNotNull())
        .groupBy("_id_str")
        .agg(F.min(F.struct(F.unix_micros("_loaded_at").alias("m"), F.col("_source_file").alias("f"),
                            F.col("_line_no").alias("l"), F.col("load_date").alias("load_date"),
                            F.col("transaction_date").alias("ts"))).alias("r"))
        .select("r.load_date", "r.ts")
    )
    days_late = F.datediff(F.col("load_date"), business_date("ts"))
    late = F.col("ts").isNotNull() & (days_late > 0)
    return (
        first.where(F.col("load_date") > F.lit(initial_load_date))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("new_keys"), F.count_if(late).alias("late_keys"),
             F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).cast("bigint").alias("max_days_late"))
    )


def stale_resend_report(staged_rows: DataFrame) -> DataFrame:
    """Per load date: resent receipt lines split into true updates and stale or repeated copies.

    Lines are reduced to (key, attempt, version) counts before the window, so
    the window over a key sees one row per version per attempt, not every copy.
    """
    grouped = (
        staged_rows.where(F.col("_id_str").isNotNull())
        .groupBy("_id_str", "_loaded_at", "_source_file", "load_date", "updated_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("attempt", F.struct(F.unix_micros("_loaded_at").alias("m"), F.col("_source_file").alias("f")))
    )
    per_attempt = Window.partitionBy("_id_str").orderBy("attempt")
    first_attempt = F.min("attempt").over(Window.partitionBy("_id_str"))
    attempts_max = (
        grouped.groupBy("_id_str", "attempt").agg(F.max("updated_at").alias("attempt_max_u"))
        .withColumn("prev_max_u", F.max("attempt_max_u").over(per_attempt.rowsBetween(Window.unboundedPreceding, -1)))
        .select("_id_str", "attempt", "prev_max_u")
    )
    rows = (
        grouped.withColumn("first_attempt", first_attempt)
        .where(F.col("attempt") != F.col("first_attempt"))
        .join(attempts_max, ["_id_str", "attempt"], "inner")
    )
    newer = F.col("updated_at").isNotNull() & (F.col("prev_max_u").isNull() | (F.col("updated_at") > F.col("prev_max_u")))
    return rows.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("resent"),
        F.sum(F.when(newer, F.col("n")).otherwise(0)).cast("bigint").alias("newer"),
        F.sum(F.when(newer, 0).otherwise(F.col("n"))).cast("bigint").alias("not_newer"),
    )


DATE_FIELDS = {
    "members": ("registered_at", "last_visit_at", "updated_at"),
    "transactions": ("transaction_date", "created_at", "updated_at"),
    "daily_member_summary": ("summary_date", "created_at", "updated_at"),
}


def extended_json_dates(bronze: DataFrame, collection: str) -> DataFrame:
    """One row per bronze line and date field: the decoded instant and how it was written."""
    doc = F.col("doc")  # parsed once, whatever the number of fields
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), extended_date(doc, name).alias("value"),
                 extended_date_form(doc, name).alias("form"))
        for name in DATE_FIELDS[collection]
    ])
    return (
        bronze.select("source_file", "line_no", "loaded_at", F.parse_json("raw_data").alias("doc"))
        .select("source_file", "line_no", "loaded_at", F.inline(entries))
        .select("source_file", "line_no", "loaded_at", "field", "value", "form")
    )


def previous_business_date_report(feeds: list[DataFrame]) -> DataFrame:
    """Per distinct (loaded_at, load_date): the date a run at that time defaults to, and whether it matched."""
    pairs = None
    for f in feeds:
        p = f.select("loaded_at", "load_date").distinct()
        pairs = p if pairs is None else pairs.unionByName(p)
    return (
        pairs.distinct()
        .withColumn("default_date", previous_business_date("loaded_at"))
        .withColumn("on_schedule", F.col("default_date") == F.col("load_date"))
    )


# -- (spark, tables_dir) entry points -----------------------------------------

def run_card_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per card and Tokyo month over the merged transactions."""
    tx = current_transactions(spark, tables_dir, ["card_number", "ym", "transaction_id", "unit_price", "quantity"])
    return card_monthly_spend(tx)


def run_member_spend_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per member through card numbers of the latest member dump."""
    tx = current_transactions(spark, tables_dir, ["card_number", "transaction_id", "unit_price", "quantity"])
    return member_spend_join(tx, current_members(spark, tables_dir))


def run_cardless_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of sales made without a card."""
    tx = current_transactions(spark, tables_dir, ["ym", "card_number", "unit_price", "quantity"])
    return cardless_sales_share(tx)


def run_monthly_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buyers, lines and sales per store."""
    tx = current_transactions(spark, tables_dir, ["ym", "store_code", "card_number", "unit_price", "quantity"])
    return monthly_sales_by_store(tx)


def run_monthly_sales_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, items and sales per department."""
    tx = current_transactions(spark, tables_dir, ["ym", "department_code", "unit_price", "quantity"])
    return monthly_sales_by_department(tx)


def run_daily_sales_tokyo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts, lines and sales by Tokyo day."""
    tx = current_transactions(spark, tables_dir, ["ymd", "transaction_id", "unit_price", "quantity"])
    return daily_sales_tokyo(tx)


def run_receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-receipt totals."""
    tx = current_transactions(spark, tables_dir, ["transaction_id", "unit_price", "quantity", "amount_include_tax"])
    return receipt_totals(tx)


def run_top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling products per month."""
    tx = current_transactions(spark, tables_dir, ["ym", "jan_code", "unit_price", "quantity"])
    return top_products_by_month(tx)


def run_summary_month_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries whose counting month differs from their business day's month."""
    return summary_month_shift_report(current_summaries(spark, tables_dir, ["summary_date", "ym"]))


def run_path_divergence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines whose current row differs between the two upsert paths."""
    return path_divergence_keys(current_transactions(spark, tables_dir), model_transactions(spark, tables_dir))


def run_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded version of each receipt line."""
    return latest_per_key(staged(spark, tables_dir, "transactions", keep_lineage=True))


def run_period_keys_tokyo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokyo period keys of every distinct transaction instant."""
    return period_keys_tokyo(staged(spark, tables_dir, "transactions"))


def run_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving first-seen receipt lines per daily load."""
    return late_arrival_report(staged(spark, tables_dir, "transactions", keep_lineage=True))


def run_stale_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent receipt lines per load: true updates versus stale or repeated copies."""
    return stale_resend_report(staged(spark, tables_dir, "transactions", keep_lineage=True))


def run_extended_json_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extended-JSON date of every bronze document, decoded, with its written form."""
    out = None
    for c in COLLECTIONS:
        part = extended_json_dates(bronze_lines(read_feed(spark, tables_dir, c)), c)
        out = part if out is None else out.unionByName(part)
    return out


def run_previous_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default business date of each load time, and whether each attempt followed it."""
    return previous_business_date_report([read_feed(spark, tables_dir, c) for c in COLLECTIONS])


__all__ = [n for n in dir() if n.startswith("run_")] + ["SPECS"]


# ---------------------------------------------------------------------------
# DuckDB statements of the sales reports over the raw feed tables.
# ---------------------------------------------------------------------------
def _report_sql():
    from cardledger.plans.silver import CURRENT_SUMMARIES_SQL, CURRENT_TRANSACTIONS_SQL, MODEL_TRANSACTIONS_SQL
    from cardledger.plans.staging import TYPED_TRANSACTIONS_SQL
    tx = CURRENT_TRANSACTIONS_SQL
    sales = "CAST(sum(unit_price * quantity) AS BIGINT)"
    return {
        "card_monthly_spend": f"""SELECT card_number, ym, count(DISTINCT transaction_id) AS receipt_count,
  count(*) AS line_count, {sales} AS sales FROM {tx} c
WHERE card_number IS NOT NULL AND ym IS NOT NULL GROUP BY card_number, ym""",
        "monthly_sales_by_store": f"""SELECT ym, store_code, count(DISTINCT card_number) AS buyer_count,
  count(*) AS line_count, {sales} AS sales FROM {tx} c GROUP BY ym, store_code""",
        "monthly_sales_by_department": f"""SELECT ym, department_code, count(*) AS line_count,
  CAST(sum(quantity) AS BIGINT) AS item_count, {sales} AS sales FROM {tx} c GROUP BY ym, department_code""",
        "daily_sales_tokyo": f"""SELECT ymd, count(DISTINCT transaction_id) AS receipt_count, count(*) AS line_count,
  {sales} AS sales FROM {tx} c GROUP BY ymd""",
        "receipt_totals": f"""SELECT transaction_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS item_count,
  {sales} AS sales, CAST(sum(amount_include_tax) AS BIGINT) AS amount_include_tax
FROM {tx} c WHERE transaction_id IS NOT NULL GROUP BY transaction_id""",
        "cardless_sales_share": f"""SELECT ym, cardless_lines, cardless_sales, total_sales,
  CASE WHEN total_sales <> 0 THEN cardless_sales / total_sales END AS share FROM (
  SELECT ym, count(*) FILTER (WHERE card_number IS NULL) AS cardless_lines,
    CAST(coalesce(sum(unit_price * quantity) FILTER (WHERE card_number IS NULL), 0) AS BIGINT) AS cardless_sales,
    CAST(coalesce(sum(unit_price * quantity), 0) AS BIGINT) AS total_sales
  FROM {tx} c GROUP BY ym) s""",
        "summary_month_shift_report": f"""SELECT summary_ym, ym, count(*) AS rows FROM (
  SELECT strftime(timezone('UTC', summary_date) + INTERVAL 9 HOUR, '%Y%m') AS summary_ym, ym
  FROM {CURRENT_SUMMARIES_SQL} c) s
WHERE summary_ym IS NOT NULL AND ym IS NOT NULL AND summary_ym <> ym GROUP BY summary_ym, ym""",
        "latest_per_key": f"SELECT _id_str, loaded_at, updated_at, quantity, ym FROM {MODEL_TRANSACTIONS_SQL} m",
        "streaming_load_month_counts": f"""SELECT load_date, ym, count(*) AS lines
FROM {TYPED_TRANSACTIONS_SQL} t GROUP BY load_date, ym""",
    }


REPORT_SQL = _report_sql()
CARD_MONTHLY_SPEND_SQL = REPORT_SQL["card_monthly_spend"]
MONTHLY_SALES_BY_STORE_SQL = REPORT_SQL["monthly_sales_by_store"]
MONTHLY_SALES_BY_DEPARTMENT_SQL = REPORT_SQL["monthly_sales_by_department"]
DAILY_SALES_TOKYO_SQL = REPORT_SQL["daily_sales_tokyo"]
RECEIPT_TOTALS_SQL = REPORT_SQL["receipt_totals"]
CARDLESS_SALES_SHARE_SQL = REPORT_SQL["cardless_sales_share"]
SUMMARY_MONTH_SHIFT_REPORT_SQL = REPORT_SQL["summary_month_shift_report"]
LATEST_PER_KEY_SQL = REPORT_SQL["latest_per_key"]
STREAMING_LOAD_MONTH_COUNTS_SQL = REPORT_SQL["streaming_load_month_counts"]
