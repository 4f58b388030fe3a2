"""Gold marts: monthly sales, monthly active members, per-member day counts.

Each mart is a pure ``DataFrame -> DataFrame`` function over silver tables, so
the same code serves a full rebuild, a refresh of only the touched months and
the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.silver import current_summaries, current_transactions
from cardledger.plans.staging import current_members
from cardledger.session import new_work_dir, stored

# Japanese column labels of the native-path gold tables, by English column name.
GOLD_LABELS = {
    "monthly_active_members": {"ym": "年月", "active_member_count": "アクティブ会員数"},
    "monthly_sales": {"ym": "年月", "buyer_count": "購入者数", "transaction_count": "取引件数",
                      "total_sales": "総売上"},
    "member_purchase_summary": {"total_days": "集計日数", "purchase_days": "購入日数",
                                "return_days": "返品日数"},
}


def line_sales() -> Column:
    """Pre-tax sales of a line: unit price times quantity (NULL when either is NULL).

    Returns carry quantity -1 and so reduce sales; ``discount_amount`` is not
    subtracted.
    """
    return F.col("unit_price") * F.col("quantity")


def monthly_sales_summary(transactions: DataFrame) -> DataFrame:
    """Per Tokyo month: distinct cards, receipt lines and pre-tax sales.

    Card-less lines add lines and sales but no buyer. ``count_distinct`` is exact.
    """
    return transactions.groupBy("ym").agg(
        F.count_distinct("card_number").alias("buyer_count"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(line_sales()).alias("total_sales"),
    )


def monthly_active_members(summaries: DataFrame) -> DataFrame:
    """Per month of ``created_at``: distinct members with a purchase day (false and NULL dropped)."""
    return (
        summaries.where(F.col("has_purchased"))
        .groupBy("ym")
        .agg(F.count_distinct("member_id").alias("active_member_count"))
    )


def member_purchase_summary(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Days recorded, with a purchase and with a return, per member.

    Semantically an inner join of summaries to members on the member id read as
    a 64-bit integer, grouped by (member_id, member_name): orphans and members
    without summaries drop out, and a member listed twice doubles its counts.
    Summaries are first reduced to one row per member id (map-side partial
    aggregation, so a very active member is combined before the shuffle), then
    joined; the join multiplies each count by the member's number of rows, as
    the row-level join would.
    """
    per_member = (
        summaries.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("total_days"),
            F.count_if(F.col("has_purchased")).alias("purchase_days"),
            F.count_if(F.col("has_returned")).alias("return_days"),
        )
    )
    people = members.select(F.col("member_id").cast("bigint").alias("member_id"), "member_name")
    return (
        per_member.join(people, "member_id", "inner")
        .groupBy("member_id", "member_name")
        .agg(
            F.sum("total_days").cast("bigint").alias("total_days"),
            F.sum("purchase_days").cast("bigint").alias("purchase_days"),
            F.sum("return_days").cast("bigint").alias("return_days"),
        )
    )


def labelled(df: DataFrame, mart: str) -> DataFrame:
    """The mart with the native path's Japanese column labels."""
    return df.withColumnsRenamed(GOLD_LABELS[mart])


def preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the member mart by (member_id, member_name)."""
    return mart.orderBy("member_id", "member_name").limit(n)


def run_monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly sales over the merged transactions, written as the gold table and read back."""
    cols = ["ym", "card_number", "unit_price", "quantity"]
    return stored(monthly_sales_summary(current_transactions(spark, tables_dir, cols)), new_work_dir(spark, "gold-monthly-sales"))


def run_monthly_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly active members over the merged summaries, written as the gold table and read back."""
    summaries = current_summaries(spark, tables_dir, ["ym", "member_id", "has_purchased"])
    return stored(monthly_active_members(summaries), new_work_dir(spark, "gold-monthly-active-members"))


def run_member_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per-member day counts (merged summaries joined to the latest member dump), written and read back."""
    summaries = current_summaries(spark, tables_dir, ["member_id", "has_purchased", "has_returned"])
    return stored(member_purchase_summary(summaries, current_members(spark, tables_dir)),
                  new_work_dir(spark, "gold-member-purchases"))


def run_native_gold_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly sales published under its Japanese column labels."""
    return labelled(run_monthly_sales_summary(spark, tables_dir), "monthly_sales")


def run_mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member mart's first ten members by id."""
    return preview(run_member_purchase_summary(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the marts over the raw feed tables.
# ---------------------------------------------------------------------------
def _mart_sql():
    from cardledger.plans.silver import CURRENT_SUMMARIES_SQL, CURRENT_TRANSACTIONS_SQL
    from cardledger.plans.staging import STAGE_MEMBERS_SQL
    sales = f"""SELECT ym, count(DISTINCT card_number) AS buyer_count, count(*) AS transaction_count,
  CAST(sum(unit_price * quantity) AS BIGINT) AS total_sales
FROM {CURRENT_TRANSACTIONS_SQL} c GROUP BY ym"""
    active = f"""SELECT ym, count(DISTINCT member_id) AS active_member_count
FROM {CURRENT_SUMMARIES_SQL} c WHERE has_purchased GROUP BY ym"""
    per_member = f"""SELECT d.member_id, m.member_name, count(*) AS total_days,
  count(*) FILTER (WHERE d.has_purchased) AS purchase_days,
  count(*) FILTER (WHERE d.has_returned) AS return_days
FROM {CURRENT_SUMMARIES_SQL} d JOIN ({STAGE_MEMBERS_SQL}) m ON d.member_id = CAST(m.member_id AS BIGINT)
GROUP BY d.member_id, m.member_name"""
    top10 = f"SELECT * FROM ({per_member}) p ORDER BY member_id, member_name LIMIT 10"
    return sales, active, per_member, top10


(MONTHLY_SALES_SUMMARY_SQL, MONTHLY_ACTIVE_MEMBERS_SQL,
 MEMBER_PURCHASE_SUMMARY_SQL, MART_PREVIEW_SQL) = _mart_sql()
