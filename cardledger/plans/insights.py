"""Questions that combine tables: the monthly dashboard, baskets, cohorts, ranks at purchase, load gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.upsert import upsert_columns
from cardledger.operators.versions import latest_load_wins
from cardledger.plans.history import run_member_history_batch
from cardledger.plans.loads import initial_and_later
from cardledger.plans.marts import line_sales, monthly_active_members, monthly_sales_summary
from cardledger.plans.reports import CARD_BUCKETS, INITIAL_LOAD_DATE
from cardledger.plans.silver import current_summaries, current_transactions
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, current_members, staged
from cardledger.sources.feeds import COLLECTIONS, attempt_summary, read_feed

RESENT_COLUMNS = ["visit_count", "purchase_amount", "item_count", "points_earned", "has_purchased", "has_returned", "updated_at"]


def monthly_dashboard(active: DataFrame, sales: DataFrame) -> DataFrame:
    """Active members, buyers and sales per month in date order, with the change since the month before.

    A month without a row has no figures, and no change is computed across it.
    """
    a, s = active.alias("a"), sales.alias("s")
    both = a.join(s, F.col("a.ym").eqNullSafe(F.col("s.ym")), "full_outer").select(
        F.coalesce("a.ym", "s.ym").alias("ym"), "active_member_count", "buyer_count", "transaction_count", "total_sales")
    month = F.substring("ym", 1, 4).cast("int") * 12 + F.substring("ym", 5, 2).cast("int")
    before = sales.where("ym is not null").select((month + 1).alias("next"), F.col("total_sales").alias("before"))
    return (both.withColumn("month", month).join(before, F.col("month") == F.col("next"), "left")
            .select(*both.columns, (F.col("total_sales") - F.col("before")).alias("sales_change")).orderBy(F.asc_nulls_last("ym")))


def products_bought_together(tx: DataFrame) -> DataFrame:
    """For every two products of one receipt: how many receipts hold both, and how many hold each."""
    held = tx.where("transaction_id is not null and jan_code is not null").select("transaction_id", "jan_code").distinct()
    alone = held.groupBy("jan_code").agg(F.count("*").alias("receipts"))
    a, b = (held.select("transaction_id", F.col("jan_code").alias(f"jan_code_{x}")) for x in "ab")
    pairs = a.join(b, "transaction_id").where("jan_code_a < jan_code_b").groupBy("jan_code_a", "jan_code_b").agg(F.count("*").alias("receipts_both"))
    for x in "ab":
        pairs = pairs.join(alone.withColumnsRenamed({"jan_code": f"jan_code_{x}", "receipts": f"receipts_{x}"}), f"jan_code_{x}")
    return pairs.select("jan_code_a", "jan_code_b", "receipts_both", "receipts_a", "receipts_b")


def member_cohort_activity(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Of the members who registered in a month, how many bought something in each month."""
    cohort = members.select("member_id", F.expr("try_cast(member_id as bigint)").alias("number"), F.col("ym").alias("cohort_ym")).distinct()
    size = cohort.groupBy(F.col("cohort_ym").alias("of")).agg(F.count_distinct("member_id").alias("cohort_size"))
    bought = summaries.where("has_purchased").select(F.col("member_id").alias("number"), F.col("ym").alias("active_ym")).distinct()
    active = cohort.join(bought, "number").groupBy("cohort_ym", "active_ym").agg(F.count_distinct("member_id").alias("active_members"))
    return active.join(size, F.col("cohort_ym").eqNullSafe(F.col("of"))).select("cohort_ym", "active_ym", "cohort_size", "active_members")


def member_attribute_changes(history: DataFrame, attributes: tuple[str, ...] = ("member_rank", "zip_code")) -> DataFrame:
    """When a member's attributes changed, and from what to what; NULL is a value of its own."""
    order = Window.partitionBy("member_id").orderBy("valid_from")
    values = [F.struct(F.lit(a).alias("attribute"), F.lag(a).over(order).alias("old_value"), F.col(a).alias("new_value")) for a in attributes]
    return (history.select("member_id", F.col("valid_from").alias("changed_at"), F.row_number().over(order).alias("n"), F.array(*values).alias("v"))
            .where("n > 1").select("member_id", "changed_at", F.inline("v")).where("not (old_value <=> new_value)"))


def sales_by_rank_at_purchase(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly lines and sales by the rank that the buyer held at the moment of purchase.

    Lines are summed up per card and moment first, and the moments of a card are spread over buckets, because
    the card shared at the counter holds a tenth of all lines.
    """
    when = ["ym", "card_number", "transaction_date"]
    bought = tx.groupBy(*when).agg(F.count("*").alias("line_count"), F.sum(line_sales()).alias("total_sales"))
    bucket = F.pmod(F.xxhash64("transaction_date"), F.lit(CARD_BUCKETS)).cast("int")
    held = history.where("card_number is not null").select(
        F.col("card_number").alias("card"), "valid_from", "valid_to", "member_id", "member_rank",
        F.explode(F.sequence(F.lit(0), F.lit(CARD_BUCKETS - 1))).alias("bucket"))
    fits = ((F.col("card_number") == F.col("card")) & (bucket == F.col("bucket")) & (F.col("valid_from") <= F.col("transaction_date"))
            & (F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to"))))
    found = F.min(F.when(F.col("card").isNotNull(), F.struct("member_id", "member_rank"))).alias("found")
    return (bought.join(held, fits, "left").groupBy(*when, "line_count", "total_sales").agg(found)
            .groupBy("ym", F.col("found").isNotNull().alias("in_history"), F.col("found.member_rank").alias("member_rank"))
            .agg(F.sum("line_count").alias("line_count"), F.sum("total_sales").alias("total_sales")))


def load_log_by_date(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per business date and collection: loaded, failed or missing, at the day's end and by now."""
    def status(of: Column) -> Column:
        return (F.when(F.count_if(of & F.col("valid")) > 0, "LOADED").when(F.count_if(of) > 0, "FAILED").otherwise("MISSING"))

    attempts = reduce(DataFrame.unionByName, [attempt_summary(f).select(
        F.lit(c).alias("collection_name"), "load_date", "loaded_at", "valid") for c, f in feeds.items()])
    day_end = (F.unix_date("load_date").cast("long") + 1) * 86_400_000_000
    log = attempts.groupBy("load_date", "collection_name").agg(
        status(F.lit(True)).alias("status"), status(F.unix_micros("loaded_at") < day_end).alias("status_same_day"),
        F.count("*").alias("attempts"), F.min(F.when(F.col("valid"), F.col("loaded_at"))).alias("first_loaded_at"))
    dates = attempts.agg(F.min("load_date").alias("a"), F.max("load_date").alias("b")).where("a is not null")
    every = dates.select(F.explode(F.sequence("a", "b")).alias("load_date")).select(
        "load_date", F.explode(F.array(*map(F.lit, feeds))).alias("collection_name"))
    return every.join(log, ["load_date", "collection_name"], "left").select(
        "load_date", "collection_name", F.coalesce("status", F.lit("MISSING")).alias("status"),
        F.coalesce("status_same_day", F.lit("MISSING")).alias("status_same_day"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "first_loaded_at")


# -- over the landed tables ----------------------------------------------------

def run_monthly_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard from the current silver tables."""
    return monthly_dashboard(
        monthly_active_members(current_summaries(spark, tables_dir, ["member_id", "has_purchased", "ym"])),
        monthly_sales_summary(current_transactions(spark, tables_dir, ["card_number", "unit_price", "quantity", "ym"])))


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs over all current receipts."""
    return products_bought_together(current_transactions(spark, tables_dir, ["transaction_id", "jan_code"]))


def run_member_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of every registration month."""
    return member_cohort_activity(current_members(spark, tables_dir), current_summaries(spark, tables_dir, ["member_id", "has_purchased", "ym"]))


def run_member_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and postal code changes over the whole member history."""
    return member_attribute_changes(run_member_history_batch(spark, tables_dir))


def run_sales_by_rank_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by rank over all current lines."""
    tx = current_transactions(spark, tables_dir, ["card_number", "transaction_date", "unit_price", "quantity", "ym"])
    return sales_by_rank_at_purchase(tx, run_member_history_batch(spark, tables_dir))


def run_load_log_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load calendar of all three collections."""
    return load_log_by_date({c: read_feed(spark, tables_dir, c) for c in COLLECTIONS})


def run_upsert_listed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial summaries with the figures of their latest resend; what identifies and dates them stays."""
    spec = DAILY_MEMBER_SUMMARY
    first, later = (latest_load_wins(part, spec.key, spec.version, spec.columns) for part in
                    initial_and_later(staged(spark, tables_dir, spec.name, keep_lineage=True), INITIAL_LOAD_DATE))
    return upsert_columns(first, later, spec.key, RESENT_COLUMNS)
