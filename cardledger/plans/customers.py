"""What stores do with the merged tables: whom to write to, what to offer, how much staff to plan.

Members and receipts meet on the card number, compared exactly. Everything is reduced per card before it is
joined to members, so the card shared at the counter costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.periods import business_date
from cardledger.operators.ranks import rows_below
from cardledger.plans.quality import ts_literal
from cardledger.plans.silver import CURRENT_SUMMARIES_SQL, CURRENT_TRANSACTIONS_SQL, current_summaries, current_transactions
from cardledger.plans.staging import STAGE_MEMBERS_SQL, current_members

UTC = dt.timezone.utc
# Midnight in Tokyo after the last day of sales that scores, forecasts and recommendations may know.
SCORED_UNTIL = dt.datetime(2026, 2, 16, 15, tzinfo=UTC)
LEARNT_UNTIL = dt.datetime(2026, 1, 19, 15, tzinfo=UTC)
LEVEL_DAYS, TREND_DAYS, FORECAST_DAYS = 56, 84, 28
OFFERS = 10


def _cards(members: DataFrame) -> DataFrame:
    """Each member id with each card number it is listed with, once."""
    return members.where(F.col("member_id").isNotNull() & F.col("card_number").isNotNull()).select("member_id", "card_number").distinct()


# -- recency, frequency, money ------------------------------------------------

def rfm_scores(tx: DataFrame, members: DataFrame, until: dt.datetime) -> DataFrame:
    """Last purchase, receipts and sales per member, each with a score from 1 to 5 by the share of members below it."""
    per_receipt = (tx.where((F.col("transaction_date") < ts_literal(until)) & F.col("card_number").isNotNull())
                   .groupBy("card_number", "transaction_id")
                   .agg(F.max("transaction_date").alias("last"), F.sum(F.col("unit_price") * F.col("quantity")).alias("sales")))
    found = (per_receipt.join(_cards(members), "card_number").groupBy("member_id")
             .agg(business_date(F.max("last")).alias("last_purchase"), F.count_distinct("transaction_id").alias("receipts"),
                  F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales")).checkpoint())
    n = F.broadcast(found.agg(F.count("*").alias("members")))
    scored = found.crossJoin(n)  # one row
    for column, score in (("last_purchase", "recency_score"), ("receipts", "frequency_score"), ("sales", "money_score")):
        below = rows_below(found, column)
        scored = scored.join(below, column).withColumn(score, (1 + F.floor(5 * F.col("below") / F.col("members"))).cast("bigint")).drop("below")
    return scored.select("member_id", "last_purchase", "receipts", "sales", "recency_score", "frequency_score", "money_score")


# -- summaries against receipts -----------------------------------------------

def purchase_day_audit(tx: DataFrame, summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Days on which only the receipts or only the daily summaries show a purchase by a member."""
    cards = _cards(members).withColumn("member_id", F.col("member_id").try_cast("bigint")).where("member_id is not null")
    receipts = (tx.where((F.col("quantity") > 0) & F.col("transaction_date").isNotNull() & F.col("card_number").isNotNull())
                .select("card_number", business_date("transaction_date").alias("business_day")).distinct()
                .join(cards, "card_number").select("member_id", "business_day", F.lit("receipts").alias("source")))
    told = (summaries.where(F.col("has_purchased") & F.col("summary_date").isNotNull())
            .select("member_id", business_date("summary_date").alias("business_day"), F.lit("summaries").alias("source"))
            .join(cards.select("member_id").distinct(), "member_id", "left_semi"))
    return (receipts.unionByName(told).groupBy("member_id", "business_day")
            .agg(F.min("source").alias("found_in"), F.max("source").alias("other"))
            .where("found_in = other").drop("other"))


# -- receipts to come ---------------------------------------------------------

def receipt_forecast(tx: DataFrame, until: dt.datetime, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected receipts per store and day after ``until``.

    A store's level is its daily mean over the last eight weeks. All stores together give the trend, a straight
    line through their daily totals of twelve weeks, and the share of each weekday: one store has too few
    receipts for either.
    """
    last = (until + dt.timedelta(hours=9)).date() - dt.timedelta(days=1)
    known = tx.where((F.col("transaction_date") < ts_literal(until)) & F.col("store_code").isNotNull())
    per_day = (known.select("store_code", "transaction_id", F.datediff(business_date("transaction_date"), F.lit(last)).alias("day")).distinct()
               .groupBy("store_code", "day").agg(F.count("transaction_id").alias("receipts")).checkpoint())

    recent = F.sum(F.when(F.col("day") > -LEVEL_DAYS, F.col("receipts")))
    levels = per_day.groupBy("store_code").agg((F.coalesce(recent, F.lit(0)) / LEVEL_DAYS).alias("level"))
    calendar = tx.sparkSession.range(1 - TREND_DAYS, days + 1).select(F.col("id").cast("int").alias("day"))
    totals = (calendar.where("day <= 0").join(per_day.groupBy("day").agg(F.sum("receipts").alias("total")), "day", "left")
              .na.fill(0, ["total"]))
    line = totals.agg(F.regr_slope("total", "day").alias("slope"), F.regr_intercept("total", "day").alias("today"), F.avg("total").alias("mean"))
    weekdays = totals.groupBy(F.pmod("day", F.lit(7)).alias("weekday")).agg(F.avg("total").alias("on_weekday"))
    middle = (1 - LEVEL_DAYS) / 2  # the day that a store's level stands for
    then, now = (F.col("today") + F.col("slope") * d for d in (F.col("day"), F.lit(middle)))
    growth = F.when(now > 0, F.greatest(then, F.lit(0.0)) / now).otherwise(1.0)
    ahead = (calendar.where("day > 0").join(weekdays, F.pmod("day", F.lit(7)) == F.col("weekday")).crossJoin(F.broadcast(line))  # one row
             .select(F.date_add(F.lit(last), F.col("day")).alias("date"),
                     (growth * F.when(F.col("mean") > 0, F.col("on_weekday") / F.col("mean")).otherwise(1.0)).alias("factor")))
    every = ahead.agg(F.collect_list(F.struct("date", "factor")).alias("ahead"))  # one row with ``days`` entries
    return levels.crossJoin(F.broadcast(every)).select("store_code", "level", F.inline("ahead")).select(
        "store_code", "date", (F.col("level") * F.col("factor")).alias("forecast"))


# -- offers -------------------------------------------------------------------

def product_offers(tx: DataFrame, members: DataFrame, until: dt.datetime, offers: int = OFFERS) -> DataFrame:
    """The products most cards buy among those that a member's card hasn't bought yet.

    A card that bought ``k`` products finds its offers among the ``offers + k`` most popular ones, so only
    these are joined to it, and no card meets the whole catalogue.
    """
    bought = (tx.where((F.col("transaction_date") < ts_literal(until)) & F.col("card_number").isNotNull() & F.col("jan_code").isNotNull())
              .select("card_number", "jan_code").distinct().checkpoint())
    buyers = bought.groupBy("jan_code").agg(F.count("*").alias("buyers")).withColumn("order", F.struct(-F.col("buyers"), "jan_code"))
    places = rows_below(buyers, "order").select(F.col("order.jan_code").alias("jan_code"), F.col("below").alias("place"))
    customers = bought.join(members.select("card_number").distinct(), "card_number", "left_semi")
    reach = customers.groupBy("card_number").agg((F.count("*") + offers - 1).alias("most"))
    within: Column = F.row_number().over(Window.partitionBy("card_number").orderBy("place"))
    return (reach.select("card_number", F.explode(F.sequence(F.lit(0).cast("bigint"), "most")).alias("place")).join(places, "place")
            .join(customers, ["card_number", "jan_code"], "left_anti")
            .withColumn("rank", within.cast("bigint")).where(F.col("rank") <= offers).select("card_number", "rank", "jan_code"))


# -- (spark, tables_dir) entry points -----------------------------------------

def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and money scores of all members who bought something."""
    tx = current_transactions(spark, tables_dir, ["card_number", "transaction_id", "transaction_date", "unit_price", "quantity"])
    return rfm_scores(tx, current_members(spark, tables_dir), SCORED_UNTIL)


def run_purchase_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase days that only receipts or only summaries know."""
    tx = current_transactions(spark, tables_dir, ["card_number", "transaction_date", "quantity"])
    summaries = current_summaries(spark, tables_dir, ["member_id", "summary_date", "has_purchased"])
    return purchase_day_audit(tx, summaries, current_members(spark, tables_dir))


def run_receipt_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per store for four weeks from 2026-01-20, learnt from the sales before."""
    return receipt_forecast(current_transactions(spark, tables_dir, ["store_code", "transaction_id", "transaction_date"]), LEARNT_UNTIL)


def run_product_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each member card, learnt from the sales before 2026-01-20."""
    tx = current_transactions(spark, tables_dir, ["card_number", "jan_code", "transaction_date"])
    return product_offers(tx, current_members(spark, tables_dir), LEARNT_UNTIL)


# ---------------------------------------------------------------------------
# DuckDB statements over the raw feed tables.
# ---------------------------------------------------------------------------
_TOKYO_DAY = "CAST(to_timestamp(epoch({}) + 32400) AT TIME ZONE 'UTC' AS DATE)"

RFM_SCORES_SQL = f"""
WITH cards AS (SELECT DISTINCT member_id, card_number FROM ({STAGE_MEMBERS_SQL}) m WHERE member_id IS NOT NULL AND card_number IS NOT NULL),
found AS (SELECT member_id, {_TOKYO_DAY.format("max(transaction_date)")} AS last_purchase, count(DISTINCT transaction_id) AS receipts,
                 CAST(coalesce(sum(unit_price * quantity), 0) AS BIGINT) AS sales
          FROM {CURRENT_TRANSACTIONS_SQL} t JOIN cards USING (card_number)
          WHERE transaction_date < TIMESTAMPTZ '2026-02-16 15:00:00+00' GROUP BY member_id)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY receipts) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY sales) - 1)) // count(*) OVER () AS money_score
FROM found"""

PURCHASE_DAY_AUDIT_SQL = f"""
WITH cards AS (SELECT DISTINCT TRY_CAST(member_id AS BIGINT) AS member_id, card_number FROM ({STAGE_MEMBERS_SQL}) m
               WHERE TRY_CAST(member_id AS BIGINT) IS NOT NULL AND card_number IS NOT NULL),
r AS (SELECT DISTINCT member_id, {_TOKYO_DAY.format("transaction_date")} AS business_day
      FROM {CURRENT_TRANSACTIONS_SQL} t JOIN cards USING (card_number) WHERE quantity > 0 AND transaction_date IS NOT NULL),
s AS (SELECT DISTINCT member_id, {_TOKYO_DAY.format("summary_date")} AS business_day FROM {CURRENT_SUMMARIES_SQL} d
      WHERE has_purchased AND summary_date IS NOT NULL AND member_id IN (SELECT member_id FROM cards))
(SELECT *, 'receipts' AS found_in FROM r EXCEPT SELECT *, 'receipts' FROM s)
UNION ALL (SELECT *, 'summaries' FROM s EXCEPT SELECT *, 'summaries' FROM r)"""
