"""Learning the operator's member activity flag from purchase history.

Features are per-member aggregates built with grouped aggregations over the
three feeds (recency of the last visit, purchase and return days in recent
windows, receipt lines, points, tenure); the label is ``is_active`` of the
latest dump. A logistic regression from Spark MLlib is fitted on members whose
numeric id is not divisible by 5 and scores the held-out fifth, so training
and scoring run as distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.periods import business_date
from cardledger.operators.versions import batch_best
from cardledger.plans.silver import current_summaries, current_transactions
from cardledger.plans.staging import MEMBERS, stage
from cardledger.sources.feeds import latest_valid_attempt, read_feed

# Members whose numeric id is divisible by this are held out of training.
HOLDOUT_MODULUS = 5
FEATURES = [
    "days_since_visit", "visit_missing", "days_since_purchase", "purchase_missing",
    "purchase_days_30", "purchase_days_90", "visit_days_90", "lines_90", "total_points_log",
    "tenure_days",
]


def member_labels(members_typed: DataFrame) -> DataFrame:
    """One labelled row per member: greatest ``updated_at``, then smallest line; NULL labels dropped."""
    one = batch_best(members_typed, "member_id", "updated_at", MEMBERS.columns)
    return one.where(F.col("member_id").isNotNull() & F.col("is_active").isNotNull())


def member_features(members: DataFrame, summaries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per-member features; ``is_active`` is never used as an input.

    The anchor date is the dump's business date, so the features do not
    depend on when the job runs.
    """
    ref = members.agg(F.max("load_date").alias("ref"))
    s = (
        summaries.where(F.col("member_id").isNotNull())
        .crossJoin(F.broadcast(ref))
        .withColumn("age", F.datediff(F.col("ref"), business_date(F.col("summary_date"))))
        .groupBy(F.col("member_id").cast("string").alias("member_id"))
        .agg(
            F.max(F.when(F.col("has_purchased"), F.col("summary_date"))).alias("last_purchase"),
            F.count_if(F.col("has_purchased") & (F.col("age") <= 30)).alias("purchase_days_30"),
            F.count_if(F.col("has_purchased") & (F.col("age") <= 90)).alias("purchase_days_90"),
            F.count_if((F.col("visit_count") > 0) & (F.col("age") <= 90)).alias("visit_days_90"),
        )
    )
    cards = members.select("member_id", "card_number").where(F.col("card_number").isNotNull()).distinct()
    t = (
        transactions.where(F.col("card_number").isNotNull())
        .crossJoin(F.broadcast(ref))
        .where(F.datediff(F.col("ref"), business_date(F.col("transaction_date"))) <= 90)
        .groupBy("card_number").agg(F.count(F.lit(1)).alias("lines"))
        .join(cards, "card_number")
        .groupBy("member_id").agg(F.sum("lines").alias("lines_90"))
    )
    base = members.crossJoin(F.broadcast(ref))

    def days(c):
        return F.datediff(F.col("ref"), business_date(c))

    return (
        base.join(s, "member_id", "left").join(t, "member_id", "left")
        .select(
            "member_id",
            F.coalesce(days(F.col("last_visit_at")), F.lit(3650)).cast("double").alias("days_since_visit"),
            F.col("last_visit_at").isNull().cast("double").alias("visit_missing"),
            F.coalesce(days(F.col("last_purchase")), F.lit(3650)).cast("double").alias("days_since_purchase"),
            F.col("last_purchase").isNull().cast("double").alias("purchase_missing"),
            F.coalesce(F.col("purchase_days_30"), F.lit(0)).cast("double").alias("purchase_days_30"),
            F.coalesce(F.col("purchase_days_90"), F.lit(0)).cast("double").alias("purchase_days_90"),
            F.coalesce(F.col("visit_days_90"), F.lit(0)).cast("double").alias("visit_days_90"),
            F.coalesce(F.col("lines_90"), F.lit(0)).cast("double").alias("lines_90"),
            F.log1p(F.greatest(F.coalesce(F.col("total_points"), F.lit(0)), F.lit(0))).alias("total_points_log"),
            F.coalesce(days(F.col("registered_at")), F.lit(0)).cast("double").alias("tenure_days"),
        )
    )


def is_held_out(member_id_col: str = "member_id"):
    """True for members whose id, read as an integer, is divisible by the hold-out modulus."""
    n = F.col(member_id_col).try_cast("bigint")
    return n.isNotNull() & (F.pmod(n, F.lit(HOLDOUT_MODULUS)) == 0)


def fit_and_score(labelled: DataFrame) -> DataFrame:
    """Fit on training members, return ``member_id, score`` for held-out members."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw_features").transform(labelled)
    train = assembled.where(~F.col("held_out"))
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(
        scaler.transform(train))
    scored = model.transform(scaler.transform(assembled.where(F.col("held_out"))))
    return scored.select("member_id", vector_to_array("probability")[1].alias("score"))


def run_member_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity scores of held-out members from a model trained on the others."""
    typed = stage(latest_valid_attempt(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    labels = member_labels(typed)
    summaries = current_summaries(spark, tables_dir, ["member_id", "summary_date", "has_purchased", "visit_count"])
    features = member_features(labels, summaries, current_transactions(spark, tables_dir, ["card_number", "transaction_date"]))
    labelled = (
        features.join(labels.select("member_id", F.col("is_active").cast("double").alias("label")), "member_id")
        .withColumn("held_out", is_held_out())
    ).checkpoint()
    return fit_and_score(labelled)
