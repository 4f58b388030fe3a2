"""The landed export lines as raw feed tables, and the bronze view of them.

A feed table holds one row per line of one landed gzip JSON-lines file as it
was read by a load: ``source_file``, ``line_no``, ``raw_data``, ``load_date``
(business date of the file) and ``loaded_at`` (when the load read it).

A *load attempt* is the set of rows sharing ``(source_file, loaded_at)``. An
attempt is valid when every non-blank line is exactly one JSON object; a load is
all-or-nothing, so one bad line rejects its whole attempt. *Bronze* is every
non-blank line of every valid attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.documents import is_blank, is_one_object

# Collection name -> feed table name, in load order.
FEED_TABLES = {
    "members": "member_feed",
    "transactions": "txn_feed",
    "daily_member_summary": "member_day_feed",
}
COLLECTIONS = tuple(FEED_TABLES)
ATTEMPT_KEY = ("source_file", "loaded_at")
FEED_COLUMNS = ("source_file", "line_no", "raw_data", "load_date", "loaded_at")


def read_feed(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    """The raw feed table of one collection, read from ``<tables_dir>/<feed>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{FEED_TABLES[collection]}.parquet")


def with_line_checks(feed: DataFrame) -> DataFrame:
    """Adds ``blank`` (empty or whitespace-only) and ``bad`` (non-blank, not one JSON object)."""
    blank = is_blank("raw_data")
    return feed.withColumns({"blank": blank, "bad": ~blank & ~is_one_object("raw_data")})


def attempt_summary(feed: DataFrame) -> DataFrame:
    """One row per load attempt: size, blanks, bad lines and validity.

    A map-side partial aggregate: every task reduces its lines to one row per
    attempt before the shuffle, so the exchange carries one row per attempt
    and task, however large or skewed the files are.
    """
    return (
        with_line_checks(feed)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min("load_date").alias("load_date"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if("bad").alias("bad_lines"),
            F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("valid", F.col("bad_lines") == 0)
    )


def _attempt_in(keys: list[tuple[str, int]]) -> Column:
    cond = F.lit(False)
    for source_file, loaded_micros in keys:
        cond = cond | ((F.col("source_file") == F.lit(source_file))
                       & (F.col("loaded_at") == F.timestamp_micros(F.lit(loaded_micros))))
    return cond


def invalid_attempt_keys(feed: DataFrame) -> list[tuple[str, int]]:
    """``(source_file, loaded_at as epoch micros)`` of every rejected attempt.

    The list is metadata (at most one entry per file read), so it is collected
    and pushed back into later scans as a literal predicate, which avoids a
    join or a shuffle of the lines themselves.
    """
    rows = (
        with_line_checks(feed)
        .where("bad")
        .select("source_file", F.unix_micros("loaded_at").alias("m"))
        .distinct()
        .collect()
    )
    return sorted((r["source_file"], r["m"]) for r in rows)


def bronze_lines(feed: DataFrame, rejected: list[tuple[str, int]] | None = None) -> DataFrame:
    """Every non-blank line of every valid attempt, with the feed's five columns."""
    if rejected is None:
        rejected = invalid_attempt_keys(feed)
    out = feed.where(~is_blank("raw_data"))
    if rejected:
        out = out.where(~_attempt_in(rejected))
    return out.select(*FEED_COLUMNS)


def read_bronze(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    """Bronze lines of one collection straight from its feed table."""
    return bronze_lines(read_feed(spark, tables_dir, collection))


def latest_valid_attempt(feed: DataFrame, rejected: list[tuple[str, int]] | None = None) -> DataFrame:
    """Lines of the newest valid attempt only: what a full load leaves in bronze."""
    bronze = bronze_lines(feed, rejected)
    last = bronze.agg(F.max(F.struct(F.unix_micros("loaded_at").alias("m"), F.col("source_file")))).first()[0]
    if last is None:
        return bronze.where(F.lit(False))
    return bronze.where((F.col("loaded_at") == F.timestamp_micros(F.lit(last["m"])))
                        & (F.col("source_file") == F.lit(last["source_file"])))
