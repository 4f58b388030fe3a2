"""Type 2 member history and comparisons between daily member dumps.

A *dump* is one valid full export of the member collection. Within a dump a
member's row is the one with the greatest ``updated_at`` (NULL last), then the
smallest line. Dumps are applied in load order:

* a member without history opens a version;
* a strictly newer ``updated_at`` closes the open version (``valid_to`` = the
  new ``updated_at``) and opens a new one;
* equal, older or NULL versions, and members missing from a dump, change
  nothing; missing members stay open.

Intervals are half-open, ``[valid_from, valid_to)``, so at a change instant
the newer version is the one in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.versions import batch_best
from cardledger.plans.quality import ts_literal
from cardledger.plans.staging import MEMBERS, stage
from cardledger.sources.feeds import bronze_lines, read_feed

HISTORY_EXTRA = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]
HISTORY_COLUMNS = MEMBERS.columns + HISTORY_EXTRA
# Instant used by the registered point-in-time query: midnight UTC on 2026-02-14.
DEFAULT_AS_OF = dt.datetime(2026, 2, 14, 0, 0, tzinfo=dt.timezone.utc)


def scd_id(member_id: Column, updated_at: Column) -> Column:
    """Digest of member id and version instant, unique per version."""
    return F.md5(F.concat_ws("|", member_id, F.unix_micros(updated_at).cast("string")))


def dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid member dump, one row per member per dump, with lineage."""
    typed = stage(bronze_lines(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    return member_per_dump(typed)


def member_per_dump(typed: DataFrame) -> DataFrame:
    """One row per (member, dump): greatest ``updated_at`` (NULL last), then smallest line."""
    keyed = typed.withColumn("_dump", F.struct(F.col("_loaded_at"), F.col("_source_file")))
    reduced = batch_best(keyed.withColumn("_k", F.struct("member_id", "_dump")), "_k", "updated_at",
                         MEMBERS.columns + ["_dump"])
    return reduced


def snapshot_history(per_dump: DataFrame) -> DataFrame:
    """The history that applying every dump in load order leaves, computed in one pass.

    A dump's row opens a version exactly when its ``updated_at`` is greater than
    every non-NULL ``updated_at`` the member had in earlier dumps, unless the
    member's first row had a NULL version (then nothing ever replaces it). The
    window runs over one row per member and dump, never over raw lines.
    """
    m = per_dump.where(F.col("member_id").isNotNull())
    w = Window.partitionBy("member_id").orderBy("_dump")
    first_u_null = F.first(F.col("updated_at").isNull()).over(w.rowsBetween(Window.unboundedPreceding,
                                                                            Window.unboundedFollowing))
    prev_max = F.max("updated_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    is_first = F.row_number().over(w) == 1
    opened = (
        m.withColumns({"_first_null": first_u_null, "_prev_max": prev_max, "_is_first": is_first})
        .where(F.col("_is_first") | (~F.col("_first_null") & F.col("updated_at").isNotNull()
                                     & (F.col("updated_at") > F.col("_prev_max"))))
    )
    return _with_intervals(opened)


def _with_intervals(opened: DataFrame) -> DataFrame:
    w = Window.partitionBy("member_id").orderBy(F.col("updated_at").asc_nulls_first())
    return opened.select(
        *MEMBERS.columns,
        scd_id(F.col("member_id"), F.col("updated_at")).alias("scd_id"),
        F.col("updated_at").alias("scd_updated_at"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )


def apply_dump(history: DataFrame, dump: DataFrame) -> DataFrame:
    """One snapshot run: the history after applying one dump (one row per member).

    Pairs the dump with each member's open version (left join on member id),
    closes versions a strictly newer ``updated_at`` supersedes, and opens new
    ones. Rerunning the same dump changes nothing.
    """
    open_rows = history.where(F.col("valid_to").isNull()).select(
        F.col("member_id").alias("_m"), F.col("updated_at").alias("_open_u"))
    d = dump.where(F.col("member_id").isNotNull())
    paired = d.join(open_rows, d.member_id == open_rows._m, "left")
    is_new = F.col("_m").isNull()
    is_newer = F.col("_open_u").isNotNull() & F.col("updated_at").isNotNull() & (F.col("updated_at") > F.col("_open_u"))
    changes = paired.where(is_new | is_newer)
    new_versions = changes.select(
        *MEMBERS.columns,
        scd_id(F.col("member_id"), F.col("updated_at")).alias("scd_id"),
        F.col("updated_at").alias("scd_updated_at"),
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    closing = changes.where(~is_new).select(F.col("member_id").alias("_c"), F.col("updated_at").alias("_close_at"))
    kept = (
        history.join(closing, (history.member_id == closing._c) & history.valid_to.isNull(), "left")
        .withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("_close_at")))
        .select(*HISTORY_COLUMNS)
    )
    return kept.unionByName(new_versions)


def history_of(history: DataFrame, member_id: str) -> DataFrame:
    """All stored versions of one member, oldest first."""
    return (
        history.where(F.col("member_id") == F.lit(member_id))
        .select("member_id", "member_rank", "total_points", "valid_from", "valid_to")
        .orderBy(F.col("valid_from").asc_nulls_first())
    )


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every member ever seen."""
    return history.where(F.col("valid_to").isNull()).select(
        "member_id", "member_rank", "total_points", "updated_at", "load_date")


def members_as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Members as they stood at instant ``t`` (half-open intervals)."""
    at = ts_literal(t)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))).select(
        "member_id", "member_rank", "total_points", "updated_at")


def member_dump_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members added, removed or changed between consecutive valid dumps.

    Each member's rows in a dump are reduced to the sorted set of its distinct
    rows (all columns but ``load_date``); consecutive dumps are then joined on
    (member, dump number) with a full outer join.
    """
    typed = stage(bronze_lines(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    payload = [c for c in MEMBERS.columns if c != "load_date"]
    dumps = typed.select("_loaded_at", "_source_file", "load_date").distinct()
    order = Window.orderBy(F.unix_micros("_loaded_at"), "_source_file")
    numbered = dumps.withColumn("_n", F.row_number().over(order))  # one row per dump: tiny
    sets = (
        typed.join(F.broadcast(numbered), ["_loaded_at", "_source_file", "load_date"])
        .groupBy("member_id", "_n", "load_date")
        .agg(F.array_sort(F.collect_set(F.struct(*payload))).alias("rows"))
    )
    cur = sets.alias("cur")
    prev = sets.select("member_id", (F.col("_n") + 1).alias("_n"), F.col("rows").alias("prev_rows")).alias("prev")
    later = numbered.select(F.col("_n"), F.col("load_date").alias("later_date")).where(F.col("_n") > 1)
    joined = (
        cur.join(prev, ["member_id", "_n"], "full_outer")
        .join(F.broadcast(later), "_n", "inner")
    )
    change = (F.when(F.col("prev_rows").isNull(), F.lit("added"))
              .when(F.col("rows").isNull(), F.lit("removed"))
              .when(~F.col("rows").eqNullSafe(F.col("prev_rows")), F.lit("changed")))
    return (
        joined.withColumn("change", change).where(F.col("change").isNotNull())
        .select(F.col("later_date").alias("load_date"), "member_id", "change")
    )


def rank_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank moves between the earliest and the latest valid dump (pairs of distinct ranks)."""
    typed = stage(bronze_lines(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    bounds = typed.agg(F.min(F.struct(F.unix_micros("_loaded_at").alias("m"), F.col("_source_file").alias("f"))).alias("lo"),
                       F.max(F.struct(F.unix_micros("_loaded_at").alias("m"), F.col("_source_file").alias("f"))).alias("hi"))
    tagged = typed.crossJoin(F.broadcast(bounds)).withColumn(
        "_d", F.struct(F.unix_micros("_loaded_at").alias("m"), F.col("_source_file").alias("f")))
    first = tagged.where(F.col("_d") == F.col("lo")).select("member_id", F.col("member_rank").alias("rank_from")).distinct()
    last = tagged.where(F.col("_d") == F.col("hi")).select("member_id", F.col("member_rank").alias("rank_to")).distinct()
    return first.join(last, "member_id").groupBy("rank_from", "rank_to").agg(F.count(F.lit(1)).alias("members"))


def run_member_history_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full member history rebuilt from every dump in one pass."""
    return snapshot_history(dump_rows(spark, tables_dir))


def member_with_most_versions(history: DataFrame) -> str | None:
    """The member id with the most versions (smallest id among ties): a useful default to inspect."""
    row = (history.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("member_id")).select("member_id").first())
    return None if row is None else row[0]


def run_member_history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the member with the longest history."""
    history = run_member_history_batch(spark, tables_dir).checkpoint()
    return history_of(history, member_with_most_versions(history) or "")


def run_current_member_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open version of every member ever seen."""
    return current_versions(run_member_history_batch(spark, tables_dir))


def run_members_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members as they stood at midnight UTC on 2026-02-14."""
    return members_as_of(run_member_history_batch(spark, tables_dir), DEFAULT_AS_OF)


def run_member_dump_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and changed members between consecutive dumps."""
    return member_dump_diff(spark, tables_dir)


def run_rank_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rank moves between the first and the latest dump."""
    return rank_migration_matrix(spark, tables_dir)
