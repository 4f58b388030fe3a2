"""Choosing one current row per key out of many loaded versions.

Two semantics exist side by side, and they differ on late and stale resends:

* **newer wins** (the native merge): loads are applied in load order and a
  stored row is replaced only by a strictly newer, non-NULL ``updated_at``.
* **latest load wins** (the model-path incremental table): the row from the
  latest load replaces the stored one whatever its version.

Both are written as a single grouped aggregate of ``min(struct(sort keys...,
row))`` rather than a window over all rows of a key. Spark plans it as a
partial aggregate before the shuffle, so each task sends at most one row per
key: a key holding a large share of all rows (a resent document, a hot card)
is reduced on the map side instead of landing whole in one task.

Rows need the lineage columns ``_loaded_at``, ``_source_file`` and ``_line_no``
(see :func:`cardledger.plans.staging.stage` with ``keep_lineage=True``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def newer_candidates(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """The two rows per key that a sequence of guarded upserts may leave: ``fresh`` and ``best``.

    Loads apply one by one in ``loaded_at`` order. Each first keeps one row per key (greatest
    ``version``, NULL last, then smallest line), and a stored row is replaced only when both
    versions are non-NULL and the new one is strictly greater.

    * ``fresh`` is what a key ends with that was not stored before: the first load's row if its
      version is NULL (nothing can replace it), else ``best``.
    * ``best`` is the only row that can replace a stored one: greatest non-NULL version, then
      earliest load, then smallest line. It is NULL if every version is.

    Rows with a NULL key never match anything, so each one is kept as ``fresh``.
    """
    u_null = F.col(version).isNull()
    neg_u = -_micros(version)
    loaded = _micros("_loaded_at")
    row = F.struct(*[F.col(c) for c in columns])
    best = F.min(F.struct(u_null.alias("u_null"), neg_u.alias("neg_u"), loaded.alias("loaded"),
                          F.col("_source_file").alias("file"), F.col("_line_no").alias("line"),
                          row.alias("row")))
    first = F.min(F.struct(loaded.alias("loaded"), F.col("_source_file").alias("file"),
                           u_null.alias("u_null"), neg_u.alias("neg_u"), F.col("_line_no").alias("line"),
                           F.when(u_null, row).alias("row")))  # only a NULL version is read from here
    keyed = (
        rows.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(best.alias("b"), first.alias("f"))
        .select("_key", F.when(F.col("f.u_null"), F.col("f.row")).otherwise(F.col("b.row")).alias("fresh"),
                F.when(~F.col("b.u_null"), F.col("b.row")).alias("best"))
    )
    none = rows.where(F.col(key).isNull()).select(F.col(key).alias("_key"), row.alias("fresh"),
                                                  F.when(F.lit(False), row).alias("best"))
    return keyed.unionByName(none)


def newer_wins(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """The row that guarded upserts of all loads into an empty table leave per key, in one pass."""
    return newer_candidates(rows, key, version, columns).select("fresh.*")


def latest_load_wins(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per key: greatest ``loaded_at``, then greatest version (NULL last), then smallest line.

    An older document loaded later beats a newer one loaded earlier. NULL keys
    form one group, so they collapse to one row.
    """
    order = F.struct(
        (-_micros("_loaded_at")).alias("neg_loaded"),
        F.col(version).isNull().alias("u_null"),
        (-_micros(version)).alias("neg_u"),
        F.col("_line_no").alias("line"),
        F.col("_source_file").alias("file"),
        F.struct(*[F.col(c) for c in columns]).alias("row"),
    )
    return rows.groupBy(key).agg(F.min(order).alias("o")).select("o.row.*")


def batch_best(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """Within one load: greatest version (NULL last), then smallest line, per key.

    NULL keys are each kept. The lineage columns are carried through.
    """
    keep = list(columns) + ["_source_file", "_line_no", "_loaded_at"]
    order = F.struct(
        F.col(version).isNull().alias("u_null"),
        (-_micros(version)).alias("neg_u"),
        F.col("_loaded_at").alias("loaded"),
        F.col("_source_file").alias("file"),
        F.col("_line_no").alias("line"),
        F.struct(*[F.col(c) for c in keep]).alias("row"),
    )
    keyed = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("o")).select("o.row.*")
    return keyed.unionByName(rows.where(F.col(key).isNull()).select(*keep))
