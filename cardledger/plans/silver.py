"""Current (silver) tables computed from all of bronze in one batch.

These are the full-refresh forms of the two upsert paths. The streaming merges
in :mod:`cardledger.streaming.merge` maintain the newer-wins tables
incrementally and must end equal to :func:`current_transactions` and
:func:`current_summaries`; the incremental model-path job must end equal to
:func:`model_transactions` and :func:`model_summaries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators.versions import latest_load_wins, newer_wins
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, TRANSACTIONS, Collection, staged
from cardledger.session import new_work_dir, stored


def _payload(spec: Collection, columns: list[str] | None) -> list[str]:
    if columns is None:
        return spec.columns
    keep = set(columns) | {spec.key, spec.version}
    return [c for c in spec.columns if c in keep]


def _newer(spark: SparkSession, tables_dir: str, spec: Collection, columns: list[str] | None = None) -> DataFrame:
    rows = staged(spark, tables_dir, spec.name, keep_lineage=True)
    return newer_wins(rows, spec.key, spec.version, _payload(spec, columns))


def _latest(spark: SparkSession, tables_dir: str, spec: Collection, columns: list[str] | None = None) -> DataFrame:
    rows = staged(spark, tables_dir, spec.name, keep_lineage=True)
    return latest_load_wins(rows, spec.key, spec.version, _payload(spec, columns))


def current_transactions(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Receipt lines after every valid load was merged, a strictly newer version winning.

    ``columns`` narrows the carried row to what the caller reads (plus key and
    version): Catalyst cannot prune fields inside the aggregated row struct,
    so a mart that needs four columns should not shuffle twenty-nine.
    """
    return _newer(spark, tables_dir, TRANSACTIONS, columns)


def current_summaries(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Member-day summaries after every valid load was merged, a strictly newer version winning."""
    return _newer(spark, tables_dir, DAILY_MEMBER_SUMMARY, columns)


def model_transactions(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Receipt lines as the model path keeps them: the latest load wins."""
    return _latest(spark, tables_dir, TRANSACTIONS, columns)


def model_summaries(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Member-day summaries as the model path keeps them: the latest load wins."""
    return _latest(spark, tables_dir, DAILY_MEMBER_SUMMARY, columns)


def run_full_refresh_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-path transactions rebuilt from all of bronze at once, stored and read back."""
    return stored(model_transactions(spark, tables_dir), new_work_dir(spark, "model-transactions"))


# ---------------------------------------------------------------------------
# DuckDB statements of the two current tables, over the raw feed tables.
# ---------------------------------------------------------------------------

def _newer_wins_sql(typed: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""(
WITH t AS (SELECT * FROM {typed} x),
f AS (SELECT {key} AS k, min(loaded_at) AS first_loaded FROM t WHERE {key} IS NOT NULL GROUP BY 1),
s AS (SELECT t.{key} AS k, bool_and(t.updated_at IS NULL) AS stuck
      FROM t JOIN f ON t.{key} = f.k AND t.loaded_at = f.first_loaded GROUP BY 1),
r AS (SELECT t.*, row_number() OVER (PARTITION BY t.{key} ORDER BY
        CASE WHEN s.stuck THEN t.loaded_at = f.first_loaded ELSE t.updated_at IS NOT NULL END DESC,
        CASE WHEN s.stuck THEN NULL ELSE t.updated_at END DESC NULLS LAST,
        t.loaded_at, t._source_file, t._line_no) AS rn
      FROM t JOIN f ON t.{key} = f.k JOIN s ON t.{key} = s.k)
SELECT {cols} FROM r WHERE rn = 1
UNION ALL
SELECT {cols} FROM t WHERE {key} IS NULL)"""


def _latest_wins_sql(typed: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""(
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
      ORDER BY loaded_at DESC, updated_at DESC NULLS LAST, _line_no, _source_file) AS rn
  FROM {typed} x) y WHERE rn = 1)"""


def _sql():
    from cardledger.plans.staging import TYPED_SUMMARIES_SQL, TYPED_TRANSACTIONS_SQL
    return (
        _newer_wins_sql(TYPED_TRANSACTIONS_SQL, "_id_str", TRANSACTIONS.columns),
        _newer_wins_sql(TYPED_SUMMARIES_SQL, "_id", DAILY_MEMBER_SUMMARY.columns),
        _latest_wins_sql(TYPED_TRANSACTIONS_SQL, "_id_str", TRANSACTIONS.columns),
        _latest_wins_sql(TYPED_SUMMARIES_SQL, "_id", DAILY_MEMBER_SUMMARY.columns),
    )


# Current tables as subqueries: newer wins (native) and latest load wins (model).
(CURRENT_TRANSACTIONS_SQL, CURRENT_SUMMARIES_SQL,
 MODEL_TRANSACTIONS_SQL, MODEL_SUMMARIES_SQL) = _sql()
FULL_REFRESH_TRANSACTIONS_SQL = f"SELECT * FROM {MODEL_TRANSACTIONS_SQL} m"
MERGE_TRANSACTIONS_SQL = f"SELECT * FROM {CURRENT_TRANSACTIONS_SQL} c"
MERGE_SUMMARIES_SQL = f"SELECT * FROM {CURRENT_SUMMARIES_SQL} c"
INCREMENTAL_TRANSACTIONS_SQL = FULL_REFRESH_TRANSACTIONS_SQL
INCREMENTAL_SUMMARIES_SQL = f"SELECT * FROM {MODEL_SUMMARIES_SQL} m"
