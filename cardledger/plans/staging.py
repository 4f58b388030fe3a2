"""Typed staging tables: documents projected into fixed, flat schemas.

One row per bronze line; nothing is filtered or deduplicated here. Each column
reads the JSON key of the same name unless the field list says otherwise, with
the strict conversions of :mod:`cardledger.functions.documents`. ``ym`` and
``ymd`` are the Tokyo calendar date of one timestamp field of the document:
``registered_at`` for members, ``transaction_date`` for receipt lines and
``created_at`` (not ``summary_date``) for daily summaries, so a summary written
after midnight in Tokyo counts in the next day's month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.documents import ISO_INSTANT_PATTERN, binary_id, document_instant, extended_date, field, integer, number_long
from cardledger.functions.periods import BUSINESS_UTC_OFFSET_HOURS, period_keys
from cardledger.session import new_work_dir, stored
from cardledger.sources.feeds import bronze_lines, latest_valid_attempt, read_feed


@dataclass(frozen=True)
class Field:
    """One output column: its name, how it is read, and the JSON key it comes from."""

    name: str
    kind: str  # string | long | bool | double | date | binary_id | number_long
    key: str | None = None

    def column(self, doc: Column) -> Column:
        key = self.key or self.name
        if self.kind == "string":
            c = field(doc, key, "string")
        elif self.kind == "long":
            c = integer(doc, key)
        elif self.kind == "bool":
            c = field(doc, key, "boolean")
        elif self.kind == "double":
            c = field(doc, key, "double")
        elif self.kind == "date":
            c = extended_date(doc, key)
        elif self.kind == "binary_id":
            c = binary_id(doc, key)
        elif self.kind == "number_long":
            c = number_long(doc, key)
        else:
            raise ValueError(f"unknown field kind {self.kind!r}")
        return c.alias(self.name)


@dataclass(frozen=True)
class Collection:
    """How one collection is typed: its fields, key, version and period field."""

    name: str
    fields: tuple[Field, ...]
    key: str
    version: str
    period_field: str
    keeps_loaded_at: bool

    @property
    def columns(self) -> list[str]:
        cols = [f.name for f in self.fields] + ["ym", "ymd", "load_date"]
        return cols + (["loaded_at"] if self.keeps_loaded_at else [])


MEMBERS = Collection(
    name="members",
    fields=(
        Field("member_id", "string", "_id"),
        Field("email", "string"),
        Field("member_name", "string"),
        Field("gender", "string"),
        Field("birth_year", "long"),
        Field("zip_code", "string"),
        Field("home_store_id", "long"),
        Field("card_number", "string"),
        Field("is_active", "bool"),
        Field("member_rank", "string"),
        Field("total_points", "long"),
        Field("registered_at", "date"),
        Field("last_visit_at", "date"),
        Field("updated_at", "date"),
    ),
    key="member_id",
    version="updated_at",
    period_field="registered_at",
    keeps_loaded_at=False,
)

TRANSACTIONS = Collection(
    name="transactions",
    fields=(
        Field("_id_str", "binary_id", "_id"),
        Field("transaction_id", "long"),
        Field("item_index", "long"),
        Field("card_number", "string"),
        Field("store_code", "long"),
        Field("register_no", "string"),
        Field("department_code", "long"),
        Field("category_code", "long"),
        Field("subcategory_code", "long"),
        Field("transaction_date", "date"),
        Field("transaction_time", "string"),
        Field("jan_code", "number_long"),
        Field("product_name", "string"),
        Field("unit_price", "long"),
        Field("original_price", "long"),
        Field("quantity", "long"),
        Field("weight", "double"),
        Field("discount_amount", "long"),
        Field("points_earned", "long"),
        Field("tax_category", "long"),
        Field("tax_rate", "long"),
        Field("amount_exclude_tax", "long"),
        Field("amount_include_tax", "long"),
        Field("created_at", "date"),
        Field("updated_at", "date"),
    ),
    key="_id_str",
    version="updated_at",
    period_field="transaction_date",
    keeps_loaded_at=True,
)

DAILY_MEMBER_SUMMARY = Collection(
    name="daily_member_summary",
    fields=(
        Field("_id", "string"),
        Field("member_id", "long"),
        Field("summary_date", "date"),
        Field("visit_count", "long"),
        Field("purchase_amount", "long"),
        Field("item_count", "long"),
        Field("points_earned", "long"),
        Field("has_purchased", "bool"),
        Field("has_returned", "bool"),
        Field("created_at", "date"),
        Field("updated_at", "date"),
    ),
    key="_id",
    version="updated_at",
    period_field="created_at",
    keeps_loaded_at=True,
)

SPECS = {c.name: c for c in (MEMBERS, TRANSACTIONS, DAILY_MEMBER_SUMMARY)}
# Line identity carried next to the typed columns for ordering and lineage.
LINEAGE = ("source_file", "line_no", "loaded_at")


def stage(bronze: DataFrame, spec: Collection, keep_lineage: bool = False) -> DataFrame:
    """Project bronze lines of one collection into its typed columns.

    ``keep_lineage`` also keeps ``source_file``, ``line_no`` and ``loaded_at``
    (under ``_source_file``/``_line_no``/``_loaded_at``) for tie-breaking and
    row-level reports.
    """
    doc = F.parse_json("raw_data")
    typed = bronze.select(
        *[f.column(doc) for f in spec.fields],
        F.col("load_date"),
        F.col("loaded_at"),
        *([F.col("source_file").alias("_source_file"), F.col("line_no").alias("_line_no"),
           F.col("loaded_at").alias("_loaded_at")] if keep_lineage else []),
    )
    typed = typed.withColumns(period_keys(spec.period_field))
    extra = ["_source_file", "_line_no", "_loaded_at"] if keep_lineage else []
    return typed.select(*spec.columns, *extra)


# How each kind of field reads as SQL; ``{at}`` is the path of its key and ``{date}`` that of its ``$date``.
_SQL_OF_KIND = {
    "string": "variant_get(doc, '{at}', 'string')",
    "long": "cast(variant_get(doc, '{at}', 'decimal(38,0)') as bigint)",
    "bool": "variant_get(doc, '{at}', 'boolean')",
    "double": "variant_get(doc, '{at}', 'double')",
    "binary_id": "variant_get(doc, '{at}.$binary.base64', 'string')",
    "number_long": "variant_get(doc, '{at}.$numberLong', 'bigint')",
    "date": """CASE WHEN schema_of_variant({date}) = 'STRING'
        THEN to_timestamp(regexp_replace(variant_get({date}, '$', 'string'), '(?<!Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', 'Z'), "{iso}")
        ELSE timestamp_millis(cast(coalesce(try_variant_get({date}, '$.$numberLong', 'decimal(38,0)'),
                                            variant_get({date}, '$', 'decimal(38,0)')) as bigint)) END""",
}


def staging_sql(spec: Collection, bronze: str) -> str:
    """:func:`stage` as a SQL query over ``bronze``, a table or subquery, for use in a view.

    Spark reads the files behind a view defined by a query anew each time, but those behind a view
    defined by a DataFrame only once.
    """
    def read(f: Field) -> str:
        at = f"$.{f.key or f.name}"
        return _SQL_OF_KIND[f.kind].format(at=at, date=f"try_variant_get(doc, '{at}.$date', 'variant')", iso=ISO_INSTANT_PATTERN)

    fields = ",\n    ".join(f"{read(f)} AS `{f.name}`" for f in spec.fields)
    day = (f"date_from_unix_date(cast(floor((unix_micros({spec.period_field}) + {BUSINESS_UTC_OFFSET_HOURS} * 3600000000)"
           " / 86400000000D) as int))")
    return f"""SELECT {", ".join(f"`{c}`" for c in spec.columns)}
FROM (SELECT *, date_format({day}, 'yyyyMM') AS ym, date_format({day}, 'yyyyMMdd') AS ymd
  FROM (SELECT {fields}, load_date, loaded_at
    FROM (SELECT parse_json(raw_data) AS doc, load_date, loaded_at FROM {bronze})))"""


def stage_by_rule(bronze: DataFrame, spec: Collection) -> DataFrame:
    """:func:`stage` with lineage, every date and period key coming from ``document_instant``."""
    doc = F.parse_json("raw_data")
    typed = [document_instant("raw_data", f.key or f.name).alias(f.name) if f.kind == "date" else f.column(doc)
             for f in spec.fields]
    keys = period_keys(document_instant("raw_data", spec.period_field))
    return bronze.select(*typed, *[c.alias(name) for name, c in keys.items()], "load_date", "loaded_at",
                         *[F.col(c).alias(f"_{c}") for c in LINEAGE])


def stage_members(bronze_members: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed members (17 columns) from the lines of a member dump."""
    return stage(bronze_members, MEMBERS, keep_lineage)


def stage_transactions(bronze_transactions: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed receipt lines (29 columns)."""
    return stage(bronze_transactions, TRANSACTIONS, keep_lineage)


def stage_daily_member_summary(bronze_summaries: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed member-day summaries (15 columns), months from ``created_at``."""
    return stage(bronze_summaries, DAILY_MEMBER_SUMMARY, keep_lineage)


def staged(spark: SparkSession, tables_dir: str, collection: str, keep_lineage: bool = False) -> DataFrame:
    """Typed rows of every bronze line of an append-loaded collection."""
    feed = read_feed(spark, tables_dir, collection)
    return stage(bronze_lines(feed), SPECS[collection], keep_lineage)


def current_members(spark: SparkSession, tables_dir: str, keep_lineage: bool = False) -> DataFrame:
    """Typed members of the latest valid full dump (what bronze members holds)."""
    feed = read_feed(spark, tables_dir, "members")
    return stage_members(latest_valid_attempt(feed), keep_lineage)


def run_stage_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members staging table: the latest valid dump, typed, duplicates kept; stored and read back."""
    return stored(current_members(spark, tables_dir), new_work_dir(spark, "silver-members"))


def run_stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions staging: every bronze receipt line, typed, before any merge."""
    return staged(spark, tables_dir, "transactions")


def run_stage_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-summary staging: every bronze member-day line, typed."""
    return staged(spark, tables_dir, "daily_member_summary")


# ---------------------------------------------------------------------------
# The same typing written as DuckDB SQL over the raw feed tables. Tests run
# it next to the Spark plans as an independent statement of the results.
# ---------------------------------------------------------------------------

def _duck_field(f: Field) -> str:
    k = f.key or f.name
    j = f"'$.\"{k}\"'"
    s = f"json_extract_string(raw_data, {j})"
    if f.kind == "string":
        e = s
    elif f.kind == "long":
        e = f"CAST(round(CAST({s} AS DOUBLE)) AS BIGINT)"
    elif f.kind == "bool":
        e = f"CAST({s} AS BOOLEAN)"
    elif f.kind == "double":
        e = f"CAST({s} AS DOUBLE)"
    elif f.kind == "date":
        d = f"'$.\"{k}\".\"$date\"'"
        n = f"'$.\"{k}\".\"$date\".\"$numberLong\"'"
        e = (f"CASE json_type(raw_data, {d}) "
             f"WHEN 'VARCHAR' THEN CAST(json_extract_string(raw_data, {d}) AS TIMESTAMPTZ) "
             f"WHEN 'OBJECT' THEN make_timestamptz(CAST(json_extract_string(raw_data, {n}) AS BIGINT) * 1000) "
             f"WHEN 'UBIGINT' THEN make_timestamptz(CAST(json_extract_string(raw_data, {d}) AS BIGINT) * 1000) "
             f"WHEN 'BIGINT' THEN make_timestamptz(CAST(json_extract_string(raw_data, {d}) AS BIGINT) * 1000) END")
    elif f.kind == "binary_id":
        e = f"json_extract_string(raw_data, '$.\"{k}\".\"$binary\".\"base64\"')"
    else:
        e = f"CAST(json_extract_string(raw_data, '$.\"{k}\".\"$numberLong\"') AS BIGINT)"
    return f"{e} AS {f.name}"


def _duck_bronze(feed: str) -> str:
    return f"""(
  SELECT l.source_file, l.line_no, l.raw_data, l.load_date, l.loaded_at FROM {feed} l
  WHERE NOT regexp_matches(l.raw_data, '^\\s*$')
    AND NOT EXISTS (
      SELECT 1 FROM {feed} b
      WHERE b.source_file = l.source_file AND b.loaded_at = l.loaded_at
        AND NOT regexp_matches(b.raw_data, '^\\s*$')
        AND NOT (CASE WHEN json_valid(b.raw_data) THEN json_type(b.raw_data) = 'OBJECT' ELSE false END)))"""


def _duck_typed(spec: Collection, feed: str, lineage: bool = True) -> str:
    cols = ",\n    ".join(_duck_field(f) for f in spec.fields)
    p = spec.period_field
    return f"""(
  SELECT {cols},
    strftime(timezone('UTC', {p}) + INTERVAL 9 HOUR, '%Y%m') AS ym,
    strftime(timezone('UTC', {p}) + INTERVAL 9 HOUR, '%Y%m%d') AS ymd,
    load_date, loaded_at{', source_file AS _source_file, line_no AS _line_no' if lineage else ''}
  FROM (SELECT *, {', '.join(_duck_field(f).rsplit(' AS ', 1)[0] + ' AS ' + f.name
                            for f in spec.fields if f.name == p)} FROM {_duck_bronze(feed)}) src0
)"""


# Typed rows of every bronze line, with ``_source_file`` and ``_line_no``.
TYPED_TRANSACTIONS_SQL = _duck_typed(TRANSACTIONS, "txn_feed")
TYPED_SUMMARIES_SQL = _duck_typed(DAILY_MEMBER_SUMMARY, "member_day_feed")
TYPED_MEMBER_LINES_SQL = _duck_typed(MEMBERS, "member_feed")
# Typed members of the newest valid member dump.
STAGE_MEMBERS_SQL = f"""
SELECT {', '.join(MEMBERS.columns)} FROM {TYPED_MEMBER_LINES_SQL} t
WHERE t.loaded_at = (SELECT max(loaded_at) FROM {_duck_bronze('member_feed')} x)
"""
STAGE_TRANSACTIONS_SQL = f"SELECT {', '.join(TRANSACTIONS.columns)} FROM {TYPED_TRANSACTIONS_SQL} t"
STAGE_SUMMARIES_SQL = f"SELECT {', '.join(DAILY_MEMBER_SUMMARY.columns)} FROM {TYPED_SUMMARIES_SQL} t"
