"""The model-path build: staging, data tests, member snapshot and marts, in dependency order.

Order follows the model graph: staging models, then their tests; the member
snapshot; then each mart, but only when no error-level test failed on a model
it depends on; then the mart's own tests. Warnings never stop anything. Models
that don't depend on each other are built at the same time.
The build returns one report row per node it ran or skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.jobs.daily import PipelineState, silver_schema
from cardledger.jobs.ingest import define_staging_view, replace_table
from cardledger.operators.upsert import LATEST_WINS, merge_into, read_partitioned
from cardledger.operators.versions import latest_load_wins
from cardledger.plans.history import HISTORY_COLUMNS, apply_dump, member_per_dump
from cardledger.plans.marts import member_purchase_summary, monthly_active_members, monthly_sales_summary
from cardledger.plans.quality import DEFAULT_AS_OF, declared_tests, row_counts, run_tests
from cardledger.plans.staging import DAILY_MEMBER_SUMMARY, MEMBERS, TRANSACTIONS, stage, stage_members
from cardledger.session import matching_paths, new_work_dir
from cardledger.sources.feeds import bronze_lines, invalid_attempt_keys, latest_valid_attempt, read_feed
from cardledger.streaming.merge import BRONZE_SCHEMA

BUILD_THREADS = 4
MART_PARENTS = {
    "monthly_active_members": ("daily_member_summary",),
    "monthly_sales_summary": ("transactions",),
    "member_purchase_summary": ("daily_member_summary", "members"),
}
MARTS = {
    "monthly_active_members": lambda t: monthly_active_members(t["daily_member_summary"]),
    "monthly_sales_summary": lambda t: monthly_sales_summary(t["transactions"]),
    "member_purchase_summary": lambda t: member_purchase_summary(t["daily_member_summary"], t["members"]),
}


def incremental_model(spark: SparkSession, bronze: DataFrame, spec, table_path: str, staging: str,
                      full_refresh: bool = False) -> DataFrame:
    """Upsert bronze lines loaded after the stored mark (all on the first run or a full refresh)."""
    schema = silver_schema(spark, spec)
    stored = read_partitioned(spark, table_path, schema)
    mark = None if full_refresh else stored.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    rows = bronze if mark is None else bronze.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    if full_refresh:
        rebuilt = latest_load_wins(stage(rows, spec, keep_lineage=True), spec.key, spec.version, spec.columns)
        rebuilt.write.mode("overwrite").partitionBy("ym").parquet(table_path)
        return read_partitioned(spark, table_path, schema).select(*spec.columns)
    merge_into(spark, table_path, staging, stage(rows, spec, keep_lineage=True), spec.key, spec.version,
               spec.columns, LATEST_WINS)
    return read_partitioned(spark, table_path, schema).select(*spec.columns)


def snapshot_members(spark: SparkSession, history_root: str, dump: DataFrame) -> None:
    """Apply one typed member dump to the stored history.

    Each run writes a folder with the open versions of all members and those that it closed. Only open
    versions are read and written again, so a version closed once stays in its file for good.
    """
    versions = _history_versions(spark, history_root)
    if versions:
        open_rows = _read_versions(spark, [f"{versions[-1]}/is_open=true"])
    else:
        open_rows = spark.createDataFrame([], history_schema(spark))
    one_per_member = member_per_dump(dump).select(*MEMBERS.columns)
    out = f"{history_root}/versions/run={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    (apply_dump(open_rows, one_per_member).select(*HISTORY_COLUMNS, F.col("valid_to").isNull().alias("is_open"))
     .write.partitionBy("is_open").parquet(out))


def history_schema(spark: SparkSession) -> StructType:
    members = stage_members(spark.createDataFrame([], BRONZE_SCHEMA))
    return members.select(*MEMBERS.columns, F.lit("").alias("scd_id"), *[F.current_timestamp().alias(c) for c in HISTORY_COLUMNS[-3:]]).schema


def _history_versions(spark: SparkSession, history_root: str) -> list[str]:
    """The runs whose write was completed, oldest first."""
    return sorted(p.rpartition("/")[0] for p in matching_paths(spark, f"{history_root}/versions/run=*/_SUCCESS"))


def _read_versions(spark: SparkSession, folders: list[str]) -> DataFrame:
    """History rows of the folders that exist (a run without such rows has none)."""
    there = [f for f in folders if matching_paths(spark, f)]
    schema = history_schema(spark)
    return spark.read.schema(schema).parquet(*there) if there else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The stored Type 2 history: what every run closed and what the latest left open."""
    versions = _history_versions(spark, history_root)
    return _read_versions(spark, [f"{v}/is_open=false" for v in versions] + [f"{v}/is_open=true" for v in versions[-1:]])


def run_member_snapshot(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Apply every valid member dump in load order to a stored Type 2 history."""
    root = history_root or new_work_dir(spark, "member_snapshot")
    typed = stage(bronze_lines(read_feed(spark, tables_dir, "members")), MEMBERS, keep_lineage=True)
    dumps = typed.select(F.unix_micros("_loaded_at").alias("m"), "_source_file").distinct() \
        .orderBy("m", "_source_file").collect()
    for d in dumps:
        one = typed.where((F.col("_loaded_at") == F.timestamp_micros(F.lit(d["m"]))) & (F.col("_source_file") == d["_source_file"]))
        snapshot_members(spark, root, one)
    return read_history(spark, root).select(*HISTORY_COLUMNS)


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at the same time; their results in order. An error in one is raised."""
    with ThreadPoolExecutor(BUILD_THREADS) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(step)) for step in steps]]


def run_build(spark: SparkSession, tables_dir: str, state: PipelineState | None = None,
              as_of: dt.datetime = DEFAULT_AS_OF, full_refresh: bool = False) -> DataFrame:
    """Build staging, tests, snapshot and marts; report ``node, kind, status, detail`` per node.

    ``full_refresh`` rebuilds the incremental tables from all of bronze.
    """
    state = state or PipelineState(new_work_dir(spark, "model_build"))

    def append_loaded(spec) -> DataFrame:
        bronze = bronze_lines(read_feed(spark, tables_dir, spec.name))
        return incremental_model(spark, bronze, spec, state.silver(spec.name), state.staging, full_refresh)

    *staging, history = side_by_side(
        lambda: stage_members(latest_valid_attempt(read_feed(spark, tables_dir, "members"))).checkpoint(),
        lambda: append_loaded(TRANSACTIONS), lambda: append_loaded(DAILY_MEMBER_SUMMARY),
        lambda: run_member_snapshot(spark, tables_dir, state.p("snapshots", "members")))
    tables = dict(zip(("members", TRANSACTIONS.name, DAILY_MEMBER_SUMMARY.name), staging))
    tests = declared_tests()

    def tested(names: list[str]) -> list[tuple[str, str, str, int]]:
        found = run_tests([t for t in tests if t.table_name in names], tables, as_of).collect()
        failed.update(r["table_name"] for r in found if r["status"] == "error")
        return [(f"{r['test']}:{r['table_name']}.{r['column_name']}", "test", r["status"], r["failures"]) for r in found]

    def built(mart: str) -> list[tuple[str, str, str, int]]:
        if failed.intersection(MART_PARENTS[mart]):
            return [(mart, "model", "skipped", 0)]
        MARTS[mart](tables).write.mode("overwrite").parquet(state.gold(mart))
        tables[mart] = spark.read.parquet(state.gold(mart))
        return [(mart, "model", "success", tables[mart].count()), *tested([mart])]

    failed: set[str] = set()
    report = [(name, "model", "success", df.count()) for name, df in tables.items()]
    report += tested(list(tables))
    report.append(("member_snapshot", "snapshot", "success", history.count()))
    for rows in side_by_side(*[lambda mart=mart: built(mart) for mart in MART_PARENTS]):
        report += rows
    return spark.createDataFrame(report, "node string, kind string, status string, detail bigint")


def run_model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-path build over the recorded loads, with its per-node report."""
    return run_build(spark, tables_dir)


def build_models(spark: SparkSession, bronze: dict[str, DataFrame], state: PipelineState,
                 full_refresh: bool = False) -> DataFrame:
    """Bring the staging tables and marts up to date with bronze; ``table_name, row_count`` of each.

    Staged members are the view ``stg_members``, which always shows the current dump; the other tables are stored.
    """
    tables = {"members": spark.table("stg_members")}
    for spec in (TRANSACTIONS, DAILY_MEMBER_SUMMARY):
        tables[spec.name] = incremental_model(spark, bronze[spec.name], spec, state.silver(spec.name), state.staging,
                                              full_refresh)
    counts = {f"stg_{name}": df for name, df in tables.items()}
    for mart, build in MARTS.items():
        build(tables).write.mode("overwrite").parquet(state.gold(mart))
        counts[f"mart_{mart}"] = spark.read.parquet(state.gold(mart))
    return row_counts(counts)


def run_model_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model table before and after a full refresh that repairs missed loads.

    The tables are first built when bronze holds only the newest load of receipt lines and summaries. The
    older loads arrive later, below the stored mark, so an ordinary run passes them over.
    """
    state = PipelineState(new_work_dir(spark, "model_full_refresh"))
    feeds = {c.name: read_feed(spark, tables_dir, c.name) for c in (TRANSACTIONS, DAILY_MEMBER_SUMMARY)}
    replace_table(spark, state.bronze, "members", latest_valid_attempt(read_feed(spark, tables_dir, "members")))
    define_staging_view(spark, state.bronze, MEMBERS, "stg_members")
    rejected = {c: invalid_attempt_keys(feed) for c, feed in feeds.items()}  # parses every line, so once for both
    build_models(spark, {c: latest_valid_attempt(feed, rejected[c]) for c, feed in feeds.items()}, state)
    bronze = {c: bronze_lines(feed, rejected[c]) for c, feed in feeds.items()}
    before = build_models(spark, bronze, state).withColumnRenamed("row_count", "rows_before").checkpoint()
    after = build_models(spark, bronze, state, full_refresh=True).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name")
