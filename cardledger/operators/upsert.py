"""The two upsert semantics, as pure DataFrame functions and as partition-wise table merges.

Pure forms (``upsert_newer``, ``upsert_latest``) take a target and a source
already reduced to one row per key and return the merged table.

``merge_into`` applies a batch of typed rows to a Parquet table partitioned by
``ym`` and rewrites only the months the batch touches: the months of inserted
and updated rows and the old month of a row whose ``ym`` moved. Matching reads
only the key, version and month of the whole target. The new content of the
touched months is first written to a staging folder and then published. If a job
stops while it publishes, the next merge into the table finishes that first, from
the same staging folder.

A row without a key can't be matched by it, so the table keeps the file and line
such a row came from. A batch that is merged again finds them there and adds
nothing twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cardledger.operators.versions import latest_load_wins, newer_candidates
from cardledger.session import read_notes, spread_shuffles, stored, write_note

NEWER_WINS = "newer"
LATEST_WINS = "latest"
# Where a row without a key came from (NULL for all others); with ``loaded_at`` this tells it from every other line.
ORIGIN = {"_origin_file": "_source_file", "_origin_line": "_line_no", "_origin_load": "_loaded_at"}


def upsert_newer(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """Guarded upsert: a target row takes the source row only for a strictly newer non-NULL version.

    Equal, older or NULL versions keep the target row; new keys insert; nothing
    is deleted; rows with a NULL key are each kept.
    """
    cols = target.columns
    t = target.where(F.col(key).isNotNull()).alias("t")
    s = source.where(F.col(key).isNotNull()).alias("s")
    j = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    take_source = F.col(f"t.{key}").isNull() | (
        F.col(f"s.{key}").isNotNull() & F.col(f"t.{version}").isNotNull() & F.col(f"s.{version}").isNotNull()
        & (F.col(f"s.{version}") > F.col(f"t.{version}")))
    merged = j.select(F.when(take_source, F.struct(*[F.col(f"s.{c}") for c in cols]))
                      .otherwise(F.struct(*[F.col(f"t.{c}") for c in cols])).alias("r")).select("r.*")
    nulls = target.where(F.col(key).isNull()).unionByName(source.where(F.col(key).isNull()).select(*cols))
    return merged.unionByName(nulls)


def upsert_latest(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Unconditional upsert: a key present in the source takes the source row entirely, NULLs included."""
    cols = target.columns
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.unionByName(source.select(*cols))


def upsert_columns(target: DataFrame, source: DataFrame, key: str, update: list[str]) -> DataFrame:
    """Unconditional upsert of listed columns: a stored row keeps all others, a new key inserts whole.

    Both sides hold one row per key; a NULL key is a key like any other.
    """
    t = target.select(F.struct(*target.columns).alias("t"))
    s = source.select(F.struct(*target.columns).alias("s"))
    stored, sent = F.col("t").isNotNull(), F.col("s").isNotNull()
    return t.join(s, F.col(f"t.{key}").eqNullSafe(F.col(f"s.{key}")), "full_outer").select(
        *[F.when(~stored | (sent & F.lit(c in update)), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns])


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:  # a table that was never written has no folder yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A ``ym``-partitioned Parquet table with a fixed schema (empty if not yet written)."""
    return _read_table(spark, path, schema)


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling step has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def not_held(candidates: DataFrame, held: DataFrame) -> DataFrame:
    """Leave out rows without a key whose origin the table holds.

    Rows with a key have no origin. They stay out of the join, which would put them all into one partition.
    """
    keyless = candidates.where("_key is null").join(held, [F.col(f"fresh.{c}") == F.col(f"_held{c}") for c in ORIGIN], "left_anti")
    return candidates.where("_key is not null").unionByName(keyless)


def merge_into(spark: SparkSession, table_path: str, staging_root: str, batch: DataFrame, key: str,
               version: str, columns: list[str], policy: str = NEWER_WINS,
               before_publish: Callable[[list[str | None]], None] | None = None) -> list[str | None]:
    """Merge typed rows (with lineage columns) into a ``ym``-partitioned table.

    ``batch`` may hold several loads; applying it equals applying its loads in ``loaded_at`` order.
    Under "latest wins" a NULL key is a key like any other, as in a full rebuild. Returns the touched
    months; ``before_publish`` gets them before the table changes.
    """
    finish_publishing(spark, table_path, staging_root)
    spread_shuffles(spark, batch.count())
    staged_path = f"{_staging_of(table_path, staging_root)}-{uuid.uuid4().hex[:12]}"
    if policy == NEWER_WINS:
        batch = batch.withColumns({c: F.when(F.col(key).isNull(), F.col(source)) for c, source in ORIGIN.items()})
        columns = [*columns, *ORIGIN]
        candidates = newer_candidates(batch, key, version, columns)
    else:
        candidates = latest_load_wins(batch, key, version, columns).select(F.col(key).alias("_key"), F.struct(*columns).alias("fresh"))
    schema = candidates.select("fresh.*").schema
    target = read_partitioned(spark, table_path, schema)
    first = target.isEmpty()
    if first:  # nothing to match or to replace
        candidates = candidates.select("fresh")
    candidates = stored(candidates, f"{staged_path}/batch")
    if first:
        rows = candidates.select("fresh.*")
        touched = [r["ym"] for r in rows.select("ym").distinct().collect()]
    else:
        rows, touched = _matched(spark, staged_path, target, candidates, key, version, policy)
    if touched:
        if before_publish is not None:
            before_publish(touched)
        replace_partitions(spark, table_path, staging_root, rows.select(*columns), ["ym"], [(m,) for m in touched])
    remove_staging(spark, staged_path)
    return touched


def _matched(spark: SparkSession, staged_path: str, target: DataFrame, candidates: DataFrame, key: str, version: str,
             policy: str) -> tuple[DataFrame, list[str | None]]:
    """The new content of the months that candidates change in a stored table, and these months."""
    same = F.col("_tk").eqNullSafe(F.col("_key"))
    tk = target.select(F.col(key).alias("_tk"), F.col(version).alias("_tu"), F.col("ym").alias("_tym"))
    best = "best" if policy == NEWER_WINS else "fresh"
    if policy == NEWER_WINS:
        tk = tk.where("_tk is not null")
        held = target.where(F.col(key).isNull()).select(*[F.col(c).alias(f"_held{c}") for c in ORIGIN])
        candidates = not_held(candidates, held)
    # A small batch is sent to the scan of the table's keys, so only matching keys are shuffled.
    tk = tk.join(candidates.select("_key"), same, "left_semi").withColumn("_replaces", F.lit(True))
    newer = F.col(f"best.{version}") > F.col("_tu") if policy == NEWER_WINS else F.lit(True)
    (candidates.join(tk, same, "left").where(F.col("_replaces").isNull() | newer)
     .select(F.when(F.col("_replaces"), F.col(best)).otherwise(F.col("fresh")).alias("r"),
             F.coalesce("_replaces", F.lit(False)).alias("_replaces"), F.col("_tym").alias("_old_ym"))
     .select("r.*", "_replaces", "_old_ym").write.parquet(f"{staged_path}/won"))
    won = spark.read.parquet(f"{staged_path}/won")
    months = F.explode(F.when(F.col("_replaces"), F.array("ym", "_old_ym")).otherwise(F.array("ym")))
    touched = [r["m"] for r in won.select(months.alias("m")).distinct().collect()]
    replaced = won.where("_replaces").select(F.col(key).alias("_rk"))
    kept = target.where(in_months(touched)).join(replaced, F.col(key).eqNullSafe(F.col("_rk")), "left_anti")
    return kept.unionByName(won.select(*target.columns)), touched


def with_origin(schema: StructType) -> StructType:
    """The columns of a merged table as stored, where ``schema`` lists those that readers see."""
    types = {"_origin_file": StringType(), "_origin_line": LongType(), "_origin_load": TimestampType()}
    return StructType([*schema.fields, *[StructField(c, t) for c, t in types.items()]])


def in_months(months: list[str | None]) -> Column:
    """Whether a row's ``ym`` is one of the listed months, NULL included."""
    listed = F.col("ym").isin([m for m in months if m is not None])
    return listed | F.col("ym").isNull() if None in months else listed


def replace_partitions(spark: SparkSession, table_path: str, staging_root: str, rows: DataFrame, by: list[str],
                       touched: list[tuple]) -> None:
    """Make ``rows`` the content of the touched partitions, which they may come from, and of no others.

    ``touched`` lists their values of the columns ``by``; those left without rows are emptied. Everything is
    staged first, so :func:`finish_publishing` can complete a replacement that stopped half-way.
    """
    staged = f"{_staging_of(table_path, staging_root)}-{uuid.uuid4().hex[:12]}"
    nullable = StructType([StructField(f.name, f.dataType) for f in rows.schema.fields])
    values = [[None if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in t] for t in touched]
    write_note(spark, f"{staged}/touched", json.dumps({"schema": nullable.jsonValue(), "partitions": values}))
    rows.write.parquet(f"{staged}/rows")  # only publishing sorts them by partition
    publish(spark, table_path, staged, by)
    remove_staging(spark, staged)


def _staging_of(table_path: str, staging_root: str) -> str:
    return f"{staging_root}/{table_path.rstrip('/').rpartition('/')[2]}"


def finish_publishing(spark: SparkSession, table_path: str, staging_root: str, by: tuple[str, ...] = ("ym",)) -> int:
    """Publish again what a stopped job had staged in full; returns how many replacements that were.

    Publishing replaces whole partitions, so doing it twice is the same as once. A finished folder is marked,
    not removed, as another run made it. One job at a time may write to a table.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{_staging_of(table_path, staging_root)}-*/rows/_SUCCESS")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = 0
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent().getParent()
        done = spark._jvm.org.apache.hadoop.fs.Path(folder, "published")
        if not fs.exists(done):
            publish(spark, table_path, str(folder), list(by))
            write_note(spark, done.toString())
            found += 1
    return found


def publish(spark: SparkSession, table_path: str, staged: str, by: list[str]) -> None:
    """Replace the touched partitions of a table with the staged rows.

    Partitions with staged rows are swapped in by a dynamic partition overwrite; those left without rows are
    emptied through a static partition overwrite of a session table over the same folder.
    """
    note = json.loads(read_notes(spark, f"{staged}/touched")[0])
    schema = StructType.fromJson(note["schema"])
    rows = spark.read.schema(schema).parquet(f"{staged}/rows")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table_path))
    present = {tuple(r) for r in rows.select(*[F.col(c).cast("string") for c in by]).distinct().collect()}
    empty = [t for t in map(tuple, note["partitions"]) if t not in present]
    if not empty:
        return
    name = f"publish_{uuid.uuid4().hex[:12]}"
    others = [f for f in schema.fields if f.name not in by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*others, *[schema[c] for c in by]])
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{table_path}'")
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in others)
        for values in empty:
            spec = ", ".join(f"{c}=NULL" if v is None else f"{c}='{v.replace(chr(39), '')}'" for c, v in zip(by, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
