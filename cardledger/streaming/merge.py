"""Structured Streaming merges from the append-only bronze tables into silver and gold.

Bronze transactions and daily summaries are append-only Parquet folders
(partitioned by ``load_date``), so a file stream over them yields exactly the
lines no merge has consumed yet; the stream's checkpoint is the offset that
persists between runs. Each micro-batch is merged into the ``ym``-partitioned
silver table with :func:`cardledger.operators.upsert.merge_into` (newer
``updated_at`` wins). Late rows are never dropped for being late: there is no
watermark, and a row for an old month simply makes that month touched.

A run uses ``trigger(availableNow=True)``: it processes what has landed and
stops, runs no batch when nothing is new, and a restart resumes from the
checkpoint. ``foreachBatch`` is at-least-once, so every applied batch id is
recorded next to the table and a replayed batch is skipped. A first run over a
long history merges it a few loads at a time, so no merge has to hold it all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from cardledger.operators.upsert import NEWER_WINS, finish_publishing, in_months, merge_into, read_partitioned, replace_partitions
from cardledger.plans.staging import Collection, stage
from cardledger.session import read_notes, write_note

BRONZE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("raw_data", StringType()),
    StructField("load_date", DateType()),
    StructField("loaded_at", TimestampType()),
])
LINES_PER_MERGE = 200_000_000


def batch_notes(spark: SparkSession, table_path: str, checkpoint: str, batch_id: int) -> str:
    """The folder for notes on one batch of one stream; batch numbers restart with a new checkpoint."""
    stream = json.loads(read_notes(spark, f"{checkpoint}/metadata")[0])["id"]
    return f"{table_path}_batches/{stream}-{batch_id}"


def load_groups(batch: DataFrame, limit: int) -> list[DataFrame]:
    """Cut a batch into runs of whole loads, in load order, of at most ``limit`` lines (or one load).

    Loads are never split: which of a load's rows counts is decided over all of them.
    """
    loads = batch.groupBy(F.unix_micros("loaded_at").alias("m")).count().orderBy("m").collect()
    groups, size = [], limit
    for r in loads:
        if size + r["count"] > limit:
            groups.append([r["m"], r["m"]])
            size = 0
        groups[-1][1] = r["m"]
        size += r["count"]
    if len(groups) == 1:
        return [batch]
    return [batch.where(F.col("loaded_at").between(F.timestamp_micros(F.lit(a)), F.timestamp_micros(F.lit(b)))) for a, b in groups]


def merge_batch_fn(table_path: str, staging_root: str, spec: Collection, checkpoint: str, policy: str = NEWER_WINS,
                   on_touched: Callable[[SparkSession, list], None] | None = None, lines_per_merge: int = LINES_PER_MERGE):
    """The ``foreachBatch`` callback: type the new bronze lines and merge them into silver.

    The months a batch touches are noted before silver changes. A batch that is repeated after a
    stop finds nothing left to merge, but still refreshes what its first run had noted.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        notes = batch_notes(spark, table_path, checkpoint, batch_id)
        if read_notes(spark, f"{notes}/applied"):  # merged, and all that follows from it refreshed
            return

        def note(months: list) -> None:
            write_note(spark, f"{notes}/months-{uuid.uuid4().hex}", json.dumps(months))

        groups = load_groups(batch, lines_per_merge)
        if groups:
            months = {m for note in read_notes(spark, f"{notes}/months-*") for m in json.loads(note)}
            for group in groups:
                typed = stage(group, spec, keep_lineage=True)
                months |= set(merge_into(spark, table_path, staging_root, typed, spec.key, spec.version, spec.columns, policy,
                                         note if on_touched is not None else None))
            if on_touched is not None and months:
                on_touched(spark, list(months))
        write_note(spark, f"{notes}/applied", "yes")

    return apply


def run_merge_stream(spark: SparkSession, bronze_path: str, table_path: str, checkpoint: str, staging_root: str,
                     spec: Collection, policy: str = NEWER_WINS,
                     on_touched: Callable[[SparkSession, list], None] | None = None,
                     lines_per_merge: int = LINES_PER_MERGE) -> None:
    """Consume every bronze line not yet merged, then stop (restartable from ``checkpoint``)."""
    source = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path)
    query = (
        source.writeStream.foreachBatch(merge_batch_fn(table_path, staging_root, spec, checkpoint, policy, on_touched,
                                                       lines_per_merge))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refresh_gold_months(gold_path: str, silver_path: str, silver_schema: StructType, mart: Callable,
                        staging_root: str) -> Callable[[SparkSession, list], None]:
    """A callback that recomputes a monthly mart for the touched months only.

    Distinct counts are not additive, so each touched month is recomputed from
    all of its silver rows; untouched months keep their stored gold rows.
    """

    def refresh(spark: SparkSession, months: list) -> None:
        silver = read_partitioned(spark, silver_path, silver_schema)
        finish_publishing(spark, gold_path, staging_root)
        fresh = mart(silver.where(in_months(months)))
        replace_partitions(spark, gold_path, staging_root, fresh, ["ym"], [(m,) for m in months])

    return refresh


def load_month_counts(spark: SparkSession, bronze_path: str, spec: Collection, checkpoint: str,
                      output_path: str) -> None:
    """Running count of bronze lines per (load_date, ym): a checkpointed streaming aggregate.

    The aggregation state lives in the stream's state store; each trigger
    rewrites the small result table in full (complete output mode).
    """
    typed = stage(spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path), spec)
    counts = typed.groupBy("load_date", "ym").agg(F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
