"""Spark session settings and the shared working folder for stateful jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins and partition counts from
# runtime sizes (it turns a join into a broadcast only once the small side is
# measured), coalesces small shuffle partitions and splits skewed ones.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    # The default writes instants without usable statistics, so load-time filters would read everything.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

ROWS_PER_PARTITION = 100_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cardledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's defaults (UI off; no server is started)."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def spread_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles of so many rows start with a partition for every ``ROWS_PER_PARTITION`` of them at least.

    Otherwise what one task reads and sorts grows with the data. Adaptive execution merges partitions that turn out small.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = rows // ROWS_PER_PARTITION
    if wanted > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(wanted))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stateful jobs keep their tables, stream checkpoints and staging output
    there, so a lost executor or a restarted application finds them again.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job state")
    return root.rstrip("/")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a few words to a new file on any file system that Spark knows, without a job."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    out.write(text.encode())
    out.close()


def read_notes(spark: SparkSession, pattern: str) -> list[str]:
    """The texts of all notes whose paths match."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    texts = []
    for status in fs.globStatus(path) or []:
        source = fs.open(status.getPath())
        texts.append(bytes(source.readAllBytes()).decode())
        source.close()
    return texts


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern, on any file system that Spark knows."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [f.getPath().toString() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def stored(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a table to a folder and return it as read from there."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
