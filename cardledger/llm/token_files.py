"""Corpora as compressed token-id files that a trainer reads from any block.

Texts are tokenized once into a table of ids. Global id counts, added up by Spark, give one
length-limited canonical Huffman code. The table is then ordered by document id and each
range becomes one file::

    "IDHUFF01" | vocabulary size u32 | code length u8 per id | block | block | ...

A block holds whole documents and can be read alone: counts of documents and ids (u64 each),
number of stored bit offsets (u64), document ids (i64), ids per document (i64), the bit offset
of every 256th id (u64) and the bit stream. The manifest lists every block with its file,
position and the number of ids before it; only files it names count, so what a lost or
repeated task leaves behind is never read.

NULL texts have no ids besides the end id. A NULL document id sorts first and is kept; equal
document ids stay separate documents. An empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.bpe import encoder
from cardledger.llm.huffman import Code, code_lengths
from cardledger.llm.storage import file_system, python_tasks, stored, work_dir
from cardledger.llm.textbytes import slices

MAGIC = b"IDHUFF01"
NO_ID = -2**63  # stands for a NULL document id in a block


def token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = None, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, little-endian (2 bytes each if the vocabulary allows)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        kind = "<u2" if max(enc.size - 1, end_id or 0) < 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch, "text"):
                ids, n = enc.encode(part.column("text"))
                if end_id is not None:
                    ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                raw = ids.astype(kind).tobytes()
                at = np.append(0, np.cumsum(n)) * np.dtype(kind).itemsize
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([raw[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                     pa.array(np.full(len(n), int(kind[2])), pa.int32())], ["doc_id", "ids", "width"])

    python_tasks(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, width int")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; at most one number per vocabulary entry reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
                seen = np.bincount(np.frombuffer(raw.as_buffer(), f"<u{width}"), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    out[rows["id"]] = rows["n"]
    return out


def _block(code: Code, docs: list[int | None], ids: list[np.ndarray]) -> bytes:
    stream, offsets = code.pack(np.concatenate(ids))
    number = np.array([NO_ID if d is None else d for d in docs], "<i8")
    return b"".join([struct.pack("<3Q", len(docs), sum(map(len, ids)), len(offsets)), number.tobytes(),
                     np.array([len(x) for x in ids], "<i8").tobytes(), offsets.astype("<u8").tobytes(), stream])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                      max_bits: int = 18, block_ids: int = 1 << 20, files: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``docs`` as token-id files below ``folder`` (shared storage) and return the stored manifest.

    The manifest has ``file_no, block_no, path, position, size, n_docs, n_ids, ids_before``.
    """
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, tokenizer, end_id, id_column, text_column), f"{folder}/tokens")
    lengths = code_lengths(id_counts(tokens), max_bits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, path, code = TaskContext.get().partitionId(), f"{folder}/files/{uuid.uuid4().hex}.ids", Code(lengths)
        fs, local = file_system(path)
        rows, out, docs, ids, held = [], None, [], [], 0

        def close_block() -> None:
            nonlocal docs, ids, held
            block = _block(code, docs, ids)
            rows.append((file_no, len(rows), path, out.tell(), len(block), len(docs), held))
            out.write(block)
            docs, ids, held = [], [], 0

        for batch in batches:
            if out is None and batch.num_rows:
                fs.create_dir(local.rpartition("/")[0], recursive=True)
                out = fs.open_output_stream(local)
                out.write(MAGIC + struct.pack("<I", len(lengths)) + lengths.tobytes())
            for doc, raw, width in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(),
                                       batch.column("width").to_pylist()):
                docs.append(doc)
                ids.append(np.frombuffer(raw, f"<u{width}"))
                held += len(ids[-1])
                if held >= block_ids:
                    close_block()
        if out is not None:
            if docs:
                close_block()
            out.close()
        names = ["file_no", "block_no", "path", "position", "size", "n_docs", "n_ids"]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], names)

    python_tasks(spark)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(tokens.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "file_no long, block_no long, path string, position long, size long, n_docs long, n_ids long"),
        f"{folder}/blocks")
    per_file = blocks.groupBy("file_no").agg(F.sum("n_ids").alias("total"))  # one row per written file
    before = per_file.select("file_no", (F.sum("total").over(Window.orderBy("file_no")) - F.col("total")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("file_no").orderBy("block_no")) - F.col("n_ids")
    return stored(blocks.withColumn("within", within).join(before, "file_no").select(
        *blocks.columns, (F.col("before") + F.col("within")).alias("ids_before")), f"{folder}/manifest")


def read_block(path: str, position: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document ids, ids per document and all ids of one block."""
    fs, local = file_system(path)
    with fs.open_input_file(local) as f:
        head = f.read_at(len(MAGIC) + 4, 0)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        code = Code(np.frombuffer(f.read_at(struct.unpack("<I", head[-4:])[0], len(head)), np.uint8))
        block = f.read_at(size, position)
    n, total, stops = struct.unpack_from("<3Q", block)
    docs, counts = np.frombuffer(block, "<i8", 2 * n, 24).reshape(2, n)
    offsets = np.frombuffer(block, "<u8", stops, 24 + 16 * n)
    return docs, counts, code.unpack(block[24 + 16 * n + 8 * stops:], offsets, total)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Decode every block: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                docs, counts, ids = read_block(b["path"], b["position"], b["size"])
                end = np.cumsum(counts)
                raw = ids.astype("<u4").tobytes()
                for i in range(0, len(docs), 1000):
                    part = slice(i, i + 1000)
                    stop, n = end[part], counts[part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[part], mask=docs[part] == NO_ID), pa.array(b["ids_before"] + stop - n), pa.array(n),
                         pa.array([raw[4 * (e - k):4 * e] for e, k in zip(stop.tolist(), n.tolist())], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(n, "file_no", "block_no").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in the token stream and a checksum of its ids, read back from the files."""
    import os

    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    manifest = write_token_files(docs, work_dir(spark, "token-files"), tokenizer, end_id=2)
    return read_token_files(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
