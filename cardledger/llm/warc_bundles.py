"""Web pages as WARC records in seekable Zstandard bundles.

Each page becomes one record. Of pages with the same payload of at least ``min_bytes`` bytes the one
with the largest id is stored in full and the others refer to it. Records are gathered into frames
that decompress on their own; a skippable frame at the end of each file lists the frames' sizes (the
Zstandard seekable format), so plain tools read the file whole and readers jump to any frame. The
catalogue maps every record to its file, frame and offset within the frame.

A NULL payload is empty. A page without an id is always stored in full, and so are rows that repeat
the id that stays. The record of a page without a URL has no target URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.storage import file_system, python_tasks, stored, work_dir

SEEKABLE, SKIPPABLE = 0x8F92EAB1, 0x184D2A5E
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CATALOGUE = "page_id long, path string, frame_position long, frame_size long, record_offset long, record_size long"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if version != "WARC/1.1":
            raise ValueError(f"no WARC record at offset {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 8 + size


def seek_table(path: str) -> list[tuple[int, int]]:
    """Position and compressed size of every frame of a bundle."""
    fs, local = file_system(path)
    with fs.open_input_file(local) as f:
        count, _, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", f.read_at(8 * count, f.size() - 9 - 8 * count))[::2]
    out, at = [], 0
    for size in sizes:
        out.append((at, size))
        at += size
    return out


def read_frame(path: str, position: int, size: int) -> bytes:
    """Decompress one frame."""
    fs, local = file_system(path)
    with fs.open_input_file(local) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, position))


def revisits(pages: DataFrame, folder: str, min_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of each page whose payload another page keeps."""
    facts = stored(pages.select("page_id", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest"))
                   .where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()), f"{folder}/facts")
    kept = stored(facts.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), f"{folder}/repeated")
    return stored(facts.join(kept, ["digest", "size"]).where("page_id < refers_to").select("page_id", "refers_to").distinct(),
                  f"{folder}/revisits")


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = 1000, frame_bytes: int = 1 << 20, level: int = 3,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` and return the stored catalogue.

    ``date`` is the capture date that every record carries. Files that a lost task left behind are
    in no catalogue and are not read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, frames, held, size, done = f"{folder}/bundles/{uuid.uuid4().hex}.warc.zst", None, [], [], 0, []
        fs, local = file_system(path)
        pack = zstandard.ZstdCompressor(level=level)

        def close_frame() -> pa.RecordBatch:
            nonlocal held, size, done
            at, data = out.tell(), pack.compress(b"".join(held))
            out.write(data)
            frames.append((len(data), size))
            rows = [(page, path, at, len(data), offset, len(r)) for (page, offset), r in zip(done, held)]
            held, size, done = [], 0, []
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
                [(n, pa.string() if n == "path" else pa.int64()) for n in names]))

        names = [c.split()[0] for c in CATALOGUE.split(", ")]
        for batch in batches:
            for page, url, html, other in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    fs.create_dir(local.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(local, compression=None)  # frames are compressed here
                r = record(page.as_py(), url.as_py(), html.as_buffer().to_pybytes() if html.is_valid else b"", other.as_py(), date)
                done.append((page.as_py(), size))
                held.append(r)
                size += len(r)
                if size >= frame_bytes:
                    yield close_frame()
        if out is not None:
            if held:
                yield close_frame()
            table = b"".join(struct.pack("<2I", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
            out.write(struct.pack("<2I", SKIPPABLE, len(table)) + table)
            out.close()

    python_tasks(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    return stored(pages.join(revisits(pages, folder, min_bytes), "page_id", "left").mapInArrow(write, CATALOGUE), f"{folder}/catalogue")


def fetch(catalogue: DataFrame, page_id: int) -> list[tuple[dict[str, str], bytes]]:
    """Header fields and block of the records of one page, reading only their frames."""
    out = []
    for r in catalogue.where(F.col("page_id") == page_id).collect():
        data = read_frame(r["path"], r["frame_position"], r["frame_size"])
        out += records(data[r["record_offset"]:r["record_offset"] + r["record_size"]])
    return out


def read_bundles(catalogue: DataFrame) -> DataFrame:
    """Every record of the catalogue's files: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Size and digest are those of the full payload; a revisit has no payload of its own (NULL).
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                at, size = zip(*seek_table(path))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(at)), pa.array(at), pa.array(size)], ["path", "at", "size"])

    def number(uri: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                rows = []
                for fields, block in records(read_frame(f["path"], f["at"], f["size"])):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, full = fields["WARC-Type"], int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if kind == "response" and (len(payload) != full or hashlib.sha1(payload).digest() != digest):
                        raise ValueError(f"damaged payload in {f['path']}")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 number(fields.get("WARC-Refers-To")), full, digest.hex(), payload if kind == "response" else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [
                    "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    n = int(catalogue.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (catalogue.select("path").distinct().mapInArrow(frames, "path string, at long, size long").repartition(n, "path", "at")
            .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                              "payload_digest string, payload binary"))


def run_warc_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record as read back from the bundles."""
    catalogue = write_bundles(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_dir(spark, "warc"))
    return read_bundles(catalogue).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
