"""Web archives: pages as WARC records, with a two-level capture index.

``write_archive`` stores one record per page in gzip members, so that any record
can be read by its byte range. A payload that an earlier page has too becomes a
revisit record. Captures are indexed by URL key, the host reversed
(``com,example,www)/path``), in sorted and compressed blocks; a small directory
holds the first and last key of each block. ``read_archive`` takes URLs, a few or a
whole table of them: their sorted keys are looked up in the directory, then in the
blocks, and only the byte ranges of the records found are read.

Files are written and read by the tasks through Arrow's file systems, so the
folder may be local, on HDFS or in an object store. A file counts only if its
task's result does: a task that is lost or repeated leaves a file to which no
index entry points.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import dataset
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.columns import map_texts

BLOCK_CAPTURES = 2000
#: Compressed records that one task reads, roughly.
READ_BYTES = 1 << 22
SMALLEST_REVISIT = 100
_CAPTURE = "key string, page_id long, file string, offset long, length long"
_BLOCK = "first string, last string, file string, offset long, length long"
_DIRECTORY = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
#: Archive files that a task keeps open.
OPEN_FILES = 50


def url_key(url: str | None) -> str:
    """Sort key that brings the pages of a host, and of its parent, together."""
    rest = (url or "").split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{path}"


def _record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record. A revisit holds the response's headers without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{first}>")
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {pair[0].lower(): pair[-1] for pair in pairs}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (lower-case names) and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _page(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def repeated_payloads(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """(page_id, refers_to) for each page whose payload of 100 bytes or more an
    earlier page, by id, has too."""
    slim = pages.where(F.octet_length(html) >= SMALLEST_REVISIT).select(F.col(page_id).alias("page_id"), F.sha2(html, 256).alias("digest"))
    first = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    return slim.join(first.drop("last"), "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) and their index to a new ``folder``.

    A NULL page is an empty payload, a NULL URL has an empty key. Rows without a
    page id are not archived. Repeated rows are archived each.
    """
    date_text = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, out, captures = f"pages-{uuid.uuid4().hex}.warc.gz", None, []
        for batch in batches:
            for page, first, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                record = gzip.compress(_record(page, url, payload, hashlib.sha256(payload).hexdigest(), first, date_text), 6, mtime=0)
                captures.append({"key": url_key(url), "page_id": page, "file": name, "offset": out.tell(), "length": len(record)})
                out.write(record)
            if captures:
                yield pa.RecordBatch.from_pylist(captures)
                captures = []
        if out is not None:
            out.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, out, held, blocks = f"index-{uuid.uuid4().hex}.gz", None, [], []

        def store(block: list) -> None:
            data = gzip.compress("\n".join(json.dumps(list(c.values())) for c in block).encode(), mtime=0)
            blocks.append({"first": block[0]["key"], "last": block[-1]["key"], "file": name, "offset": out.tell(), "length": len(data)})
            out.write(data)

        for batch in batches:
            held += batch.to_pylist()
            if held and out is None:
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            while len(held) >= BLOCK_CAPTURES:
                store(held[:BLOCK_CAPTURES])
                held = held[BLOCK_CAPTURES:]
        if held:
            store(held)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(blocks)

    known = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", "html")
    rows = known.join(repeated_payloads(known), "page_id", "left").select("page_id", "refers_to", "url", "html")
    # Each table is written at once, so no file is written twice for one index.
    map_texts(rows, write, _CAPTURE).write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    map_texts(ordered, pack, _BLOCK).write.parquet(f"{folder}/directory")


def _find_blocks(spark: SparkSession, folder: str, urls: DataFrame, parts: int) -> DataFrame:
    """(file, offset, length, key) for each URL key and each index block that may have it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        directory = dataset.dataset(f"{root}/directory", filesystem=files, format="parquet", schema=_DIRECTORY)
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            # The keys of a batch lie close together, and so do their blocks.
            near = (dataset.field("last") >= wanted[0]) & (dataset.field("first") <= wanted[-1])
            blocks = sorted(directory.to_table(filter=near).to_pylist(), key=lambda b: (b["first"], b["last"]))
            ends, found = [b["last"] for b in blocks], []
            for key in wanted:
                at = bisect_left(ends, key)
                while at < len(blocks) and blocks[at]["first"] <= key:
                    found.append(blocks[at] | {"key": key})
                    at += 1
            if found:
                yield pa.RecordBatch.from_pylist(found).select(["file", "offset", "length", "key"])

    wanted = map_texts(urls, keys, "key string").distinct().repartitionByRange(parts, "key").sortWithinPartitions("key")
    return map_texts(wanted, search, "file string, offset long, length long, key string")


def read_archive(spark: SparkSession, folder: str, urls: DataFrame | Sequence[str | None]) -> DataFrame:
    """Records of the given URLs: a list, or a table with one column. A NULL URL stands
    for the pages without one; repeated URLs count once, unknown ones are passed over.

    Columns: page_id, url, record_type (response or revisit), refers_to,
    payload_bytes, payload_digest (SHA-256 in hexadecimal, computed anew from a
    response's payload) and payload, NULL for a revisit.
    """
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame([(u,) for u in urls], "url string")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def entries(batches: Iterator[pa.RecordBatch], files: FileSystem, root: str) -> Iterator[list]:
        """Index entries of the wanted keys, block by block."""
        at, keys, block = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["file"], row["offset"]) != at:
                    at = row["file"], row["offset"]
                    with files.open_input_file(f"{root}/{row['file']}") as index:
                        data = gzip.decompress(index.read_at(row["length"], row["offset"]))
                    block = [json.loads(line) for line in data.decode().split("\n")]
                    keys = [entry[0] for entry in block]
                yield from block[bisect_left(keys, row["key"]) : bisect_right(keys, row["key"])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        archives, rows, size = {}, [], 0
        for _, _, file, offset, length in entries(batches, files, root):
            if file not in archives:
                if len(archives) == OPEN_FILES:
                    archives.pop(next(iter(archives))).close()
                archives[file] = files.open_input_file(f"{root}/{file}")
            warc, http, payload = parse_record(gzip.decompress(archives[file].read_at(length, offset)))
            revisit = warc["warc-type"] == "revisit"
            digest = warc["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
            refers = _page(warc["warc-refers-to"]) if revisit else None
            bytes_ = int(http["content-length"]) if revisit else len(payload)
            rows.append((_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], refers, bytes_, digest, None if revisit else payload))
            size += len(payload)
            if size > 1 << 22 or len(rows) == BLOCK_CAPTURES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    stored = spark.read.schema(_CAPTURE).parquet(f"{folder}/captures").agg(F.sum("length")).first()[0] or 0
    # A number of its own keeps Spark from merging the tasks, whose input is tiny.
    parts = max(1, math.ceil(stored / READ_BYTES))
    found = _find_blocks(spark, folder, urls, parts).repartition(parts, "file", "offset").sortWithinPartitions("file", "offset", "key")
    return map_texts(found, read, schema)
