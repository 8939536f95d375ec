"""Web archives: write records, and make monolithic archives seekable.

Some tools compress a whole archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a file once, writes every record as
a gzip member of its own and keeps an index of the members beside the archive, so
that any record can be read alone afterwards.

Tasks write under names of their own, and only the tables that successful tasks
return say which files count. A task that is run again leaves an unlisted file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.frames import stage, take, texts
from tablewright.session import new_run_dir

BLOCK = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit without payload that names the record it repeats."""
    first = refers_to is None
    body = HTTP_HEAD + (payload if first else b"")
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = {"WARC-Type": "response" if first else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Page-Id": "" if key is None else str(key), "Payload-Length": str(len(payload)),
            "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    if not first:
        head |= {"WARC-Profile": REVISIT, "Refers-To-Page-Id": str(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:] if line)}


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, piece by piece; raises if the last one is cut off."""
    unzip = None
    while data := source.read(BLOCK):
        while data:
            unzip = unzip or zlib.decompressobj(31)
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = None
    if unzip:
        raise ValueError("archive ends within a gzip member")


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, by the lengths in their heads; raises on a torn archive."""
    held = bytearray()
    size = None
    for piece in pieces:
        held += piece
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = end + 4 + int(parse_head(bytes(held[:end]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held:
        raise ValueError(f"archive ends within a record, {len(held)} bytes left")


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite an archive with one gzip member per record and a line of JSON on each; returns their number."""
    offset = count = 0
    for record in split_records(inflate(source)):
        member = gzip.compress(record, 6, mtime=0)
        target.write(member)
        head = parse_head(record[: record.index(b"\r\n\r\n")])
        index.write(json.dumps({"offset": offset, "length": len(member), "id": head["warc-record-id"]}).encode() + b"\n")
        offset += len(member)
        count += 1
    return count


def _run_tasks(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Rows that ``task`` yields as dicts for the batches of each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in task(batches):
            held.append(row)
            if len(held) == 5000:
                yield pa.RecordBatch.from_pylist(held, schema=types)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=types)


    types = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(run, schema)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """(path, records) of monolithic archives, one per partition of (key, url, payload text, refers_to)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        store, root = fs.FileSystem.from_uri(folder)
        path, count, out, zipped = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None, zlib.compressobj(6, wbits=31)
        for batch in batches:
            keys, urls, payloads, firsts = (batch.column(i) for i in range(4))
            for key, url, payload, first in zip(keys.to_pylist(), urls.to_pylist(), texts(payloads), firsts.to_pylist()):
                out = out or store.open_output_stream(path, compression=None)
                out.write(zipped.compress(make_record(key, url, payload.encode(), first)))
                count += 1
        if out:
            out.write(zipped.flush())
            out.close()
            yield {"path": path, "records": count}

    _make_folder(folder)
    return stage(_run_tasks(records, task, "path string, records long"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """(path, index_path, records) of seekable copies of the archives in column ``path``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                index = path.removesuffix(".warc.gz") + ".index.jsonl"
                with (store.open_input_stream(source, compression=None) as old, store.open_output_stream(path, compression=None) as new,
                      store.open_output_stream(index) as lines):
                    count = normalise(old, new, lines)
                yield {"path": path, "index_path": index, "records": count}

    _make_folder(folder)
    each = archives.select("path").repartition(max(1, archives.count()), "path")
    return stage(_run_tasks(each, task, "path string, index_path string, records long"), "seekable-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record, each read as a member of its own by the index."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as data, store.open_input_stream(index) as lines:
                    for line in lines.read().splitlines():
                        place = json.loads(line)
                        record = gzip.decompress(data.read_at(place["length"], place["offset"]))
                        yield read_record(record)

    each = archives.select("path", "index_path").repartition(max(1, archives.count()), "path")
    return _run_tasks(each, task, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long, payload string")


def read_record(record: bytes) -> dict:
    """Fields of a record; a response whose payload does not have its digest is an error."""
    end = record.index(b"\r\n\r\n")
    head = parse_head(record[:end])
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    body = record[end + 4 : -4]
    payload = body[body.index(b"\r\n\r\n") + 4 :] if head["warc-type"] == "response" else None
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"record {head['warc-record-id']} does not match its digest")
    number = lambda name: int(head[name]) if head.get(name) else None
    return {"page_id": number("page-id"), "url": head["warc-target-uri"], "payload_bytes": number("payload-length"),
            "payload_digest": digest, "record_type": head["warc-type"], "refers_to": number("refers-to-page-id"),
            "payload": None if payload is None else payload.decode()}


def _make_folder(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive all pages, make the archives seekable and read every record back.

    Of pages with equal html of at least ``least_bytes`` the one with the largest
    key is a response with its payload; the others are revisits of it. Rows that
    repeat the largest key are responses too, as are pages without a key. Null html
    is an empty payload. Returns the rows of ``read_archives``.
    """
    folder = new_run_dir(pages.sparkSession, "web-archives")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    plain = take(pages, key, url, html).toDF("key", "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    digests = stage(plain.select("key", digest.alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")), "payload-digests")
    owners = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("key").alias("owner"), F.count(F.lit(1)).alias("n"))
    owners = owners.where("n > 1").select("digest", "owner")
    repeats = digests.join(owners, "digest").where("key <> owner").select("key", "digest", "owner").distinct()
    records = plain.withColumn("digest", digest).join(stage(repeats, "revisits"), ["key", "digest"], "left")
    written = write_archives(records.select("key", "url", "html", "owner"), f"{folder}/monolithic")
    return read_archives(normalise_archives(written, f"{folder}/seekable"), folder)
