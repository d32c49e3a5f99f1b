"""Web archives (WARC) with a two-level capture index.

Archives hold one compressed member per record. The index lists every capture under
its URL key, host labels reversed, in sorted, compressed blocks; a sparse directory
has the first key of each block. A lookup searches the directory, then one block, and
reads only the bytes of the record it wants.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.files import open_store, spread, write_new
from courselake.session import fresh_dir, materialize

#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: Uncompressed size at which a task starts its next archive.
ARCHIVE_BYTES = 256 << 20
BLOCK_CAPTURES = 1000
#: Index blocks that a task reads back.
BLOCKS_PER_TASK = 4
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "key string, uri string, at long, size long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: lower-case host labels in reverse, then the rest; null is empty."""
    rest = (url or "").partition("://")[2] or url or ""
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or only its headers if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "")),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
              "WARC-Profile": None if refers_to is None else _REVISIT,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one uncompressed record; a stored payload is checked against its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "url": None if url is None else unquote(url),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "payload": payload if stored else None}


def with_first_copy(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``digest`` of each payload and, for later copies, ``refers_to``: the smallest page id with it.

    Only payloads that occur more than once are joined back. Their list is written first,
    so Spark knows its size and broadcasts it only where it is small.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = (rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(materialize(copies, "page-copies"), "digest", "left")
    return rows.withColumn("refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))).drop("first_id")


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z",
                   id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """Write every page to archives; returns the index directory, one row per block.

    Pages with the same payload of at least 100 bytes are stored once, under the smallest
    page id; the others are revisit records. A page without an id is always stored, and
    rows that repeat the smallest id are each stored. Null payloads are empty, null URLs
    have no target. Columns other than the id, ``url`` and payload are ignored.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    names = ["key", "uri", "at", "size"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, members, captures, at, raw = TaskContext.get().partitionId(), [], [], 0, 0

        def flush() -> pa.RecordBatch:
            uri = write_new(folder, f"pages-{part:06}", ".warc.gz", b"".join(members))
            keys, starts, sizes = zip(*captures, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array([uri] * len(keys)), pa.array(starts), pa.array(sizes)], names)

        for batch in batches:
            for row in map(dict, zip(*([(name, v.as_py()) for v in batch.column(name)] for name in batch.schema.names), strict=True)):
                record = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                members.append(gzip.compress(record, 4, mtime=0))
                captures.append((url_key(row["url"]), at, len(members[-1])))
                at, raw = at + len(members[-1]), raw + len(record)
                if raw >= ARCHIVE_BYTES:
                    yield flush()
                    members, captures, at, raw = [], [], 0, 0
        if members:
            yield flush()

    captures = materialize(with_first_copy(pages, id_col, payload_col).mapInArrow(write, _CAPTURE), "captures")
    return write_index(captures, folder)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into compressed blocks; returns their directory.

    Directory columns: ``first_key``, ``uri``, ``at``, ``size`` and ``captures`` of each block.
    """
    names = ["first_key", "uri", "at", "size", "captures"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, lines, blocks, rows, at = TaskContext.get().partitionId(), [], [], [], 0

        def close_block() -> None:
            nonlocal lines, at
            blocks.append(zlib.compress("\n".join(json.dumps(line) for line in lines).encode()))
            rows.append([lines[0][0], at, len(blocks[-1]), len(lines)])
            at, lines = at + len(blocks[-1]), []

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines.append(line)
                if len(lines) >= BLOCK_CAPTURES:
                    close_block()
        if lines:
            close_block()
        if rows:
            uri = write_new(folder, f"index-{part:06}", ".cdx.z", b"".join(blocks))
            first, starts, sizes, counts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array([uri] * len(first)), pa.array(starts),
                                              pa.array(sizes), pa.array(counts)], names)

    order = ["key", "uri", "at"]  # the file and place let a key with very many captures span several tasks
    rows = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.mapInArrow(write, "first_key string, uri string, at long, size long, captures long"), "directory")


def read_range(uri: str, at: int, size: int) -> bytes:
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        return file.read_at(size, at)


def read_block(uri: str, at: int, size: int) -> list[list]:
    """The captures of one index block: key, archive, place and size of each."""
    return [json.loads(line) for line in zlib.decompress(read_range(uri, at, size)).decode().split("\n")]


def read_archives(directory: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record that the index lists, read from its archive by range.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and, if asked for, ``payload`` (null for revisits).
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
    schema += ", payload binary" * with_payload
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64()} | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows, archive, file = [], None, None
                for _, uri, at, size in sorted(read_block(block["uri"], block["at"], block["size"]), key=lambda c: c[1:3]):
                    if uri != archive:
                        store, path = open_store(uri)
                        archive, file = uri, store.open_input_file(path)
                    rows.append(parse_record(gzip.decompress(file.read_at(size, at))))
                yield pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()], list(kinds))

    return spread(directory.select("uri", "at", "size"), BLOCKS_PER_TASK).mapInArrow(read, schema)


class CaptureIndex:
    """Finds the captures of single URLs.

    Holds the directory, one short row per 1,000 captures, in memory.
    """

    def __init__(self, directory: DataFrame):
        self.blocks = sorted(tuple(r) for r in directory.select("first_key", "uri", "at", "size").toLocalIterator())
        self.keys = [block[0] for block in self.blocks]

    def find(self, url: str | None) -> list[dict]:
        """All records of ``url``, in the order of their archives."""
        key, found = url_key(url), []
        for _, uri, at, size in self.blocks[max(0, bisect.bisect_left(self.keys, key) - 1):bisect.bisect_right(self.keys, key)]:
            lines = read_block(uri, at, size)
            for line in lines[bisect.bisect_left(lines, [key]):]:
                if line[0] != key:
                    break
                found.append(parse_record(gzip.decompress(read_range(*line[1:]))))
        return found


ship_by_value(__name__)
