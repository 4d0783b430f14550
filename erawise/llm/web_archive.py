"""Write pages to WARC archives and read them back record by record.

Each record is a gzip member of its own, so archives can be read from any record on and
joined by plain concatenation.  A page whose payload equals an earlier one's becomes a
revisit record: HTTP headers and digest, without the payload.  The reader decompresses a
stream piece by piece, takes as many bytes as each record's content length says, and checks
the digests.

Archives are written with Arrow's file systems, which reach shared disks and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table
from erawise.session import fresh_dir

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One record: its named fields in lower case, its block, and what is wrong with it."""

    fields: dict[str, str]
    block: bytes
    problem: str | None


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A gzip member holding a response record, or a revisit of the page ``refers_to``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the same page always gives the same bytes
        "WARC-Target-URI": " ".join((url or "").split()) or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class MemberStream:
    """The bytes of one gzip member after another, decompressed as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.plain = source, b"", bytearray()
        self.member = zlib.decompressobj(31)

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.packed = self.member.unused_data or self.packed or self.source.read(READ_BYTES)
        self.member, self.plain = zlib.decompressobj(31), bytearray()
        return bool(self.packed)

    def more(self) -> bool:
        """Decompress some more of this member; False at its end."""
        if self.member.eof:
            return False
        packed = self.packed or self.source.read(READ_BYTES)
        if not packed:
            raise EOFError("the archive ends within a record")
        self.plain += self.member.decompress(packed, READ_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.plain.find(mark)) < 0:
            if not self.more():
                raise ValueError("a record without the end of its fields")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.plain) < size and self.more():
            pass
        part = bytes(self.plain[:size])
        del self.plain[:size]
        return part


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order.

    A record that is shorter or longer than its content length, or whose digest is wrong, is
    given with its problem.  An archive that is cut off, or isn't gzip, ends with a record
    that has no fields.
    """
    stream = MemberStream(source)
    while stream.next_member():
        try:
            version, *lines = stream.until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")
            fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}
            size = int(fields.get("content-length", "-1"))
            if not version.startswith("WARC/") or size < 0:
                raise ValueError("not a WARC record")
            block, rest = stream.take(size), stream.take(5)
            while stream.more():
                stream.plain.clear()
        except (EOFError, ValueError, zlib.error) as error:
            yield Record({}, b"", str(error))
            return
        problem = None
        if len(block) != size or rest != b"\r\n\r\n":
            problem = "wrong content length"
        elif fields.get("warc-block-digest", f"sha1:{sha1_digest(block)}") != f"sha1:{sha1_digest(block)}":
            problem = "wrong block digest"
        elif fields.get("warc-type") == "response" and "warc-payload-digest" in fields:
            payload = block.partition(b"\r\n\r\n")[2]
            if fields["warc-payload-digest"] != f"sha1:{sha1_digest(payload)}":
                problem = "wrong payload digest"
        yield Record(fields, block, problem)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the archives' paths.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the smallest page_id keeps
    the payload and the others revisit it.  A null html is an empty payload.  Rows that repeat
    a page_id get a record each.  The result lists whole archives only: what a failed task
    leaves behind isn't in it.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         payload.alias("html"), F.sha1(payload).alias("digest"))
    repeated = stored(
        keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1").drop("pages"), "repeated-payloads")
    revisits = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    ready = keyed.join(repeated, "digest", "left").select("page_id", "url", "html", revisits.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        archive, written, path = None, 0, ""
        for batch in batches:
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (value.as_py() for value in page)
                if archive is None:
                    path, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = files.open_output_stream(f"{root}/{path}", compression=None)
                record = record_bytes(page_id, url, html.encode(), refers_to)
                archive.write(record)
                written += len(record)
                if written >= archive_bytes:
                    archive.close()
                    archive = None
                    yield pa.record_batch({"path": [path], "bytes": [written]})
        if archive is not None:
            archive.close()
            yield pa.record_batch({"path": [path], "bytes": [written]})

    return stored(ready.mapInArrow(write, "path string, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives.

    Returns path, page_id, record_type, url, payload (null for revisits), payload_bytes and
    payload_digest (of the full payload, also for revisits), refers_to and problem (null if
    the record is whole).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        page = lambda value: int(value[len("<urn:page:"):-1]) if value else None
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{path}", compression=None) as source:
                    for fields, block, problem in read_records(source):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = head.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0]
                        kind = fields.get("warc-type")
                        rows.append((path, page(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"),
                                     payload if kind == "response" else None, int(size) if size.strip() else None,
                                     fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                     page(fields.get("warc-refers-to")), problem))
                        held += len(block)
                        if held > 4 << 20 or len(rows) >= 5000:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in RECORDS.items()))


RECORDS = {"path": "string", "page_id": "long", "record_type": "string", "url": "string", "payload": "binary",
           "payload_bytes": "long", "payload_digest": "string", "refers_to": "long", "problem": "string"}


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.record_batch([pa.array(values, kinds[kind]) for values, kind in zip(zip(*rows), RECORDS.values())],
                           names=list(RECORDS))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as found in archives written from them; fails if a record came back damaged."""
    folder = fresh_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_archives(write_archives(table(spark, tables_dir, "pages"), folder), folder)
    whole = F.when(F.col("problem").isNull(), F.col("page_id")).otherwise(
        F.raise_error(F.concat_ws(": ", "path", "problem")).cast("long"))
    return records.select(whole.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
