"""Web archives (WARC) written and read by many tasks.

An archive is a row of gzip members, one per record, so reading can begin at any of them. A reading task gets a range of
bytes, looks for the signature of gzip, accepts a place only if what starts there decodes to the head of a record, and
reads every record that starts inside its range, to its end.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import materialize, new_run_dir
from learnlytics.llm.documents import full_text, read_table

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
#: Bytes after which a task begins a new archive, and bytes of a reading task.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 32 << 20
#: Smallest payload for which a copy is stored as a reference.
LEAST_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _head(first: str, fields: dict[str, str]) -> bytes:
    """A first line and header fields; line breaks in a value become spaces."""
    lines = [first, *(f"{name}: {' '.join(value.splitlines())}" for name, value in fields.items())]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with a page's record: a response, or a revisit without payload if it refers to another page."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": url or "about:blank",
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    block = http + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return gzip.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def _parse(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _fields(head)
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return Record(headers, _fields(http), payload)


def _first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Offset of the first record that starts in the range."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(CHUNK * 16, end - at + len(MAGIC) - 1))
        place = data.find(MAGIC)
        while place >= 0:
            file.seek(at + place)
            try:
                if zlib.decompressobj(31).decompress(file.read(CHUNK), 5) == b"WARC/":
                    return at + place
            except zlib.error:
                pass  # these bytes are part of a record's compressed data
            place = data.find(MAGIC, place + 1)
        if len(data) < len(MAGIC):
            break
        at += len(data) - len(MAGIC) + 1
    return None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[Record]:
    """The records of an archive that start at or after ``start`` and before ``end``."""
    at = _first_record(file, start, end)
    if at is None:
        return
    file.seek(at)
    data = b""
    while at < end:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = data or file.read(CHUNK)
            if not data:
                if not parts:
                    return
                raise EOFError(f"the record at byte {at} is cut off")
            at += len(data)
            parts.append(member.decompress(data))
            data = b""
        data = member.unused_data
        at -= len(data)
        yield _parse(b"".join(parts))


def with_references(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Adds ``refers_to``: of pages with an equal payload, the largest page_id for all others, else null.

    Only the digests of payloads that occur more than once are joined to the pages.
    """
    pages = pages.select("page_id", "url", full_text("html").alias("html"))
    digests = pages.filter(F.octet_length("html") >= least_bytes).select(F.unhex(F.sha1("html")).alias("digest"), "page_id")
    copied = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).filter("pages > 1 and original is not null")
    joined = pages.withColumn("payload_digest", F.unhex(F.sha1("html"))).join(copied, F.col("payload_digest") == F.col("digest"), "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each page and returns the archives as (path, size).

    ``pages`` has page_id, url, html and refers_to. ``folder`` must be shared by all executors: a path or a URI that
    Arrow's file systems open. A task that is run again writes new files, and only those of its successful run are listed.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        files, out, size = [], None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or size >= archive_bytes:
                    if out is not None:
                        out.close()
                        files[-1] = (files[-1][0], size)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = system.open_output_stream(f"{root}/{name}", compression=None), 0
                    files.append((f"{folder}/{name}", 0))
                size += out.write(write_record(page_id, url, (html or "").encode(), refers_to, date))
        if out is not None:
            out.close()
            files[-1] = (files[-1][0], size)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in files]), pa.array([s for _, s in files], pa.int64())], ["path", "size"])

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, size long"))


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """The records of all archives in (path, size), in ranges of ``range_bytes``.

    The length and digest of a revisit's payload are those of the page that it refers to; its ``payload`` is null, as
    are all if ``payloads`` is false.
    """
    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def row(record: Record) -> tuple:
        own = record.headers["warc-type"] == "response"
        size = len(record.payload) if own else int(record.http_headers["content-length"])
        digest = base64.b32encode(hashlib.sha1(record.payload).digest()).decode() if own else record.headers["warc-payload-digest"].removeprefix("sha1:")
        return (page(record.headers["warc-record-id"]), record.headers.get("warc-target-uri"), record.headers["warc-type"],
                page(record.headers.get("warc-refers-to")), size, digest, record.payload if own and payloads else None)

    names = [column.split()[0] for column in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranges in batches:
            for path, start in zip(ranges.column("path").to_pylist(), ranges.column("start").to_pylist()):
                system, local = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_file(local) as file:
                    for record in read_range(file, start, start + range_bytes):
                        rows.append(row(record))
                        held += len(record.payload)
                        if len(rows) == 2000 or held > 16 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    starts = archives.filter("size > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    return starts.repartition("path", "start").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes all pages to archives in a new folder of the shared checkpoint folder and reads the records back.

    Null html counts as empty. Rows that repeat the page_id of a payload's response are responses, too.
    """
    archives = write_archives(with_references(pages), new_run_dir(pages.sparkSession, "archives"))
    return read_archives(archives, payloads=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The archive records of all pages."""
    return archive_pages(read_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
