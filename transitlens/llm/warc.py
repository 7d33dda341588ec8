"""Writing web pages as WARC archives and reading archives in parallel byte ranges.

Every record is a gzip member of its own. A reader task owns the records whose
members begin in its byte range: it looks for the gzip magic there, takes a
position as a member only if it inflates to a WARC header, and reads the last
record past the end of the range. Any file is so read by as many tasks as it has
ranges, without an index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import read_table, stored
from transitlens.session import shared_dir

REVISIT_BYTES = 100
RANGE_BYTES = 8_000_000
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_RECORD = "urn:page:"
_COLUMNS = ("record_id string, url string, record_type string, refers_to string, payload_bytes bigint, "
            "payload_digest string, payload binary")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local path or a URI."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object | None) -> bytes:
    """One gzip member with a response, or with a revisit of ``refers_to`` that leaves the payload out.

    The HTTP header names the full length and the WARC header the full digest in either case.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_RECORD}{'' if page_id is None else page_id}>", f"WARC-Target-URI: {address}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_RECORD}{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one archive per task into ``folder``; returns the ``path`` and ``bytes`` of each.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    smallest id is a response and the others revisit it. A null page is an empty
    payload; a page without an id is always a response. A task that runs again
    writes a file of another name, and only files named in the result count.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    repeated = rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    marked = rows.join(stored(repeated), "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first") < F.col("id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        path, size, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    out = system.open_output_stream(path, compression=None)
                size += out.write(record(*row))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    system, base = open_folder(folder)
    system.create_dir(base, recursive=True)
    return marked.mapInArrow(write, "path string, bytes bigint")


def _member(data: pa.NativeFile, start: int, size: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``start`` if it holds a WARC record, else None."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    while not unpack.eof and at < size:
        data.seek(at)
        raw = data.read(_CHUNK)
        at += len(raw)
        try:
            parts.append(unpack.decompress(raw))
        except zlib.error:
            return None
        if parts[0] and not parts[0].startswith(b"WARC/"):
            return None
    content = b"".join(parts)
    return (content, at - len(unpack.unused_data)) if unpack.eof and content.startswith(b"WARC/") else None


def records_from(data: pa.NativeFile, start: int, stop: int, size: int) -> Iterator[bytes]:
    """Contents of the records whose members begin at ``start`` or later and before ``stop``."""
    at = start
    while at < stop:
        found = _member(data, at, size)
        if found:
            content, at = found
            yield content
            continue
        data.seek(at + 1)  # not at a record: go to the next magic in the range
        near = data.read(min(_CHUNK, stop - at + len(_MAGIC)))
        place = near.find(_MAGIC)
        at += 1 + place if place >= 0 else max(1, len(near) - len(_MAGIC) + 1)


def _record_name(fields: dict[str, str], field: str) -> str | None:
    """The record that a header names, without brackets and without the scheme of this library's own ids."""
    return fields.get(field, "").strip("<>").removeprefix(_RECORD) or None


def parse(content: bytes) -> tuple:
    """A record's columns, whoever wrote it and whatever its type.

    The payload is what follows the HTTP header, or all of a record without one; its
    digest is computed. A revisit has the length and digest that it states.
    """
    head, _, body = content.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    payload, http = body[:int(fields.get("content-length", len(body)))], b""
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    start = (_record_name(fields, "warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-type", "").lower())
    if start[2] == "revisit":
        length = re.search(rb"(?i)^content-length: *(\d+)", http, re.MULTILINE)
        return (*start, _record_name(fields, "warc-refers-to"), int(length[1]) if length else None,
                fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, None)
    return *start, None, len(payload), hashlib.sha256(payload).hexdigest(), payload


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archives listed by ``path`` and ``bytes``, each file split into byte ranges.

    ``payload`` is null for revisits, whose length and digest are those of the page they repeat.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        names = [field.split()[0] for field in _COLUMNS.split(", ")]
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(path) as data:
                    rows, held = [], 0
                    for content in records_from(data, start, min(start + range_bytes, size), size):
                        rows.append(parse(content))
                        held += len(content)
                        if held > range_bytes:
                            yield _batch(names, rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(names, rows)

    # A stated number of partitions: the list of ranges is tiny, and Spark would else read all in one task.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, _COLUMNS)


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and reads every record back."""
    pages = read_table(spark, data_dir, "pages")
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    files = write_archives(pages, folder).checkpoint()
    kind = pages.schema["page_id"].dataType
    return read_archives(files, folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
