"""Writing web pages to WARC archives, and a reader that salvages damaged ones.

The reader checks every record: version line, headers, length, end and digest.
When a check fails it searches on for the next gzip member or version line that
passes, so one damaged record costs no other. The bytes in between are
reported as a gap, never dropped in silence.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.workspace import new_folder, stored
from yardline.sources.tables import read_table

RECORD_END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_START = b"\x1f\x8b\x08"
RECORD_OR_MEMBER = re.compile(VERSION.pattern + b"|" + re.escape(GZIP_START))
CHUNK = 1 << 16
RECORDS_PER_FILE = 10_000
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_TYPE = """
    path string, start long, end long, gap string, record_type string, record_id string, uri string,
    refers_to string, payload_digest string, payload_bytes long, payload binary
"""


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a string or binary column as 32 upper-case base32 digits."""
    digits = F.sha1(data)
    # Five hexadecimal digits are 20 bits, and so four digits of base 32.
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes one WARC record for each row of ``pages`` (page_id, url, html) to new files under ``path``.

    The payload is the html in UTF-8; null html is an empty payload. Of the
    pages whose payloads are equal and at least ``min_revisit_bytes`` long, the
    one with the smallest page_id is a response, and the others are revisits
    that refer to it and hold no payload. Files have at most
    ``RECORDS_PER_FILE`` records, so that a reader can hold one in memory.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", sha1_base32(F.col("html")))
    counted = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    repeated = counted.agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # Stored first, so that Spark knows its size and moves the pages only if it is large.
    repeated = stored(repeated.select("digest", "first"), "repeated")
    record = _record(F.col("page_id") != F.col("first"))
    (
        rows.join(repeated, "digest", "left")
        .select(record)
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _record(is_revisit: Column) -> Column:
    """A record without its closing line ends."""
    revisit = F.coalesce(is_revisit, F.lit(False))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        page("first"),
        F.lit("\r\n"),
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        page("page_id"),
        F.lit("\r\nWARC-Target-URI: "),
        uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\n"),
        F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )


@dataclass
class Record:
    """A valid record, or, if ``gap`` gives a reason, bytes that hold none. Positions are those in the file."""

    start: int
    end: int
    gap: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int | None = None


class Damaged(ValueError):
    """The bytes at a position aren't a valid record."""


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in data.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(data: bytes, at: int = 0) -> Record:
    """The record that starts at ``at``; raises ``Damaged`` if any check fails."""
    version = VERSION.match(data, at)
    if not version:
        raise Damaged("no version line")
    end_of_headers = data.find(b"\r\n\r\n", version.end())
    if end_of_headers < 0:
        raise Damaged("headers don't end")
    headers = _headers(data[version.end() : end_of_headers])
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise Damaged("no content length")
    start = end_of_headers + 4
    end = start + int(length)
    if data[end : end + 4] != RECORD_END.encode():
        raise Damaged("no record end where the length puts it")
    payload, size = data[start:end], int(length)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length, size = _headers(http).get("content-length", ""), len(payload)
        if headers.get("warc-type") == "revisit" and length.isascii() and length.isdigit():
            size = int(length)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:].upper():
            raise Damaged("payload doesn't match its digest")
    return Record(at, end + 4, None, headers, payload, size)


def _unzipped(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds, its end, and what is wrong with it, if anything.

    Of a damaged member, it is all that can be read before the damage.
    """
    reader, parts, end = zlib.decompressobj(31), [], at
    while not reader.eof and end < len(data):
        chunk, before = data[end : end + CHUNK], reader.copy()
        try:
            parts.append(reader.decompress(chunk))
        except zlib.error as error:
            # The failed call gave nothing back. Byte by byte, the good part of the chunk comes out.
            with suppress(zlib.error):
                for k in range(len(chunk)):
                    parts.append(before.decompress(chunk[k : k + 1]))
            return b"".join(parts), end, f"gzip: {error}"
        end += len(chunk)
    content = b"".join(parts)
    if not reader.eof:
        return content, end, "gzip member doesn't end"
    return content, end - len(reader.unused_data), "" if content else "empty gzip member"


def _in_member(content: bytes, start: int, end: int, damaged: bool) -> Iterator[Record]:
    """The records of a gzip member, and the gaps between them unless it is ``damaged``, for then it is one itself."""
    for record in salvage(content, VERSION):
        if record.gap is not None:
            if damaged:
                continue
            record.gap += f" (bytes {record.start} to {record.end} of what the gzip member holds)"
        record.start, record.end = start, end
        yield record


def salvage(data: bytes, starts: re.Pattern = RECORD_OR_MEMBER) -> Iterator[Record]:
    """Every valid record of an archive, with gaps for all other bytes.

    Records may be plain, gzipped one by one, or gzipped together. All that
    comes from one gzip member has the member's start and end. A damaged member
    is a gap; the records found in it before the damage come first, and both
    their positions are its start. ``starts`` finds where a record can begin.
    """
    at, gap_start, reason = 0, 0, ""
    while at < len(data):
        end, fault = at, ""
        if starts is RECORD_OR_MEMBER and data.startswith(GZIP_START, at):
            content, end, fault = _unzipped(data, at)
            found = _in_member(content, at, at if fault else end, bool(fault))
        else:
            try:
                found = [parse_record(data, at)]
                end = found[0].end
            except Damaged as error:
                found, fault = [], str(error)
        for record in found:
            if gap_start < at:
                yield Record(gap_start, at, reason)
                gap_start, reason = at, ""
            yield record
        if fault:
            reason = reason or fault
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at, gap_start, reason = end, end, ""
    if gap_start < len(data):
        yield Record(gap_start, len(data), reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap in the archives under ``path``.

    A record has its type, id, target ``uri``, the id it ``refers_to``, and its
    payload with size and digest; a revisit has the size and digest of the
    payload that it stands for, and no payload. For a gap only ``path``,
    ``start``, ``end`` and the reason in ``gap`` are set. A file is read by one
    task. Empty files have no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                held, size = [], 0
                for record in salvage(content.as_py()):
                    held.append(_row(name.as_py(), record))
                    size += len(record.payload)
                    if size > 8 << 20 or len(held) == 5000:
                        yield _batch(held)
                        held, size = [], 0
                if held:
                    yield _batch(held)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_TYPE)


def _row(path: str, record: Record) -> tuple:
    if record.gap is not None:
        return path, record.start, record.end, record.gap, *[None] * 7
    get = record.headers.get
    digest = get("warc-payload-digest", "").removeprefix("sha1:") or None
    names = ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")
    return path, record.start, record.end, None, *map(get, names), digest, record.payload_bytes, record.payload


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    types = [text, number, number, text, text, text, text, text, text, number, pa.binary()]
    names = [part.split()[0] for part in RECORD_TYPE.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back from there."""
    archives = new_folder(spark, "archives")
    pages = read_table(spark, folder, "pages")
    write_archives(pages, archives)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).try_cast(pages.schema["page_id"].dataType)
    return (
        read_archives(spark, archives)
        .where("gap IS NULL")
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )
