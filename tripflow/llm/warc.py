"""Web archives: writing pages as WARC records, and reading damaged archives back.

Archives are gzip files with one member per record, written by Spark's text
writer. The writer puts a separator after every row; as a gzip member ends in
its length, whose top byte is zero below 16 MB, the separator is that zero
byte. (Longer records get an empty member behind them, which ends in zero too.)

The reader checks each member, record header, length and digest. After a failed
check it searches for the next place where a valid member or version line
starts, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize, work_dir
from .text import rows_of

LEAST_SHARED_BYTES = 100  # shorter payloads are stored each time
RECORDS_PER_FILE = 5_000  # the reader takes a file at a time

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
HEADER_END = b"\r\n\r\n"
RECORD_END = b"\r\n\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def digest_label(digest: bytes) -> str:
    return "sha256:" + base64.b32encode(digest).decode().rstrip("=")


def _digest_of(label: str) -> str | None:
    """The hex form of a digest label, or None when it is not a SHA-256 one."""
    kind, _, value = label.partition(":")
    try:
        raw = base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return None
    return raw.hex() if kind.lower() == "sha256" and len(raw) == 32 else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response record, or a revisit of page ``refers_to``, ending in a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: {digest_label(digest)}",
        f"WARC-Block-Digest: {digest_label(hashlib.sha256(block).digest())}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packed = _member("\r\n".join(lines).encode() + HEADER_END + block + RECORD_END)
    return packed if packed[-1] == 0 else packed + _member(b"")


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    start: int
    end: int
    reason: str


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and the position behind it; raises ValueError when it is damaged."""
    unpacker, parts, step = zlib.decompressobj(31), [], 1 << 16
    start = at
    try:
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(data[at : at + step]))
            at += step
    except zlib.error as error:
        raise ValueError(f"damaged member: {error}") from error
    if not unpacker.eof:
        raise ValueError("member cut short")
    end = min(at, len(data)) - len(unpacker.unused_data)
    if end <= start:
        raise ValueError("empty member")
    return b"".join(parts), end


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The plain record at ``at`` and the position behind it; raises ValueError when a check fails."""
    head_end = data.find(HEADER_END, at)
    if not data.startswith(VERSION, at) or head_end < 0:
        raise ValueError("no version line")
    headers = {}
    for line in data[at:head_end].decode(errors="replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no length")
    start = head_end + len(HEADER_END)
    end = start + int(headers["content-length"])
    block = data[start:end]
    if data[end : end + len(RECORD_END)] != RECORD_END:
        raise ValueError("wrong length")
    declared = headers.get("warc-block-digest")
    if declared and _digest_of(declared) != hashlib.sha256(block).hexdigest():
        raise ValueError("wrong digest")
    return Record(headers, block), end + len(RECORD_END)


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """Every readable record of an archive in order, with a Gap for each stretch of bytes that is not.

    Members and plain records may alternate. Positions count bytes of the file;
    what is damaged inside a valid member is reported as a gap over that member.
    """
    at, lost, reason = 0, None, ""
    ahead = {MEMBER: -1, VERSION: -1}  # the next place where each may start, once looked up
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end = _unpack(data, at)
                found: list[Record | Gap] = []
                if content:
                    inner = list(salvage(content)) if not content.startswith(MEMBER) else [Gap(0, 0, "nested member")]
                    found = [Gap(at, end, x.reason) if isinstance(x, Gap) else x for x in inner]
            else:
                one, end = _parse(data, at)
                found = [one]
        except ValueError as error:
            if lost is None:
                lost, reason = at, str(error)
            for mark, place in ahead.items():
                if place <= at:
                    found_at = data.find(mark, at + 1)
                    ahead[mark] = len(data) if found_at < 0 else found_at
            at = min(ahead.values())
            continue
        if lost is not None:
            yield Gap(lost, at, reason)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Gap(lost, len(data), reason)


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> str:
    """Writes one record per row and returns the archives' folder, under the shared checkpoint folder.

    Of rows with equal payloads of at least LEAST_SHARED_BYTES, those with the
    smallest id are response records and the others revisit it; rows without an id
    are responses. Null html is an empty payload, a null url is left out, and other
    columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(html_column).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    long_enough = F.octet_length("payload") >= LEAST_SHARED_BYTES
    first = rows.filter(long_enough).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    first = materialize(first.filter("copies > 1").drop("copies"), "shared-payloads")
    refers_to = F.when(long_enough & (F.col("id") > F.col("first")), F.col("first"))
    placed = rows.join(first, "digest", "left").withColumn("refers_to", refers_to)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [record(*row)[:-1] for row in rows_of([batch], "id", "url", "payload", "digest", "refers_to")]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    members = placed.select("id", "url", "payload", "digest", "refers_to").mapInArrow(pack, "member binary")
    folder = work_dir(spark, "archives")
    members.select(F.col("member").cast("string").alias("value")).write.options(lineSep="\0", maxRecordsPerFile=RECORDS_PER_FILE).text(folder)
    return folder


READ_SCHEMA = (
    "path string, page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
    "payload_digest string, gap_start long, gap_end long, gap_reason string"
)


def _page_of(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?[0-9]+)>", urn or "")
    return int(number[1]) if number else None


def _row(path: str, item: Record | Gap) -> tuple:
    if isinstance(item, Gap):
        return (path, *[None] * 7, item.start, item.end, item.reason)
    head, _, payload = item.block.partition(HEADER_END)
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", head)
    kind = item.headers.get("warc-type")
    return (
        path,
        _page_of(item.headers.get("warc-record-id")),
        item.headers.get("warc-target-uri"),
        kind,
        _page_of(item.headers.get("warc-refers-to")),
        None if kind == "revisit" else payload,
        int(length[1]) if length else len(payload),
        _digest_of(item.headers.get("warc-payload-digest", "")) if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
        None,
        None,
        None,
    )


def read_archives(spark, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record found in the archives of ``folder``, and every gap (rows with ``gap_start``).

    ``payload_bytes`` and ``payload_digest`` describe the full payload; a revisit
    record carries both without the payload itself. Without ``with_payload`` the
    payloads are checked but not returned.
    """
    schema = pa.schema(
        [
            ("path", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("gap_start", pa.int64()), ("gap_end", pa.int64()), ("gap_reason", pa.string()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in rows_of(batches, "path", "content"):
            rows: list[tuple] = []
            for item in salvage(content):
                row = _row(path, item)
                rows.append(row if with_payload else (*row[:5], None, *row[6:]))
                if len(rows) == 500:
                    yield _batch(rows, schema)
                    rows = []
            yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
