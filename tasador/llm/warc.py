"""Web archives: writing page records with duplicates as revisits, and a reader that salvages damaged files.

Archives are gzip files with one member per record.  The reader takes a
member (or, in an uncompressed archive, a record) at a time and checks its
gzip checksum, its length and its payload digest.  After a failed check it
searches for the next member or version line that holds up, goes on from
there, and reports the bytes between as quarantined.  It does the same inside
a member that holds several records, up to where the member is damaged.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.arrow_batches import slices

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
_CHUNK = 1 << 14
_PAGE_URN = "<urn:page:{}>"
#: Pages per archive file, so that one file is a modest unit of work for the reader.
PAGES_PER_FILE = 5000


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _agrees(stated: str, content: bytes) -> bool | None:
    """Whether a digest field (algorithm:value, in base32, hex or base64) fits; None if the algorithm is not known."""
    name, _, value = stated.rpartition(":")
    name = name.strip().lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return None
    digest, value = hashlib.new(name, content).digest(), value.strip().rstrip("=")
    return value.upper() == base64.b32encode(digest).decode().rstrip("=") or value.lower() == digest.hex() or value == base64.b64encode(digest).decode().rstrip("=")


@dataclass
class Record:
    """One archive record; ``error`` set: a gap of bytes that hold no valid record."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    error: str | None = None


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, start: int, vouched: bool = True) -> tuple[Record, int]:
    """The record at ``start`` of plain bytes and where it ends; ValueError if a check fails.

    ``vouched`` False: the bytes failed a checksum, so only a digest can show that the record is whole.
    """
    if data[start : start + len(_VERSION)] != _VERSION:
        raise ValueError("no version line")
    cut = data.find(b"\r\n\r\n", start)
    if cut < 0:
        raise ValueError("unfinished header")
    headers = _fields(data[start:cut])
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = cut + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("content length does not match")
    block, http = data[cut + 4 : end], {}
    whole = _agrees(headers["warc-block-digest"], block) if headers.get("warc-block-digest") else None
    if whole is False:
        raise ValueError("block digest does not match")
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(head)
    if headers.get("warc-payload-digest") and headers.get("warc-type") != "revisit":
        same = _agrees(headers["warc-payload-digest"], block)
        if same is False:
            raise ValueError("payload digest does not match")
        whole = whole or same
    if not vouched and not whole:
        raise ValueError("checksum does not match")
    return Record(start, end + 4, headers, http, block), end + 4


def _inflate(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """(plain bytes, end, error) of the gzip member at ``start``; after an error, what was inflated before it."""
    inflate, plain, end = zlib.decompressobj(wbits=31), [], start
    try:
        while not inflate.eof and end < len(data):
            plain.append(inflate.decompress(data[end : end + _CHUNK]))
            end = min(len(data), end + _CHUNK)
    except zlib.error as e:
        # The failed call gave nothing, so its bytes go in one by one.
        inflate, plain = zlib.decompressobj(wbits=31), []
        plain.append(inflate.decompress(data[start:end]))
        try:
            for at in range(end, len(data)):
                plain.append(inflate.decompress(data[at : at + 1]))
        except zlib.error:
            pass
        return b"".join(plain), at, str(e)
    return b"".join(plain), end - len(inflate.unused_data), None if inflate.eof else "unfinished member"


def _read_at(data: bytes, start: int) -> tuple[list[Record], int]:
    """The records and gaps of the gzip member, or the plain record, at ``start``, and where it ends.

    ValueError if there is no valid record.
    """
    if data[start : start + 3] != _MEMBER:
        record, end = _parse(data, start)
        return [record], end
    plain, end, error = _inflate(data, start)
    vouched = error is None or "incorrect data check" not in error
    records = list(_search(plain, lambda at: _one(plain, at, vouched), _VERSION))
    if plain and all(r.error for r in records) or error and not plain:
        raise ValueError(error or records[0].error)
    if error and vouched and not records[-1].error:
        records.append(Record(start, end, error=error))
    for record in records:
        record.start, record.end = start, end
    return records, end


def _one(data: bytes, start: int, vouched: bool) -> tuple[list[Record], int]:
    record, end = _parse(data, start, vouched)
    return [record], end


def _search(data: bytes, read: Callable[[int], tuple[list[Record], int]], *beginnings: bytes) -> Iterator[Record]:
    """What ``read`` finds from place to place; after a failure it tries the next of the ``beginnings``."""
    beginning = re.compile(b"|".join(map(re.escape, beginnings)))
    at, lost, reason = 0, None, ""
    while at < len(data):
        try:
            records, end = read(at)
        except ValueError as e:
            if lost is None:
                lost, reason = at, str(e)
            following = beginning.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Record(lost, at, error=reason)
            lost = None
        yield from records
        at = end
    if lost is not None:
        yield Record(lost, len(data), error=reason)


def salvage(data: bytes) -> Iterator[Record]:
    """All records of an archive that pass their checks, and the gaps between them.

    A record or gap inside a gzip member has the member's start and end.
    """
    return _search(data, lambda at: _read_at(data, at), _MEMBER, _VERSION)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record or gap of the archive files in ``path``.

    Columns: archive, start and end (bytes in the file), record_id,
    record_type, url, refers_to, payload_bytes, payload_digest, error, and
    payload if asked for.  A revisit has the length and digest of the full
    payload that it refers to and an empty payload of its own.  For a gap
    all but archive, start, end and error is NULL.  Any store that Spark
    reads will do.  A file is read by one task, so it must fit its memory.
    """
    names = ["archive", "start", "end", "record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "error"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), *[pa.string()] * 2]
    if payload:
        names, kinds = [*names, "payload"], [*kinds, pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def row(archive: str, r: Record) -> tuple:
        if r.error is not None:
            return (archive, r.start, r.end, *[None] * 6, r.error, *[None] * payload)
        h = r.headers
        revisit = h.get("warc-type") == "revisit"
        size = int(r.http.get("content-length", 0)) if revisit else len(r.payload)
        digest = h.get("warc-payload-digest", "").rpartition(":")[2] if revisit else payload_digest(r.payload)
        values = (archive, r.start, r.end, h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri"), h.get("warc-refers-to"), size, digest, None)
        return (*values, r.payload) if payload else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                archive, content = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                rows, held = [], 0
                for record in salvage(content):
                    rows.append(row(archive, record))
                    held += len(record.payload)
                    if len(rows) >= 5000 or payload and held > 8 << 20:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kind = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return files.mapInArrow(run, ", ".join(f"`{n}` {kind[k]}" for n, k in zip(names, kinds)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _member(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One gzip member with the response or revisit record of a page."""
    content = (html or "").encode("utf-8")
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n".encode()
    block = http if revisit else http + content
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_PAGE_URN.format('none' if page_id is None else page_id)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(content)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_PAGE_URN.format(refers_to)}"]
    pack = zlib.compressobj(4, wbits=31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzip archives below ``path``.

    Of pages with equal HTML the one with the largest page_id is a response
    and the others are revisits of it.  NULL HTML is an empty payload.  A
    row without page_id, or one that repeats the largest page_id of its
    HTML, is a response too.  Other columns are ignored.

    Only page ids and digests are grouped; the HTML itself is dealt out by
    page, so that many copies of one page do not meet in one task.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    ids = pages.select("page_id", digest.alias("digest")).where("page_id is not null")
    latest = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    revisits = ids.join(latest, "digest").where("page_id < refers_to").distinct()
    records = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([pa.array([_member(*row.values()) for row in part.to_pylist()], pa.binary())], names=["member"])

    members = records.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
    # The text writer puts a separator after each value: an empty gzip member, which readers pass over.
    members.write.option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def page_number(urn: str) -> Column:
    """The page_id in the record id column ``urn``; NULL for a page without one."""
    return F.nullif(F.regexp_extract(urn, r"(-?\d+)>$", 1), F.lit("")).cast("long")
