"""WARC archives: writing pages, and reading archives that may be damaged.

Archives are gzip members, one per record, as the format asks. Pages with equal
content are written once; the others become revisit records that name the
first. The reader checks every record. Where a check fails it looks for the
next gzip member or version line that starts a valid record, goes on there, and
reports the bytes in between as a gap. Inside a gzip member it does the same, as
far as the member can be decompressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.exact_copies import exact_copies
from tillpoint.llm.storage import small_batches

PAGE_URN = "urn:page:"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: Less than any record's length, so that no record is read twice.
_BORROWED = 16
_HEADER_END = b"\r\n\r\n"
#: Members of less than 16 MB end in a zero byte, the top of their size.
_SMALL = 1 << 24
#: Bytes of archive that are handed on at a time.
_CHUNK = 4 << 20

CATALOGUE = (
    "archive string, start bigint, length bigint, problem string, record_type string, record_id string, refers_to string,"
    " target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record holding an HTTP response; a revisit leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + _HEADER_END + block + _HEADER_END


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", file_bytes: int = 256 << 20) -> None:
    """Write a record per row of ``pages`` into gzip archives below ``path``, each
    of about ``file_bytes`` at most.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one
    with the largest id holds it and the others revisit it. NULL content is
    empty; a page without an id is never referred to.
    """
    own = small_batches(pages).select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                       F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    judged = exact_copies(own, "page_id", "html", carry=["url", "html"]).select(
        "id", "doc.url", F.col("doc.html").cast("binary").alias("payload"),
        F.when(~F.col("kept") & (F.octet_length("doc.html") >= min_revisit_bytes), F.col("keep_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                x = batch.slice(row, 1).to_pylist()[0]
                raw = record_bytes(x["id"], x["url"], x["payload"], x["refers_to"], date)
                member = gzip.compress(raw, 2, mtime=0)
                members.append((member if len(raw) < _SMALL else member + gzip.compress(b"", mtime=0))[:-1])
                size += len(members[-1])
                if size >= _CHUNK:
                    yield joined(members)
                    members, size = [], 0
        if members:
            yield joined(members)

    def joined(members: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\0".join(members)], pa.binary())], names=["members"])

    # The text writer ends each value with a separator of its own: here the zero byte that every member ends in.
    (judged.mapInArrow(run, "members binary").select(F.col("members").cast("string"))
     .write.option("lineSep", "\x00").option("maxRecordsPerFile", max(1, file_bytes // _CHUNK)).text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError names a failed check."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    if (split := data.find(_HEADER_END, at)) < 0:
        raise ValueError("header has no end")
    fields = _fields(data[at:split])
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = split + 4
    end = start + int(fields["content-length"])
    if data[end: end + 4] != _HEADER_END:
        raise ValueError("length does not lead to the record's end")
    block, payload, size = data[start:end], None, None
    if "application/http" in fields.get("content-type", ""):
        head, _, payload = block.partition(_HEADER_END)
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            payload, size = None, int(_fields(head).get("content-length", "0") or 0)
    elif fields.get("warc-type") != "revisit":
        payload, size = block, len(block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if payload is not None and fields.get("warc-payload-digest", "").startswith("sha1:") and payload_digest(payload) != digest:
        raise ValueError("payload does not match its digest")
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest or None, "payload_bytes": size, "payload": payload}, end + 4


def _inflated(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at``, where it ends, and what is wrong
    with it; a damaged one gives its content up to the damage."""
    reader, parts, place, step = zlib.decompressobj(31), [], at, 1 << 16
    while not reader.eof and place < len(data):
        before = reader.copy()
        try:
            parts.append(reader.decompress(data[place: place + step]))
            place += step
        except zlib.error:
            if step == 1:
                return b"".join(parts), place, "damaged gzip member"
            reader, step = before, step >> 8  # closer to the damage
    end = min(place, len(data)) - len(reader.unused_data)
    return b"".join(parts), end, None if reader.eof else "gzip member has no end"


def _plain(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    record, end = _record(data, at)
    return [record], end, None


def _unit(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The records of the gzip member, or the plain record, at ``at``, where
    they end, and why the bytes behind them are lost, if they are."""
    if data[at: at + 2] != b"\x1f\x8b":
        return _plain(data, at)
    raw, end, problem = _inflated(data, at)
    rows = list(_stretches(raw, _plain, _VERSION))
    valid = [i for i, r in enumerate(rows) if "problem" not in r]
    if not valid and (problem or rows):
        raise ValueError(problem or rows[0]["problem"])
    if problem:  # go on behind the last valid record
        rows = rows[: valid[-1] + 1]
        reader, member = zlib.decompressobj(31), data[at: end]
        reader.decompress(member, rows[-1]["start"] + rows[-1]["length"])
        end -= len(reader.unconsumed_tail)
    for r in rows:
        start, length = r.pop("start"), r.pop("length")
        if "problem" in r:
            r["problem"] = f"bytes {start} to {start + length} in the gzip member: {r['problem']}"
    return rows, end, problem


def _stretches(data: bytes, unit: Callable[[bytes, int], tuple[list[dict], int, str | None]], starts: re.Pattern[bytes]) -> Iterator[dict]:
    """What ``unit`` reads of ``data``, and the gaps; behind a failed check it
    goes on at the next match of ``starts``."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            rows, end, lost = unit(data, at)
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            found = starts.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "length": at - gap, "problem": problem}
            gap = None
        after = end
        if lost:
            # A member that is cut off may have taken the first bytes of the next one for its own.
            found = starts.search(data, max(at + 1, end - _BORROWED))
            after = found.start() if found else len(data)
            gap = end = min(end, after)
            problem = lost
        for row in rows:
            yield {"start": at, "length": end - at, **row}
        at = after
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and a row with ``problem`` for
    each stretch of bytes that belongs to none. Records and gaps inside a gzip
    member have the place of the member."""
    return _stretches(data, _unit, _START)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``, gzip or plain.

    Gaps are the rows with a ``problem``: log or store them with
    ``where("problem is not null")``. An archive is read by one task and must
    be smaller than 2 GB; archives usually hold about 1 GB at most.
    """
    schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                        *((n, pa.string()) for n in ("record_type", "record_id", "refers_to", "target_uri", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for row in salvage(content.as_py()):
                    rows.append({"archive": name.as_py(), **row} | ({} if with_payload else {"payload": None}))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, CATALOGUE)
