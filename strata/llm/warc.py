"""Web pages as WARC archives, and the records of any archive back, damaged ones included.

Archives are written by Spark's own text writer, so they can go to any storage that Spark
reaches and a lost executor leaves no half-written file. A payload met before is written as
a ``revisit`` record that names the first page with it.

The reader checks every record: version line, header, length, the blank lines behind it and
the payload's digest. After a failed check it looks for the next version line, or the next
compressed member, at which a whole valid record starts. Everything after the damage is
recovered, and the bytes in between come back as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

RECORDS_PER_FILE = 2_000
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "archive string, offset long, length long, problem string, type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"

_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_MEMBER = b"\x1f\x8b\x08"
_STEP = 1 << 14
_ROWS, _BYTES = 1_000, 8 << 20


def write_pages(pages: DataFrame, page: str, url: str, content: str, folder: str, least_bytes: int = 100, records_per_file: int = RECORDS_PER_FILE, compression: str = "none") -> None:
    """One record for every row of ``pages``, in archives of at most ``records_per_file`` records under ``folder``.

    Among rows whose content is equal and has ``least_bytes`` bytes or more, the one with the
    smallest ``page`` becomes a ``response``, the others revisit it. A row that repeats the
    smallest id is a response too. NULL content is empty, and without a ``url`` the record has no
    target. ``compression`` (``gzip``) packs each archive as a whole.
    """
    payload = F.coalesce(F.col(content).cast("string"), F.lit(""))
    rows = pages.select(F.col(page).alias("page"), F.regexp_replace(url, "[\r\n]+", " ").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    equal = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    # Few pages are repeated, so the payloads need not move unless the repeated ones are very many.
    known = broadcast_if_small(equal.where("n > 1").select(F.col("digest").alias("known"), "first").checkpoint())
    rows = rows.join(known, F.col("digest") == F.col("known"), "left")
    again = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))

    def line(name: str, *value) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", name("page")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", "sha256:", F.col("digest")),
        F.when(again, F.concat(line("WARC-Profile", PROFILE), line("WARC-Refers-To", name("first")))).otherwise(""),
        line("Content-Type", "application/http;msgtype=response"), line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block,
    )
    writer = rows.select(record).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file)
    writer.option("compression", compression).text(folder)


def _record(data: bytes, start: int) -> tuple[dict | None, int, str | None]:
    """The record at ``start``, where it ends, and why it isn't valid."""
    version = _VERSION.match(data, start)
    if not version:
        return None, start, "no version line"
    stop = data.find(b"\r\n\r\n", version.end())
    if stop < 0:
        return None, start, "header without end"
    lines = [x.partition(":") for x in data[version.end() : stop].decode("utf-8", "replace").split("\r\n")]
    header = {name.strip().lower(): value.strip() for name, _, value in lines}
    size, body = header.get("content-length", ""), stop + 4
    if not re.fullmatch("[0-9]{1,18}", size):
        return None, start, "no length"
    end = body + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None, start, "wrong length"
    block, length = data[body:end], None
    if header.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", head)
    kind, digest = header.get("warc-type"), header.get("warc-payload-digest", "")
    if kind == "revisit":
        size, found = int(length[1]) if length else None, digest.removeprefix("sha256:") or None
    else:
        size, found = len(block), hashlib.sha256(block).hexdigest()
        if digest.startswith("sha256:") and digest != f"sha256:{found}":
            return None, start, "wrong digest"
    named = {k: header[h].strip("<>") if h in header else None for k, h in (("record_id", "warc-record-id"), ("uri", "warc-target-uri"), ("refers_to", "warc-refers-to"))}
    return {"type": kind, **named, "payload_bytes": size, "payload_digest": found, "payload": block}, end + 4, None


def _plain(data: bytes, base: int = 0) -> Iterator[dict]:
    """Records and gaps of uncompressed ``data``, which starts at ``base`` of its archive."""
    at, lost, why = 0, 0, None
    while at < len(data):
        found, end, problem = _record(data, at)
        if found:
            if lost < at:
                yield {"offset": base + lost, "length": at - lost, "problem": why}
            yield {"offset": base + at, "length": end - at, **found}
            at = lost = end
            why = None
        else:
            why = why or problem
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
    if lost < len(data):
        yield {"offset": base + lost, "length": len(data) - lost, "problem": why}


def _unpack(data: memoryview, start: int) -> tuple[bytes, int, bool]:
    """What the compressed member at ``start`` holds, where it ends, and whether it is whole."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not unpacker.eof:
            parts.append(unpacker.decompress(data[at : at + _STEP]))
            at = min(at + _STEP, len(data))
    except zlib.error:
        return b"".join(parts), start, False
    return b"".join(parts), at - len(unpacker.unused_data), unpacker.eof


def _packed(data: bytes) -> Iterator[dict]:
    """Records and gaps of an archive of compressed members. Offsets and lengths are those of the members."""
    view, at, lost = memoryview(data), 0, 0
    while at < len(data):
        content, end, whole = _unpack(view, at) if data.startswith(_MEMBER, at) else (b"", at, False)
        if whole and _VERSION.match(content):
            if lost < at:
                yield {"offset": lost, "length": at - lost, "problem": "broken member"}
            for found in _plain(content):
                yield found | {"offset": at, "length": end - at}
            at = lost = end
        else:
            # Whole records before the damage inside a member are kept; the member still counts as a gap.
            yield from (found | {"offset": at, "length": 0} for found in _plain(content) if "type" in found)
            at = data.find(_MEMBER, at + 1)
            at = len(data) if at < 0 else at
    if lost < len(data):
        yield {"offset": lost, "length": len(data) - lost, "problem": "broken member"}


def read_archive(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and the gaps between them."""
    return _packed(data) if data.startswith(_MEMBER) or not _VERSION.search(data) else _plain(data)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives under ``folder``, compressed or not, and every gap that damage left.

    A record has its ``type``, ids without brackets, target and payload: the content behind the
    HTTP header, with its size and SHA-256 in ``payload_bytes`` and ``payload_digest``. A
    ``revisit`` has those of the payload it refers to, and an empty ``payload``. A gap has a
    ``problem`` and no ``type``; ``offset`` and ``length`` say which bytes were left out. One
    archive is read by one task and must fit in its memory three times.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for found in read_archive(content.as_py()):
                    rows.append({"archive": path.as_py(), **found})
                    size += len(found.get("payload", b""))
                    if len(rows) >= _ROWS or size >= _BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORD.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, RECORD)
