"""Web archives: writing captures and putting their records together again.

A capture is written as three WARC records: the response, the request and metadata, the
latter two with ``WARC-Concurrent-To`` naming the response.  Where several captures have
the same payload, one keeps it and the others become ``revisit`` records that refer to it.

:func:`read` parses archives file by file, and :func:`captures` joins the records through
their concurrent-to identifiers into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
#: Records in one file.  A file is read as a whole, so this bounds what a task holds.
FILE_RECORDS = 1536

RECORDS = ("record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
           "payload_bytes long, payload_digest string, body binary")


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(page_id, digest, original)`` of the captures that repeat another one's payload."""
    keys = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(first, "digest").where("page_id is null or page_id < original").select(
        "page_id", "digest", "original").distinct()


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A whole record but for the two line ends behind it."""
    lines = [F.lit(f"{VERSION}\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind,
             F.lit("\r\nWARC-Record-ID: "), record_id]
    for name, value in headers:
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive rows ``(page_id, url, html)`` as gzip-compressed WARC files.

    The payload is the HTML in UTF-8, empty for null.  Of equal payloads the one with the
    largest ``page_id`` is kept.  Rows that repeat both id and payload are one capture when
    read again."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("payload"),
                         F.sha1(payload.cast("binary")).alias("digest"))
    same = [F.col("p.page_id").eqNullSafe(F.col("o.page_id")), F.col("p.digest") == F.col("o.digest")]
    rows = pages.alias("p").join(_originals(pages, min_revisit_bytes).alias("o"), same, "left").select("p.*", "original")
    name = lambda kind, page_id: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("|", F.lit(kind), page_id.cast("string"), "digest")),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    own, url = name("capture", F.col("page_id")), F.col("url")
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    about = [("WARC-Target-URI", url), ("WARC-Date", date)]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("original").isNotNull()
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        [*about, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
         ("WARC-Refers-To", F.when(revisit, name("capture", F.col("original")))),
         ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("Content-Type", "application/http; msgtype=response")],
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    request = _record(
        "request", name("request", F.col("page_id")),
        [*about, ("WARC-Concurrent-To", own), ("Content-Type", "application/http; msgtype=request")],
        F.concat(F.lit("GET "), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^#]*)", 1), F.lit("/")),
                 F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")),
                 F.lit("\r\n\r\n")))
    metadata = _record(
        "metadata", name("metadata", F.col("page_id")),
        [*about, ("WARC-Concurrent-To", own), ("Content-Type", "application/warc-fields")],
        F.coalesce(F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")))
    (rows.select(F.explode(F.array(response, request, metadata)).alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _fields(head: bytes) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        out.setdefault(key.strip().lower(), []).append(value.strip())
    return out


def parse(data: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers and block of every record of an archive, compressed or not."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        at = end + 4 + int(fields["content-length"][0])
        yield fields, data[end + 4:at]


def read(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """All records under a folder.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload,
    of a revisit too; they are measured on the payload where the record has it.  ``body``
    is the payload or, for other records, the block; without ``bodies`` only metadata
    keeps it."""

    def row(fields: dict[str, list[str]], block: bytes) -> dict:
        one = lambda name: (fields.get(name) or [None])[0]
        kind, size, digest = one("warc-type"), None, None
        if kind in ("response", "revisit"):
            head, _, block = block.partition(b"\r\n\r\n")
            if kind == "response":
                size, digest = len(block), hashlib.sha1(block).hexdigest()
            else:
                size = int((_fields(head).get("content-length") or [0])[0])
                digest = (one("warc-payload-digest") or "").partition(":")[2]
        return {"record_id": one("warc-record-id"), "type": kind, "uri": one("warc-target-uri"),
                "date": one("warc-date"), "concurrent_to": fields.get("warc-concurrent-to", []),
                "refers_to": one("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
                "body": block if bodies or kind == "metadata" else None}

    kinds = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                       ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("body", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                yield pa.RecordBatch.from_pylist([row(*r) for r in parse(data.as_py())], schema=kinds)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource: its columns, and ``request`` and
    ``metadata`` as nested records, null where there is none.

    Either side may name the other in ``concurrent_to``.  Of several records of one type
    the one with the smallest identifier is taken; a record that is stored twice counts
    once, and records that belong to no capture are left out."""
    main = F.col("type").isin("response", "revisit", "resource")
    mains, others = records.where(main).dropDuplicates(["record_id"]), records.where(~main)
    part = F.struct("record_id", "type", "uri", "date", "body")
    named = others.select(F.explode("concurrent_to").alias("capture"), part.alias("part"))
    naming = mains.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id")).join(
        others, "record_id").select("capture", part.alias("part"))
    of = lambda kind: F.min(F.when(F.col("part.type") == kind, F.col("part"))).alias(kind)
    joined = named.union(naming).groupBy("capture").agg(of("request"), of("metadata"))
    return mains.join(joined, mains["record_id"] == joined["capture"], "left").drop("capture", "concurrent_to")
