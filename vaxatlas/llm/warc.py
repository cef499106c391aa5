"""Web archives with repeated payloads resolved to revisit records.

Only headers are shuffled to find repeats: page id, payload size and SHA-1
digest.  Of the pages with equal payloads, the one with the largest id is
written in full as a response; the others become revisit records that point to
it and carry no payload.  All records get fresh WARC 1.1 headers.

Archives are written by Spark's own text writer: the blank lines that end a WARC
record serve as its line separator.  So a lost executor's file is written again,
and any file system that Spark knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxatlas.sources.storage import saved

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes of one archive file, about; readers hold a whole file.
FILE_BYTES = 16 << 20


def base32(hex_digest: Column) -> Column:
    """Base 32 (RFC 4648) of a 160-bit hexadecimal digest: 4 letters for every 5 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i + 1, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, size, digest, original) per page: ``original`` is the page to
    refer to, or NULL for a response.

    Payloads of fewer than ``least_bytes`` bytes are always responses.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    headers = saved(headers, "page-headers")
    originals = (
        headers.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original = F.when((F.col("size") >= least_bytes) & (F.col("original") != F.col("page_id")), F.col("original"))
    return headers.join(originals, "digest", "left").select("page_id", "size", "digest", original.alias("original"))


def _record(date: str, urn: str) -> Column:
    """The text of a record, without the blank lines that end it."""
    uri = lambda page: F.concat(F.lit(f"<{urn}:"), page, F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "[\\x00-\\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", uri(F.col("original"))))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(END),
        block,
    )


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html, ...) to
    gzipped archives in ``folder``, which must not exist yet.

    ``date`` is the records' WARC-Date.  A NULL payload is an empty one, a NULL
    address ``about:blank``.  ``page_id`` must be a unique whole number; equal
    rows give equal records.  Other columns are ignored.
    """
    plan = resolve_revisits(pages, least_bytes)
    stored, responses = plan.where("original IS NULL").agg(F.sum("size"), F.count("*")).first()
    plan = plan.distinct().withColumnRenamed("page_id", "planned").hint("shuffle_hash")
    rows = pages.select("page_id", "url", "html").join(plan, F.col("page_id") == F.col("planned"))
    per_file = max(1, FILE_BYTES * responses // max(1, stored or 0))
    records = rows.select(_record(date, f"urn:archive:{uuid.uuid4()}").alias("value"))
    writer = records.write.option("lineSep", END).option("maxRecordsPerFile", per_file)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def parse_records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """(headers, block) of each record of an unzipped archive."""
    at = 0
    while at < len(data):
        head = re.compile(rb"(?s).*?\r\n\r\n").match(data, at)
        if not head:
            raise ValueError(f"no WARC headers at byte {at}")
        first, *lines = bytes(head[0]).decode().rstrip().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        end = head.end() + int(headers["Content-Length"])
        yield headers, data[head.end() : end]
        at = end + len(END)


ARCHIVED = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload)
    per record of the archives that ``write_archives`` wrote.

    Size and digest are those of the full payload.  A response's are computed
    from its bytes, and a wrong digest raises an error; a revisit's come from its
    headers, and its ``payload`` is NULL.
    """
    def page(uri: str | None) -> int | None:
        return int(uri.strip("<>").rpartition(":")[2]) if uri else None

    def row(headers: dict[str, str], block: memoryview) -> tuple:
        http, payload = bytes(block).split(END.encode(), 1)
        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b" ")[2])
        kept = headers["WARC-Type"] == "response"
        if kept:
            size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if found != digest:
                raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
        return page(headers["WARC-Record-ID"]), headers["WARC-Type"], page(headers.get("WARC-Refers-To")), size, digest, payload if kept else None

    names = [x.split()[0] for x in ARCHIVED.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                records = [row(*r) for r in parse_records(memoryview(zlib.decompress(content.as_buffer(), 31)))]
                columns = [pa.array([r[i] for r in records], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, ARCHIVED)
