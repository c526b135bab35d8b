"""Web archives: write captures as WARC records, read them back and assemble captures.

A capture is a response (or a revisit of an earlier one), its request and a metadata
record. The latter two name the response in ``WARC-Concurrent-To``; joining on it puts
the capture together again, wherever its records lie.
"""

from __future__ import annotations

import datetime
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; equal ones revisit the first.
REVISIT_BYTES = 100
#: Captures in one archive file, at most.
CAPTURES_PER_FILE = 2_000
#: Bytes of payload in one batch of parsed records.
BATCH_BYTES = 4 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ["record_id", "record_type", "concurrent_to", "target_uri", "payload_digest", "content_length", "payload"]
_SCHEMA = """record_id string, record_type string, concurrent_to string, target_uri string,
             payload_digest string, content_length long, payload binary"""


def _record(kind: str, record_id: str, date: str, content_type: str, block: Column, **headers: Column) -> Column:
    """One record as text; headers that are null are left out. The writer adds the last \\n."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}\r\nContent-Type: {content_type}\r\n"),
             F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.col(record_id), F.lit(">\r\n"))]
    lines += [F.coalesce(F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value, F.lit("\r\n")), F.lit(""))
              for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n")))
    return F.concat(*lines, block, F.lit("\r\n\r"))


def write_captures(pages: DataFrame, path: str) -> None:
    """Write page_id, url and html of each page as one capture into gzip WARC files.

    The payload is the html in UTF-8; a null one is empty. Of equal payloads of at least
    ``REVISIT_BYTES`` bytes, the page with the smallest id holds the payload and the others
    revisit it. The metadata record holds the page's id and that of the page revisited.
    """
    html = F.coalesce("html", F.lit(""))
    pages = (pages.select("page_id", "url", html.alias("html"))
             .withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)))
    first = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.join(first, "digest", "left").select(
        "page_id", "html", "digest", F.regexp_replace("url", r"\s", "%20").alias("url"),
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"),
        *[F.expr("uuid()").alias(name) for name in ("response_id", "request_id", "metadata_id")])

    about = {"Target_URI": F.col("url")}
    response_id = F.concat(F.lit("<urn:uuid:"), "response_id", F.lit(">"))
    digest = F.concat(F.lit("sha256:"), "digest")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    response = F.when(F.col("refers_to").isNull(), _record(
        "response", "response_id", date, "application/http; msgtype=response", F.concat(http, "html"),
        Payload_Digest=digest, **about)).otherwise(_record(
            "revisit", "response_id", date, "application/http; msgtype=response", http,
            Payload_Digest=digest, Profile=F.lit(_PROFILE), **about))
    request = _record("request", "request_id", date, "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
                      Concurrent_To=response_id, **about)
    fields = [F.coalesce(F.concat(F.lit(f"{name}: "), F.col(name).cast("string"), F.lit("\r\n")), F.lit(""))
              for name in ("page_id", "refers_to")]
    metadata = _record("metadata", "metadata_id", date, "application/warc-fields", F.concat(*fields),
                       Concurrent_To=response_id, **about)
    (captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path))


def _headers(stream) -> dict[str, str]:
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _records(content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(stream)
        block = stream.read(int(headers.get("content-length", 0)))
        length = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            length = _headers(io.BytesIO(head.partition(b"\r\n")[2])).get("content-length")
        yield (headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-concurrent-to"),
               headers.get("warc-target-uri"), headers.get("warc-payload-digest"),
               int(length) if length else None, block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _FIELDS)

    for files in batches:
        for content in files.column("content"):
            rows, size = [], 0
            for row in _records(content.as_py()):
                rows.append(row)
                size += len(row[-1]) + 500
                if size >= BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, plain or gzip.

    Returns record_id, record_type, concurrent_to, target_uri, payload_digest (as
    declared), content_length (of the HTTP headers) and payload: the HTTP body, or the
    whole block of records that are not HTTP. A file has to fit in a task's memory.
    """
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with structs response, request and metadata.

    ``records`` has record_id, record_type, concurrent_to and any other columns. A
    capture without a request or metadata record has null there; of several, one is kept.
    """
    nested = records.select("record_id", "record_type", "concurrent_to", F.struct("*").alias("record"))

    def part(kind: str) -> DataFrame:
        return (nested.where(F.col("record_type") == kind).dropDuplicates(["concurrent_to"])
                .select(F.col("concurrent_to").alias("record_id"), F.col("record").alias(kind)))
    return (nested.where("record_type in ('response', 'revisit')")
            .select("record_id", F.col("record").alias("response"))
            .join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")
            .drop("record_id"))
