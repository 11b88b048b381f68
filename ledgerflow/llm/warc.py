"""Web archives written and read with Spark, and assembled to one row per capture.

A capture is three records: the response, or a revisit when an equal payload is
already stored, and the request and metadata records concurrent to it.  Archives
are gzip-compressed text files; reading splits them at record borders.  A block
that itself holds such a border is stored in base64 and says so in its header.

Null payloads are empty.  Of equal payloads the smallest page_id is the
response; repeated rows of that page are all responses.  A null page_id comes
back as null.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import lean_queries

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
BORDER = RECORD_END + VERSION
HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, built from four 40-bit parts."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, record_id: Column, block: Column, *headers: Column) -> Column:
    # The record end after the block can complete a border that the block only begins.
    coded = F.contains(F.concat(block, F.lit(RECORD_END)), F.lit(BORDER))
    body = F.when(coded, F.base64(block.cast("binary"))).otherwise(block)
    return F.concat(F.lit(VERSION + "WARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(">"), *headers,
                    F.when(coded, F.lit("\r\nX-Block-Encoding: base64")).otherwise(F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(RECORD_END), body)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write request, response or revisit, and metadata records of ``pages`` (page_id, url, html).

    ``date`` is the capture time of all records, such as 2024-05-01T00:00:00Z; by default the time of writing.
    """
    date = F.lit("\r\nWARC-Date: " + (date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")))
    payload = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    rows = pages.select("page_id", payload.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", sha1_base32(F.col("html")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(first, "digest").withColumn("capture", F.expr("uuid()"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    main_id = F.concat(F.lit("urn:page:"), page, F.lit(":"), "capture")
    http = F.concat(F.lit(HTTP_OK), F.octet_length("html").cast("string"), F.lit(RECORD_END))
    target = F.concat(F.lit("\r\nWARC-Target-URI: "), "url")
    together = F.concat(F.lit("\r\nWARC-Concurrent-To: <"), main_id, F.lit(">"))
    digest = F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest")
    refers = F.when(is_first, F.lit("")).otherwise(
        F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">")))
    records = F.array(
        _record(F.lit("request"), F.concat(F.lit("urn:request:"), "capture"),
                F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1")), date, target, together),
        _record(F.when(is_first, "response").otherwise("revisit"), main_id,
                F.when(is_first, F.concat(http, "html")).otherwise(http), date, target, digest, refers),
        _record(F.lit("metadata"), F.concat(F.lit("urn:metadata:"), "capture"),
                F.concat(F.lit("pageId: "), page), date, together))
    with lean_queries(pages.sparkSession):
        (rows.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END)
         .option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: type, ids, headers and the decoded block."""
    raw = spark.read.option("lineSep", BORDER).text(path).select(
        F.regexp_replace("value", r"^WARC/1\.1\r\n", "").alias("value"))
    cut = F.instr("value", RECORD_END)
    parts = raw.select(F.expr("left(value, instr(value, '\\r\\n\\r\\n') - 1)").alias("headers"),
                       F.substring(F.col("value"), cut + 4, F.length("value")).alias("rest"))

    def header(name: str) -> Column:
        found = F.regexp_extract("headers", rf"(?m)^{name}: <?(.*?)>?\r?$", 1)
        return F.when(found != "", found)

    length = header("Content-Length").cast("long")
    rest = F.when(F.octet_length("rest") > length, F.expr("left(rest, length(rest) - 4)")).otherwise(F.col("rest"))
    block = F.when(header("X-Block-Encoding") == "base64", F.unbase64(rest).cast("string")).otherwise(rest)
    return parts.select(header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("record_id"),
                        header("WARC-Concurrent-To").alias("concurrent_to"), header("WARC-Target-URI").alias("url"),
                        header("WARC-Refers-To").alias("refers_to"),
                        F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                        block.alias("block"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata concurrent to it.

    The records are read once and meet under the id of the response or revisit, which the others name.
    """
    def one(kinds: list[str], *columns) -> Column:
        return F.first(F.when(F.col("type").isin(kinds), F.struct(*columns)), ignorenulls=True)

    side = F.col("record_id").alias("id"), "block"
    met = (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id"))
           .agg(one(["response", "revisit"], "type", "url", "refers_to", "digest", "block").alias("main"),
                one(["request"], *side).alias("request"), one(["metadata"], *side).alias("metadata"))
           .where("main IS NOT NULL").select("record_id", "main.*", "request", "metadata"))
    is_response = F.col("type") == "response"
    payload = F.when(is_response, F.substring(F.col("block"), F.instr("block", RECORD_END) + 4, F.length("block")))
    found = met.withColumn("payload", payload)
    response = F.struct(
        F.col("type").alias("record_type"), "refers_to",
        F.when(is_response, sha1_base32(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.when(is_response, F.octet_length("payload")).otherwise(
            F.regexp_extract("block", r"Content-Length: (\d+)", 1)).cast("long").alias("payload_bytes"), "payload")
    return found.select("record_id", "url", response.alias("response"), "request", "metadata")
