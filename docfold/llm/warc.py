"""A content-addressed web archive: each payload is stored once, record headers apart.

``write_archive`` turns pages into WARC 1.1 records and stores them as two tables:

    <root>/payloads  one row per distinct payload: its SHA-256 ``address`` and its bytes
    <root>/headers   one row per record: its exact WARC and HTTP header bytes, and the address

Of records with equal payloads, the one with the greatest page id is the
``response``; the others are ``revisit`` records that refer to it.  ``read_archive``
joins the two tables into the original pages, and ``warc_records`` into the exact
bytes of a WARC file's records.  Both compute the digest of every payload they read
and fail if it is not the address under which the payload was stored.

Null payloads are stored as empty ones.  A null URL gives a record without a target
URI; control characters in a URL are percent-encoded, as a header is one line.
Pages that repeat a page id are records of their own, told apart by the record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = r"[\x00-\x20\x7F]"  # what a URL in a header line can't hold, the space included
# Digits of Spark's conv() in base 32, and those of the base32 alphabet of RFC 4648.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it: five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _utc_text(time: Column) -> Column:
    """A moment as ``WARC-Date`` writes it, in UTC whatever the session's zone."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def write_archive(pages: DataFrame, root: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) below ``root``, which must not exist yet.

    Payloads of fewer than ``min_revisit_bytes`` bytes are responses in each of their records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    captured.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{root}/payloads")

    # The record ids are random: they are written down before anything refers to them.
    (captured.select("page_id", "url", "address", F.length("payload").cast("long").alias("payload_bytes"),
                     base32_sha1(F.col("payload")).alias("payload_digest"), F.uuid().alias("record_id"),
                     _utc_text(F.current_timestamp()).alias("captured_at"))
     .write.parquet(f"{root}/captures"))
    captures = spark.read.parquet(f"{root}/captures")

    first = captures.groupBy("address").agg(F.max(F.struct("page_id", "record_id")).alias("response"))
    revisits = (F.col("payload_bytes") >= min_revisit_bytes) & (F.col("record_id") != F.col("response.record_id"))
    encoded = F.transform(F.split("url", ""), lambda c: F.when(c.rlike(CONTROL), F.format_string("%%%02X", F.ascii(c))).otherwise(c))
    url = F.when(F.col("url").rlike(CONTROL), F.array_join(encoded, "")).otherwise(F.col("url"))
    block_bytes = F.lit(len(HTTP_HEADER)) + F.when(revisits, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "record_id")),
        _field("WARC-Date", F.col("captured_at")),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Refers-To", F.when(revisits, F.format_string("<urn:uuid:%s>", "response.record_id"))),
        _field("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"))
    (captures.join(first, "address")
     .select("page_id", "address", header.cast("binary").alias("warc_header"),
             F.lit(HTTP_HEADER).cast("binary").alias("http_header"))
     .write.parquet(f"{root}/headers"))


def _header_field(name: str) -> Column:
    found = F.regexp_extract(F.col("warc_header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def _with_payloads(headers: DataFrame, root: str) -> DataFrame:
    """Headers joined to their payloads, each checked against its address."""
    payloads = headers.sparkSession.read.parquet(f"{root}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    return headers.join(payloads.withColumn("payload", checked), "address")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: its header fields, its page's payload, and the page a revisit refers to."""
    uuid = r"<urn:uuid:([^>]*)>"
    headers = spark.read.parquet(f"{root}/headers").select(
        "page_id", "address", _header_field("WARC-Target-URI").alias("url"),
        F.regexp_extract(_header_field("WARC-Record-ID"), uuid, 1).alias("record_id"),
        _header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(_header_field("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("payload_digest"),
        F.regexp_extract(_header_field("WARC-Refers-To"), uuid, 1).alias("response_id"))
    responses = headers.select(F.col("page_id").alias("refers_to"), F.col("record_id").alias("response_id"))
    # Payloads come last, so that they move once.
    return _with_payloads(headers.join(responses, "response_id", "left"), root).drop("response_id", "address")


def warc_records(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, record): the exact bytes of each record as they stand in a WARC file."""
    block = F.when(_header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return _with_payloads(spark.read.parquet(f"{root}/headers"), root).select(
        "page_id", F.concat("warc_header", "http_header", block, F.lit(b"\r\n\r\n")).alias("record"))
