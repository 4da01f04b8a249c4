"""A content-addressed archive of WARC records.

The archive has two tables. ``payloads`` stores every distinct payload once, under its SHA-256
digest. ``records`` keeps each record's exact header text and the digest of its payload.
Joining them gives the original records back. All of it is built-in Spark functions.

Among records with equal payloads the one with the smallest id is a ``response``; the others
are ``revisit`` records that refer to it. Payloads under ``revisit_from`` bytes aren't worth a
reference: their records are all responses.

Defined cases: a null payload is an empty one; a null url gives an empty target address. Rows
that repeat an id keep a record each and take its type. A row without an id is a revisit of the
smallest id with its payload, or a response if no row with that payload has an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.tables import read_table

BREAK = "\r\n"
HTTP = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 SHA-1. Ten hexadecimal digits make eight base32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def digested(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with their payload, its digests and its size."""
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    return pages.select("page_id", "url", payload.alias("payload")).select(
        "*",
        F.sha2("payload", 256).alias("payload_sha256"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def headers(rows: DataFrame, captured_at: str, revisit_from: int = 0) -> DataFrame:
    """A record header for each digested page. Needs no payload bytes, only their facts."""
    rows = rows.drop("payload")
    first = rows.groupBy("payload_sha256").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(first, "payload_sha256")
    revisit = (
        (F.col("payload_bytes") >= revisit_from)
        & F.col("first_id").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    )
    target = F.coalesce(F.col("url").cast("string"), F.lit(""))
    for char in "\r\n\t ":
        target = F.replace(target, F.lit(char), F.lit(f"%{ord(char):02X}"))
    # A revisit keeps the length of the payload that it doesn't carry.
    http = F.concat(F.lit(HTTP), F.col("payload_bytes").cast("string"), F.lit(BREAK * 2))
    named = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<urn:page:%s>", F.col("page_id")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Refers-To": F.when(revisit, F.format_string("<urn:page:%s>", F.col("first_id"))),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.when(revisit, 0).otherwise(F.col("payload_bytes")) + F.length(http)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    header = F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines, F.lit(""), http)  # leaves out null lines
    return rows.select("page_id", header.alias("header"), "payload_sha256")


def store(pages: DataFrame, path: str, captured_at: str, revisit_from: int = 0) -> None:
    """Write a record per page into a new archive at ``path``, each distinct payload once."""
    rows = digested(pages)
    rows.select("payload_sha256", "payload").dropDuplicates(["payload_sha256"]).write.parquet(f"{path}/payloads")
    headers(rows, captured_at, revisit_from).write.parquet(f"{path}/records")


def payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads. One whose bytes no longer match its digest fails the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("payload_sha256")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_sha256"))).cast("binary")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(damaged))


def field(header: Column, name: str) -> Column:
    """A field's value in a record header; null if it's absent."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains(header, F.lit(f"{BREAK}{name}: ")), value)


def restore(spark: SparkSession, path: str) -> DataFrame:
    """The original records (page_id, record), byte for byte. A revisit carries no payload, so only
    responses fetch theirs."""
    records = spark.read.parquet(f"{path}/records")
    revisit = field(F.col("header"), "WARC-Type") == "revisit"
    responses = records.where(~revisit).join(payloads(spark, path), "payload_sha256")
    return responses.select("page_id", F.concat("header", F.decode("payload", "UTF-8"), F.lit(BREAK * 2)).alias("record")).union(
        records.where(revisit).select("page_id", F.concat("header", F.lit(BREAK * 2)))
    )


def export(restored: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files. The text sink ends each row with a line feed, which
    is the last byte of every record."""
    row = F.expr("left(record, length(record) - 1)")
    restored.select(row.alias("value")).write.option("compression", "gzip").text(path)


def page_archive(spark: SparkSession, base: str, captured_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, put the original records together again and read type, reference and
    payload facts from them."""
    path = work_dir(spark, "warc")
    store(read_table(spark, base, "pages"), path, captured_at)
    # A record's own fields, those of the answer it holds, and the payload are set apart by empty lines.
    parts = F.split("record", BREAK * 2, 3)
    own, answer = (F.concat(F.lit(BREAK), parts[n], F.lit(BREAK)) for n in (0, 1))
    return restore(spark, path).select(
        "page_id",
        field(answer, "Content-Length").cast("bigint").alias("payload_bytes"),
        F.substring_index(field(own, "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        field(own, "WARC-Type").alias("record_type"),
        F.regexp_extract(field(own, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).try_cast("bigint").alias("refers_to"),
    )
