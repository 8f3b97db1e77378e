"""A content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder with two tables. ``payloads`` holds each distinct payload under its
SHA-256 digest; ``records`` holds every record's exact header and the digest of its payload.
Reading joins them again and checks every payload against its digest. Pages with the same large
payload become one ``response`` record and ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.session import run_folder
from seedling.sources.tables import read_table

#: Payloads below this many bytes are always stored as responses.
REVISIT_BYTES = 1000
#: The date of records of pages that carry none.
NO_DATE = "1970-01-01T00:00:00Z"


def _id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(fields: list[tuple[str, Column]]) -> Column:
    """Header lines up to the blank line; fields without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archive every row of ``pages`` (page_id, url, html) in a new ``folder``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at least 1000
    bytes the one with the largest page_id is the response; a page delivered twice has two equal
    records. Pages without an id have records without one and are never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    slim = pages.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    first = slim.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    revisit = (F.col("size") >= REVISIT_BYTES) & (F.coalesce("page_id", F.lit(-1)) != F.coalesce("response_id", F.lit(-1)))
    header = _header([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _id(F.col("page_id"))),
        ("WARC-Date", F.lit(NO_DATE)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisit, _id(F.col("response_id")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    ])
    slim.join(first, "digest").select("digest", header.alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: ``header``, ``payload`` (that of the response for revisits) and parsed header fields."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    checked = F.coalesce(sound, F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    records = spark.read.parquet(f"{folder}/records").join(payloads.select("digest", checked.alias("payload")), "digest")

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        value = F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
        return F.when(value != "", value)

    page = "<urn:page:(-?[0-9]+)>"
    return records.select(
        "header",
        "payload",
        field("WARC-Record-ID", page).cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", page).cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("payload_digest"),
    )


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as ordinary ``WARC/1.1`` files in a new ``folder``; revisits have an empty block."""
    block = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    # the text writer ends each row with a line feed, the last byte of a record
    records.select(F.concat("header", block, F.lit("\r\n\r"))).write.option("lineSep", "\n").text(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archive back and describe each record."""
    archive = run_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", "refers_to",
    )
