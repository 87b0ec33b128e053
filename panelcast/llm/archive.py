"""A content-addressed web archive: every payload stored once, record headers kept apart.

``records`` holds the exact WARC header text of each page and the SHA-256 of its
payload; ``payloads`` holds each distinct payload once under that digest.  The original
records come back through a join, and digests are computed again from the stored bytes
when the archive is read.

Of pages with equal payloads the one with the largest page_id is the response and the
others revisit it.  Defined results: null html is an empty payload; a null page_id is
never referred to while another page has the payload; repeated rows give a record each;
an empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.storage import run_dir

BASE16_32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = "page_id long, head string, content binary"
PAYLOADS = "content binary, payload binary, response_id long"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def base32(hex_digest: Column) -> Column:
    """A 40-digit hexadecimal SHA-1 in base 32: each five hex digits are four of base 32."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), BASE16_32, BASE32)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_bytes: int = 0) -> None:
    """Store ``pages`` (page_id, url, html) under ``folder``; payloads of fewer than
    ``least_bytes`` bytes are never revisited."""
    spark = pages.sparkSession
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("content", F.unhex(F.sha2("payload", 256)))
    (page.groupBy("content").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response_id"))
     .write.parquet(f"{folder}/payloads"))

    stored = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads").select("content", "response_id")
    rows = (page.withColumn("size", F.length("payload")).withColumn("digest", base32(F.sha1("payload"))).drop("payload")
            .join(stored, "content"))
    revisit = (F.col("size") >= least_bytes) & F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    http = F.format_string(HTTP.format("%d"), "size")
    named = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", named("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", named("response_id")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"), http)
    rows.select("page_id", head.alias("head"), "content").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its payload joined back and the digests of the stored bytes.

    ``record`` is the exact WARC record, ``whole`` whether it is as long as its header says;
    columns nobody asks for aren't shuffled.
    """
    payloads = (spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads")
                .select("content", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                        base32(F.sha1("payload")).alias("payload_digest"),
                        (F.unhex(F.sha2("payload", 256)) == F.col("content")).alias("intact")))
    field = lambda name: F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1)
    return (spark.read.schema(RECORDS).parquet(f"{folder}/records").join(payloads, "content")
            .withColumn("record_type", field("WARC-Type"))
            .withColumn("refers_to", F.expr("try_cast(regexp_extract(head, 'WARC-Refers-To: <urn:page:([0-9-]*)>', 1) as long)"))
            .withColumn("intact", F.col("intact") & (field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")))
            .withColumn("record", F.concat(F.col("head").cast("binary"),
                                           F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))))
            .withColumn("whole", F.length("record") - F.octet_length(F.substring_index("head", "\r\n\r\n", 1)) - 4
                        == field("Content-Length").cast("long")))


def export_warc(records: DataFrame, folder: str) -> None:
    """Write the records of :func:`read_archive` as plain WARC files, which any WARC tool reads."""
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").text(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each page's record."""
    folder = run_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    checked = F.when(F.col("intact") & F.col("whole"), F.col("payload_digest")).otherwise(
        F.raise_error(F.lit("a stored payload doesn't match its digest or its record's length")))
    return read_archive(spark, folder).select("page_id", "payload_bytes", checked.alias("payload_digest"),
                                              "record_type", "refers_to")
