"""A content-addressed archive of WARC records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"


def _field(headers: Column, name: str) -> Column:
    """The value of a header line, null if there is none."""
    found = F.regexp_extract(headers, rf"(?md)^{name}: ([^\r\n]*)\r?$", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_shared: int = 1000) -> None:
    """Write a WARC record for each page (``page_id``, ``url``, ``html``).

    ``folder`` gets two tables.  ``payloads`` holds the bytes of each distinct
    payload once, under its SHA-256.  ``records`` holds the exact header block
    of each record with that address.  Among records with equal payloads of at
    least ``least_shared`` bytes, the one with the largest ``page_id`` is a
    response and the others are revisits of it; all other records are
    responses.  A null html is an empty payload, a null url an empty target.
    Rows that share the largest id are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("address", F.sha2("payload", 256))
    stored = pages.groupBy("address").agg(F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    rows = pages.select("page_id", "url", "address", F.sha1("payload").alias("sha1"),
                        F.octet_length("payload").cast("long").alias("size"))
    newest = rows.where(F.col("size") >= least_shared).groupBy("address").agg(F.max("page_id").alias("newest"))
    rows = rows.join(newest, "address", "left")
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"
    http = F.concat(F.lit(f"{http}Content-Length: "), F.col("size"), F.lit(_END * 2))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(_END))
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name("newest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))), F.lit(_END))
    (rows.select("page_id", "address", "size", revisit.alias("revisit"), F.encode(F.concat(head, http), "UTF-8").alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: ``page_id``, the whole ``record`` as bytes, and
    the ``payload`` it stands for (a revisit's own record ends after its
    headers).  A stored payload that doesn't have the digest of its address is
    an error.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
    stored = stored.select("address", intact.alias("payload"))
    end = F.encode(F.lit(_END * 2), "UTF-8")
    body = F.when(F.col("revisit"), F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{folder}/records").join(stored, "address").select(
        "page_id", F.concat("header", body, end).alias("record"), "payload")


def describe_records(records: DataFrame) -> DataFrame:
    """What the records say: ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-1 in hex, of the full payload), ``record_type`` and ``refers_to`` (the
    page that a revisit repeats)."""
    text = F.decode("record", "ISO-8859-1")
    headers = F.substring_index(text, _END * 2, 1)
    return (records.withColumn("_h", headers).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        _field(F.col("_h"), "WARC-Type").alias("record_type"),
        F.regexp_extract(_field(F.col("_h"), "WARC-Refers-To"), "<urn:page:(.*)>", 1)
        .cast(records.schema["page_id"].dataType).alias("refers_to")))
