"""A content-addressed archive of web records: payload bytes once, record headers apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.session import temporary_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(page_id: Column, url: Column, kind: Column, refers_to: Column, sha1: Column, length: Column,
            captured: str) -> Column:
    """The header block of a WARC/1.1 record, with its closing blank line."""
    revisit = kind == "revisit"
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(page_id)), F.lit(f"WARC-Date: {captured}"),
        # A line break inside an address would end the header early.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name(refers_to))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(length).cast("string")),
        F.lit("\r\n"),
    ]
    return F.concat_ws("\r\n", *lines)


def write_archive(pages: DataFrame, target: str, least_revisit: int = 1000,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``page_id, url, html`` as the tables ``payloads`` and ``records`` under ``target``.

    ``payloads`` holds the bytes of each distinct payload once, under its
    SHA-256 digest. Grouping by digest and bytes compares the bytes of equal
    digests, and folds copies before they leave their task. ``records`` holds
    the exact WARC header of every page and the digest of its payload.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one
    with the largest id is the response and the others revisit it; rows that
    repeat that id are responses too. Smaller payloads are always responses.
    A null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest", "payload").agg(F.max("page_id").alias("response_id")) \
        .write.option("compression", "zstd").parquet(f"{target}/payloads")
    stored = pages.sparkSession.read.parquet(f"{target}/payloads").select("digest", "response_id")
    named = rows.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                        F.octet_length("payload").alias("length")).join(stored, "digest")
    again = (F.col("length") >= least_revisit) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    named.withColumn("kind", F.when(again, "revisit").otherwise("response")).select("digest", _header(
        F.col("page_id"), F.col("url"), F.col("kind"), F.col("response_id"), F.col("sha1"), F.col("length"),
        captured).alias("header")).write.option("compression", "zstd").parquet(f"{target}/records")


def read_payloads(spark: SparkSession, target: str) -> DataFrame:
    """``digest, payload`` of an archive; a payload that does not match its digest is an error."""
    stored = spark.read.parquet(f"{target}/payloads")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload"))


def read_records(spark: SparkSession, target: str, payloads: DataFrame | None = None) -> DataFrame:
    """Every record again: ``header`` and the columns of its payload, joined by digest.

    Revisits come with the payload that they refer to. ``payloads`` may hold
    columns derived from ``read_payloads`` where the bytes themselves aren't needed.
    """
    payloads = read_payloads(spark, target) if payloads is None else payloads
    return spark.read.parquet(f"{target}/records").join(payloads, "digest").drop("digest")


def header_field(name: str) -> Column:
    """The value of a field of the column ``header``; null where the record lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back, and describe each record that came out of it."""
    target = temporary_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target)
    sizes = read_payloads(spark, target).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))

    def page(field: str) -> Column:
        return F.nullif(F.regexp_extract(header_field(field), r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")

    return read_records(spark, target, sizes).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
