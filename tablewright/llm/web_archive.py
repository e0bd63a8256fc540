"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest; the exact header of
every record is kept in a table of its own.  Records are put together again by
a join, and each payload's digest is verified on the way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.session import new_run_dir

LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """Folders of one archive."""

    root: str

    @property
    def headers(self) -> str:
        return f"{self.root}/headers"

    @property
    def payloads(self) -> str:
        return f"{self.root}/payloads"


def record_uri(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The header block of a WARC/1.1 record, lines ended by CRLF."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.coalesce(record_uri(F.col("page_id")), F.lit("<urn:page:unknown>"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", one_line),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_uri(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))), F.lit("\r\n"))


def write_archive(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write a record for every row of ``pages`` (``page_id, url, html``).

    Of the records with equal payloads of at least ``LEAST_REVISIT_BYTES``, the
    one with the smallest page id is a response and the others revisit it;
    shorter payloads always make responses.  A null html is an empty payload
    and a null url an empty one.  Repeated page ids make repeated records, all
    of them responses where that id is the smallest.  If all ids of a payload
    are null, each record is a response.
    """
    archive = Archive(root)
    rows = unique_columns(pages, "page_id", "url", "html").withColumn("payload", F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    keyed = rows.withColumn("digest", F.sha2("payload", 256))
    keyed.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(archive.payloads)

    records = keyed.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    first = (records.filter(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_page")))
    revisits = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    typed = (records.join(first, "digest", "left").withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
             .withColumn("refers_to", F.when(revisits, F.col("first_page"))))
    typed.select("page_id", "digest", "payload_bytes", "record_type", "refers_to", _header(date).alias("header")).write.parquet(archive.headers)
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record with its exact ``header`` and full ``payload``, also for
    revisits.  A payload whose bytes no longer have the digest that they are
    stored under stops the job."""
    actual = F.sha2("payload", 256)
    verified = spark.read.parquet(archive.payloads).select("digest", F.when(actual == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload"))
    return spark.read.parquet(archive.headers).join(verified, "digest")


def export_warc(spark: SparkSession, archive: Archive, path: str) -> None:
    """Write the archive as gzipped WARC text files that other tools read.  A
    revisit has no payload there, as its header says."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    (read_archive(spark, archive).select(F.concat("header", body).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe the records read back."""
    archive = write_archive(corpus_table(spark, folder, "pages"), new_run_dir(spark, "web-archive"))
    field = lambda name: F.regexp_extract("header", rf"(?m)^{name}: (.*)$", 1)
    referred = F.regexp_extract(field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), F.when(referred != "", referred).cast("bigint").alias("refers_to"))
