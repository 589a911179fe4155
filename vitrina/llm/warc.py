"""A content-addressed web archive.

The archive has two tables.  ``payloads`` holds every distinct payload once,
under its SHA-256 digest; ``records`` holds the exact header block of every
record with the digest of its payload.  Joining the two gives back each record
byte for byte.  A page whose payload was archived under a smaller page_id is a
``revisit`` record: it refers to that page's ``response`` record instead of
repeating the payload, and the join supplies it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Ends a header line, and twice a record.
LINE = "\r\n"

#: Profile of revisit records whose payload equals that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Upper-case base 32 of a digest of 40 hexadecimal digits: 8 characters for every 10."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def header_field(name: str) -> Column:
    """Value of a header line of the column ``header``; NULL when it has none."""
    found = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, least_shared: int = 0, archived_at: datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) in ``folder``, which must not exist yet.

    A NULL html is an empty payload, a NULL url an empty address.  Of equal
    payloads with at least ``least_shared`` bytes the record with the smallest
    page_id is the response and the others are revisits; shorter payloads make
    every record a response.  Repeated rows give repeated records; a row
    without a page_id is a revisit if a numbered page has the same payload, and
    a response otherwise.  The records are dated ``archived_at``, by default now.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    date = (archived_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captured = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                            F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    captured = captured.withColumn("digest", F.sha2("payload", 256))
    (captured.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
     .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha1": base32(F.sha1("payload"))})
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    known = spark.read.parquet(f"{folder}/payloads").drop("payload")
    revisit = ((F.col("payload_bytes") >= least_shared) & F.col("first_page").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_page")))
    # A break inside an address would end its header line.
    address = F.regexp_replace("url", r"[\r\n]+", " ")
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}{LINE}WARC-Refers-To: "), record_id(F.col("first_page")))),
        F.when(~revisit, F.lit("Content-Type: text/html; charset=UTF-8")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(LINE))
    (captured.select("page_id", "url", "digest").join(known, "digest")
     .select("page_id", "digest", header.alias("header")).write.parquet(f"{folder}/records"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it was archived: page_id, header, payload, and record (its bytes).

    The block of a response is its payload, that of a revisit is empty.  Fails when
    bytes no longer match the digest they are stored under.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    intact = F.assert_true(F.sha2("payload", 256) == F.col("digest"), F.lit("archived payload is damaged"))
    payloads = stored.select("digest", F.when(intact.isNull(), F.col("payload")).alias("payload"))
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    end = F.encode(F.lit(LINE * 2), "UTF-8")
    return (spark.read.parquet(f"{folder}/records").join(payloads, "digest")
            .select("page_id", "header", "payload", F.concat(F.encode("header", "UTF-8"), block, end).alias("record")))


def describe_records(records: DataFrame) -> DataFrame:
    """What the records of :func:`read_records` say of every page.

    Returns page_id, payload_bytes and payload_digest (base-32 SHA-1), computed from
    the payload, and record_type and refers_to, read from the header.
    """
    referred = F.regexp_extract(header_field("WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), referred.cast("long").alias("refers_to"))
