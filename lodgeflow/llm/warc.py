"""Archive web pages as WARC files with deduplicated payloads, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.corpus import read_table, text_or_empty
from lodgeflow.llm.storage import to_absolute_location
from lodgeflow.llm.warc_source import FILE_BYTES, PARTITION_BYTES, WarcDataSource
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.skew import HotKeys
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import materialize, new_scratch_path

PAGE_ID_HEADER = "X-Page-ID"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# DuckDB SQL equivalent of ``query_archive_pages``.
ARCHIVE_PAGES_SQL = f"""
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        '{_BASE32_DIGITS}'[
            1 + ((('0x' || substr(sha, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM hashed
"""


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read all records from a WARC file or directory, using the schema in ``warc_source``.

    Call this once per scan: Spark keeps a single reader for a loaded Python data source, so scans
    derived from the same DataFrame would share the most recently pushed filters.
    """
    register(spark)
    options = {"payloads": payloads, "partitionBytes": partition_bytes}
    return spark.read.format("warc").options(**options).load(to_absolute_location(path))


def archive_pages(
    pages: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append one WARC record per ``(page_id, url, html)`` row to the ``output_path`` directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and its duplicates as revisits. Smaller payloads are always responses.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes a ``urn:page:`` URI. Null
    ids sort lowest. Rows tied for the largest id are all responses, and duplicate rows produce
    identical records. Other columns are ignored, and empty input produces an empty directory.
    """
    register(pages.sparkSession)
    payload = text_or_empty("html").cast("binary")
    url = F.coalesce("url", F.concat_ws(":", F.lit("urn:page"), "page_id"))
    pages = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256: SHA-1 is the WARC convention, but collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    hashes_df = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    responses_df = materialize(
        hashes_df.groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("page_id", "url")).alias("response"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = salted_join(
        pages, responses_df, ["content"], "left", HotKeys.find(hashes_df, ["content"])
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _records(joined_df, F.lit(date)).write.format("warc").mode("append")
    writer.option("fileBytes", file_bytes).save(to_absolute_location(output_path))


def read_archived_pages(
    spark: SparkSession, path: str, payloads: bool = True
) -> DataFrame:
    """Read one row per response or revisit record, resolving each revisit to its response.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id),
    ``payload_bytes``, ``payload_digest`` and, optionally, ``payload``. Size and digest are
    computed from the stored bytes. They are null for a revisit whose response is missing.
    """
    page_cols = (
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
        **({"payload": F.col("payload")} if payloads else {}),
    }
    responses_df = materialize(
        read_warc(spark, path)
        .filter(F.col("record_type") == "response")
        .withColumns(payload_cols)
        .select(*page_cols, "record_id", *payload_cols)
    )
    revisits_df = materialize(
        read_warc(spark, path, payloads=False)
        .filter(F.col("record_type") == "revisit")
        .select(*page_cols, F.col("refers_to").alias("record_id"))
    )
    referenced_df = (
        responses_df.join(
            revisits_df.select("record_id").distinct(), "record_id", "left_semi"
        )
        .dropDuplicates(["record_id"])
        .select("record_id", F.col("page_id").alias("refers_to"), *payload_cols)
    )
    return (
        salted_join(revisits_df, referenced_df, ["record_id"], "left")
        .unionByName(responses_df, allowMissingColumns=True)
        .withColumn("payload_digest", _hex_to_base32(F.col("payload_digest")))
        .drop("record_id")
    )


def query_archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read back each page's record metadata."""
    archive_path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, sf_dir, "pages"), archive_path)
    return read_archived_pages(spark, archive_path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to 32 characters of RFC 4648 base32."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic UUIDv8, so a revisit can derive its response's id without a lookup."""
    digest = F.sha2(F.to_json(F.struct(page_id_col, url_col, "content")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _records(pages: DataFrame, date: Column) -> DataFrame:
    response_id = F.col("response.page_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(F.col("page_id"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("response.page_id", "response.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("response.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    ).cast("binary")
    return pages.withColumn("sha1", F.sha1("payload")).select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
