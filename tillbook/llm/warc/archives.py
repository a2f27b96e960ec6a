"""Archive web pages with payload deduplication, and list the contents of an archive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from tillbook.defaults import LOAD_TIME
from tillbook.llm.expressions import coalesce_empty
from tillbook.llm.warc.source import read_warc, write_warc
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 100, now: datetime = LOAD_TIME
) -> None:
    """Write a WARC record for each (page_id, url, html) row, timestamped ``now`` in UTC.

    When pages share a payload of at least ``min_revisit_bytes``, the one with the smallest id is
    written as a response and the others as revisits that refer to it. Null ids sort last. A null
    html becomes an empty payload, and a null url becomes about:blank. Duplicate rows produce
    duplicate records.
    """
    pages = pages.select(
        "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    large_pages = pages.filter(length("payload") >= min_revisit_bytes)
    digest_counts = large_pages.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("n")
    )
    duplicate_digests = stage(digest_counts.filter("n > 1").drop("n"))
    pages = lookup_join(pages, duplicate_digests, "digest", "left", spread_by="page_id")

    is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("page_id")
    )
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload"), lit("\r\n\r\n")
    ).cast("binary")
    extra_headers = {
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }
    records = pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        lit(f"{now:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("target_uri"),
        when(is_revisit, _build_record_id("first_id")).alias("refers_to"),
        concat(lit("sha256:"), lower(F.hex("digest"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record written by ``archive_pages``, using only the archive.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the payload as read back.
    A revisit takes them from its original response, whose page id is given in ``refers_to``.
    """
    page_id = col("headers")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id")
    payload_cols = ["payload_bytes", "payload_digest"]
    records = read_warc(
        spark, path, where=col("record_type").isin("response", "revisit")
    )
    records = stage(
        records.select(
            page_id,
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response_id"),
            col("target_uri").alias("url"),
        )
    )
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        "response_id", *payload_cols, col("page_id").alias("refers_to")
    )
    revisits = records.filter(col("record_type") == "revisit").drop(*payload_cols)
    revisits = lookup_join(
        revisits, originals.distinct(), "response_id", "left", spread_by="page_id"
    )
    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return all_records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _build_record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and digest, so retried tasks write the same ids."""
    md5_hex = md5(concat_ws(":", id_col, F.hex("digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
