"""Tests for WARC reading and writing. All pages, URLs and corrupt archives are synthetic."""

import gzip
import io
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_duckdb_query,
    collect_records,
    tuples,
)
from tillbook.llm.jobs import archived_pages
from tillbook.llm.warc.archives import archive_pages, list_pages
from tillbook.llm.warc.records import (
    CorruptArchiveError,
    build_gzip_member,
    read_records,
    serialize_record,
)
from tillbook.llm.warc.source import WarcReader, read_warc, write_warc
from tillbook.sources.scratch import create_local_df, stage

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\n\r\n\r\n0\r\n\r\n"
RANDOM_BYTES = random.Random(1).randbytes(200_000)
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nNote: 3\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n",
    serialize_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "http://a.example/1"}, RANDOM_BYTES
    ),
    serialize_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "https://b.example/2",
            "Content-Type": "application/http",
        },
        CHUNKED_RESPONSE,
    ),
]
ENCODINGS = {
    "plain": b"".join(EXTERNAL_RECORDS),
    "members with sizes": b"".join(
        build_gzip_member(record, 1) for record in EXTERNAL_RECORDS
    ),
    "members": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "one member": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    crawl_dir = tmp_path_factory.mktemp("crawl")
    for name, content in {
        **ENCODINGS,
        ".unfinished": b"WARC/1",
        "_SUCCESS": b"",
        "empty": b"",
    }.items():
        (crawl_dir / name).write_bytes(content)
    return str(crawl_dir)


def test_sample_pages_round_trip(spark, sample_corpus):
    assert_same_rows(
        archived_pages(spark, sample_corpus),
        run_duckdb_query(sample_corpus, sql("archived_pages")),
    )


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path, as_if_large):
    long_text = random_text(random.Random(2), 300_000, "fr")
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        long_text,
        "\r\n\r\n" + EXTERNAL_RECORDS[0].decode() * 2,
    ] * 2
    rows = [
        (900 - n, f"http://example.org/é?{n}", html) for n, html in enumerate(payloads)
    ]
    rows += [(n, None, "<p>not found</p>" * 9) for n in range(-5, 60)]
    with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual_df = archived_pages(spark, str(tmp_path), f"file://{tmp_path}/archive")
    assert_same_rows(actual_df, run_duckdb_query(str(tmp_path), sql("archived_pages")))
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "archive").iterdir()
    )
    assert archive_bytes.count(long_text.encode()) == 1


def test_handles_null_ids_duplicate_rows_and_line_breaks_in_urls(spark, target):
    html = "y" * 100
    rows = [(2, "u", html), (2, "u", html), (None, "a\r\nWARC-Type: x", html)]
    archive_pages(create_local_df(spark, rows, PAGE_SCHEMA), target)
    actual = tuples(list_pages(spark, target).drop("payload_digest"))
    expected = [
        *[(2, 100, "response", None, "u")] * 2,
        (None, 100, "revisit", 2, "a%0D%0AWARC-Type: x"),
    ]
    assert sorted(actual, key=str) == expected


def test_empty_input_produces_empty_archive(spark, target):
    archive_pages(create_local_df(spark, [], PAGE_SCHEMA), target)
    assert list_pages(spark, target).isEmpty()


def test_reads_third_party_archives(spark, crawl):
    rows = collect_records(read_warc(spark, crawl))
    expected = [
        ("warcinfo", None, b""),
        ("resource", None, RANDOM_BYTES),
        ("response", 404, b"abc\r\n"),
    ]
    assert [
        (row["record_type"], row["http_status"], row["payload"]) for row in rows
    ] == expected * 4
    assert dict(rows[0]["headers"])["note"] == "one two, 3"
    assert (
        tuples(read_warc(spark, f"{crawl}/plain", payloads=False).select("payload"))
        == [(None,)] * 3
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'resource') AND content_length < 1000",
        "target_uri NOT LIKE 'https%' AND file LIKE '%member%'",
        "NOT target_uri <=> 'http://a.example/1' AND content_type IS NULL",
    ],
)
def test_header_filters_are_pushed_down_and_match_spark_semantics(
    spark, crawl, condition
):
    unfiltered_df = stage(read_warc(spark, crawl).drop("headers"))
    pushdown_df = read_warc(spark, crawl, condition).drop("headers")
    assert re.findall(r" Filter (.*)", physical_plan(pushdown_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]
    assert (
        sorted(tuples(pushdown_df), key=str)
        == sorted(tuples(unfiltered_df.filter(condition)), key=str)
        != []
    )


def test_filters_do_not_leak_between_queries(spark, crawl):
    archive_df = read_warc(spark, crawl)
    responses_df = archive_df.filter(col("record_type") == "response")
    assert (
        responses_df.count(),
        archive_df.count(),
        archive_df.filter("http_status = 404").count(),
    ) == (4, 12, 4)
    union_df = responses_df.union(archive_df.filter(col("record_type") == "warcinfo"))
    assert sorted(tuples(union_df.groupBy("record_type").count())) == [
        ("response", 4),
        ("warcinfo", 4),
    ]


def test_skipped_blocks_are_not_decompressed():
    corrupt_archive = bytearray(ENCODINGS["members with sizes"])
    corrupt_archive[5_000:150_000] = bytes(145_000)
    with pytest.raises(zlib.error):
        gzip.decompress(corrupt_archive)
    records = read_records(
        io.BytesIO(corrupt_archive), lambda headers: headers["warc-type"] == "response"
    )
    assert [block for _, block in records] == [None, None, CHUNKED_RESPONSE]


@pytest.mark.parametrize("wanted", [True, False])
@pytest.mark.parametrize("name", ENCODINGS)
def test_blocks_can_be_skipped_and_truncated_file_raises(name, wanted):
    records = list(read_records(io.BytesIO(ENCODINGS[name]), lambda _: wanted))
    assert [headers["warc-type"] for headers, _ in records] == [
        "warcinfo",
        "resource",
        "response",
    ]
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(ENCODINGS[name][:100_000]), lambda _: wanted))


def test_files_roll_over_and_are_packed_into_partitions(spark, target):
    records_df = spark.range(0, 40, 1, 1).selectExpr(
        "'resource' AS record_type", "binary(repeat('x', 950)) AS block"
    )
    write_warc(records_df, target, compression="none", maxFileBytes=5_000)
    assert len(list(Path(target).glob("part-*.warc"))) == 8
    partitions = WarcReader(
        {"path": target, "maxPartitionBytes": "11000"}, []
    ).partitions()
    assert [len(partition.paths) for partition in partitions] == [2] * 4
    assert read_warc(spark, target).count() == 40
