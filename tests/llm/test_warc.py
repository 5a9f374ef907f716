"""Test WARC round trips and compatibility with archives written by other tools."""

import base64
import gzip
import hashlib
import io
import random

import duckdb
import pytest

from lodgeflow.llm import warc
from lodgeflow.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    extract_payload,
    iter_records,
)
from tests.llm.support import create_test_df
from tests.support import assert_same_rows, get_physical_plan

BLOCKS = [
    b"",
    b"short\r\n\r\nWARC/1.1\r\n",
    random.Random(0).randbytes(3_000_000),
    b"a" * 5000,
]
GZIP_MEMBERS = [
    encode_record({"WARC-Type": f"t{i}"}, block) for i, block in enumerate(BLOCKS)
]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIP_MEMBERS))
COMPRESSION_LAYOUTS = {
    "own": b"".join(GZIP_MEMBERS),
    "plain": UNCOMPRESSED_WARC,
    "whole": gzip.compress(UNCOMPRESSED_WARC, 1),
    "members": b"".join(
        gzip.compress(gzip.decompress(member), 1) for member in GZIP_MEMBERS
    ),
}


def read_warc_bytes(content):
    return iter_records(io.BufferedReader(io.BytesIO(content)))


def pages(spark, rows):
    return create_test_df(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("layout", COMPRESSION_LAYOUTS)
@pytest.mark.parametrize("wanted", [{0, 1, 2, 3}, {1, 3}, {2}, set()])
def test_reads_or_skips_blocks_in_all_compression_layouts(layout, wanted):
    records = enumerate(read_warc_bytes(COMPRESSION_LAYOUTS[layout]))
    actual = [
        (headers["warc-type"], i in wanted and read_block())
        for i, (headers, read_block) in records
    ]
    assert actual == [
        (f"t{i}", i in wanted and block) for i, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", COMPRESSION_LAYOUTS)
@pytest.mark.parametrize("end", [15, 1_000_000, -3])
def test_truncated_file_raises(layout, end):
    with pytest.raises(CorruptArchiveError):
        list(read_warc_bytes(COMPRESSION_LAYOUTS[layout][:end]))


def test_extracts_http_response_body():
    http_record_headers = {"content-type": "application/http; msgtype=response"}
    response_head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n"
    assert (
        extract_payload(
            http_record_headers, response_head + b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
        )
        == b"abc"
    )
    assert extract_payload(http_record_headers, response_head + b"<html>") == b"<html>"
    assert extract_payload({}, response_head) == response_head


def test_sample_pages_match_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    expected = connection.sql(warc.ARCHIVE_PAGES_SQL).fetchall()
    assert_same_rows(warc.query_archive_pages(spark, sample_dir), expected)


def test_edge_case_pages_and_hot_key_payload_round_trip(
    spark, tmp_path, split_hot_keys
):
    long_html = "é" * 2_000_000
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\0"
    cases = [
        ((1, "http://a/", None), 2),
        ((2, None, ""), None),
        ((3, "http://a/\r\nWARC-Type: x", long_html), 4),
        ((4, "http://海/", long_html), None),
        ((5, "http://b/", delimiter_html), None),
        ((5, "http://b/", delimiter_html), None),
        ((None, None, delimiter_html), 5),
        ((None, "http://c/", "alone"), None),
        *(((i, "http://d/", "hot"), 99 if i < 99 else None) for i in range(50, 100)),
    ]
    warc.archive_pages(
        pages(spark, [row for row, _ in cases]), tmp_path, file_bytes=3000
    )
    expected = []
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, record_type, refers_to, len(payload), digest, payload)
        )
    assert_same_rows(warc.read_archived_pages(spark, tmp_path).drop("url"), expected)
    metadata_df = warc.read_warc(spark, tmp_path, payloads=False).select(
        "payload_digest", "payload"
    )
    assert_same_rows(metadata_df, [(f"sha1:{row[4]}", None) for row in expected])
    files = list(tmp_path.iterdir())
    assert len(files) > 3 and all(file.name.endswith(".warc.gz") for file in files)
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"\r\nhot\r\n") for file in files)
        == 1
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(i, "http://a/", html) for i, html in enumerate(["ab", "ab", "abc", "abc"])]
    warc.archive_pages(pages(spark, rows), tmp_path, min_revisit_bytes=3)
    actual = warc.read_archived_pages(spark, tmp_path).select("page_id", "refers_to")
    assert_same_rows(actual, [(0, None), (1, None), (2, 3), (3, None)])


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        ("record_type = 'request'", ["request"]),
        (
            "record_type IN ('request', 'warcinfo') AND content_length < 9",
            ["request", "warcinfo"],
        ),
        ("NOT startswith(target_uri, 'https:')", ["request"]),
        ("target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_predicate_pushdown_skips_filtered_payloads(spark, tmp_path, condition, kinds):
    # Corrupt the response record so that fully decompressing it would fail.
    response_record = encode_record(
        {"WARC-Type": "response", "WARC-Target-URI": "https://a/"}, BLOCKS[2]
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        encode_record({"WARC-Type": "warcinfo"}, b"warcinfo")
        + response_record[:-5000]
        + bytes(5000)
        + encode_record(
            {"WARC-Type": "request", "WARC-Target-URI": "http://a/"}, b"request"
        )
    )
    (tmp_path / "lost-task.warc.gz.open").write_bytes(b"half")
    actual = warc.read_warc(spark, tmp_path).filter(condition).select("payload")
    assert "Filter " not in get_physical_plan(actual)
    assert_same_rows(actual, [(record_type.encode(),) for record_type in kinds])


def test_groups_files_into_partitions_and_reports_corrupt_file_name(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"{i}.warc.gz").write_bytes(GZIP_MEMBERS[1])
    for partition_bytes, n_partitions in ((1, 6), (1 << 20, 2)):
        assert (
            warc.read_warc(
                spark, tmp_path, True, partition_bytes
            ).rdd.getNumPartitions()
            == n_partitions
        )
    (tmp_path / "bad.warc").write_bytes(b"<html>")
    with pytest.raises(Exception, match="bad.warc: no record header"):
        warc.read_warc(spark, tmp_path).collect()


def test_splits_large_file_across_partitions(spark, tmp_path):
    # Each block embeds an archive, so scanning for record boundaries would find false matches.
    blocks = [random.Random(i).randbytes(i * 300) + GZIP_MEMBERS[1] for i in range(40)]
    rows = [({"WARC-Type": str(i)}, block) for i, block in enumerate(blocks)]
    records = spark.createDataFrame(
        rows, "headers map<string, string>, block binary"
    ).coalesce(1)
    warc.register(spark)
    records.write.format("warc").mode("append").option("fileBytes", 300_000).save(
        str(tmp_path)
    )
    (file,) = tmp_path.iterdir()
    expected = [(str(i), block) for i, block in enumerate(blocks)]
    assert [
        read_block()
        for _, read_block in read_warc_bytes(gzip.decompress(file.read_bytes()))
    ] == blocks

    actual = warc.read_warc(spark, tmp_path, True, 50_000).select(
        "record_type", "payload"
    )
    assert actual.rdd.getNumPartitions() >= 5
    assert_same_rows(actual, expected)
    assert warc.read_warc(spark, tmp_path, False, 50_000).count() == len(blocks)

    file.write_bytes(file.read_bytes() * 2)
    concatenated_df = warc.read_warc(spark, tmp_path, True, 50_000).select(
        "record_type", "payload"
    )
    assert concatenated_df.rdd.getNumPartitions() == 1
    assert_same_rows(concatenated_df, expected * 2)


def test_empty_input(spark, tmp_path):
    warc.archive_pages(pages(spark, []), tmp_path / "new")
    assert warc.read_archived_pages(spark, tmp_path / "new").collect() == []
