"""Tests for WARC round trips, indexing and selective reads."""

import gzip
import re
from datetime import UTC, datetime
from hashlib import sha256
from random import Random
from shutil import copytree

import pytest
from pyspark.errors import PythonException

from quayside.llm.warc import (
    coalesce_ranges,
    index_warc,
    read_index,
    read_records,
    write_warc,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import as_multiset, local_path

SCHEMA = "page_id LONG, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


@pytest.fixture
def folder(workspace):
    return workspace.path("crawl")


def list_archives(folder):
    return sorted(local_path(f"{folder}/archives").iterdir())


def test_round_trip_preserves_payload_bytes(spark, folder):
    htmls = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD]
    urls = [
        None,
        "https://example.org/é b\r\nWARC-Type: forged",
        *["https://example.org/?a=1%20"] * (len(htmls) - 2),
    ]
    pages_df = spark.createDataFrame(list(zip(range(99), urls, htmls)), SCHEMA)
    index_df = write_warc(
        with_conflicting_columns(pages_df, "payload", "digest", "offset"), folder
    )
    assert as_multiset(index_df.select("page_id", "url")) == as_multiset(
        enumerate(urls)
    )
    records = sorted(read_records(index_df, folder).collect())
    assert [record.payload for record in records] == [
        (html or "").encode() for html in htmls
    ]
    assert all(
        record.digest == sha256(record.payload).hexdigest() for record in records
    )
    encoded_url = "https://example.org/%C3%A9%20b%0D%0AWARC-Type:%20forged"
    assert [record.url for record in records] == ["about:blank", encoded_url, *urls[2:]]


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    hostile_spark, folder
):
    large, small = "é" * 50, "x" * 99
    rows = [(5, large), (3, large), (3, large), (None, large), (7, small), (8, small)]
    pages_df = hostile_spark.createDataFrame(
        [(page_id, f"https://example.org/{page_id}", html) for page_id, html in rows],
        SCHEMA,
    )
    records_df = read_records(
        write_warc(pages_df, folder, datetime(2024, 6, 30, tzinfo=UTC)), folder
    )
    responses = [(page_id, "response", None) for page_id in (3, 3, 7, 8)]
    expected = [*responses, (5, "revisit", 3), (None, "revisit", 3)]
    assert as_multiset(
        records_df.select("page_id", "record_type", "refers_to")
    ) == as_multiset(expected)

    content = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in list_archives(folder)
    ).decode()
    assert (
        content.count(large) == 2
        and content.count("WARC-Date: 2024-06-30T00:00:00Z\r\n") == 6
    )
    [referenced_id] = set(re.findall("WARC-Refers-To: (.*)", content))
    assert referenced_id in re.findall("WARC-Record-ID: (.*)", content)


def test_filtered_index_reads_only_selected_byte_ranges(spark, folder):
    rows = [
        (page_id, f"https://example.org/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(40)
    ]
    write_warc(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), folder, archive_bytes=4000
    )
    assert len(list_archives(folder)) > 2
    index_df = read_index(spark, folder)
    for entry in index_df.filter("page_id % 3 != 0").collect():
        with open(local_path(f"{folder}/archives/{entry.file}"), "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))
    selected_df = read_records(index_df.filter("page_id % 3 = 0"), folder)
    assert as_multiset(
        selected_df.selectExpr("page_id", "url", "string(payload)")
    ) == as_multiset(rows[::3])
    with pytest.raises(PythonException):
        read_records(index_df, folder).collect()


def test_rebuilt_index_matches_written_index(spark, folder):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            Random(page_id % 7).randbytes(page_id * 999).hex(),
        )
        for page_id in range(30)
    ]
    pages_df = spark.createDataFrame(
        [*rows, (99, "https://example.org/copy", rows[-1][2])], SCHEMA
    ).coalesce(2)
    written_index_df = write_warc(pages_df, folder, archive_bytes=100_000)
    copytree(local_path(f"{folder}/archives"), local_path(f"{folder}_copy/archives"))
    assert as_multiset(index_warc(spark, f"{folder}_copy")) == as_multiset(
        written_index_df
    )


def make_warc_record(record_type, headers, content_block):
    """Build a synthetic gzipped WARC record that mimics crawler output."""
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *headers,
            f"Content-Length: {len(content_block)}",
        ]
    )
    return gzip.compress(b"\r\n\r\n".join([header_text.encode(), content_block, b""]))


def test_indexes_and_reads_external_crawler_archives(spark, folder):
    headers = [
        "WARC-Target-URI: <https://example.org/>",
        "Content-Type:\r\n application/http",
    ]
    gzip_members = [
        make_warc_record("warcinfo", [], b"software: made-up"),
        make_warc_record("request", headers, b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response",
            [*headers, "WARC-Payload-Digest: sha1:MADEUP"],
            b"HTTP/1.1 200 OK\r\n\r\n\xff<p>",
        ),
    ]
    local_path(f"{folder}/archives").mkdir(parents=True)
    local_path(f"{folder}/archives").joinpath("a b+c.warc.gz").write_bytes(
        b"".join(gzip_members)
    )
    local_path(f"{folder}/archives").joinpath("empty.warc.gz").touch()
    records = read_records(index_warc(spark, folder), folder).collect()
    assert {
        record.record_type: (record.url, record.digest, record.payload)
        for record in records
    } == {
        "warcinfo": (None, None, b"software: made-up"),
        "request": ("https://example.org/", None, b""),
        "response": ("https://example.org/", "sha1:MADEUP", b"\xff<p>"),
    }


def test_rejects_truncated_archive(spark, folder):
    local_path(f"{folder}/archives").mkdir(parents=True)
    local_path(f"{folder}/archives/cut.warc.gz").write_bytes(
        make_warc_record("resource", [], b"text")[:-5]
    )
    with pytest.raises(PythonException, match="breaks off"):
        index_warc(spark, folder)


def test_coalesces_nearby_ranges_in_same_file():
    ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 10),
        ("a", 51, 45),
        ("b", 96, 1),
        ("b", 96, 1),
    ]
    entries = [dict(zip(("file", "offset", "length"), entry)) for entry in ranges]
    reads = coalesce_ranges(entries, max_gap=5, read_bytes=40)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41],
        [51],
        [96, 96],
    ]


def test_empty_table_round_trip(spark, folder):
    assert (
        read_records(
            write_warc(spark.createDataFrame([], SCHEMA), folder), folder
        ).collect()
        == []
    )
