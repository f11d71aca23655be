"""Tests for WARC archives and the capture index: lossless round trips and compatibility with other readers."""

import base64
import datetime as dt
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from signalbox.llm import capture_index, queries, warc
from tests.llm.corpus import make_df, write_corpus
from tests.support import read_table_rows, to_sorted_tuples

CRAWL_TIME = dt.datetime(2025, 4, 3, 12, tzinfo=dt.UTC)
# Synthetic pages; one payload resembles a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (-3, "no scheme", "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (-4, "http://example.com/a b\r\nWARC-Type: forged", "same"),
    (-5, "http://example.com/ é😀\x85\x01", "same"),
    (-6, "http://example.com/", "x" * 3_000_000),
    *((-100 - n, "https://example.com/popular", f"version {n % 3}") for n in range(60)),
    *(
        (-200 - n, f"https://{host}/{n}", host)
        for n, host in enumerate(["a.example.org", "example.org:81"] * 4)
    ),
    (-300, "https://example.organic/", "another domain"),
    (-301, "https://examples.org/", "yet another"),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            payload,
            *(
                ("response", None)
                if response_ids[payload] == page_id
                else ("revisit", response_ids[payload])
            ),
        )
        for page_id, payload in payloads.items()
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write several small WARC files and a multi-shard index with four lines per block."""
    archive_dir = tmp_path_factory.mktemp("archive")
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    pages_df = make_df(spark, "pages", EDGE_CASE_PAGES).withColumns(
        {name: F.lit(1) for name in ("payload", "content", "offset")}
    )
    spark.conf.set(config_key, False)
    captures_df = warc.write_archives(
        pages_df, str(archive_dir / "records"), CRAWL_TIME, file_bytes=3000
    )
    capture_index.write_index(
        captures_df, str(archive_dir / "index"), lines_per_block=4
    )
    spark.conf.unset(config_key)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, sample_folder, tmp_path):
    pages = [
        tuple(row.values()) for row in read_table_rows(sample_folder, "pages")
    ] + EDGE_CASE_PAGES
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *rest,
        )
        for page_id, payload, *rest in expected_records(pages)
    ]
    assert to_sorted_tuples(
        queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))
    ) == to_sorted_tuples(expected)


def test_lookup_returns_all_captures_for_key_spanning_blocks_and_shards(spark, archive):
    captures_df = capture_index.lookup_urls(
        make_df(spark, "pages", EDGE_CASE_PAGES), str(archive / "index")
    )
    records_df = warc.read_records(captures_df, str(archive / "records"))
    assert to_sorted_tuples(
        records_df.select("page_id", "payload", "record_type", "refers_to")
    ) == to_sorted_tuples(expected_records(EDGE_CASE_PAGES))
    assert len(list(archive.glob("index/*.idx"))) > 1


def test_url_and_domain_lookups_return_only_matching_captures(spark, archive):
    urls = [
        "HTTP://WWW.example.com:80/popular/#top",
        "http://aaa.aa/",
        "http://zzz.zz/",
        "http://example.com/pop",
    ]
    matches_df = capture_index.lookup_urls(
        make_df(spark, "pages", enumerate(urls)), str(archive / "index")
    )
    assert to_sorted_tuples(
        matches_df.select("page_id", "timestamp")
    ) == to_sorted_tuples((-100 - n, "20250403120000") for n in range(60))
    domains_df = spark.createDataFrame([("example.org",), (None,)], "domain string")
    matches_df = capture_index.lookup_domains(domains_df, str(archive / "index"))
    assert to_sorted_tuples(matches_df.select("page_id")) == to_sorted_tuples(
        (-200 - n,) for n in range(8)
    )


def test_archives_are_standard_gzip_with_valid_record_framing(archive):
    records = []
    for path in archive.glob("records/*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            records.append(dict(line.split(": ", 1) for line in lines))
            length = int(records[-1]["Content-Length"])
            assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
            data = data[length + 4 :]
    response_digests = {
        r["WARC-Record-ID"]: r["WARC-Payload-Digest"]
        for r in records
        if r["WARC-Type"] == "response"
    }
    assert Counter(r["WARC-Type"] for r in records) == Counter(
        row[2] for row in expected_records(EDGE_CASE_PAGES)
    )
    assert all(
        response_digests[r["WARC-Refers-To"]] == r["WARC-Payload-Digest"]
        for r in records
        if "WARC-Profile" in r
    )


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    pages = [
        (1, "u", "long"),
        (1, "u", "long"),
        (2, "u", "long"),
        (None, "u", "long"),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    captures_df = warc.write_archives(
        make_df(spark, "pages", pages), str(tmp_path), CRAWL_TIME, min_revisit_bytes=2
    )
    files = set(tmp_path.iterdir())
    references = to_sorted_tuples(
        warc.read_records(captures_df, str(tmp_path)).select("page_id", "refers_to")
    )
    assert references == [(1, 2), (1, 2), (2, None), (3, None), (4, None), (None, None)]
    warc.write_archives(
        make_df(spark, "pages", pages), str(tmp_path), CRAWL_TIME, min_revisit_bytes=2
    )
    assert set(tmp_path.iterdir()) == files
    unresolved_df = captures_df.withColumn(
        "original", F.when(F.lit(False), F.col("original"))
    )
    with pytest.raises(PythonException, match="another digest"):
        warc.read_records(unresolved_df, str(tmp_path)).collect()


def test_converts_urls_to_surt_keys(spark):
    expected_keys = {
        "https://www.Blog.example.com/A/?y=1&x=2#top": "com,example,blog)/a?x=2&y=1",
        "http://user@example.com:8080": "com,example:8080)/",
        "https://example.com.:443?": "com,example)/",
        "http://[::1]/a b": "[::1])/a%20b",
        "Not a URL": "not%20a%20url",
        None: "about:blank",
    }
    urls_df = make_df(spark, "pages", enumerate(expected_keys))
    assert (
        dict(
            to_sorted_tuples(
                urls_df.select("url", capture_index.to_surt_key(F.col("url")))
            )
        )
        == expected_keys
    )
