"""Tests for writing WARC archives and reading records through the index, using synthetic pages."""

import gzip
import hashlib
import random

import pytest

from ledgermill.llm.warc import coalesce_ranges, read_pages, write_archives
from tests.llm.support import random_sentence, table, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    large_html = "<p>WARC/1.1\r\n\r\n</p>" * 200_000
    rows = [
        (5, "http://a.example/5", duplicate_html),
        (3, "http://a.example/3", duplicate_html),
        (3, "http://a.example/3", duplicate_html),
        (4, "http://a.example/é\r\nWARC-Type: x", duplicate_html),
        (None, "http://a.example/", duplicate_html),
        (6, None, small_html),
        (7, None, small_html),
        (8, "http://a.example/8", None),
        (9, "http://a.example/9", large_html),
    ]
    crawl_dir = str(tmp_path / "crawl")
    index_df = write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows), "digest", "first"),
        crawl_dir,
    )
    assert_same_rows(
        read_pages(index_df, crawl_dir),
        [
            (5, "http://a.example/5", "revisit", 3, duplicate_html.encode()),
            (3, "http://a.example/3", "response", None, duplicate_html.encode()),
            (3, "http://a.example/3", "response", None, duplicate_html.encode()),
            (
                4,
                "http://a.example/%C3%A9%0D%0AWARC-Type:%20x",
                "revisit",
                3,
                duplicate_html.encode(),
            ),
            (None, "http://a.example/", "response", None, duplicate_html.encode()),
            (6, "about:blank", "response", None, small_html.encode()),
            (7, "about:blank", "response", None, small_html.encode()),
            (8, "http://a.example/8", "response", None, b""),
            (9, "http://a.example/9", "response", None, large_html.encode()),
        ],
    )
    (revisit,) = read_pages(
        index_df.filter("page_id = 5"), f"file://{crawl_dir}"
    ).collect()
    assert (revisit.refers_to, revisit.payload) == (3, duplicate_html.encode())


def test_index_points_to_valid_records_and_only_indexed_records_are_read(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [(n, f"http://a.example/{n}", random_sentence(rng, 100)) for n in range(40)]
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path), file_bytes=4000
    )
    entries = sorted(index_df.collect())
    assert len({entry.file for entry in entries}) > 5
    for entry, (_, url, html) in zip(entries, rows, strict=True):
        archive = (tmp_path / "archives" / entry.file).read_bytes()
        record = gzip.decompress(archive[entry.offset :][: entry.length]).decode()
        header, block = record.split("\r\n\r\n", 1)
        assert (
            header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
            and f"URI: {url}\r\n" in header
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}")
        assert block.endswith(f"{html}\r\n\r\n")
        assert (entry.url, entry.digest) == (
            url,
            hashlib.sha256(html.encode()).hexdigest(),
        )

    # Corrupt one record and simulate a partially written archive left by a lost task.
    with open(tmp_path / "archives" / entries[0].file, "r+b") as archive:
        archive.seek(entries[0].offset + 50)
        archive.write(b"damage")
    (tmp_path / "archives" / "part-lost.warc.gz").write_bytes(b"\x1f\x8b")
    assert (
        len(read_pages(index_df.filter("page_id > 0"), str(tmp_path)).collect()) == 39
    )
    with pytest.raises(Exception, match="damaged WARC record"):
        read_pages(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges():
    locations = [("a", 0), ("a", 10), ("a", 25), ("a", 41), ("b", 51), *[("c", 0)] * 5]
    entries = [
        {"file": f, "offset": pos, "length": 10, "payload_bytes": 0}
        for f, pos in locations
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41],
        [51],
        [0, 0, 0, 0],
        [0],
    ]


def test_round_trip_with_empty_input(spark, tmp_path):
    index_df = write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_pages(index_df, str(tmp_path)).collect() == []
