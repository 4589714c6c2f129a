"""Tests for WARC archives and the capture index. Pages and file corruption are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.capture_index import SORT_KEY, build_capture_index, merge_runs
from orderloom.llm.warc import (
    list_archives,
    read_captures,
    resolve_revisits,
    write_archives,
)
from orderloom.llm.warc_records import url_key
from tests.llm.corpus import PAGES_SCHEMA, add_conflicting_columns
from tests.support import january_day, sort_rows, collect_sorted_rows, table


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://m.example.com:8080", "com,example,m:8080)/"),
        ("http://[broken", "http://[broken"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    long_text = "é😀" * 1_000_000
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    cases = [
        (1, "http://a/", None, "revisit", 2),
        (2, None, "", "response", None),
        (3, "http://a/\r\nPage-ID: 9", warc_like_text, "response", None),
        (None, "", long_text, "revisit", -4),
        (-4, "http://a/é", long_text, "response", None),
        (5, "http://b/", "same", "revisit", 6),
        (6, "http://b/", "same", "response", None),
        (6, "http://b/", "same", "response", None),
    ]
    pages = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases]), "payload", "original"
    )
    output_dir = f"{tmp_path}/with space"
    resolved_df = resolve_revisits(
        read_captures(write_archives(pages, output_dir), with_payload=True)
    )
    actual_df = resolved_df.select(
        "page_id", F.col("payload").cast("string"), "record_type", "refers_to"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (n, html or "", *rest) for n, _, html, *rest in cases
    )
    assert resolved_df.where(
        F.col("payload_bytes") != F.octet_length("payload")
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark, PAGES_SCHEMA, [(n, "http://a/", ["ab", "abc"][n % 2]) for n in range(4)]
    )
    pages = pages.withColumn("at", F.timestamp_seconds(F.lit(86_400)))
    archives = write_archives(pages, str(tmp_path), min_revisit_bytes=3, time_col="at")
    assert collect_sorted_rows(
        read_captures(archives), "page_id", "record_type", "timestamp"
    ) == [
        (n, "revisit" if n == 1 else "response", "1970-01-02T00:00:00Z")
        for n in range(4)
    ]


def test_capture_index_is_sorted_across_runs_and_range_partitions(
    spark, draw, tmp_path
):
    urls = ["http://hot.example/"] * 30 + [f"http://example.org/{n}" for n in range(30)]
    rows = [
        (n, draw.choice(urls), draw.choice("ab"), january_day(draw.randint(1, 9)))
        for n in range(600)
    ]
    rows.append((600, urls[0], "a", None))
    pages = table(spark, f"{PAGES_SCHEMA}, at timestamp_ntz", rows).repartition(2)
    archives = write_archives(pages, str(tmp_path), time_col="at", archive_bytes=40_000)
    index_df = build_capture_index(read_captures(archives), f"{tmp_path}/index", 50, 60)
    index_rows = index_df.orderBy("range_no", "position").collect()

    expected, last_capture_by_url = [], {}
    for n, url, html, _ in sorted(
        rows, key=lambda r: (url_key(r[1]), r[3] or datetime.min, r[0])
    ):
        capture_no, previous_html = last_capture_by_url.get(url, (0, None))
        last_capture_by_url[url] = capture_no + 1, html
        expected.append(
            (
                n,
                capture_no + 1,
                sum(row[1] == url for row in rows),
                html != previous_html,
            )
        )
    assert [
        (r.page_id, r.capture_no, r.n_captures, r.changed) for r in index_rows
    ] == expected
    assert [
        tuple(row[name] for name in SORT_KEY) for row in index_rows
    ] == collect_sorted_rows(index_df, *SORT_KEY)
    assert (
        archives.count() > 2
        and len({r.range_no for r in index_rows if r.url == urls[0]}) > 2
    )

    for row in index_rows[::100]:
        gzip_member = Path(row.path.removeprefix("file:")).read_bytes()[row.offset :][
            : row.length
        ]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record


def test_ignores_orphan_files_and_raises_on_corrupt_archives(spark, tmp_path):
    write_archives(
        table(spark, PAGES_SCHEMA, [(1, "http://a/", "intact")]), str(tmp_path)
    )
    (archive,) = (tmp_path / "archives").iterdir()
    content = archive.read_bytes()
    archive.with_name("left-by-a-lost-task.warc.gz").write_bytes(content[:-9])
    archives = list_archives(spark, str(tmp_path))
    assert collect_sorted_rows(read_captures(archives), "page_id") == [(1,)]

    tampered = gzip.compress(gzip.decompress(content).replace(b"intact", b"forged"))
    for corrupted, expected_error in (
        (content[:-9], "cut off"),
        (tampered, "another digest"),
    ):
        archive.write_bytes(corrupted)
        with pytest.raises(Exception, match=expected_error):
            read_captures(archives).collect()
