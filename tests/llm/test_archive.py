import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from pagetempo.llm import archive as archives
from pagetempo.llm.archive import open_archive, write_archive
from pagetempo.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from pagetempo.llm.url_keys import capture_key, url_key
from pagetempo.llm.warc import FileStore, write_records
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    PAGE_SCHEMA,
    collect_multiset,
    make_df,
    with_conflicting_columns,
)

# Synthetic pages, some crafted to break the WARC format: (page_id, url, html, page_id of the revisited response).
EDGE_CASE_ROWS = [
    (0, "http://a.test/", "same", None),
    (2, "https://www.A.test", "same", 0),
    (2, "https://www.A.test", "same", 0),
    (None, "http://a.test/", "same", 0),
    (3, None, None, None),
    (4, "", "", 3),
    (
        -5,
        "http://sub.a.test/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n漢\x00😀",
        None,
    ),
    (6, "http://ab.test/" + "p" * 5000, "long " * 400_000, None),
    (7, "http://ab.test/" + "p" * 5001, "long " * 400_000, 6),
    (0, "http://a.test/", "another page under the same id", None),
    (None, "? #", "alone", None),
]
SKEWED_ROWS = [
    (
        100 + n,
        "http://hot.test/",
        f"page {n}" if n % 3 else "same",
        None if n % 3 else 0,
    )
    for n in range(300)
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS + SKEWED_ROWS, PAGE_SCHEMA),
        "payload",
        "original",
        "key",
        "sha1",
    )
    write_archive(pages, str(archive_dir), file_bytes=20_000, block_lines=4)
    return archive_dir


def read_warc_records(path: Path) -> list[tuple[dict, bytes]]:
    """Parse a WARC file sequentially, as a standard WARC reader would."""
    records = []
    with gzip.open(path) as file:
        while version := file.readline():
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(file.readline, b"\r\n")
            )
            records.append((headers, file.read(int(headers["Content-Length"]))))
            assert version == b"WARC/1.1\r\n" and file.read(4) == b"\r\n\r\n"
    return records


def test_query_matches_reference_sql(spark, shop):
    assert_same_rows(archived_pages(spark, shop), run_sql(shop, ARCHIVED_PAGES_SQL))


def test_all_pages_round_trip_through_index(spark, root):
    archive = open_archive(spark, str(root))
    expected = Counter(
        (
            page_id,
            url,
            "response" if original_id is None else "revisit",
            original_id,
            (html or "").encode(),
        )
        for page_id, url, html, original_id in EDGE_CASE_ROWS + SKEWED_ROWS
    )
    assert (
        collect_multiset(
            archive.read(
                archive.find(
                    make_df(spark, EDGE_CASE_ROWS + SKEWED_ROWS, PAGE_SCHEMA), "capture"
                )
            )
        )
        == expected
    )


def test_warc_files_are_valid_and_revisits_reference_responses(root):
    files = [read_warc_records(path) for path in root.glob("warc/*.warc.gz")]
    assert len(files) > 4 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    pages = [
        (headers, block.split(b"\r\n\r\n", 1)[1])
        for records in files
        for headers, block in records[1:]
    ]
    payloads = {
        headers["WARC-Record-ID"]: payload
        for headers, payload in pages
        if headers["WARC-Type"] == "response"
    }
    assert len(pages) == len(EDGE_CASE_ROWS + SKEWED_ROWS)
    for headers, payload in pages:
        resolved_payload = payloads[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:"
            + base64.b32encode(hashlib.sha1(resolved_payload).digest()).decode()
        )
        assert headers["WARC-Type"] == "response" or payload == b""


@pytest.mark.parametrize(
    "scope, urls, expected",
    [
        (
            "url",
            ["a.test:80/#top", "http://a.test", "http://unknown.test/"],
            [0, 0, 2, 2, None],
        ),
        ("url", ["http://hot.test"], range(100, 400)),
        ("host", ["http://ab.test/anything"], [6, 7]),
        ("domain", ["a.test", "sub.a.test"], [-5, 0, 0, 2, 2, None]),
    ],
)
def test_lookup_by_url_host_and_domain(spark, root, scope, urls, expected):
    captures = open_archive(spark, str(root)).find(
        make_df(spark, [(None, url) for url in urls], PAGE_SCHEMA), scope
    )
    assert Counter(row.page_id for row in captures.collect()) == Counter(expected)


def test_hot_url_lookup_reads_one_directory_and_at_most_two_blocks(
    spark, root, monkeypatch
):
    archive = open_archive(spark, str(root))
    reads = []
    original_read = FileStore.read
    monkeypatch.setattr(
        FileStore,
        "read",
        lambda store, name, *byte_range: reads.append(name)
        or original_read(store, name, *byte_range),
    )
    key = capture_key("http://hot.test/", 251)
    (capture,) = archives._ArchiveReader(archive).captures(
        archives._find_prefix_range(archive.first_keys, key)[-1], key
    )
    assert capture["page_id"] == 251 and 2 <= len(reads) <= 3
    assert (
        sum(first_key.startswith("test,hot)") for first_key in archive.first_keys) > 4
    )


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, tmp_path
):
    pages = make_df(
        spark, [(1, "a", "é"), (2, "b", "é"), (3, "c", "e"), (4, "d", "e")], PAGE_SCHEMA
    )
    write_records(pages, tmp_path.as_uri(), "2024-01-01T00:00:00Z", 0, 10**9).collect()
    archive = write_archive(pages, str(tmp_path), min_revisit_bytes=2)
    result = archive.read(archive.find(pages)).select("page_id", "refers_to")
    assert sorted(result.collect()) == [(1, None), (2, 1), (3, None), (4, None)]
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = write_archive(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        archive.read(archive.find(make_df(spark, EDGE_CASE_ROWS, PAGE_SCHEMA))).count()
        == 0
    )


def test_url_key_reverses_host():
    assert (
        url_key("https://me@www.Blog.example.com/A/?b=1&a=2#top")
        == "com,example,blog)/a?a=2&b=1"
    )
    assert url_key("example.com:8080") == "com,example:8080)/"
