"""Tests for lossless WARC round trips and archive file layout. All pages are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from clustally.llm import queries, warc
from clustally.llm.warc import read_archives, write_archives
from clustally.llm.warc_records import PageRef, format_record, parse_archive
from clustally.workspace import create_local_df
from tests.llm.corpus import LONG_TEXT, prose
from tests.support.compare import assert_same_rows

NAV_HTML = f"<html><nav>{prose('menu', 150)}</nav>"
SITE_PAGES = [
    (i, f"https://example.com/{i}", f"{NAV_HTML}<p>{prose(i, 20)}</p></html>")
    for i in range(300)
]


@pytest.fixture
def pages_of(spark):
    return lambda rows: create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web archives"


def test_archived_pages_query_round_trips_every_page(sample):
    first_ids, expected = {}, []
    for page_id, html in sample.sql("SELECT page_id, html FROM pages ORDER BY page_id"):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_ids[payload])
            if payload in first_ids
            else ("response", None)
        )
        first_ids.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(
        queries.archived_pages(sample.spark, sample.folder).collect(), expected
    )


def test_archive_contains_dictionary_and_one_frame_per_record(pages_of, folder):
    pages = pages_of(SITE_PAGES).coalesce(1)
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    (archive,) = write_archives(pages, str(folder), captured_at=captured_at).collect()
    content = (folder / archive.name).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert (magic, archive.n_records, archive.n_bytes) == (
        0x184D2A5D,
        len(SITE_PAGES),
        len(content),
    )

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    frames, records = content[8 + dict_size :], []
    while frames:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(frames))
        frames = decompressor.unused_data
    for record, (_, url, html) in zip(records, SITE_PAGES, strict=True):
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{html}\r\n\r\n".encode()
        )
        assert (
            f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: {url}\r\n".encode()
            in record
        )
    assert len(content) < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_duplicate_payloads_become_revisits_across_archives(
    spark, pages_of, folder, either_join
):
    pages = [
        (i, url, "<p>the hot page</p>" if i % 3 == 1 else html)
        for i, url, html in SITE_PAGES
    ]
    pages += [(300, "a", "tiny"), (301, "b", "tiny")]
    manifest = write_archives(
        pages_of(pages), str(folder), min_revisit_bytes=5, archive_bytes=9000
    )
    assert sorted(row.name for row in manifest.collect()) == sorted(
        f.name for f in folder.iterdir()
    )
    assert manifest.count() > 8
    expected = [
        (
            i,
            url,
            *(
                ("revisit", 1, None)
                if "hot" in html and i > 1
                else ("response", None, html)
            ),
        )
        for i, url, html in pages
    ]
    columns = "page_id", "url", "record_type", "refers_to", "string(payload)"
    assert_same_rows(
        read_archives(spark, str(folder)).selectExpr(*columns).collect(), expected
    )


def test_edge_case_pages(spark, pages_of, folder):
    forged_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (2, None, None),
        (3, "", ""),
        (None, "u", ""),
        (4, "a b\r\nPage-ID: 9", forged_record),
    ]
    pages += [(5, "long", LONG_TEXT)] * 2
    write_archives(
        pages_of(pages).selectExpr("*", "1 AS payload", "2 AS original"), str(folder)
    )
    columns = "page_id", "url", "refers_to", "payload_bytes", "string(payload)"
    assert_same_rows(
        read_archives(spark, str(folder)).selectExpr(*columns).collect(),
        [
            (2, "about:blank", None, 0, ""),
            (3, "about:blank", 2, 0, None),
            (None, "u", 2, 0, None),
            (4, "a%20b%0D%0APage-ID:%209", None, len(forged_record) + 1, forged_record),
            *[(5, "long", None, len(LONG_TEXT), LONG_TEXT)] * 2,
        ],
    )


def test_empty_input_writes_no_archives_and_existing_folder_is_rejected(
    spark, pages_of, folder
):
    assert write_archives(pages_of([]), str(folder)).collect() == []
    assert read_archives(spark, str(folder)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages_of(SITE_PAGES), str(folder))


def test_commit_is_idempotent_and_leaves_orphaned_drafts_hidden(tmp_path):
    for name in ("kept", "lost"):
        (tmp_path / f"_{name}.warc.zst.draft").touch()
    for _ in range(2):
        list(
            warc._commit_archives(
                [pa.record_batch({"name": ["kept.warc.zst"]})], tmp_path.as_uri()
            )
        )
    assert [path.name for path in tmp_path.glob("*.warc.zst")] == ["kept.warc.zst"]


def test_parse_archive_rejects_corrupt_records():
    record = format_record(PageRef(1, "u"), b"payload", "2024-01-01T00:00:00Z")
    # Deliberately corrupt the record by truncating it or altering its payload.
    for corrupted in (record[:-6], record.replace(b"payload", b"pAyload")):
        with pytest.raises(ValueError):
            list(parse_archive(io.BytesIO(zstandard.compress(corrupted))))
