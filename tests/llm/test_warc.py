"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

from blotter.llm.queries import archived_pages, read_table
from blotter.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
RESPONSE = (
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    b"5;note=x\r\nhello\r\nA\r\n, archive\xff\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_warc_record(kind, block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{''.join(lines)}Content-Type: application/http\r\n"
    return (
        f"{header}content-length:\r\n {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(origin, surplus=0):
    origin_fields = {"Segment_Origin_ID": origin}
    total_length = len(RESPONSE) + surplus
    return [
        make_warc_record("response", RESPONSE[:50], Record_ID=origin, Segment_Number=1),
        make_warc_record(
            "continuation", RESPONSE[50:70], Segment_Number=2, **origin_fields
        ),
        make_warc_record(
            "continuation",
            RESPONSE[70:],
            Segment_Number=3,
            Segment_Total_Length=total_length,
            **origin_fields,
        ),
    ]


def test_round_trip_preserves_page_payloads(spark, tmp_path, any_limits):
    embedded_warc = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n0\r\n\r\n\x00"
    long_html = "😀 long " * 30_000
    rows = [
        (1, "http://a.example/x y\r\nPage-ID: 9", embedded_warc),
        (2, None, None),
        (3, "u", ""),
    ]
    rows += [(4, "u", long_html)]
    rows += [
        (5, "u", long_html),
        (5, "u", long_html),
        (None, "u", long_html),
        (-6, "u", "short"),
    ]
    archive_dir = tmp_path / "archives"
    pages = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    write_archives(
        pages,
        str(archive_dir),
        segment_bytes=1001,
        chunk_bytes=333,
        archive_bytes=100_000,
    )

    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    actual = [
        (row.page_id, row.payload.decode(), row.record_type, row.refers_to)
        for row in records
    ]
    assert Counter(actual) == {
        (1, embedded_warc, "response", None): 1,
        (2, "", "revisit", 3): 1,
        (3, "", "response", None): 1,
        (4, long_html, "revisit", 5): 1,
        (5, long_html, "response", None): 2,
        (None, long_html, "revisit", 5): 1,
        (-6, "short", "response", None): 1,
    }
    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("part-*")
    ]
    assert sum(b"WARC-Type: continuation" in archive for archive in archives) > 3
    assert all(archive.startswith(b"WARC/1.1\r\n") for archive in archives if archive)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete, missing_middle, missing_first, conflicting = map(
        segments, ("whole", "gap", "headless", "forked")
    )
    first_archive = [
        complete[2],
        complete[1],
        missing_middle[0],
        missing_middle[2],
        *missing_first[1:],
        *segments("short", 1),
        *conflicting,
    ]
    second_archive = [
        make_warc_record("warcinfo", b"software: test"),
        *complete[:2],
        *segments("endless")[:2],
        conflicting[1].replace(b"hello", b"jello"),
        make_warc_record(
            "response", RESPONSE.replace(b"A\r\n", b"B\r\n"), Record_ID="framing"
        ),
        make_warc_record(
            "response", RESPONSE, Record_ID="digest", Payload_Digest="sha1:" + "A" * 32
        ),
        make_warc_record(
            "response", b"HTTP/1.0 200 OK\r\n\r\nplain", Record_ID="plain"
        ),
        make_warc_record("response", RESPONSE, Record_ID="cut")[:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_archive)))
    (tmp_path / "b.warc").write_bytes(b"".join(second_archive))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(RESPONSE)[:-9])
    records = read_archives(spark, str(tmp_path)).collect()
    assert Counter(
        (row.record_id, row.payload or row.problem) for row in records
    ) == Counter(
        {
            "whole": b"hello, archive\xff",
            "plain": b"plain",
            "gap": "missing_segment",
            "headless": "missing_segment",
            "endless": "missing_segment",
            "short": "wrong_length",
            "forked": "conflicting_segments",
            "framing": "bad_framing",
            "digest": "wrong_digest",
            "cut": "truncated",
            None: "truncated",
        }.items()
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).isEmpty()


def test_archived_payload_lengths_and_digests_match_sample_data(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    payloads = {page.page_id: (page.html or "").encode() for page in pages}
    assert {
        row.page_id: row[1:3] for row in archived_pages(spark, sample_dir).collect()
    } == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    }
