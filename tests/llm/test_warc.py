"""Tests for WARC round trips and for reading third-party and corrupt archives. All pages are synthetic."""

import gzip
import hashlib

from leadlight.llm.warc import ArchiveLayout, read_archives, write_archives
from leadlight.llm.warc_format import format_record
from tests.llm.corpora import sort_rows, prose
from tests.support import collect_records, make_df

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=y\r\nhello\r\nA\r\n, segments\r\n0\r\nEnd: 1\r\n\r\n"


def make_pages_df(spark, rows):
    schema = "page_id long, url string, html string, payload int, digest int, copy int"
    return make_df(spark, [(*row, None, 1, 2) for row in rows], schema)


def make_segment_record(origin_id, segment_number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if segment_number in (1, None) else continuation_headers)
        | segment_headers,
        block,
    )


def test_round_trip_reassembles_pages_segmented_across_files(spark, tmp_path):
    large_html = prose(400, 1)
    boundary_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    pages = [
        (1, large_html),
        (5, large_html),
        (None, large_html),
        (6, boundary_html),
        (7, boundary_html),
        (8, small_html),
        (9, small_html),
        (10, None),
    ]
    pages += [
        (11, ""),
        (12, warc_like_html),
        (13, prose(8000, 2)),
        (14, prose(300, 3)),
        (14, prose(300, 3)),
        (None, "a"),
    ]
    urls = [
        None,
        "http://example.org/a b\r\nX: é",
        *["http://example.org/"] * (len(pages) - 2),
    ]
    layout = ArchiveLayout(chunk_bytes=300, segment_bytes=700, max_file_bytes=7 * 700)
    archive_dir = tmp_path / "archives [1]"
    write_archives(
        make_pages_df(
            spark, [(page_id, url, html) for (page_id, html), url in zip(pages, urls)]
        ),
        str(archive_dir),
        layout,
    )

    records = collect_records(read_archives(spark, str(archive_dir)))
    records_by_id = {record["record_id"]: record for record in records}
    assert len(records_by_id) == len(pages) and not any(
        record["error"] for record in records
    )
    originals = [
        records_by_id[record["refers_to"] or record["record_id"]] for record in records
    ]
    restored_pages = [
        (record["page_id"], original["payload"].decode())
        for record, original in zip(records, originals)
    ]
    assert sort_rows(restored_pages) == sort_rows(
        (page_id, html or "") for page_id, html in pages
    )
    assert all(
        record["payload_digest"] == hashlib.sha1(original["payload"]).hexdigest()
        for record, original in zip(records, originals)
    )
    revisits = [
        (record["page_id"], original["page_id"])
        for record, original in zip(records, originals)
        if record is not original
    ]
    assert sort_rows(revisits) == sort_rows([(1, 5), (None, 5), (6, 7), (14, 14)])
    assert {record["url"] for record in records} == {
        None,
        "http://example.org/a%20b%0D%0AX:%20%C3%A9",
        urls[-1],
    }

    contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(contents) > 10 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )


def test_reassembles_third_party_archives_and_reports_corrupt_records(spark, tmp_path):
    # These archives are intentionally corrupted.
    blocks = [
        CHUNKED_RESPONSE[offset : offset + 8]
        for offset in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    valid_segments = [
        make_segment_record(
            "good", n, block, len(CHUNKED_RESPONSE) if n == len(blocks) else None
        )
        for n, block in enumerate(blocks, 1)
    ]
    corrupt_segments = [
        *[make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 3)],
        *[
            make_segment_record("length", 1, b"a"),
            make_segment_record("length", 2, b"b", 9),
        ],
        make_segment_record("unfinished", 1, b"a"),
        make_segment_record("headless", 2, b"b", 2),
        make_segment_record(
            "chunks", None, CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")
        ),
    ]
    plain_record = make_segment_record("plain", None, b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.warc.gz").write_bytes(
        b"".join([*valid_segments[::-2], *corrupt_segments])
    )
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(valid_segments[-2::-2])))
    (tmp_path / "c.warc.gz").write_bytes(plain_record + plain_record[:40])

    records_by_id = {
        record["record_id"]: record
        for record in collect_records(read_archives(spark, str(tmp_path)))
    }
    assert {
        record_id: record["payload"]
        for record_id, record in records_by_id.items()
        if not record["error"]
    } == {
        "good": b"hello, segments",
        "plain": b"body",
    }
    assert (
        records_by_id["gap"]["error"]
        == records_by_id["unfinished"]["error"]
        == records_by_id["headless"]["error"]
    )
    assert records_by_id["length"]["error"] == "the segments hold 2 bytes, not 9"
    assert records_by_id["chunks"]["error"] == "broken chunked framing"
    assert "c.warc.gz" in records_by_id[None]["error"]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
