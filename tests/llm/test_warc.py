"""All pages and records in this module are synthetic, and any corruption is intentional."""

import base64
import hashlib

import pytest
import zstandard
from pyspark.errors import PySparkException

from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.warc import resolve_archived_pages, read_archives, write_archives
from shelfcast.llm.warc_format import (
    DICTIONARY_MAGIC,
    CorruptArchiveError,
    format_record,
    read_records,
    build_skippable_frame,
    start_archive,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import generate_text, to_sorted_tuples

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01",
    "WARC-Target-URI": "a:b",
}
PAYLOADS = [generate_text(80, seed).encode() for seed in range(60)]
RECORDS = [format_record(FIELDS, payload) for payload in PAYLOADS]
VALID_RECORD = format_record(FIELDS, b"hello")
PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, digest int"


def read_payloads_or_errors(archive):
    return [
        getattr(record, "payload", None) or str(record)
        for _, _, record in read_records(archive)
    ]


def test_records_require_leading_compressed_or_uncompressed_dictionary():
    header, compressor = start_archive(RECORDS, level=3)
    frames = build_skippable_frame(b"an extension").join(
        map(compressor.compress, RECORDS)
    )
    uncompressed_header = build_skippable_frame(
        zstandard.decompress(header[8:]), DICTIONARY_MAGIC
    )
    assert (
        read_payloads_or_errors(header + frames)
        == read_payloads_or_errors(uncompressed_header + frames)
        == PAYLOADS
    )
    assert all("can't be decoded" in error for error in read_payloads_or_errors(frames))
    assert "may only lead" in read_payloads_or_errors(header + frames + header)[-1]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (VALID_RECORD.replace(b"WARC-Target-URI", b"URI"), "lacks warc-target-uri"),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date"), "malformed"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length is 4"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -5"), "no number"),
        (VALID_RECORD[:-2], "Content-Length is 5"),
        (VALID_RECORD + VALID_RECORD, "Content-Length is 5"),
        (VALID_RECORD.replace(b"hello", b"jello"), "digest"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(content, problem):
    error, payload = read_payloads_or_errors(
        zstandard.compress(content) + zstandard.compress(VALID_RECORD)
    )
    assert problem in error and payload == b"hello"


def test_detects_truncation_at_any_offset_and_checksum_mismatch():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for corrupt_frame in [
        *(frame[:size] for size in range(1, len(frame))),
        frame[:-1] + bytes([frame[-1] ^ 1]),
    ]:
        assert [type(record) for _, _, record in read_records(corrupt_frame)] == [
            CorruptArchiveError
        ]


def test_reads_records_from_third_party_writers():
    block = bytes(500_000)
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    record = format_record(
        FIELDS | {"WARC-Payload-Digest": f"sha1:{digest}", "Note": "folded\r\n\tline"},
        block,
    )
    stream = zstandard.ZstdCompressor(write_content_size=False).compressobj()
    ((_, _, parsed),) = read_records(
        stream.compress(record.replace(b"WARC/1.1", b"WARC/1.0")) + stream.flush()
    )
    assert parsed.payload == block and parsed.fields["note"] == "folded line"


def test_pages_round_trip_across_multiple_archives(spark, tmp_path, no_broadcasts):
    shared_html = "é" * 50
    small_html = "x" * 99
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    pages = [(5, "a:5", shared_html), (3, None, shared_html)] * 2 + [
        (None, "a:n", shared_html),
        (6, "", small_html),
    ]
    pages += [
        (7, "a:7\r\nForged: 1", small_html),
        (8, "a:8", None),
        (9, "a:9", adversarial_html),
    ]
    pages += [(i, "a:b", generate_text(200, i)) for i in range(10, 200)]
    pages_df = spark.createDataFrame([(*page, "", 0) for page in pages], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path / "a"), archive_bytes=20_000)
    archives = [path.read_bytes() for path in (tmp_path / "a").glob("*.warc.zst")]
    assert (
        sum(
            int.from_bytes(archive[:4], "little") == DICTIONARY_MAGIC
            for archive in archives
        )
        > 4
    )

    records_df = read_archives(spark, str(tmp_path / "a"))
    by_page = {row.fields.get("page-id"): row for row in records_df.collect()}
    assert (
        by_page["9"].payload == adversarial_html.encode()
        and by_page["5"].payload == b""
    )
    assert by_page["7"].fields["warc-target-uri"] == "a:7%0D%0AForged:%201"
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (5, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert to_sorted_tuples(resolve_archived_pages(records_df)) == to_sorted_tuples(
        expected
    )


def test_corruption_raises_in_strict_mode_and_returns_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(VALID_RECORD) + zstandard.compress(VALID_RECORD)[:-3]
    )
    (tmp_path / "empty.warc.zst").touch()
    result_df = read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert result_df.collect() == [(b"hello", None), (None, "the frame is cut off")]
    with pytest.raises(PySparkException, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_revisit_without_matching_response_raises(spark, tmp_path):
    orphan = format_record(
        FIELDS | {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:x:0>"}, b""
    )
    (tmp_path / "orphan.warc.zst").write_bytes(zstandard.compress(orphan))
    with pytest.raises(PySparkException, match="has no response"):
        resolve_archived_pages(read_archives(spark, str(tmp_path))).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "a"))
    assert (
        resolve_archived_pages(read_archives(spark, str(tmp_path / "a"))).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.warc_round_trip(spark, sample_dir),
        run_sql(jobs_sql.ARCHIVED_PAGES, sample_dir),
    )
