"""Write web pages to Zstandard-compressed WARC archives and read archives into a DataFrame of records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import SLICE_BYTES, Columns, map_partitions, slices
from shelfcast.llm.frames import LookupTable, extend
from shelfcast.llm.text import literal
from shelfcast.llm.warc_format import (
    CorruptArchiveError,
    format_record,
    read_records,
    build_skippable_frame,
    start_archive,
)
from shelfcast.operators.keys import require, salted_lookup
from shelfcast.sources import files
from shelfcast.sources.scratch import materialize_to_parquet

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Each task trains its compression dictionary on roughly this many bytes of its first records.
TRAINING_BYTES = 1 << 20
RECORD_SCHEMA = "archive string, offset bigint, length bigint, fields map<string, string>, payload binary, error string"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, in files of about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    record and the rest become revisit records. Null ids sort last, and ties are broken by record id. Null HTML becomes
    an empty payload, and payloads are never truncated. A null or empty URL becomes ``about:blank``, and whitespace in
    URLs is percent-encoded. Duplicate rows produce identical records. Other columns are ignored, and empty input
    produces a directory with no records.
    """
    df = pages.select(
        *alias_expressions(
            page_id="page_id", url="url", payload="cast(coalesce(html, '') AS binary)"
        )
    )
    df = extend(df, digest="sha2(payload, 256)", size="length(payload)")
    record_hash = "md5(to_json(struct(page_id, url, digest)))"
    uuid_regex_args = f"{literal('^(.{8})(.{4}).(.{3}).(.{3})(.{12})')}, '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    df = extend(df, record_id=f"regexp_replace({record_hash}, {uuid_regex_args})")

    canonical_id = "min(struct(page_id IS NULL, page_id, record_id)).record_id"
    payloads_df = (
        df.filter(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*alias_expressions(original=canonical_id, n="count(*)"))
    )
    canonical_lookup = LookupTable.of(
        payloads_df.filter("n > 1").drop("n"), row_bytes=256
    )
    df = canonical_lookup.attach_sieved(df, "digest", spread_by="record_id")
    df = extend(df, refers_to="nullif(original, record_id)")
    df = df.selectExpr(
        "* EXCEPT (original, payload)", "if(refers_to IS NULL, payload, X'') AS payload"
    )

    build_archives = partial(
        _build_archives, date=date, archive_bytes=archive_bytes, level=level
    )
    archives_df = map_partitions(df, build_archives, "content binary").selectExpr(
        "cast(content AS string)"
    )
    # Spark's text writer passes bytes through unchanged and commits a task's files only once, on any file system. It
    # appends a line separator to each row, so use an empty skippable frame as the separator.
    writer = archives_df.write.option("maxRecordsPerFile", 1)
    writer.text(
        output_dir, compression="none", lineSep=build_skippable_frame(b"").decode()
    )
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.startswith("part-"):
            files.rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                name.removesuffix(".txt") + SUFFIX,
            )


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read a directory of archives into one row per record, with its frame location, header ``fields`` and ``payload``.

    Each task holds a compressed archive (up to 2 GB) in memory and decodes one frame at a time. Corrupt data fails the
    job in ``strict`` mode, and otherwise yields a row with an ``error`` and no fields. Empty files yield no records.
    """
    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    return map_partitions(
        archives_df.select("path", "content"),
        partial(_parse_archives, strict=strict),
        RECORD_SCHEMA,
    )


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-256 digest, and the ``refers_to`` page, for each response and revisit.

    Revisits take these values from the response they reference. The job fails if that response is missing or its
    digest does not match.
    """
    summary_df = records.filter(
        "fields['warc-type'] IN ('response', 'revisit')"
    ).select(
        *alias_expressions(
            page_id="cast(fields['page-id'] AS bigint)",
            record_type="fields['warc-type']",
            record_id="fields['warc-record-id']",
            original="if(fields['warc-type'] = 'revisit', fields['warc-refers-to'], NULL)",
            stated_digest="fields['warc-payload-digest']",
            size="cast(length(payload) AS bigint)",
            digest="sha2(payload, 256)",
        )
    )
    summary_df = extend(
        materialize_to_parquet(summary_df),
        own="struct(page_id, size, digest, stated_digest)",
    )
    responses_df = summary_df.filter("record_type = 'response'")
    lookup_df = responses_df.selectExpr(
        "record_id AS original", "own AS whole"
    ).dropDuplicates(["original"])
    revisits_df = salted_lookup(
        summary_df.filter("record_type = 'revisit'"),
        lookup_df,
        ["original"],
        "record_id",
    )
    is_resolved = (
        "whole IS NOT NULL AND coalesce(whole.stated_digest = stated_digest, true)"
    )
    revisits_df = require(
        revisits_df,
        is_resolved,
        "a revisit has no response with its payload",
        ["record_id"],
    )
    return revisits_df.unionByName(extend(responses_df, whole="own")).selectExpr(
        "page_id",
        "whole.size AS payload_bytes",
        "whole.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', whole.page_id, NULL) AS refers_to",
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int, level: int
) -> Iterator[Columns]:
    records = (
        _format_page_record(page, date)
        for batch in slices(batches)
        for page in batch.to_pylist()
    )
    samples, sample_bytes = [], 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    header, compressor = start_archive(
        [sample[:TRAINING_BYTES] for sample in samples], level
    )
    archive = bytearray(header)
    for record in chain(samples, records):
        archive += compressor.compress(record)
        if len(archive) >= archive_bytes:
            yield [[archive]]
            archive = bytearray(header)
    if len(archive) > len(header):
        yield [[archive]]


def _format_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, HTTP_HEADER.format(page["size"]).encode() + page["payload"]
    )


def _parse_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, length, record in read_records(memoryview(content.as_buffer())):
                if not isinstance(record, CorruptArchiveError):
                    rows.append(
                        (
                            path,
                            offset,
                            length,
                            list(record.fields.items()),
                            record.payload,
                            None,
                        )
                    )
                    buffered_bytes += len(record.payload)
                elif strict:
                    raise CorruptArchiveError(f"{path} at byte {offset}: {record}")
                else:
                    rows.append((path, offset, length, None, None, str(record)))
                if buffered_bytes >= SLICE_BYTES or len(rows) >= 1000:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
    yield list(zip(*rows, strict=True))
