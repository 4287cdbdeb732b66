"""Exact deduplication using counting quotient filters to find candidates and byte comparison to verify them.

Each partition counts its texts' fingerprints in filters, one per segment of the fingerprint range. The filters are
merged by segment, and only texts whose fingerprint occurs more than once are compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import Columns, map_groups, map_partitions
from shelfcast.llm.frames import (
    LookupTable,
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
)
from shelfcast.llm.quotient_filter import QuotientFilter
from shelfcast.operators.keys import get_latest_per_key
from shelfcast.sources.scratch import materialize_to_parquet

RAW_TEXT = "coalesce(text, '')"
ASCII_LOWER_CASE = (
    f"translate({RAW_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

# Approximate number of fingerprints a task holds in memory while building or merging filters.
FILTER_ENTRIES = 2_000_000
MIN_SEGMENT_BITS = 6


def mark_exact_duplicates(
    docs_df: DataFrame, text_expr: str = ASCII_LOWER_CASE, fingerprint_bits: int = 63
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``.

    Texts are duplicates if the SQL expression ``text_expr`` yields the same bytes, and the largest id in each group is
    kept. Lowering ``fingerprint_bits`` only increases the number of texts compared. Null text is treated as empty, and
    texts are compared in full regardless of length. Rows with the same id and equal text collapse into one row. Null
    ids sort lowest. Other columns are ignored, and empty input returns no rows.
    """
    counted_df = _with_fingerprint_counts(
        docs_df.select("doc_id", *alias_expressions(body=text_expr)), fingerprint_bits
    )
    candidate_body_expr = "if(n_counted IS NULL, NULL, body)"
    counted_df = materialize_to_parquet(
        counted_df.select(
            "doc_id",
            "fingerprint",
            "n_counted",
            *alias_expressions(text_sha256="sha2(body, 256)", body=candidate_body_expr),
        )
    )
    unique_df = extend(
        counted_df.filter("n_counted IS NULL"), keep_id="doc_id", group_size="1L"
    )
    marked_df = unique_df.unionByName(
        _verify_candidates(counted_df.filter("n_counted IS NOT NULL"))
    )
    return marked_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, text_expr: str = ASCII_LOWER_CASE, fingerprint_bits: int = 63
) -> DataFrame:
    """Return one unchanged row for each document that ``mark_exact_duplicates`` marks as kept."""
    counted_df = _with_fingerprint_counts(
        select_with_passthrough(docs_df, doc_id="doc_id", body=text_expr),
        fingerprint_bits,
    )
    deduplicated_df = get_latest_per_key(
        counted_df.filter("n_counted IS NOT NULL"), ["fingerprint", "body"], ["doc_id"]
    )
    return restore_passthrough_columns(
        counted_df.filter("n_counted IS NULL").unionByName(deduplicated_df), docs_df
    )


def _with_fingerprint_counts(df: DataFrame, bits: int) -> DataFrame:
    """Add the ``fingerprint`` of ``body`` and its row count, ``n_counted``, which is null for unique fingerprints."""
    if not 1 <= bits <= 63:
        raise ValueError("fingerprint_bits must be from 1 to 63")
    segment_bits = min(
        bits - 1, max(MIN_SEGMENT_BITS, (df.count() // FILTER_ENTRIES).bit_length())
    )
    width = bits - segment_bits
    df = extend(df, fingerprint=f"shiftrightunsigned(xxhash64(body), {64 - bits})")
    filters_df = map_partitions(
        df.select("fingerprint"),
        partial(_build_filters, width=width),
        "segment bigint, filter binary",
    )
    duplicates_df = map_groups(
        filters_df,
        ["segment"],
        partial(_find_duplicate_fingerprints, width=width),
        "fingerprint bigint, n_counted bigint",
    )
    return LookupTable.of(duplicates_df).attach_sieved(
        df, "fingerprint", spread_by="doc_id"
    )


def _build_filters(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    def build_segment_filters(pending: list[np.ndarray]) -> Columns:
        segments, low_bits = np.divmod(np.sort(np.concatenate(pending)), 1 << width)
        unique_segments, starts = np.unique(segments, return_index=True)
        parts = np.split(low_bits.astype(np.uint64), starts[1:])
        return unique_segments, [
            QuotientFilter.build(part, width).to_bytes() for part in parts
        ]

    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch["fingerprint"].to_numpy())
        n_pending += batch.num_rows
        if n_pending >= FILTER_ENTRIES:
            yield build_segment_filters(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_segment_filters(pending)


def _find_duplicate_fingerprints(segment: pa.Table, width: int) -> Columns:
    merged = QuotientFilter.merge(
        [
            QuotientFilter.from_bytes(serialized)
            for serialized in segment["filter"].to_pylist()
        ]
    )
    is_duplicate = merged.counts > 1
    prefix = segment["segment"][0].as_py() << width
    return (
        merged.fingerprints()[is_duplicate].astype(np.int64) | prefix,
        merged.counts[is_duplicate],
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by exact bytes. To limit skew, a fingerprint with n rows is salted into about sqrt(n) buckets."""
    salted_keys = ["fingerprint", "body", "share"]
    salted_df = extend(
        candidates_df.filter("body IS NOT NULL"),
        share="pmod(xxhash64(doc_id), floor(sqrt(n_counted)))",
    )
    members_df = salted_df.distinct().repartition(*salted_keys)
    partials_df = members_df.groupBy(*salted_keys).agg(
        *alias_expressions(largest="max(doc_id)", n="count(*)")
    )
    window = "OVER (PARTITION BY fingerprint, body)"
    totals_df = partials_df.select(
        *salted_keys,
        *alias_expressions(
            keep_id=f"max(largest) {window}", group_size=f"sum(n) {window}"
        ),
    )
    return members_df.join(totals_df.hint("merge"), salted_keys).drop("share")
