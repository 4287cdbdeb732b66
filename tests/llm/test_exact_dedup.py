import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from shelfcast.llm.quotient_filter import QuotientFilter
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_sorted_tuples

LONG_TEXT = "long " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "Émile",
    "éMILE",
    "ÉMILE",
    "a b",
    "a  b",
    LONG_TEXT + "x",
    LONG_TEXT + "X",
    LONG_TEXT + "y",
]
ROWS = list(enumerate(TEXTS + ["Hot", "hOT"] * 150 + [f"text {i}" for i in range(200)]))
ROWS += [ROWS[-1], ROWS[30], (None, "hot"), (None, "without an id")]


def expected_dedup_rows():
    groups = defaultdict(set)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].add(doc_id)
    for body, ids in groups.items():
        keep_id = max(ids - {None}, default=None)
        yield from (
            (
                row_id,
                keep_id,
                len(ids),
                row_id == keep_id,
                hashlib.sha256(body).hexdigest(),
            )
            for row_id in ids
        )


@settings(deadline=None, database=None)
@given(width=st.integers(1, 63), data=st.data())
def test_merging_quotient_filters_preserves_exact_counts(width, data):
    values = st.integers(0, 2**width - 1) | st.sampled_from([0, 2**width - 1])
    partitions = data.draw(
        st.lists(st.lists(values, max_size=60), min_size=1, max_size=4)
    )
    serialised = [
        QuotientFilter.build(np.array(partition, np.uint64), width).to_bytes()
        for partition in partitions
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(payload) for payload in serialised]
    )
    counts = Counter(value for partition in partitions for value in partition)
    assert list(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == sorted(
        counts.items()
    )


@pytest.mark.parametrize(
    "bits", [63, 3], ids=["wide fingerprints", "colliding fingerprints"]
)
def test_groups_duplicates_by_ascii_lowercased_bytes(spark, bits):
    result_df = mark_exact_duplicates(
        documents(spark, ROWS).repartition(5), fingerprint_bits=bits
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(list(expected_dedup_rows()))


def test_keeps_one_unchanged_row_per_duplicate_group(spark, no_broadcasts):
    kept = {
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in expected_dedup_rows()
        if is_kept
    }
    expected = {
        row
        for row in ROWS
        if (row[0], hashlib.sha256((row[1] or "").encode().lower()).hexdigest()) in kept
    }
    assert to_sorted_tuples(
        drop_exact_duplicates(documents(spark, ROWS))
    ) == to_sorted_tuples(documents(spark, list(expected)))


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_copies(spark, sample_dir),
        run_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir),
    )
