import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.encoding import ChunkingConfig, decode_tokens, encode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, to_sorted_tuples

# Fragments whose token boundaries depend on the surrounding text.
FRAGMENTS = [
    "'",
    "'ll",
    "'re",
    "s",
    "l",
    " ",
    "  ",
    "\n",
    "\n\n",
    "a",
    "word",
    "12",
    "!?",
    "é",
    "😀",
]
FRAGMENTS += [" " * 30, "z" * 30]


def packed(library_encoding, text):
    return np.array(library_encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text()
    | st.text("abet", min_size=60, max_size=300)
    | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library_encoding, text
):
    assert vocabulary.encode(text) == packed(library_encoding, text)
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_encoding_matches_reference_tokenizer_across_unicode(
    vocabulary, library_encoding
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 37),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        hashlib.sha256(vocabulary.encode(text)).digest()
        == hashlib.sha256(packed(library_encoding, text)).digest()
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(16, 8), ChunkingConfig(7, 0)], ids=str
)
def test_chunked_encoding_matches_unchunked_encoding(
    spark, vocabulary, library_encoding, chunking
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 80))) for _ in range(200)]
    texts += [
        generate_text(chunking.stride, 1),
        "a" * 3 * chunking.stride + " " * 2 * chunking.stride + "end",
    ]
    texts += [
        generate_text(chunking.stride, 2)[: chunking.stride + chunking.overlap + extra]
        for extra in (0, 1)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[-4]),
        (0, texts[-4]),
        (0, texts[-1]),
        (None, texts[-1]),
    ]
    result_df = decode_tokens(
        encode_documents(documents(spark, rows), vocabulary, chunking), vocabulary
    )
    encoded = [
        (doc_id, packed(library_encoding, text), (text or "").encode())
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids) // 4, ids, text_bytes) for doc_id, ids, text_bytes in encoded
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_decoding_preserves_partial_utf8_sequences(spark, vocabulary):
    partial_char = np.array(
        [vocabulary.ranks[b"\xf0"], vocabulary.ranks[b"\x9f"]], "<u4"
    ).tobytes()
    df = spark.createDataFrame(
        [(partial_char, "replaced"), (None, "replaced")],
        "tokens binary, decoded string",
    )
    assert decode_tokens(df, vocabulary).collect() == [
        (partial_char, b"\xf0\x9f"),
        (None, None),
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(b"\xff" * 4)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_job_returns_token_and_text_digests(spark, sample_dir, library_encoding):
    expected = []
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = packed(library_encoding, row.text)
        expected.append(
            (
                row.doc_id,
                len(ids) // 4,
                *(hashlib.sha256(x).hexdigest() for x in (ids, row.text.encode())),
            )
        )
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
