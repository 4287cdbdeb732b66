"""Byte-level BPE encoding and decoding. Long texts are encoded in overlapping chunks distributed across tasks.

Each chunk is pretokenized without its preceding context, so its first piece boundaries may be wrong. However, the
split pattern has no lookbehind: once a chunk shares one boundary with the previous chunk, all later boundaries are
correct. Chunks are stitched at that boundary before their pieces are encoded. If an overlap has no shared boundary,
for example inside a piece longer than the overlap, the two chunks are merged and pretokenized together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import Columns, map_slices
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
)
from shelfcast.llm.vocabulary import LOOKAHEAD, TOKEN_DTYPE, Vocabulary, pretokenize
from shelfcast.sources.scratch import distribute_package, materialize_to_parquet

_CHUNK_KEY_SCHEMA = "text_key string, number int"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``stride`` characters, and consecutive chunks share ``overlap`` characters."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self):
        if not 0 <= self.overlap < self.stride:
            raise ValueError("the overlap must be at least 0 and less than the stride")


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``n_tokens`` and the packed token ids as ``tokens``.

    Token ids don't depend on the chunking. Special token names are encoded as ordinary text. Texts that fit in one
    chunk are encoded without stitching or a shuffle. Null or empty text produces no tokens. Duplicate rows and rows
    with null or duplicate ids each get their own result. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = docs_df.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )
    is_long = f"length(text) > {chunking.stride + chunking.overlap}"

    def encode_short_texts(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], list(
            map(broadcast_vocab.value.encode, batch["text"].to_pylist())
        )

    short_df = map_slices(
        texts_df.filter(f"NOT {is_long}"),
        encode_short_texts,
        "doc_id bigint, tokens binary",
    )
    encoded_df = short_df.unionByName(
        _encode_in_chunks(texts_df.filter(is_long), broadcast_vocab, chunking)
    )
    return encoded_df.selectExpr(
        "doc_id", f"length(tokens) div {TOKEN_DTYPE.itemsize} AS n_tokens", "tokens"
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``tokens`` into a binary ``decoded`` column, preserving nulls. An unknown id fails the job."""
    distribute_package(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        # The system allocator releases a batch's buffer immediately, whereas Arrow's default pool would retain it.
        texts = (
            broadcast_vocab.value.decode(row.as_py()) if row.is_valid else None
            for row in tokens
        )
        return pa.array(
            texts, pa.binary(), size=len(tokens), memory_pool=pa.system_memory_pool()
        )

    return restore_passthrough_columns(
        select_with_passthrough(encoded_df, packed="tokens").withColumn(
            "decoded", decode("packed")
        ),
        encoded_df,
        "decoded",
    )


def _encode_in_chunks(
    texts_df: DataFrame, vocabulary: Broadcast[Vocabulary], chunking: ChunkingConfig
) -> DataFrame:
    keyed_df = extend(texts_df, text_key="concat_ws(':', doc_id, sha2(text, 256))")
    raw_chunks_df = map_slices(
        keyed_df,
        partial(_split_into_chunks, chunking=chunking),
        f"{_CHUNK_KEY_SCHEMA}, doc_id bigint, chunk string",
    )
    # This shuffle spreads a text's chunks across tasks. Duplicate rows are encoded once and restored at the end.
    chunks_df = materialize_to_parquet(
        raw_chunks_df.groupBy(*raw_chunks_df.columns).agg(
            *alias_expressions(copies="count(*)")
        )
    )

    with_boundaries_df = chunks_df.join(
        _find_chunk_boundaries(chunks_df, chunking), ["text_key", "number"]
    )
    chunk_groups_df = with_boundaries_df.groupBy(
        "text_key", "doc_id", "copies", "first_number"
    ).agg(
        *alias_expressions(
            chunks="sort_array(collect_list(struct(number, chunk, start, stop)))"
        )
    )

    def encode_chunk_groups(batch: pa.RecordBatch) -> Columns:
        pieces = (
            _pretokenize_between_boundaries(chunk_group.as_py(), chunking)
            for chunk_group in batch["chunks"]
        )
        return *batch.columns[:-1], list(map(vocabulary.value.encode_pieces, pieces))

    parts_df = map_slices(
        chunk_groups_df,
        encode_chunk_groups,
        "text_key string, doc_id bigint, copies bigint, number int, tokens binary",
    )
    encoded_df = parts_df.groupBy("text_key", "doc_id", "copies").agg(
        *alias_expressions(tokens="listagg(tokens) WITHIN GROUP (ORDER BY number)")
    )
    return encoded_df.selectExpr(
        "doc_id", "tokens", "explode(sequence(1, copies))"
    ).select("doc_id", "tokens")


def _split_into_chunks(batch: pa.RecordBatch, chunking: ChunkingConfig) -> Columns:
    chunks = [
        (
            row["text_key"],
            chunk_index,
            row["doc_id"],
            row["text"][start : start + chunking.stride + chunking.overlap],
        )
        for row in batch.to_pylist()
        for chunk_index, start in enumerate(
            range(0, len(row["text"]) - chunking.overlap, chunking.stride)
        )
    ]
    return list(zip(*chunks, strict=True))


def _find_chunk_boundaries(chunks_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Find the boundaries each chunk shares with the previous chunk (``start``) and the next one (``stop``).

    Offsets are relative to the start of the overlap, and null if there is no shared boundary. Chunks with the same
    ``first_number`` have no shared boundary between them.
    """

    def find_overlap_boundaries(batch: pa.RecordBatch) -> Columns:
        heads, tails = [], []
        for chunk in batch["chunk"].to_pylist():
            offsets = np.cumsum([0, *map(len, pretokenize(chunk))])
            heads.append(offsets[offsets <= chunking.overlap].tolist())
            # Exclude boundaries near the end of the chunk, which may depend on the text that follows.
            stable_offsets = offsets[
                (offsets >= chunking.stride) & (offsets < len(chunk) - LOOKAHEAD)
            ]
            tails.append((stable_offsets - chunking.stride).tolist())
        return batch["text_key"], batch["number"], heads, tails

    schema = f"{_CHUNK_KEY_SCHEMA}, head array<int>, tail array<int>"
    overlaps_df = map_slices(
        chunks_df.select("text_key", "number", "chunk"), find_overlap_boundaries, schema
    )
    window = "OVER (PARTITION BY text_key ORDER BY number)"
    boundaries_df = extend(
        overlaps_df,
        start=f"if(number = 0, 0, array_min(array_intersect(head, lag(tail) {window})))",
    )
    first_number_expr = f"max(if(start IS NULL, NULL, number)) {window}"
    return extend(
        boundaries_df, stop=f"lead(start) {window}", first_number=first_number_expr
    ).drop("head", "tail")


def _pretokenize_between_boundaries(
    chunks: list[dict], chunking: ChunkingConfig
) -> list[str]:
    """Return the pieces between two shared boundaries. Pretokenizing again is cheaper than shuffling the pieces."""
    text = (
        "".join(part["chunk"][: chunking.stride] for part in chunks[:-1])
        + chunks[-1]["chunk"]
    )
    start = chunks[0]["start"]
    stop = chunks[-1]["stop"]
    pieces = pretokenize(text, start)
    excess_chars = 0 if stop is None else chunking.overlap - stop
    while excess_chars > 0:
        excess_chars -= len(pieces.pop())
    return pieces
