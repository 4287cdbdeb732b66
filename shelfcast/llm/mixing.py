"""Mix sources to target weights using fixed-size token blocks, where each word is one token.

Each source's documents are concatenated in a seeded order, repeated, and split into blocks. Sainte-Laguë
apportionment assigns each source an integer block quota per shard. Quotas are filled first with full epochs over
the source's documents, then with consecutive blocks of the next epoch, starting at a seeded offset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_count
from shelfcast.functions.names import alias_expressions
from shelfcast.llm.apportion import allocate_capped_targets, allocate_shard_quotas
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
    with_offsets,
)
from shelfcast.llm.text import DOCUMENT_KEY, word_count_sql
from shelfcast.sources.scratch import materialize_to_parquet

# Upper bound on sources * shards, since quotas are computed on the driver and broadcast.
MAX_QUOTAS = 2_000_000
MAX_BLOCK_TOKENS = 2048

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixingConfig:
    """Token budget, repetition, sharding and block size settings for a mix."""

    # Total tokens in the mix. Defaults to the token count of the input.
    budget: int | None = None
    max_repeats: int = 3
    shards: int = 40
    # Defaults to 1% of the smallest target, capped at ``MAX_BLOCK_TOKENS``.
    block_tokens: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.max_repeats,
                self.shards,
                1 if self.block_tokens is None else self.block_tokens,
            )
            < 1
        ):
            raise ValueError("max_repeats, shards and block_tokens must be at least 1")


class SourceMix:
    """A weighted mix of documents by ``source``, deterministic for given rows and seed regardless of partitioning.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that takes the sources,
    sorted by code point, and returns their weights. Null is treated as a separate source and sorts last. Null or empty
    texts have size 0 and are never sampled. Long texts span multiple blocks. All rows count, including duplicates and
    rows with null ids. Apportionment ties go to the earlier source. Empty input produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixingConfig = MixingConfig()
    ):
        self._docs, self._settings = docs, settings
        size_columns = alias_expressions(
            document=DOCUMENT_KEY, origin="struct(source)", size=word_count_sql("text")
        )
        self._sizes = materialize_to_parquet(docs.select(*size_columns))
        max_sources = MAX_QUOTAS // settings.shards
        totals = (
            self._sizes.groupBy("origin.source")
            .agg(*alias_expressions(size="sum(size)", n="count(*)"))
            .take(max_sources + 1)
        )
        if len(totals) > max_sources:
            raise ValueError(
                f"more than {max_sources} sources for {settings.shards} shards; group them into fewer"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        sources = [row.source for row in totals]
        sizes = [row.size for row in totals]
        source_weights = (
            weights(sources)
            if callable(weights)
            else [weights.get(source, 0) for source in sources]
        )
        token_caps = [settings.max_repeats * size for size in sizes]
        targets = allocate_capped_targets(
            source_weights,
            token_caps,
            sum(sizes) if settings.budget is None else settings.budget,
        )

        self.block_tokens = settings.block_tokens or _choose_block_size(
            targets, sum(row.n for row in totals)
        )
        n_blocks = round(sum(targets) / self.block_tokens)
        quotas = allocate_shard_quotas(
            targets,
            n_blocks,
            [cap // self.block_tokens for cap in token_caps],
            settings.shards,
        )
        self._plan = pa.table(
            {
                "source": pa.array(sources, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(targets, pa.float64()),
                "quotas": pa.array(quotas.tolist(), pa.list_(pa.int64())),
                "shard_ends": pa.array(
                    quotas.cumsum(axis=1).tolist(), pa.list_(pa.int64())
                ),
            }
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each ``source`` and ``shard``."""
        plan = self._docs.sparkSession.createDataFrame(self._plan)
        return plan.selectExpr("source", "posexplode(quotas) AS (shard, blocks)")

    def spans(self) -> DataFrame:
        """Return the document word ranges (``start`` to ``stop``) in each ``block`` of a ``source`` and ``shard``."""
        spans = self._placed.selectExpr(
            "document.doc_id", "source", "shard_ends", "inline(spans)"
        )
        shard_sql = array_count("shard_ends", "x <= block")
        return spans.selectExpr(
            f"{shard_sql} AS shard",
            "source",
            "block",
            "doc_id",
            "repeat",
            "start",
            "stop",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``, including repeats."""
        taken_sql = "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS taken"
        return self._placed.selectExpr(
            "document.doc_id", "size", "source_size", "target", taken_sql, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as unmodified input rows, with one copy per epoch that samples the document's middle word."""
        copy_count_sql = array_count(
            "spans", "x.start <= size div 2 AND size div 2 < x.stop"
        )
        copy_counts = (
            self._placed.groupBy("document", "origin")
            .agg(*alias_expressions(copies=f"sum({copy_count_sql})"))
            .filter("copies > 0")
        )
        # Match the materialized key's exact type, or the join would cast the key and shuffle all texts again.
        join_key = f"cast({DOCUMENT_KEY} AS {dict(copy_counts.dtypes)['document']})"
        unique_docs = select_with_passthrough(
            self._docs, document=join_key, origin="struct(source)"
        ).dropDuplicates(["document", "origin"])
        sampled_docs = unique_docs.join(copy_counts, ["document", "origin"])
        return restore_passthrough_columns(
            sampled_docs.selectExpr("*", "explode(sequence(1, copies)) AS copy"),
            self._docs,
        )

    @cached_property
    def _placed(self) -> DataFrame:
        """Each row joined with its source's plan, plus its ``spans`` that fall in sampled blocks."""
        block_size = self.block_tokens
        seed = self._settings.seed
        plan = self._docs.sparkSession.createDataFrame(self._plan)
        plan = extend(plan, origin="struct(source)", quota="element_at(shard_ends, -1)")
        plan = extend(plan, passes=f"quota * {block_size} div greatest(source_size, 1)")
        plan = extend(plan, certain=f"passes * source_size div {block_size}")
        plan = extend(
            plan, pool=f"(passes + 1) * source_size div {block_size} - certain"
        )
        plan = extend(
            plan, first_drawn=f"pmod(xxhash64({seed}, source), greatest(pool, 1))"
        )

        hashed_docs = extend(self._sizes, draw=f"xxhash64({seed}, document)")
        doc_offsets = with_offsets(
            hashed_docs, "origin", ["draw", "document"], "size"
        ).join(plan.hint("broadcast"), "origin")
        doc_start = "(repeat * source_size + offset)"
        rotated_block = "if(cut < certain OR cut >= certain + pool, cut, certain + pmod(cut - certain - first_drawn, pool))"
        span_sql = f"""named_struct('block', {rotated_block}, 'repeat', repeat,
            'start', greatest(cut * {block_size} - {doc_start}, 0), 'stop', least((cut + 1) * {block_size} - {doc_start}, size))"""
        block_indices = f"sequence({doc_start} div {block_size}, ({doc_start} + size - 1) div {block_size})"
        spans_sql = f"flatten(transform(sequence(0, passes), repeat -> transform({block_indices}, cut -> {span_sql})))"
        return extend(
            doc_offsets,
            spans=f"if(size = 0, array(), filter({spans_sql}, span -> span.block < quota))",
        )


def _choose_block_size(targets: Sequence[float], n_documents: int) -> int:
    """Choose a block size small enough for the smallest target without creating far more blocks than documents."""
    min_size = sum(targets) / (16 * n_documents + 1_000_000)
    preferred_size = min((target for target in targets if target > 0), default=0) / 100
    return max(1, int(min(max(preferred_size, min_size), MAX_BLOCK_TOKENS)))
