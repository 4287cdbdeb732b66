"""ChatML training examples from conversations with any number of speakers, one per participant's perspective."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions, quoted
from shelfcast.llm.batches import SLICE_BYTES, Columns, map_partitions, slices
from shelfcast.llm.frames import LookupTable, extend, with_offsets
from shelfcast.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from shelfcast.sources.scratch import materialize_to_parquet

# The ChatML markers. Their token ids are the first two after the vocabulary's.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Estimated bytes per turn, excluding the text and speaker name.
TURN_OVERHEAD = 40
EXAMPLES = """conv_id bigint, part bigint, perspective string, n_turns int, rendered string,
    loss_spans array<struct<start int, stop int>>, tokens binary, loss_mask binary, n_tokens int, n_loss_tokens int"""


class _Turn(NamedTuple):
    speaker: str
    text: str
    tokens: bytes


def render_perspectives(
    turns: DataFrame,
    vocabulary: Vocabulary,
    speaker: str = "role",
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the speaker column. Each example holds the ``rendered`` text
    and its packed ``tokens``. Loss applies to the participant's messages and their end markers: ``loss_spans`` gives
    the character ranges, and ``loss_mask`` has one byte per token, 1 for those tokens and 0 otherwise. The ``system``
    speaker keeps its role and is not a participant, so a system-only conversation produces no examples.

    Conversations larger than ``part_bytes`` are split at turn boundaries into rows that form the full conversation
    when concatenated in ``part`` order. A turn's text is never split. Identical rows are deduplicated. Distinct turns
    with the same number are all kept, ordered by a hash of speaker and text, and null turn numbers sort last. Null
    text is treated as empty, a null speaker becomes ``unknown``, and null ids form one conversation. Markers inside a
    text are escaped with a backslash so they can't be mistaken for turn boundaries. Other columns are ignored, and
    empty input returns no rows.
    """
    normalised_df = turns.select(
        *alias_expressions(
            dialogue="named_struct('conv_id', cast(conv_id AS bigint))",
            place="named_struct('unnumbered', turn IS NULL, 'turn', turn)",
            speaker=f"coalesce(cast({quoted(speaker)} AS string), '{UNKNOWN_SPEAKER}')",
            text="coalesce(text, '')",
        )
    )
    assigned_df = _assign_parts(
        extend(normalised_df, draw="shiftrightunsigned(xxhash64(speaker, text), 33)"),
        part_bytes,
    )
    parts_df = assigned_df.groupBy("part").agg(
        *alias_expressions(
            turns="sort_array(collect_set(struct(place, draw, speaker, text)))"
        )
    )

    participants_df = (
        normalised_df.filter(f"speaker != '{SYSTEM}'")
        .selectExpr("dialogue", "speaker AS perspective")
        .distinct()
    )
    perspectives_df = (
        assigned_df.select("dialogue", "part")
        .distinct()
        .join(participants_df, "dialogue")
    )
    render_input_df = parts_df.join(perspectives_df.hint("merge"), "part").select(
        "part.*", "perspective", "turns"
    )
    broadcast_vocab = turns.sparkSession.sparkContext.broadcast(vocabulary)
    return map_partitions(
        render_input_df, partial(_render_batches, vocabulary=broadcast_vocab), EXAMPLES
    )


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a ``part`` key from each turn's byte offset. Turns with the same number are spread by the ``draw`` hash."""
    key_template = "named_struct('conv_id', dialogue.conv_id, 'part', {})"
    sized_df = extend(
        df, size=f"octet_length(text) + octet_length(speaker) + {TURN_OVERHEAD}L"
    )
    totals_df = sized_df.groupBy("dialogue").agg(*alias_expressions(total="sum(size)"))
    oversized_lookup = LookupTable.of(
        totals_df.filter(f"total > {part_bytes}"), row_bytes=96
    )
    if not oversized_lookup.n_rows:
        return extend(df, part=key_template.format("0L"))
    keyed_df = extend(
        sized_df, moment="struct(dialogue, place)", spread="xxhash64(place, draw)"
    )
    turn_sizes_df = oversized_lookup.attach(
        keyed_df.drop("text"), "dialogue", spread_by="spread"
    ).filter("total IS NOT NULL")
    turn_sizes_df = materialize_to_parquet(
        turn_sizes_df.groupBy("dialogue", "place", "moment").agg(
            *alias_expressions(span="sum(size)")
        )
    )
    offsets_df = with_offsets(turn_sizes_df, "dialogue", ["place"], "span").select(
        "moment", "offset", "span"
    )
    joined_df = LookupTable.of(offsets_df, row_bytes=256).attach(
        keyed_df, "moment", spread_by="spread"
    )
    span_offset_expr = f"if(span > {part_bytes}, floor(span * (draw / {2**31})), 0)"
    return extend(
        joined_df,
        part=key_template.format(
            f"coalesce((offset + {span_offset_expr}) div {part_bytes}, 0)"
        ),
    )


def _render_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[Vocabulary]
) -> Iterator[Columns]:
    """Render one example per row. A part's perspectives are adjacent, so its turns are encoded only once."""
    examples = []
    buffered_chars = 0
    current_key = None
    turns = []
    for batch in slices(batches):
        for i, row in enumerate(batch.drop_columns("turns").to_pylist()):
            if (key := (row["conv_id"], row["part"])) != current_key:
                current_key = key
                turns = [
                    _encode_turn(turn, vocabulary.value)
                    for turn in batch["turns"][i].as_py()
                ]
            rendered, *other_fields = _render_example(
                turns, row["perspective"], vocabulary.value
            )
            examples.append(
                (*key, row["perspective"], len(turns), rendered, *other_fields)
            )
            if (buffered_chars := buffered_chars + len(rendered)) >= SLICE_BYTES:
                yield list(zip(*examples, strict=True))
                examples, buffered_chars = [], 0
    yield list(zip(*examples, strict=True))


def _encode_turn(turn: dict, vocabulary: Vocabulary) -> _Turn:
    text = turn["text"]
    for marker in (MESSAGE_START, MESSAGE_END):
        text = text.replace(marker, "<\\" + marker[1:])
    return _Turn(turn["speaker"], text, vocabulary.encode(text))


def _render_example(
    turns: list[_Turn], perspective: str, vocabulary: Vocabulary
) -> tuple:
    start_id, end_id = (
        np.array(vocabulary.n_ids + i, TOKEN_DTYPE).tobytes() for i in range(2)
    )
    texts = []
    loss_spans = []
    tokens = bytearray()
    loss_mask = bytearray()
    offset = 0
    for turn in turns:
        header = _format_role_header(turn.speaker, perspective) + "\n"
        for text, packed_tokens, is_loss_target in (
            (MESSAGE_START + header, start_id + vocabulary.encode(header), False),
            (
                turn.text + MESSAGE_END,
                turn.tokens + end_id,
                turn.speaker == perspective,
            ),
            ("\n", vocabulary.encode("\n"), False),
        ):
            if is_loss_target:
                loss_spans.append({"start": offset, "stop": offset + len(text)})
            texts.append(text)
            offset += len(text)
            tokens += packed_tokens
            loss_mask += bytes([is_loss_target]) * (
                len(packed_tokens) // TOKEN_DTYPE.itemsize
            )
    return (
        "".join(texts),
        loss_spans,
        tokens,
        loss_mask,
        len(loss_mask),
        loss_mask.count(1),
    )


def _format_role_header(speaker: str, perspective: str) -> str:
    """Return a message's role header. Unsafe characters are percent-encoded, which keeps different names distinct."""
    if speaker == perspective:
        return "assistant"
    if speaker == SYSTEM:
        return SYSTEM
    return "user name=" + re.sub(
        r"[^\w.~-]", lambda match: quote(match[0], safe=""), speaker
    )
