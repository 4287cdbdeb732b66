"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.languages import BUILT_IN_PROFILES

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "body",
    "words",
    "size",
    "document",
    "fingerprint",
    "copies",
    "offset",
    "_carried_0",
    "_salt",
    "odd.`name",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b c \x0b d\x0c\x1ce",
    "𝔘𝔫𝔦 😀😀 İstanbul ǅ",
    "nul\x00byte",
    "\\ ' ${x} `",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object, lang: str = "en") -> str:
    """Generate sentences of random words, mixed with the language's common words at their typical frequencies."""
    rng = random.Random(str(seed))
    word_freqs = BUILT_IN_PROFILES[lang].words
    sampled = rng.choices(
        [*word_freqs, None],
        [*word_freqs.values(), 1 - sum(word_freqs.values())],
        k=n_words,
    )
    words = [
        word or "".join(rng.choices("abdefilmnorstu", k=rng.randint(4, 8)))
        for word in sampled
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    records = [
        dict(
            zip(
                CORPUS_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :]), strict=True
            )
        )
        for row in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, CORPUS_SCHEMA))
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def to_sorted_tuples(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
