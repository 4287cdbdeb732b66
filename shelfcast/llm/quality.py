"""Quality rules: length and repetition, then the divergence of a text's histograms from those of a language.

Everything is computed within a document's own row by SQL functions, without a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_sum
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
    add_pushdown_barrier,
)
from shelfcast.llm.languages import (
    LanguageProfile,
    resolve_profiles,
    with_character_counts,
)
from shelfcast.llm.text import WORD_PATTERN, let_sql, literal, remove_chars_sql

SYMBOLS = r"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "reason",
    "nearest_lang",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet. Distances are Jensen-Shannon distances in bits, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.19
    max_word_distance: float = 0.30
    # A histogram over fewer characters or words than this says too little, and its test is passed.
    guard_characters: int = 200
    guard_words: int = 100
    # A limit widens by this many times the divergence that sampling alone gives a text of the document's length.
    noise_allowance: float = 3.0


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Add ``RESULTS`` to every row: the counts, the distances, whether it is ``kept``, and the ``reason`` if not.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside
    three-word windows that occur twice or more. A text that is long and varied enough is kept if both its histograms
    are near those of any one profile, so a wrong or null ``lang`` does it no harm. If its ``lang`` has no profile,
    nothing is known of what it should look like and it is kept as well. Profiles default to ``profiles_for(docs)``.

    A null text is empty and fails for its length. Distances are null below the guards. Of equally near profiles, the
    first by name is reported. Repeated rows get equal results, ids aren't read, and an empty table stays empty.
    """
    return restore_passthrough_columns(
        add_pushdown_barrier(
            _with_quality_results(docs, rules, profiles), *RESULT_COLUMNS
        ),
        docs,
        *RESULT_COLUMNS,
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] | None = None,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged."""
    return restore_passthrough_columns(
        add_pushdown_barrier(
            _with_quality_results(docs, rules, profiles), "kept"
        ).filter("kept"),
        docs,
    )


def jensen_shannon_sql(first: str, second: str) -> str:
    """The Jensen-Shannon distance of two arrays of shares."""
    terms = " + ".join(
        f"if({share} > 0, {share} * log2(2 * {share} / (p + q)), 0D)" for share in "pq"
    )
    return f"sqrt(greatest({array_sum(f'zip_with({first}, {second}, (p, q) -> {terms})')} / 2, 0D))"


def _with_quality_results(
    docs: DataFrame, rules: QualityRules, profiles: Mapping[str, LanguageProfile] | None
) -> DataFrame:
    profiles = resolve_profiles(docs) if profiles is None else profiles
    if not profiles:
        raise ValueError("at least one language profile is needed")
    rows = _with_counts(
        with_character_counts(
            select_with_passthrough(docs, body="coalesce(text, '')", lang="lang")
        )
    )
    rows = _with_nearest_profile(_with_word_shares(rows, profiles), rules, profiles)
    rows = extend(
        rows,
        reason=f"""CASE
            WHEN n_words < {rules.min_words} THEN 'short'
            WHEN 100 * n_repeat_words > {rules.max_repeat_percent} * n_words THEN 'repetitive'
            WHEN lang NOT IN ({", ".join(map(literal, profiles))}) THEN NULL
            WHEN nearest.odd_characters THEN 'characters'
            WHEN nearest.odd_words THEN 'words'
        END""",
    )
    return extend(
        rows,
        base_failed="coalesce(reason IN ('short', 'repetitive'), false)",
        kept="reason IS NULL",
        nearest_lang="if(n_words > 0, nearest.lang, NULL)",
        character_distance=f"if(n_characters >= {rules.guard_characters}, nearest.by_characters, NULL)",
        word_distance=f"if(n_words >= {rules.guard_words}, nearest.by_words, NULL)",
    )


def _with_repeat_starts(rows: DataFrame) -> DataFrame:
    """Add the sorted ``starts`` of the three-word windows that occur more than once.

    Sorting puts equal windows side by side. All are sorted as bigints of a hash and a position, which is quick, and
    only those that share their hash are sorted again by their words.
    """
    position = 2**31 - 1
    window = "words[at], words[at + 1], words[at + 2]"
    keys = f"transform(slice(words, 3, size(words)), (word, at) -> xxhash64({window}) & ~{position}L | at)"
    alike = f"get(keys, at - 1) >= (key & ~{position}L) OR get(keys, at + 1) <= (key | {position}L)"
    suspects = (
        f"transform(filter(keys, (key, at) -> {alike}), key -> int(key & {position}))"
    )
    spelled = f"transform({suspects}, at -> named_struct('words', concat_ws(' ', {window}), 'at', at))"
    equal = (
        "x.words = get(windows, at - 1).words OR x.words = get(windows, at + 1).words"
    )
    rows = extend(
        extend(rows, keys=f"sort_array({keys})"), windows=f"sort_array({spelled})"
    )
    return extend(rows, starts=f"sort_array(filter(windows, (x, at) -> {equal}).at)")


def _with_counts(rows: DataFrame) -> DataFrame:
    rows = extend(
        _with_repeat_starts(rows),
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    )
    covered = "transform(starts, (start, at) -> least(3, get(starts, at + 1) - start))"
    return extend(
        rows,
        n_characters="length(body)",
        n_words="cast(size(words) AS bigint)",
        n_symbols=f"cast(length(rare) - length({remove_chars_sql('rare', SYMBOLS)}) AS bigint)",
        n_dup_lines="cast(size(lines) - size(array_distinct(lines)) AS bigint)",
        n_repeat_words=f"cast({array_sum(covered)} AS bigint)",
    )


def _with_word_shares(
    rows: DataFrame, profiles: Mapping[str, LanguageProfile]
) -> DataFrame:
    """Add a map from each common word of any language that the text has to its share of the text's words."""
    known = sorted(
        {"", *(word for profile in profiles.values() for word in profile.words)}
    )
    rows = extend(
        rows,
        common=f"sort_array(filter(words, word -> word IN ({', '.join(map(literal, known))})))",
    )
    rows = extend(
        rows,
        ends="array_compact(transform(common, (word, at) -> if(word = get(common, at + 1), NULL, at)))",
    )
    entry = "struct(common[last], (last - coalesce(get(ends, run - 1), -1)) / n_words)"
    return extend(
        rows, word_shares=f"map_from_entries(transform(ends, (last, run) -> {entry}))"
    )


def _with_nearest_profile(
    rows: DataFrame, rules: QualityRules, profiles: Mapping[str, LanguageProfile]
) -> DataFrame:
    def too_far(distance: str, limit: float, bins: str, length: str, guard: int) -> str:
        noise = f"(size({bins}) - 1) / ({8 * math.log(2)}D * greatest({length}, 1))"
        return f"{length} >= {guard} AND pow({distance}, 2) > {limit**2}D + {rules.noise_allowance}D * {noise}"

    # The last bin of a word histogram holds all other words.
    listed_shares = "transform(profile.words, word -> coalesce(word_shares[word], 0D))"
    word_histogram = let_sql(
        "shares",
        listed_shares,
        f"array_append(shares, greatest(1 - {array_sum('shares')}, 0D))",
    )
    character_histogram = "transform(classes, n -> n / greatest(n_characters, 1))"
    distances = f"""named_struct(
        'characters', {jensen_shannon_sql(character_histogram, "profile.characters")},
        'words', {jensen_shannon_sql(word_histogram, "profile.shares")})"""
    odd_characters = too_far(
        "far.characters",
        rules.max_character_distance,
        "classes",
        "n_characters",
        rules.guard_characters,
    )
    odd_words = too_far(
        "far.words",
        rules.max_word_distance,
        "profile.shares",
        "n_words",
        rules.guard_words,
    )
    fit = f"""named_struct('odd_characters', {odd_characters}, 'odd_words', {odd_words},
        'by_words', far.words, 'by_characters', far.characters, 'lang', profile.lang)"""
    fits = f"transform({_profile_array_sql(profiles)}, profile -> {let_sql('far', distances, fit)})"
    return extend(
        add_pushdown_barrier(rows, "word_shares", "classes", "n_characters"),
        nearest=f"array_min({fits})",
    )


def _profile_array_sql(profiles: Mapping[str, LanguageProfile]) -> str:
    listing = [
        {
            "lang": lang,
            "characters": profile.characters,
            "words": list(profile.words),
            "shares": [
                *profile.words.values(),
                max(0.0, 1 - sum(profile.words.values())),
            ],
        }
        for lang, profile in profiles.items()
    ]
    layout = "array<struct<lang string, characters array<double>, words array<string>, shares array<double>>>"
    return f"from_json({literal(json.dumps(listing))}, '{layout}')"
