"""Language profiles: the character class distribution and common word frequencies of typical prose."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import alias_expressions
from shelfcast.llm.frames import extend, materialize_and_count
from shelfcast.llm.text import literal, remove_chars_sql, words

SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:!?'"()¿¡…、。，！？\p{Pd}\p{Pi}\p{Pf}""",
}
CHARACTER_CLASSES = ("small_letters", "spaces", *RARER_CLASSES, "symbols")


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's ``CHARACTER_CLASSES`` and most common words."""

    characters: tuple[float, ...]
    words: dict[str, float]


def _parse_word_frequencies(text: str) -> dict[str, float]:
    return {word: int(count) / 1000 for word, count in map(str.split, text.split(","))}


# Rounded frequencies in typical prose. The word lists give function words and their counts per 1,000 words.
BUILT_IN_PROFILES = {
    "de": LanguageProfile(
        (0.785, 0.145, 0.040, 0.004, 0.025, 0.001),
        _parse_word_frequencies(
            "der 30, die 30, und 24, in 16, den 10, von 9, zu 9, das 8, mit 8, sich 7, "
            "des 7, auf 7, für 7, ist 7, im 7, dem 6, nicht 6, ein 6, eine 5, als 5"
        ),
    ),
    "en": LanguageProfile(
        (0.775, 0.170, 0.025, 0.004, 0.025, 0.001),
        _parse_word_frequencies(
            "the 58, of 32, and 27, to 25, a 21, in 19, that 10, is 10, was 9, for 9, "
            "it 8, with 7, as 7, on 7, be 6, by 5, at 5, this 4, are 4, from 4"
        ),
    ),
    "es": LanguageProfile(
        (0.780, 0.170, 0.022, 0.004, 0.023, 0.001),
        _parse_word_frequencies(
            "de 65, la 39, que 31, el 28, en 27, y 27, a 21, los 17, se 13, del 12, "
            "las 11, un 11, por 10, con 10, no 9, una 9, su 7, para 7, es 7, al 6"
        ),
    ),
    "fr": LanguageProfile(
        (0.775, 0.165, 0.020, 0.004, 0.035, 0.001),
        _parse_word_frequencies(
            "de 50, la 26, le 21, et 21, les 17, à 17, des 16, en 13, un 10, du 10, "
            "une 9, que 8, est 8, pour 7, qui 7, dans 7, par 6, au 6, sur 5, pas 5"
        ),
    ),
}


def with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``words``, ``word_chars``, ``rare`` characters and per-class counts (``classes``) from a non-null ``body``."""
    # Strip the explicit character list first: it matches several times faster than Unicode property classes.
    rare_chars_sql = remove_chars_sql(
        remove_chars_sql("body", " " + string.ascii_lowercase), rf"\s{SMALL_LETTERS}"
    )
    df = extend(df, words=words("body"), rare=rare_chars_sql)
    df = extend(df, word_chars="cast(length(concat_ws('', words)) AS bigint)")
    rare_class_counts = [
        f"length(rare) - length({remove_chars_sql('rare', char_class)})"
        for char_class in RARER_CLASSES.values()
    ]
    symbol_count = (
        f"length({remove_chars_sql('rare', ''.join(RARER_CLASSES.values()))})"
    )
    return extend(
        df,
        classes=array_of(
            [
                "word_chars - length(rare)",
                "length(body) - word_chars",
                *rare_class_counts,
                symbol_count,
            ]
        ),
    )


def fit_profiles(
    docs: DataFrame,
    min_documents: int = 100,
    n_common: int = 20,
    max_languages: int = 500,
) -> dict[str, LanguageProfile]:
    """Fit profiles for the ``max_languages`` most frequent languages with at least ``min_documents`` distinct texts.

    Uses every distinct text of a language, skipping those with no words or no language. Character frequencies are
    medians across texts, so that a minority of low-quality texts cannot skew the profile they are scored against.
    """
    labelled_texts = docs.filter("lang IS NOT NULL AND text != ''").selectExpr(
        "lang", "text AS body"
    )
    texts, n_texts = materialize_and_count(labelled_texts.distinct())
    if n_texts < min_documents:
        return {}
    char_counts = with_character_counts(texts).filter("size(words) > 0")
    medians = array_of(
        f"median(round(classes[{i}] / length(body), 3))"
        for i in range(len(CHARACTER_CLASSES))
    )
    language_stats = char_counts.groupBy("lang").agg(
        *alias_expressions(
            n_texts="count(*)", n_words="sum(size(words))", shares=medians
        )
    )
    top_languages = (
        language_stats.filter(f"n_texts >= {min_documents}")
        .sort("n_texts", "lang", ascending=False)
        .take(max_languages)
    )

    selected_texts = texts.filter(texts.lang.isin([row.lang for row in top_languages]))
    word_counts = (
        selected_texts.selectExpr("lang", f"explode({words('body')}) AS word")
        .groupBy("lang", "word")
        .count()
    )
    lowercase_words = word_counts.filter(
        f"word RLIKE {literal(f'^[{SMALL_LETTERS}]{{1,20}}$')}"
    )
    ranked_words = extend(
        lowercase_words,
        rank="row_number() OVER (PARTITION BY lang ORDER BY count DESC, word)",
    )
    top_words = sorted(
        ranked_words.filter(f"rank <= {n_common}")
        .select("rank", "lang", "word", "count")
        .collect()
    )
    return {
        row.lang: LanguageProfile(
            tuple(share / (sum(row.shares) or 1) for share in row.shares),
            {
                word: count / row.n_words
                for _, lang, word, count in top_words
                if lang == row.lang
            },
        )
        for row in top_languages
    }


def resolve_profiles(docs: DataFrame) -> dict[str, LanguageProfile]:
    """Return the built-in profiles plus profiles fitted for the other languages in ``docs``."""
    return BUILT_IN_PROFILES | fit_profiles(
        docs.filter(~docs["lang"].isin(list(BUILT_IN_PROFILES)))
    )
