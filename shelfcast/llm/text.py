"""Spark SQL expression builders for text processing."""

from __future__ import annotations

# In Spark's regular expressions, whitespace is the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Composite key that distinguishes documents with null or duplicate ids. The struct is null-safe as a join key and
# sorts null ids last.
DOCUMENT_KEY = "named_struct('no_id', doc_id IS NULL, 'doc_id', cast(doc_id AS bigint), 'text_hash', xxhash64(text))"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def extract_all_sql(text: str, pattern: str) -> str:
    """Return SQL that extracts all matches of a regular expression, in order."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def remove_chars_sql(text: str, char_class: str) -> str:
    """Return SQL that removes all characters in a regex character class from ``text``."""
    return f"regexp_replace({text}, {literal(f'[{char_class}]+')}, '')"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into words. Null text yields an empty array."""
    return extract_all_sql(f"coalesce({text}, '')", WORD_PATTERN)


def word_count_sql(text: str) -> str:
    """Return SQL for the word count of ``text``, as a bigint."""
    return f"cast(size({words(text)}) AS bigint)"


def let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
