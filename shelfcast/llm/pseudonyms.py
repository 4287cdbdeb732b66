"""Format-preserving pseudonymisation of numeric identifiers, dates and email addresses, using only SQL functions.

Each value that passes its format's validation is encoded as a short mixed-radix array. A keyed Feistel network
encrypts the array, and the result is formatted with the original punctuation and a recomputed check digit.
Pseudonyms therefore stay valid, are consistent across documents, never collide, and can be reversed by anyone with
the key. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import prefix_sums
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
    add_pushdown_barrier,
)
from shelfcast.llm.text import let_sql, literal, extract_all_sql, remove_chars_sql

FEISTEL_ROUNDS = 10
# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}


@dataclass(frozen=True)
class PiiFormat:
    """Rules for matching, validating and rewriting one format of a PII type.

    All fields except ``kind`` and ``pattern`` are SQL expressions over the matched ``value`` and its ``digits``.
    ``written`` can also reference the permuted numbers as ``fresh``. ``fixed`` is the preserved part of the value and
    acts as the cipher tweak, selecting the permutation together with the key.
    """

    kind: str
    pattern: str
    numbers: str
    radices: str
    written: str
    valid: str = "true"
    fixed: str = "''"


def _replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces successive matches of ``pattern`` with the elements of the ``replacements`` array."""
    segments = f"zip_with(split({text}, {literal(pattern)}), {replacements}, (gap, put) -> concat_ws('', gap, put))"
    return f"concat_ws('', {segments})"


def _replace_digits(digits: str) -> str:
    return _replace_matches("value", "[0-9]", f"split({digits}, '')")


def _per_digit_encoding(digits: str) -> dict[str, str]:
    return {
        "numbers": f"split({digits}, '')",
        "radices": f"array_repeat(10, length({digits}))",
    }


def _luhn_sum(digits: str) -> str:
    weighted_digit = (
        "if(at % 2 = 1, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)], int(digit))"
    )
    return f"aggregate(transform(split(reverse({digits}), ''), (digit, at) -> {weighted_digit}), 0, (a, b) -> a + b)"


def _iban_remainder(iban: str) -> str:
    rotated = let_sql(
        "plain", f"replace({iban}, ' ')", "concat(substr(plain, 5), left(plain, 4))"
    )
    mod97_step = "(rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97"
    return f"aggregate(split({rotated}, ''), 0, (rest, sign) -> {mod97_step})"


_PERMUTED_DIGITS = "array_join(fresh, '')"

# Preserve the first digit, the card's major industry identifier.
CARD = PiiFormat(
    "card",
    r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{4}[ -]\d{4}[ -]\d{4}|[ -]\d{6}[ -]\d{4,5})",
    **_per_digit_encoding("substr(digits, 2, length(digits) - 2)"),
    written=let_sql(
        "stem",
        f"concat(left(digits, 1), {_PERMUTED_DIGITS})",
        _replace_digits(
            f"""concat(stem, pmod(-{_luhn_sum("concat(stem, '0')")}, 10))"""
        ),
    ),
    valid=f"{_luhn_sum('digits')} % 10 = 0",
    fixed="left(digits, 1)",
)
IBAN = PiiFormat(
    "iban",
    "|".join(
        rf"{country}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for country, length in IBAN_LENGTHS.items()
    ),
    **_per_digit_encoding("substr(digits, 3)"),
    written=let_sql(
        "check",
        f"""98 - {_iban_remainder(_replace_digits(f"concat('00', {_PERMUTED_DIGITS})"))}""",
        _replace_digits(f"concat(lpad(check, 2, '0'), {_PERMUTED_DIGITS})"),
    ),
    valid=f"length(digits) > 3 AND left(digits, 2) BETWEEN '02' AND '98' AND {_iban_remainder('value')} = 1",
    fixed=remove_chars_sql("value", r"0-9\x20"),
)
# Area and exchange codes range from 200 to 999. Lower codes also match when a country code or parentheses clearly
# indicate a phone number, and their pseudonyms stay below 200.
_PHONE_PREFIXES = "array(int(substr(digits, -10, 3)), int(substr(digits, -7, 3)))"
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}|(?:[2-9]\d\d[ .-]){2}\d{4}",
    numbers=f"array_append(transform({_PHONE_PREFIXES}, n -> if(n < 200, n, n - 200)), int(right(digits, 4)))",
    radices=f"array_append(transform({_PHONE_PREFIXES}, n -> if(n < 200, 200, 800)), 10000)",
    written=let_sql(
        "prefixes",
        f"transform({_PHONE_PREFIXES}, (n, at) -> fresh[at] + if(n < 200, 0, 200))",
        _replace_digits(
            "printf('%s%03d%03d%04d', left(digits, length(digits) - 10), prefixes[0], prefixes[1], fresh[2])"
        ),
    ),
)
# Preserve the first three digits, which include the country code.
INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[2-9](?:[ .-]?\d){7,14}",
    **_per_digit_encoding("substr(digits, 4)"),
    written=_replace_digits(f"concat(left(digits, 3), {_PERMUTED_DIGITS})"),
    fixed="left(digits, 3)",
)
# Area numbers range from 001 to 899, excluding 666. Group and serial numbers cannot be all zeros.
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    numbers="zip_with(split(value, '-'), array(if(digits > '666', 2, 1), 1, 1), (part, gap) -> int(part) - gap)",
    radices="array(898, 99, 9999)",
    written="printf('%03d-%02d-%04d', fresh[0] + if(fresh[0] >= 665, 2, 1), fresh[1] + 1, fresh[2] + 1)",
)
IP_ADDRESS = PiiFormat(
    "ip",
    r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4),
    numbers="split(value, '[.]')",
    radices="array_repeat(256, 4)",
    written="array_join(fresh, '.')",
)
# Replace letters and digits in the local part, keeping their character class and case. Preserve the domain.
_NAME = "substring_index(value, '@', 1)"
_DOMAIN = "substring_index(value, '@', -1)"
_EMAIL_CHARS = extract_all_sql(_NAME, "[A-Za-z0-9]")
_CHAR_CLASS_BASE = (
    "ascii(CASE WHEN sign < 'A' THEN '0' WHEN sign < 'a' THEN 'A' ELSE 'a' END)"
)
_PERMUTED_EMAIL_CHARS = f"zip_with({_EMAIL_CHARS}, fresh, (sign, number) -> char({_CHAR_CLASS_BASE} + number))"
EMAIL = PiiFormat(
    "email",
    r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
    numbers=f"transform({_EMAIL_CHARS}, sign -> ascii(sign) - {_CHAR_CLASS_BASE})",
    radices=f"transform({_EMAIL_CHARS}, sign -> if(sign < 'A', 10, 26))",
    written=f"concat({_replace_matches(_NAME, '[A-Za-z0-9]', _PERMUTED_EMAIL_CHARS)}, '@', {_DOMAIN})",
    fixed=f"lower({_DOMAIN})",
)


def make_date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099 in a layout such as ``d.M.y``, with optional leading zeros.

    The range contains 17 * 4297 days. A date maps to the same pseudonym in every layout.
    """
    separator, field_order = layout[1], layout[::2]
    pattern = f"[{separator}]".join(
        r"(?:19|20)\d\d" if field == "y" else r"\d\d?" for field in field_order
    )
    fields = ", ".join(
        f"split(value, '[{separator}]')[{field_order.index(field)}]" for field in "yMd"
    )
    parsed_date = f"try_cast(concat_ws('-', {fields}) AS date)"
    padded_layout = layout.replace("d", "dd").replace("M", "MM")
    permuted_date = "date_add(DATE '1900-01-01', int(fresh[0] * 4297 + fresh[1]))"
    return PiiFormat(
        "date",
        pattern,
        numbers=let_sql(
            "n",
            f"datediff({parsed_date}, DATE '1900-01-01')",
            "array(n div 4297, n % 4297)",
        ),
        radices="array(17, 4297)",
        written=f"date_format({permuted_date}, if(length(value) = 10, '{padded_layout}', '{layout}'))",
        valid=f"{parsed_date} IS NOT NULL",
    )


DATE_FORMATS = (
    make_date_format("y-M-d"),
    make_date_format("d.M.y"),
    make_date_format("M/d/y"),
)
PII_FORMATS = (
    EMAIL,
    IBAN,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    CARD,
    SOCIAL_SECURITY,
    IP_ADDRESS,
    *DATE_FORMATS,
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII throughout ``text``, and add ``n_replaced`` and the replacement ``spans`` in the output text.

    Each span has the PII ``kind`` and ``start`` and ``stop`` character offsets. Invalid values and all other text are
    left unchanged. Overlaps resolve to the leftmost match, then the earlier format. As with any random permutation,
    about one value per format maps to itself. Null text stays null and has no spans. Duplicate rows get identical
    results, no other column is read, and empty input produces no rows.

    Query plans expose a hash of the key that is as usable as the key itself, so protect logs accordingly.
    """
    return _replace_pii(docs, key, formats, backwards=False)


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise`` with the same key. Lossless, except that unpadded dates may gain leading zeros."""
    return _replace_pii(docs, key, formats, backwards=True)


def feistel_permute(
    numbers: str, radices: str, secret: str, backwards: bool = False
) -> str:
    """Build SQL for a keyed permutation of bigint arrays in which each element is less than its radix.

    The Feistel halves are the even and odd indices. Each round shifts one half by a SHA-256 hash of the secret and
    the other half.
    """
    other_half = "array_join(filter(state, (number, at) -> at % 2 != step % 2), ',')"
    shift = "bigint(conv(left(sha2(concat(mixed, ':', at), 256), 15), 16, 10))"
    shifted = f"if(at % 2 = step % 2, pmod(number {'-' if backwards else '+'} {shift}, {radices}[at]), number)"
    hash_input = f"concat_ws(':', {secret}, step, {other_half})"
    next_state = let_sql(
        "mixed", hash_input, f"transform(state, (number, at) -> {shifted})"
    )
    rounds = (
        f"sequence({FEISTEL_ROUNDS - 1}, 0)"
        if backwards
        else f"sequence(0, {FEISTEL_ROUNDS - 1})"
    )
    return f"aggregate({rounds}, {numbers}, (state, step) -> {next_state})"


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    # A match must not start inside a word or be part of a longer number.
    pattern = rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{'|'.join(fmt.pattern for fmt in formats)})(?!\.?\d)"
    df = select_with_passthrough(
        docs,
        body="text",
        found=f"if(text RLIKE '[0-9@]', {extract_all_sql('text', pattern)}, array())",
    )
    df = extend(
        df,
        gaps=f"if(size(found) = 0, array(body), split(body, {literal(pattern)}))",
        swaps=f"transform(found, value -> {_replacement_expr(key, formats, backwards)})",
    )
    df = extend(
        df,
        pieces="zip_with(gaps, swaps, (gap, swap) -> concat(gap, coalesce(swap.text, '')))",
    )
    df = add_pushdown_barrier(
        extend(df, ends=prefix_sums("pieces", lambda segment: f"length({segment})")),
        "ends",
    )
    span_sql = "named_struct('kind', swap.kind, 'start', ends[at + 1] - length(swap.text), 'stop', ends[at + 1])"
    df = extend(
        df,
        text="if(size(swaps) = 0, pieces[0], concat_ws('', pieces))",
        spans=f"filter(transform(swaps, (swap, at) -> {span_sql}), span -> span.kind IS NOT NULL)",
    )
    return restore_passthrough_columns(
        extend(df, n_replaced="size(spans)"), docs, "text", "n_replaced", "spans"
    )


def _replacement_expr(key: str, formats: Sequence[PiiFormat], backwards: bool) -> str:
    """Build SQL for the ``kind`` and replacement ``text`` of a matched ``value``. Invalid values get a null kind."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    when_clauses = []
    for fmt in formats:
        tweaked_secret = f"concat_ws(':', '{secret}', '{fmt.kind}', {fmt.fixed}, array_join(radices, ','))"
        permuted = feistel_permute(
            f"cast({fmt.numbers} AS array<bigint>)",
            "radices",
            tweaked_secret,
            backwards,
        )
        replacement = let_sql(
            "fresh", let_sql("radices", fmt.radices, permuted), fmt.written
        )
        is_valid = (
            f"if(value RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false)"
        )
        when_clauses.append(
            f"WHEN {is_valid} THEN named_struct('kind', '{fmt.kind}', 'text', {replacement})"
        )
    case_sql = f"CASE {' '.join(when_clauses)} ELSE named_struct('kind', string(NULL), 'text', value) END"
    return let_sql("digits", remove_chars_sql("value", "^0-9"), case_sql)
