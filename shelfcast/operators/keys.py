"""Utilities for duplicate, conflicting and null keys.

All operations aggregate before shuffling, so they tolerate arbitrary key skew. Validation is part of
the query plan: it needs no extra pass, and fails the job that reads the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.names import sql_column_list, alias_expressions, quoted

# Number of salt buckets: the rows of one key are spread over at most this many tasks.
SALTS = 256
MAX_LISTED_VALUES = 1000
# Keys per 64-bit word of the Bloom filter. The filter is broadcast in pages and capped at 32 MB.
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 64
MAX_SIEVE_WORDS = 1 << 22


def require(
    rows: DataFrame, condition: str, message: str, context_cols: Sequence[str]
) -> DataFrame:
    """Lazily assert ``condition``: evaluating a failing row raises ``message`` with its ``context_cols`` values."""
    message_expr = f"concat('{message}: ', cast(struct({sql_column_list(context_cols)}) AS string))"
    return rows.filter(f"if({condition}, true, raise_error({message_expr}))")


def require_non_null(rows: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Fail on a null in any of the key columns."""
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    return require(rows, keys_not_null, f"{table} has a null key", keys)


def drop_exact_duplicates(
    rows: DataFrame, keys: Sequence[str], table: str
) -> DataFrame:
    """Deduplicate by key, adding the row count as ``copies``. Conflicting rows with the same key fail the job."""
    value_cols = [name for name in rows.columns if name not in keys]
    row_struct = f"struct({sql_column_list(value_cols)})"
    # Only one row and two hashes are shuffled. Hash the JSON, because array hashes ignore null positions.
    hashed_df = rows.selectExpr("*", f"xxhash64(to_json({row_struct})) AS _hash")
    agg_exprs = alias_expressions(
        _row=f"first({row_struct})", _agree="min(_hash) = max(_hash)", copies="count(*)"
    )
    validated_df = require(
        hashed_df.groupBy(*keys).agg(*agg_exprs),
        "_agree",
        f"{table} has differing rows with one key",
        keys,
    )
    return validated_df.select(*keys, "_row.*", "copies")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_expr = f"max_by(struct({sql_column_list(value_cols)}), struct({sql_column_list(order_cols)}))"
    return (
        rows.groupBy(*keys)
        .agg(*alias_expressions(_latest=latest_expr))
        .selectExpr(
            *(
                quoted(name) if name in keys else f"_latest.{quoted(name)}"
                for name in rows.columns
            )
        )
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a potentially large lookup table with unique keys to rows whose keys may be skewed.

    Rows are salted with a hash of ``spread_by``. Only the distinct (key, salt) pairs are joined to the lookup
    table, and the result is joined back to the rows on key and salt.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({quoted(spread_by)}), {SALTS}) AS _salt"
    )
    lookup_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(table.hint("merge"), list(keys))
    )
    return salted_df.join(lookup_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this avoids shuffling a whole group to one task."""
    return salted_lookup(
        rows, rows.groupBy(*keys).agg(*alias_expressions(**aggregates)), keys, spread_by
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Each key sets two bits in a broadcast Bloom filter sized for about ``n_keys`` keys. Exceeding its capacity only
    raises the false positive rate. The key columns must have the same types on both sides.
    """
    hash_expr = f"xxhash64({sql_column_list(keys.columns)})"
    word_index = (
        f"pmod({hash_expr}, {min(n_keys // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (52, 58)
    )
    position_cols = alias_expressions(
        _page=f"{word_index} DIV {WORDS_PER_PAGE}",
        _word=f"int({word_index} % {WORDS_PER_PAGE})",
        _bits=bitmask,
    )
    pages_df = (
        keys.select(*position_cols)
        .groupBy("_page", "_word")
        .agg(*alias_expressions(_bits="bit_or(_bits)"))
        .groupBy("_page")
        .agg(
            *alias_expressions(
                _filled="map_from_entries(collect_list(struct(_word, _bits)))"
            )
        )
        .selectExpr(
            "_page",
            f"transform(sequence(0, {WORDS_PER_PAGE - 1}), at -> _filled[at]) AS _words",
        )
    )
    probe_df = rows.select("*", *position_cols).join(
        pages_df.hint("broadcast"), "_page", "left"
    )
    might_contain = "(get(_words, _word) & _bits) <=> _bits"
    columns = list(map(quoted, rows.columns))
    return probe_df.filter(might_contain).select(*columns), probe_df.filter(
        f"NOT ({might_contain})"
    ).select(*columns)


def split_into_batches(
    rows: DataFrame, sequence_col: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches by their ingestion sequence number."""
    min_seq, max_seq = rows.selectExpr(
        f"coalesce(min({sequence_col}), 0)", f"coalesce(max({sequence_col}), 0)"
    ).first()
    batch_size = (max_seq - min_seq) // n_batches + 1
    batch_starts = (min_seq + i * batch_size for i in range(n_batches))
    return [
        rows.filter(
            f"{sequence_col} >= {start} AND {sequence_col} < {start + batch_size}"
        )
        for start in batch_starts
    ]


def covering(rows: DataFrame, column: str) -> str:
    """Build a predicate that matches every non-null value of an integer column and supports Parquet pushdown.

    Uses an ``IN`` list when there are few distinct values, and a ``BETWEEN`` range otherwise.
    """
    values_df = rows.select(column).dropna()
    distinct_values = [
        str(row[0]) for row in values_df.distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(distinct_values) > MAX_LISTED_VALUES:
        min_value, max_value = values_df.selectExpr(
            f"min({column})", f"max({column})"
        ).first()
        return f"({column} BETWEEN {min_value} AND {max_value})"
    return (
        f"({column} IN ({', '.join(distinct_values)}))" if distinct_values else "false"
    )
