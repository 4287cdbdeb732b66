"""DataFrame helpers shared by the text operators. None of them collects a whole group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation

from shelfcast.functions.names import sql_column_list, alias_expressions, quoted
from shelfcast.operators.keys import salted_lookup
from shelfcast.sources.scratch import materialize_to_parquet

MAX_BROADCAST_BYTES = 32 << 20
# The bitmap prefilter is also broadcast, so the same size limit applies regardless of the number of keys.
MAX_SIEVE_BITS = 8 * MAX_BROADCAST_BYTES
FILTER_BITS_PER_KEY = 64


def select_with_passthrough(source: DataFrame, **expressions: str) -> DataFrame:
    """Select the expressions alongside the source columns, which are aliased by position to avoid name collisions."""
    passthrough_exprs = (
        f"{quoted(name)} AS _carried_{position}"
        for position, name in enumerate(source.columns)
    )
    return source.selectExpr(
        *passthrough_exprs,
        *(f"{expression} AS {name}" for name, expression in expressions.items()),
    )


def restore_passthrough_columns(
    rows: DataFrame, source: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the passthrough columns' original names and add the result columns, replacing any with the same name."""
    columns = {
        name.lower(): f"_carried_{position} AS {quoted(name)}"
        for position, name in enumerate(source.columns)
    }
    return rows.selectExpr(
        *(columns | {name: name for name in result_columns}).values()
    )


def extend(rows: DataFrame, **expressions: str) -> DataFrame:
    """Append a column for each named SQL expression."""
    return rows.select("*", *alias_expressions(**expressions))


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so later filters read these expensive columns instead of inlining their expressions."""
    other_columns = (quoted(name) for name in rows.columns if name not in columns)
    return rows.selectExpr(
        *other_columns, f"inline(array(struct({sql_column_list(columns)})))"
    )


def repartition_per_core(rows: DataFrame) -> DataFrame:
    """Repartition narrow rows to the default parallelism to avoid writing many small files after a wide shuffle."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame to the shared scratch directory, counting its rows in the same pass."""
    observation = Observation()
    return (
        materialize_to_parquet(
            rows.observe(observation, *alias_expressions(n_rows="count(*)"))
        ),
        observation.get["n_rows"],
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with unique keys and a known row count. Rows take at most ``row_bytes`` in a hash table."""

    table: DataFrame
    n_rows: int
    row_bytes: int

    @classmethod
    def of(cls, table: DataFrame, row_bytes: int = 64) -> LookupTable:
        """Build a lookup table by materializing ``table`` and counting its rows."""
        return cls(*materialize_and_count(repartition_per_core(table)), row_bytes)

    def renamed(self, *names: str) -> LookupTable:
        """Return a copy with the given column names."""
        return replace(self, table=self.table.toDF(*names))

    def attach(self, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Left-join the table, using a broadcast join if it is small and a join salted by ``spread_by`` otherwise."""
        if self._is_small:
            return rows.join(self.table.hint("broadcast"), key, "left")
        return salted_lookup(rows, self.table, [key], spread_by)

    def attach_sieved(self, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Like ``attach``, for wide rows with few matches. If the table is large, only possible matches are shuffled.

        Rows are prefiltered with a broadcast bitmap of the table's key hashes. A row whose bit is unset has no match
        and skips the shuffle. With more keys than bits, the prefilter is skipped because it would exclude too few rows
        to justify the extra scan.
        """
        if self._is_small or self.n_rows > MAX_SIEVE_BITS:
            return self.attach(rows, key, spread_by)
        n_bits = min(MAX_SIEVE_BITS, FILTER_BITS_PER_KEY * self.n_rows)
        # Cast the join key first, because equal values of different types hash differently.
        position_expr = f"pmod(xxhash64(try_cast({quoted(key)} AS {dict(self.table.dtypes)[key]})), {n_bits}) + 1"
        bucket_expr = f"bitmap_bucket_number({position_expr})"
        bit_expr = f"bitmap_bit_position({position_expr})"
        bitmap_df = materialize_to_parquet(
            self.table.groupBy(*alias_expressions(_page=bucket_expr)).agg(
                *alias_expressions(_bits=f"bitmap_construct_agg({bit_expr})")
            )
        )
        joined_df = extend(rows, _page=bucket_expr).join(
            bitmap_df.hint("broadcast"), "_page", "left"
        )
        is_set = f"getbit(int(conv(hex(substring(_bits, int({bit_expr} div 8) + 1, 1)), 16, 10)), int({bit_expr} % 8)) <=> 1"
        candidates_df, unmatched_df = (
            joined_df.filter(condition).drop("_page", "_bits")
            for condition in (is_set, f"NOT ({is_set})")
        )
        return self.attach(candidates_df, key, spread_by).unionByName(
            unmatched_df, allowMissingColumns=True
        )

    @property
    def _is_small(self) -> bool:
        return self.n_rows * self.row_bytes <= MAX_BROADCAST_BYTES


def with_offsets(
    rows: DataFrame, group: str, order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows in each group. Group keys must be non-null.

    Groups are range-partitioned by ``order_by``. Running sums are computed within each range, and only the range
    totals are combined across partitions.
    """
    partitioned_df = materialize_to_parquet(
        extend(rows.repartitionByRange(group, *order_by), _range="spark_partition_id()")
    )
    totals_df = partitioned_df.groupBy(group, "_range").agg(
        *alias_expressions(_total=f"sum({amount})")
    )
    range_starts_df = extend(
        totals_df,
        _start=f"sum(_total) OVER (PARTITION BY {group} ORDER BY _range) - _total",
    )
    running_sum_expr = f"sum({amount}) OVER (PARTITION BY {group}, _range ORDER BY {sql_column_list(order_by)} ROWS UNBOUNDED PRECEDING)"
    joined_df = partitioned_df.join(range_starts_df, [group, "_range"])
    return extend(joined_df, offset=f"_start + {running_sum_expr} - {amount}").drop(
        "_range", "_total", "_start"
    )
