"""Numeric SQL expressions that represent missing values as null, never NaN."""

from __future__ import annotations

# Relative tolerance below which a difference is treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-14


def finite_or_null(value: str) -> str:
    """Convert a value to double, replacing NaN and infinities with null and normalizing negative zero."""
    return f"if(abs({value}) < double('inf'), {value} + 0D, NULL)"


def cast_for_sum(value: str, is_integer: bool) -> str:
    """Cast a value to the type ``sample_std`` expects for its sums: exact decimal for integers, otherwise double."""
    return f"cast({value} AS {'decimal(28, 0)' if is_integer else 'double'})"


def sample_std(count: str, total: str, sum_squares: str, is_integer: bool) -> str:
    """Compute the sample standard deviation from sums of ``cast_for_sum`` values.

    The result is null for fewer than two values and exactly 0 if all values are equal.
    """
    scaled = f"{count} * ({sum_squares})"
    numerator = f"double({scaled} - ({total}) * ({total}))"
    return (
        f"CASE WHEN {count} < 2 THEN NULL WHEN {numerator} <= {0 if is_integer else f'{scaled} * {ROUNDING_TOLERANCE}'} THEN 0D "
        f"ELSE sqrt({numerator} / (double({count}) * ({count} - 1))) END"
    )


def sum_units(sales: str = "sales") -> str:
    """Build an aggregate expression for total units sold, defaulting to 0 if there are no non-null sales."""
    return f"coalesce(cast(sum({sales}) AS bigint), 0)"


def rmse(prediction: str = "prediction", actual: str = "sales") -> str:
    """Build an aggregate expression for the root mean squared error."""
    return f"sqrt(avg(({prediction} - {actual}) * ({prediction} - {actual})))"


def mae(prediction: str = "prediction", actual: str = "sales") -> str:
    """Build an aggregate expression for the mean absolute error."""
    return f"avg(abs({prediction} - {actual}))"
