"""SQL expressions over array columns, for tables that store an entire series in one row."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

SUM_BLOCK_SIZE = 32
SUM_FOLD = 4


def array_of(items: Iterable[object]) -> str:
    """Build an array expression from columns or numbers."""
    return f"array({', '.join(map(str, items))})"


def int_array(values: Iterable[int | None]) -> str:
    """Build a constant int array from a single literal, so long arrays don't slow down query planning."""
    return f"from_json('{json.dumps(list(values))}', 'array<int>')"


def array_sum(array: str, term: str = "x") -> str:
    """Sum ``term`` over the elements ``x`` as a double, ignoring null terms."""
    return f"aggregate({array}, 0D, (so_far, x) -> so_far + coalesce({term}, 0D))"


def array_mean(array: str, term: str = "x") -> str:
    """Average ``term`` over the elements ``x`` of an array without nulls. An empty array yields null."""
    return f"try_divide({array_sum(array, term)}, array_size({array}))"


def array_count(array: str, condition: str) -> str:
    """Count the elements ``x`` that satisfy ``condition``."""
    return f"array_size(filter({array}, x -> {condition}))"


def prefix_sums(array: str, term: Callable[[str], str]) -> str:
    """Compute the exclusive prefix sums of a bigint ``term`` over a non-empty array, followed by the total.

    Appending to an array copies it, so the sums are built in small blocks, each seeded with the previous block's last sum.
    """
    last_index = f"array_size({array}) - 1"
    indices = f"sequence(head, least(head + {SUM_BLOCK_SIZE - 1}, {last_index}))"
    append_sum = f"(sums, at) -> array_append(sums, element_at(sums, -1) + {term(f'get({array}, at)')})"
    block = f"slice(aggregate({indices}, slice(element_at(blocks, -1), -1, 1), {append_sum}), 2, {SUM_BLOCK_SIZE})"
    block_starts = f"sequence(0, {last_index}, {SUM_BLOCK_SIZE})"
    return f"flatten(aggregate({block_starts}, array(array(0L)), (blocks, head) -> array_append(blocks, {block})))"


def long_running_sums(array: str, term: Callable[[str], str], folds: int = 3) -> str:
    """Compute ``prefix_sums`` for arrays with thousands of elements, using a few additions per element.

    Adjacent elements are summed in groups, recursively for ``folds`` levels, so few appends are needed. The prefix
    sums within each group are then filled in.
    """

    def build_scan(terms: str, level: int) -> str:
        alias = f"terms_{level}"
        if level == folds:
            sums = prefix_sums(alias, str)
        else:
            starts = f"sequence(0, array_size({alias}), {SUM_FOLD})"
            elements = [
                f"get({alias}, head)",
                *(f"get({alias}, head + {i})" for i in range(1, SUM_FOLD)),
            ]
            offsets = build_scan(
                f"transform({starts}, head -> coalesce({' + '.join(elements)}, 0L))",
                level + 1,
            )
            expanded = array_of(
                " + ".join(["earlier", *elements[:i]]) for i in range(SUM_FOLD)
            )
            sums = f"slice(flatten(zip_with({starts}, {offsets}, (head, earlier) -> {expanded})), 1, array_size({alias}) + 1)"
        # Bind the terms to a lambda argument so they are evaluated once, however often they are referenced.
        return f"transform(array({terms}), {alias} -> {sums})[0]"

    return build_scan(f"transform({array}, x -> {term('x')})", 0)
