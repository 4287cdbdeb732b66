"""Builders for small test input tables. All stores, items, events and values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.settings import Boosting, Settings
from shelfcast.sources import schemas

SETTINGS = Settings(
    last_day=140,
    horizon=7,
    base_shift=7,
    n_lags=2,
    rolling_spans=(7, 30),
    recent_shifts=(1, 3),
    recent_spans=(7,),
    tail_days=14,
)
BOOSTING = Boosting(rounds=5, learning_rate=0.6, max_leaves=4, min_leaf_rows=10)

# Edge cases for partition directory names: a numeric-looking store ID and one with special characters.
STORES = {"north": "CA", "007": "TX", "Zürich a/b=50%": "WI"}
ITEM_LEVELS = {"tea": 0.3, '12" tin, blue': 1.0, " größe½ ": 3.0, "back\\slash": 8.0}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def table(column_types: Mapping[str, str], rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the given column types from dicts or tuples in column order."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        schema,
    )


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> None:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def week_code(week_index: int) -> int:
    """Return the week code for a zero-based week index. Codes jump after week 0 to mimic a fiscal year boundary."""
    return 11152 + week_index if week_index <= 0 else 11200 + week_index


def calendar(n_days: int, start: date = date(2011, 12, 24)) -> pa.Table:
    rows = []
    for offset in range(n_days):
        day = start + timedelta(offset)
        event = (
            ('Bread, "Salt" and Fête', "Civic") if offset % 17 == 3 else (None, None)
        )
        snap_flags = (int(day.day <= 10), int(3 <= day.day <= 12), 0)
        period = (week_code(offset // 7), day.month, day.year)
        rows.append(
            (
                f"d_{offset + 1}",
                day.isoformat(),
                *period,
                *event,
                None,
                None,
                *snap_flags,
            )
        )
    return table(schemas.CALENDAR_SCHEMA, rows)


def series_id(store: str, item: str) -> str:
    return f"{item}_{store}"


def sales(
    histories: Sequence[tuple[str, str, Sequence]], sales_type: str = "int"
) -> pa.Table:
    """Build a wide-format sales table from (store, item, daily sales) tuples."""
    key_types = dict.fromkeys(
        ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"], "string"
    )
    day_types = {f"d_{day + 1}": sales_type for day in range(len(histories[0][2]))}
    rows = [
        (
            series_id(store, item),
            item,
            f"dept{len(item) % 2}",
            "food",
            store,
            STORES.get(store, "CA"),
            *daily_sales,
        )
        for store, item, daily_sales in histories
    ]
    return table(key_types | day_types, rows)


def prices(rows: Sequence[tuple[str, str, int, float | None]]) -> pa.Table:
    """Build a weekly price table from (store, item, zero-based week index, price) tuples."""
    return table(
        schemas.PRICES_SCHEMA,
        [(store, item, week_code(week), price) for store, item, week, price in rows],
    )


def reports(rows: Sequence[tuple]) -> pa.Table:
    """Build a sales report table from (report ID, store, item, sales day, units sold, day sent) tuples."""
    base_timestamp = datetime(2011, 12, 23, 12)
    return table(
        schemas.REPORTS_SCHEMA,
        [
            (
                report_id,
                item and series_id(store, item),
                store,
                item,
                d,
                units,
                base_timestamp + timedelta(sent_day),
            )
            for report_id, store, item, d, units, sent_day in rows
        ],
    )


def make_random_trees(
    stores: Sequence[str],
    max_thresholds: Mapping[str, float],
    categories: Mapping[str, list[str]],
    seed: int,
    n_trees: int = 4,
) -> list[dict]:
    """Generate random tree nodes with numeric splits up to `max_thresholds` and categorical splits on `categories`."""
    rng, nodes = np.random.default_rng(seed), []

    def build_subtree(store: str, tree_no: int, depth: int) -> int:
        node = dict.fromkeys(schemas.TREES_SCHEMA) | {
            "node_id": 1000 - 3 * len(nodes),
            "store_id": store,
            "tree_no": tree_no,
        }
        node |= {"node_depth": depth, "missing_left": bool(rng.integers(2))}
        nodes.append(node)
        if depth == 4 or rng.random() < 0.15 + 0.15 * depth:
            node["leaf_value"] = rng.normal(0, 0.3)
            return node["node_id"]
        feature = node["feature"] = str(rng.choice([*max_thresholds, *categories]))
        if feature in categories:
            node["left_values"] = [
                value for value in categories[feature] if rng.random() < 0.5
            ]
        else:
            node["threshold"] = rng.uniform(0, max_thresholds[feature])
        node["left_id"], node["right_id"] = (
            build_subtree(store, tree_no, depth + 1) for _ in range(2)
        )
        return node["node_id"]

    for store in stores:
        for tree_no in range(1, n_trees + 1):
            build_subtree(store, tree_no, 0)
    return nodes


def make_retail_tables() -> dict[str, pa.Table]:
    """Build input tables for three stores with per-item demand that doubles on weekends, plus edge-case rows."""
    rng = np.random.default_rng(7)
    n_days = SETTINGS.last_day
    weekend_multiplier = np.where(np.arange(n_days) % 7 < 2, 2.0, 1.0)
    histories = [
        (store, item, rng.poisson(base_demand * weekend_multiplier).tolist())
        for store in STORES
        for item, base_demand in ITEM_LEVELS.items()
    ]
    price_rows = [
        (store, item, week, 2.0 + week // 8 * 0.25)
        for store, item, _ in histories
        for week in range(-1, 24)
        if week != 5
    ]
    histories[0][2][50], histories[1][2][137], histories[2][2][60] = None, None, -2
    histories += [
        histories[3],
        ("north", "never priced", [1] * n_days),
        ("north", "new", [0] * n_days),
    ]
    histories += [
        ("opening", "tea", [None] * n_days),
        ("007", "next cycle", [0] * n_days),
    ]
    price_rows += [
        price_rows[0],
        ("north", "tea", 5, float("nan")),
        ("007", "tea", 5, None),
        ("north", "new", 20, 1.0),
    ]
    price_rows += [
        ("opening", "tea", 0, 0.0),
        ("north", "never sold", 3, 2.0),
        ("007", "next cycle", 21, 1.0),
    ]

    report_keys = [
        (store, item, d)
        for store in STORES
        for item in ITEM_LEVELS
        for d in range(141, 147)
    ]
    report_rows = [
        (report_id, *key, int(rng.integers(5)), key[2] + 1)
        for report_id, key in enumerate(report_keys)
    ]
    report_rows += [
        report_rows[0],
        (900, "north", "tea", 30, 40, 150),
        (901, "north", "tea", 30, 7, 149),
    ]
    report_rows += [
        (902, "007", "tea", 139, None, 150),
        (903, "007", None, 141, 1, 150),
    ]
    report_rows += [
        (904, "north", "new", 20, 5, 150),
        (905, "north", "unknown", 141, 5, 150),
    ]

    max_thresholds = {
        "rolling_mean_tmp_1_7": 4,
        "rolling_mean_tmp_3_7": 4,
        "sales_lag_7": 5,
        "sell_price": 3,
        "tm_dw": 6,
    }
    categories = {"item_id": list(ITEM_LEVELS), "event_type_1": ["Civic", "Games"]}
    requested_ids = [series_id(store, item) for store, item, _ in histories[1:]] + [
        "TEA_north",
        "line\nbreak",
    ]
    return {
        "sales_wide": sales(histories),
        "weekly_prices": prices(price_rows),
        "day_calendar": calendar(168),
        "forecast_template": table(
            schemas.TEMPLATE_SCHEMA, [(name,) for name in dict.fromkeys(requested_ids)]
        ),
        "sales_reports": reports(report_rows),
        "store_trees": table(
            schemas.TREES_SCHEMA,
            make_random_trees(
                ["north", "007", "closed"], max_thresholds, categories, seed=3
            ),
        ),
    }
