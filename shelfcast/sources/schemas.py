"""Schemas of the input tables."""

from __future__ import annotations

from shelfcast.columns import BENEFIT_FLAGS, EVENT_COLUMNS

PRICES_SCHEMA = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}

CALENDAR_SCHEMA = {
    "d": "string",
    "date_text": "string",
    "wm_yr_wk": "int",
    "month_no": "int",
    "year_no": "int",
    **dict.fromkeys(EVENT_COLUMNS, "string"),
    **dict.fromkeys(BENEFIT_FLAGS.values(), "int"),
}
# Alternative column names accepted in calendar files.
CALENDAR_COLUMN_ALIASES = {"date_text": "date", "month_no": "month", "year_no": "year"}

TEMPLATE_SCHEMA = {"id": "string"}

REPORTS_SCHEMA = {
    "report_id": "bigint",
    "id": "string",
    "store_id": "string",
    "item_id": "string",
    "d": "int",
    "sales": "int",
    "reported_at": "timestamp_ntz",
    "note": "string",
}

UPLOADS_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

TREES_SCHEMA = {
    "node_id": "bigint",
    "store_id": "string",
    "tree_no": "int",
    "node_depth": "int",
    "feature": "string",
    "threshold": "double",
    "left_values": "array<string>",
    "missing_left": "boolean",
    "left_id": "bigint",
    "right_id": "bigint",
    "leaf_value": "double",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
