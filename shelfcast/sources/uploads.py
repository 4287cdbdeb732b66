"""Parse and validate uploaded price files. Each line gets a status, so malformed lines never fail a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.columns import PRICE_KEY
from shelfcast.functions.arrays import array_of
from shelfcast.operators.keys import get_latest_per_key
from shelfcast.operators.prices import clean_prices
from shelfcast.sources import schemas

WEEK_PATTERN = r"\A[0-9]{1,9}\z"
PRICE_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z"


def parse_price_lines(uploads: DataFrame) -> DataFrame:
    """Add a validation ``status`` to every line and parse the ``ok`` lines into typed columns.

    The first matching status applies: ``bad_shape`` (not four fields), ``header``, ``bad_key`` (missing store,
    missing item or non-numeric week), then ``bad_price``. An empty or NaN price is accepted as null.
    """
    status_expr = f"""CASE
        WHEN array_size(fields) != 4 THEN 'bad_shape'
        WHEN fields = {array_of(map(repr, schemas.PRICES_SCHEMA))} THEN 'header'
        WHEN get(fields, 0) = '' OR get(fields, 1) = '' OR get(fields, 2) NOT RLIKE r'{WEEK_PATTERN}' THEN 'bad_key'
        WHEN get(fields, 3) NOT IN ('', 'NaN') AND get(fields, 3) NOT RLIKE r'{PRICE_PATTERN}' THEN 'bad_price'
        ELSE 'ok' END"""
    return (
        uploads.selectExpr(
            "*", "transform(split(line_text, ',', 5), field -> trim(field)) AS fields"
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (fields)",
            "if(status = 'ok', get(fields, 0), NULL) AS store_id",
            "if(status = 'ok', get(fields, 1), NULL) AS item_id",
            "if(status = 'ok', try_cast(get(fields, 2) AS int), NULL) AS wm_yr_wk",
            "if(status = 'ok', try_cast(nullif(get(fields, 3), 'NaN') AS double), NULL) AS sell_price",
        )
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed price rows with their source file name and line ID."""
    return parsed.filter("status = 'ok'").select(
        *schemas.PRICES_SCHEMA, "line_id", "file_name"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reason."""
    return parsed.filter("status != 'ok'").selectExpr(
        *schemas.UPLOADS_SCHEMA, "status AS reason"
    )


def get_latest_lines(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted line for each store, item and week."""
    return get_latest_per_key(
        accepted.select(*schemas.PRICES_SCHEMA, "line_id"), PRICE_KEY, ["line_id"]
    )


def with_uploaded_prices(prices: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the price table with the uploaded prices upserted, without writing anything."""
    updates = get_latest_lines(get_accepted_lines(parse_price_lines(uploads))).drop(
        "line_id"
    )
    return (
        clean_prices(prices).join(updates, PRICE_KEY, "left_anti").unionByName(updates)
    )
