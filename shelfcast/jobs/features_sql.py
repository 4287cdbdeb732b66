"""DuckDB reference queries for the feature jobs."""

from shelfcast import columns
from shelfcast.jobs import shared_sql
from shelfcast.jobs.shared_sql import (
    BASE,
    FEATURES,
    GRID,
    FEATURE_NAMES_BY_BLOCK,
    LAGS,
    RECENT,
    ROLLING,
    stddev_expr,
    names,
)

_SCALAR_FEATURES = [
    *FEATURE_NAMES_BY_BLOCK["product"],
    *FEATURE_NAMES_BY_BLOCK["price"],
    *FEATURE_NAMES_BY_BLOCK["calendar"],
]
_FEATURE_ARRAYS = [
    f"[{names(FEATURE_NAMES_BY_BLOCK[block])}] AS {block}"
    for block in ("encodings", "lags", "rolling", "recent")
]

DAILY_GRID = f"WITH {GRID} SELECT * FROM grid"

PRICE_FEATURES = (
    f"WITH {BASE} SELECT id, d, {names(FEATURE_NAMES_BY_BLOCK['price'])} FROM base"
)

CALENDAR_FEATURES = f"WITH {BASE} SELECT id, d, {names(FEATURE_NAMES_BY_BLOCK['calendar'])}, __date FROM base"

BASE_TABLE = f"WITH {BASE} SELECT * FROM base"

TARGET_ENCODINGS = f"WITH {GRID} SELECT id, d, {shared_sql.encoding_exprs()} FROM grid"

LAG_FEATURES = f"WITH {GRID} SELECT id, d, {LAGS} FROM grid"

ROLLING_FEATURES = f"WITH {GRID} SELECT id, d, {ROLLING} FROM grid"

RECENT_MEANS = f"WITH {GRID} SELECT id, d, {RECENT} FROM grid"

FEATURE_TABLE = f"WITH {FEATURES} SELECT id, d, store_id, sales, __date, {names(_SCALAR_FEATURES, _FEATURE_ARRAYS)} FROM features"

RECENT_HISTORY_FEATURES = f"""
WITH {shared_sql.feature_ctes(first_day=1354)}
SELECT id, d, store_id, sales, __date, {names(_SCALAR_FEATURES, _FEATURE_ARRAYS)} FROM features
"""

INFERENCE_TAIL = f"""
WITH {FEATURES}
SELECT id, d, store_id, sales, __date, {names(_SCALAR_FEATURES, _FEATURE_ARRAYS[:3])} FROM features WHERE d > 1813
"""

_CATEGORY_CODE_CTES = f"""
carried AS (
    SELECT column_name, category, count(d) AS n_rows
    FROM (UNPIVOT (SELECT series.*, d FROM series LEFT JOIN grid USING (id))
          ON {names(columns.SERIES_COLUMNS)} INTO NAME column_name VALUE category)
    GROUP BY ALL
    UNION ALL
    SELECT column_name, category, count(d)
    FROM (UNPIVOT (SELECT d, {names(columns.EVENT_COLUMNS)} FROM grid JOIN calendar USING (d))
          ON {names(columns.EVENT_COLUMNS)} INTO NAME column_name VALUE category)
    GROUP BY ALL
),
codes AS (
    SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           n_rows
    FROM carried
)"""

CATEGORY_CODES = f"WITH {GRID}, {_CATEGORY_CODE_CTES} SELECT * FROM codes"

_ENCODED_FEATURES = [
    (
        f"(SELECT code FROM codes WHERE column_name = '{name}' AND category = features.{name}) AS {name}"
        if name in columns.CATEGORICAL_FEATURES
        else name
    )
    for name in _SCALAR_FEATURES
]

TRAINING_SETS = f"""
WITH {FEATURES}, {_CATEGORY_CODE_CTES}
SELECT id, d, store_id, sales, d >= 1886 AS in_validation, {names(_ENCODED_FEATURES, _FEATURE_ARRAYS)}
FROM features WHERE d <= 1913 AND sales >= 0
"""

HORIZON_SNAPSHOT = f"""
WITH {GRID}
SELECT id, d, item_id, store_id, sales_lag_28, rolling_mean_30, rolling_std_30
FROM (SELECT *, {LAGS}, {ROLLING} FROM grid) WHERE d > 1913
"""

DAYS_SINCE_SALE = f"""
WITH {GRID}
SELECT rows.id, rows.d, store_id, sales, sales_lag_28, rolling_mean_7,
       rows.d - sold.d AS days_since_sale, sold.d AS __last_sale_day, 89 AS n_inputs
FROM (SELECT *, d - 28 AS known_until, {LAGS}, {ROLLING} FROM grid) AS rows
ASOF JOIN (SELECT id, d FROM grid WHERE sales > 0) sold ON rows.id = sold.id AND rows.known_until >= sold.d
"""

WEEKLY_PRICE_FEATURES = f"""
WITH {shared_sql.CALENDAR}, {shared_sql.PRICES}, {shared_sql.WEEK_FEATURES} SELECT * FROM week_features
"""

POINT_IN_TIME_PRICE_FEATURES = f"""
WITH {shared_sql.PRICES}
SELECT *, max(sell_price) OVER past AS price_max, min(sell_price) OVER past AS price_min,
       {stddev_expr("sell_price", "OVER past")} AS price_std, avg(sell_price) OVER past AS price_mean,
       sell_price / nullif(max(sell_price) OVER past, 0) AS price_norm,
       (count(DISTINCT sell_price) OVER past)::INT AS price_nunique,
       CASE WHEN sell_price IS NOT NULL THEN count(DISTINCT item_id)
            OVER (PARTITION BY store_id, sell_price ORDER BY wm_yr_wk) END::INT AS item_nunique
FROM prices WINDOW past AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
"""

_POINT_IN_TIME_WINDOWS = {
    "_".join(
        keys
    ): f"OVER (PARTITION BY {names(keys)} ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND 28 PRECEDING)"
    for keys in (
        ["store_id"],
        ["store_id", "cat_id"],
        ["store_id", "dept_id"],
        ["item_id", "store_id"],
    )
}
_POINT_IN_TIME_ENCODING_EXPRS = [
    f"avg(sales) {over_clause} AS enc_{name}_mean, {stddev_expr('sales', over_clause)} AS enc_{name}_std"
    for name, over_clause in _POINT_IN_TIME_WINDOWS.items()
]

POINT_IN_TIME_ENCODINGS = (
    f"WITH {GRID} SELECT id, d, {names(_POINT_IN_TIME_ENCODING_EXPRS)} FROM grid"
)

ENCODINGS_ACROSS_STORES = f"WITH {GRID} SELECT id, {shared_sql.encoding_exprs(scope=())} FROM grid QUALIFY d = 1941"

_BASE_NUMERIC_COLUMNS = [
    "d",
    "sales",
    *(name for name in _SCALAR_FEATURES if name not in columns.CATEGORICAL_FEATURES),
]
_COLUMN_RANGES = [
    f"{{'column_name': '{name}', 'min_value': min({name})::DOUBLE, 'max_value': max({name})::DOUBLE, "
    f"'old_type': replace(lower(typeof(min({name}))), 'integer', 'int')}}"
    for name in _BASE_NUMERIC_COLUMNS
]

NARROWED_TYPES = f"""
WITH {BASE}
SELECT column_name, min_value, max_value, CASE
    WHEN min_value IS NULL OR old_type = 'tinyint' THEN old_type
    WHEN old_type = 'double' THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    ELSE 'bigint' END AS new_type
FROM (SELECT unnest([{names(_COLUMN_RANGES)}], recursive := true) FROM base)
"""

SUPPLIER_PANEL = f"""
WITH shipped AS (
    SELECT l_suppkey, l_shipdate::DATE AS ship_date, sum(l_quantity) AS quantity FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL
),
spans AS (
    SELECT l_suppkey, min(ship_date) AS first_date, max(max(ship_date)) OVER () AS last_date
    FROM shipped GROUP BY l_suppkey
),
panel AS (
    SELECT l_suppkey, ship_date, CASE WHEN ship_date <= last_date THEN coalesce(quantity, 0) END AS quantity
    FROM (SELECT *, first_date + unnest(range(last_date - first_date + 29))::INT AS ship_date FROM spans)
    LEFT JOIN shipped USING (l_suppkey, ship_date)
)
SELECT *, lag(quantity, 28) OVER supplier AS quantity_lag_28,
       CASE WHEN count(quantity) OVER earlier = 30 THEN avg(quantity) OVER earlier END AS rolling_mean_30,
       CASE WHEN count(quantity) OVER earlier = 30 THEN {stddev_expr("quantity", "OVER earlier")} END AS rolling_std_30,
       CASE WHEN count(quantity) OVER recent = 7 THEN avg(quantity) OVER recent END AS rolling_mean_tmp_1_7
FROM panel
WINDOW supplier AS (PARTITION BY l_suppkey ORDER BY ship_date),
       earlier AS (PARTITION BY l_suppkey ORDER BY ship_date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING),
       recent AS (PARTITION BY l_suppkey ORDER BY ship_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""
