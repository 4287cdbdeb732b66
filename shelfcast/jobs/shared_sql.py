"""Common table expressions for the jobs' DuckDB SQL.

They use plain joins and sliding window frames over long-format rows, and share no logic with the Spark code.
"""

from __future__ import annotations

from shelfcast import columns
from shelfcast.settings import DEFAULTS

FEATURE_NAMES_BY_BLOCK = columns.feature_names_by_block(DEFAULTS)
FEATURE_NAMES = columns.builtin_feature_names(DEFAULTS)
NUMERIC_FEATURE_NAMES = columns.numeric_feature_names(DEFAULTS)
RECENT_MEAN_WINDOWS = columns.recent_mean_windows(DEFAULTS)
# Maximum tree traversal depth. Each level takes one join.
TREE_DEPTH = 7


def names(*column_lists: list[str]) -> str:
    """Flatten lists of columns into one comma-separated SQL list."""
    return ", ".join(name for column_list in column_lists for name in column_list)


def stddev_expr(value: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 if all values are equal."""
    is_constant = (
        f"count({value}) {over} > 1 AND min({value}) {over} = max({value}) {over}"
    )
    return f"CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({value}) {over} END"


CALENDAR = """
calendar AS (SELECT * REPLACE (substr(d, 3)::INT AS d), date_text::DATE AS __date FROM day_calendar)"""

PRICES = """
prices AS (
    SELECT DISTINCT store_id, item_id, wm_yr_wk, CASE WHEN isfinite(sell_price) THEN sell_price END AS sell_price
    FROM weekly_prices
)"""

SERIES = """
series AS (SELECT DISTINCT id, item_id, dept_id, cat_id, store_id, state_id FROM sales_wide)"""

WIDE_CELLS = """
    SELECT id, unnest(range(1, len(history) + 1))::INT AS d, unnest(history) AS sales
    FROM (SELECT DISTINCT id, list_value(*COLUMNS('^d_[0-9]+$')) AS history FROM sales_wide)"""

CELLS = f"""
cells AS ({WIDE_CELLS})"""

LATEST_REPORTS = """
standing AS (
    SELECT * FROM sales_reports WHERE id IS NOT NULL AND d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY reported_at DESC, report_id DESC) = 1
)"""

UPLOADED_LINES = r"""
fields AS (
    SELECT line_id, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS f FROM price_uploads
),
classified AS (
    SELECT *, CASE
        WHEN len(f) != 4 THEN 'bad_shape'
        WHEN f = ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'] THEN 'header'
        WHEN f[1] = '' OR f[2] = '' OR NOT regexp_full_match(f[3], '[0-9]{1,9}') THEN 'bad_key'
        WHEN NOT regexp_full_match(f[4], '|NaN|[0-9]{1,9}(\.[0-9]{1,9})?') THEN 'bad_price'
        ELSE 'ok' END AS status
    FROM fields
),
uploaded AS (
    SELECT line_id, status, ok[1] AS store_id, ok[2] AS item_id, ok[3]::INT AS wm_yr_wk,
           nullif(nullif(ok[4], ''), 'NaN')::DOUBLE AS sell_price
    FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM classified)
)"""

MERGED_PRICES = f"""
prices AS (
    WITH {UPLOADED_LINES}
    SELECT * FROM (
        SELECT store_id, item_id, wm_yr_wk, sell_price, line_id FROM uploaded WHERE status = 'ok'
        UNION ALL
        SELECT store_id, item_id, wm_yr_wk, CASE WHEN isfinite(sell_price) THEN sell_price END, NULL FROM weekly_prices
    )
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY line_id DESC NULLS LAST) = 1
)"""

WEEK_FEATURES = f"""
periods AS (SELECT wm_yr_wk, arg_min(month_no, d) AS month, arg_min(year_no, d) AS year FROM calendar GROUP BY ALL),
week_features AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price,
           max(sell_price) OVER pair AS price_max,
           min(sell_price) OVER pair AS price_min,
           {stddev_expr("sell_price", "OVER pair")} AS price_std,
           avg(sell_price) OVER pair AS price_mean,
           sell_price / nullif(max(sell_price) OVER pair, 0) AS price_norm,
           (count(DISTINCT sell_price) OVER pair)::INT AS price_nunique,
           CASE WHEN sell_price IS NOT NULL
                THEN count(DISTINCT item_id) OVER (PARTITION BY store_id, sell_price) END::INT AS item_nunique,
           sell_price / nullif(lag(sell_price) OVER (pair ORDER BY wm_yr_wk), 0) AS price_momentum,
           CASE WHEN month IS NOT NULL THEN sell_price
                / nullif(avg(sell_price) OVER (PARTITION BY store_id, item_id, month), 0) END AS price_momentum_m,
           CASE WHEN year IS NOT NULL THEN sell_price
                / nullif(avg(sell_price) OVER (PARTITION BY store_id, item_id, year), 0) END AS price_momentum_y
    FROM prices LEFT JOIN periods USING (wm_yr_wk)
    WINDOW pair AS (PARTITION BY store_id, item_id)
)"""

HIERARCHY_LEVELS = """unnest([
    {'level_name': 'total', 'key_1': '', 'key_2': ''},
    {'level_name': 'state', 'key_1': state_id, 'key_2': ''},
    {'level_name': 'store', 'key_1': store_id, 'key_2': ''},
    {'level_name': 'cat', 'key_1': cat_id, 'key_2': ''},
    {'level_name': 'dept', 'key_1': dept_id, 'key_2': ''},
    {'level_name': 'state_cat', 'key_1': state_id, 'key_2': cat_id},
    {'level_name': 'state_dept', 'key_1': state_id, 'key_2': dept_id},
    {'level_name': 'store_cat', 'key_1': store_id, 'key_2': cat_id},
    {'level_name': 'store_dept', 'key_1': store_id, 'key_2': dept_id},
    {'level_name': 'item', 'key_1': item_id, 'key_2': ''},
    {'level_name': 'item_state', 'key_1': item_id, 'key_2': state_id},
    {'level_name': 'item_store', 'key_1': item_id, 'key_2': store_id}
], recursive := true)"""

ERROR_METRICS = """count(*) AS n_rows, sum(sales)::BIGINT AS total_sales, sum(prediction) AS total_prediction,
       sqrt(avg((prediction - sales) ** 2)) AS rmse, avg(abs(prediction - sales)) AS mae"""

TREE_NODES = f"""
nodes AS MATERIALIZED (SELECT *, list_position({FEATURE_NAMES}, feature) AS slot FROM store_trees)"""


def grid(
    first_day: int = 1, last_day: int = 1913, prices: str = PRICES, cells: str = CELLS
) -> str:
    """Return the ``calendar``, ``prices``, ``series``, ``cells`` and ``releases`` CTEs, and the derived ``grid``."""
    return f"""{CALENDAR}, {prices}, {SERIES}, {cells},
releases AS (SELECT store_id, item_id, min(wm_yr_wk) AS release_week FROM prices GROUP BY ALL),
grid AS (
    SELECT id, d, item_id, dept_id, cat_id, store_id, state_id,
           CASE WHEN d <= {last_day} THEN sales::DOUBLE END AS sales,
           release_week - min(release_week) OVER () AS release, wm_yr_wk
    FROM (SELECT *, unnest(range({first_day}, {last_day + 29}))::INT AS d FROM series)
    LEFT JOIN cells USING (id, d) JOIN calendar USING (d) JOIN releases USING (store_id, item_id)
    WHERE wm_yr_wk >= release_week
)"""


def _window_frame(shift: int, window_size: int) -> str:
    return f"OVER (PARTITION BY id ORDER BY d ROWS BETWEEN {shift + window_size - 1} PRECEDING AND {shift} PRECEDING)"


def _if_full_window(agg_expr: str, shift: int, window_size: int) -> str:
    return f"CASE WHEN count(sales) {_window_frame(shift, window_size)} = {window_size} THEN {agg_expr} END"


LAGS = ", ".join(
    f"lag(sales, {lag}) OVER (PARTITION BY id ORDER BY d) AS sales_lag_{lag}"
    for lag in range(28, 43)
)

ROLLING = ", ".join(
    f"{_if_full_window(f'avg(sales) {_window_frame(28, window_size)}', 28, window_size)} AS rolling_mean_{window_size}, "
    f"{_if_full_window(stddev_expr('sales', _window_frame(28, window_size)), 28, window_size)} AS rolling_std_{window_size}"
    for window_size in (7, 14, 30, 60, 180)
)

RECENT = ", ".join(
    f"{_if_full_window(f'avg(sales) {_window_frame(*window)}', *window)} AS {name}"
    for name, window in RECENT_MEAN_WINDOWS.items()
)


def encoding_exprs(
    cutoff_day: int = 1885, scope: tuple[str, ...] = ("store_id",)
) -> str:
    """Return SQL for the target encoding columns, computed over grid rows."""
    train_sales = f"CASE WHEN d <= {cutoff_day} THEN sales END"
    over_clauses = {
        "_".join(keys): f"OVER (PARTITION BY {names(sorted({*keys, *scope}))})"
        for keys in columns.ENCODING_KEYS
    }
    return ", ".join(
        f"avg({train_sales}) {over} AS enc_{name}_mean, {stddev_expr(train_sales, over)} AS enc_{name}_std"
        for name, over in over_clauses.items()
    )


BASE_FROM_GRID = f"""{WEEK_FEATURES},
base AS (
    SELECT id, d, item_id, dept_id, cat_id, store_id, state_id, sales, release, {names(FEATURE_NAMES_BY_BLOCK["price"])},
           event_name_1, event_type_1, event_name_2, event_type_2, snap_ca, snap_tx, snap_wi,
           day(__date)::TINYINT AS tm_d, week(__date)::TINYINT AS tm_w, month(__date)::TINYINT AS tm_m,
           (year(__date) - min(year(__date)) OVER ())::TINYINT AS tm_y, ceil(day(__date) / 7)::TINYINT AS tm_wm,
           (isodow(__date) - 1)::TINYINT AS tm_dw, (isodow(__date) >= 6)::TINYINT AS tm_w_end, __date
    FROM grid LEFT JOIN week_features USING (store_id, item_id, wm_yr_wk) JOIN calendar USING (d)
)"""


def feature_ctes(
    first_day: int = 1, last_day: int = 1913, prices: str = PRICES, cells: str = CELLS
) -> str:
    """Return the CTEs from ``grid``, followed by ``week_features``, ``base`` and the feature table ``features``."""
    return f"""{grid(first_day, last_day, prices, cells)}, {BASE_FROM_GRID},
features AS (
    SELECT id, d, store_id, sales, __date, {names(FEATURE_NAMES)}
    FROM base
    JOIN (SELECT id, d, {encoding_exprs(last_day - 28)} FROM grid) USING (id, d)
    JOIN (SELECT id, d, {LAGS}, {ROLLING}, {RECENT} FROM grid) USING (id, d)
)"""


GRID = grid()
BASE = f"{GRID}, {BASE_FROM_GRID}"
FEATURES = feature_ctes()


def tree_traversal_query(source: str, passthrough_cols: str) -> str:
    """Return a query that traverses every tree of each row's store.

    Per row and tree, it selects ``passthrough_cols``, the ``leaf_value`` reached and the decision path ``tests``.
    """
    numeric_exprs = names(
        [
            "NULL" if name in columns.CATEGORICAL_FEATURES else f"{name}::DOUBLE"
            for name in FEATURE_NAMES
        ]
    )
    categorical_exprs = names(
        [
            name if name in columns.CATEGORICAL_FEATURES else "NULL"
            for name in FEATURE_NAMES
        ]
    )
    node_aliases = [f"n{depth}" for depth in range(TREE_DEPTH + 1)]
    is_missing = {
        node: f"(numbers[{node}.slot] IS NULL AND texts[{node}.slot] IS NULL)"
        for node in node_aliases
    }
    leaf_exprs = names(
        [
            f"if({node}.feature IS NULL, {node}.leaf_value, NULL)"
            for node in node_aliases
        ]
    )
    joins = "".join(
        f"""
    LEFT JOIN nodes {child} ON {child}.node_id = CASE
        WHEN {node}.feature IS NULL THEN NULL
        WHEN if({is_missing[node]}, {node}.missing_left,
                numbers[{node}.slot] <= {node}.threshold OR list_contains({node}.left_values, texts[{node}.slot])) THEN {node}.left_id
        ELSE {node}.right_id END"""
        for node, child in zip(node_aliases, node_aliases[1:])
    )
    return f"""
    SELECT r.* EXCLUDE (numbers, texts), n0.tree_no,
           coalesce({leaf_exprs}, 0) AS leaf_value, coalesce({leaf_exprs}) IS NULL AS cut_short,
           [{names([f"{{'node_id': {node}.node_id, 'on_null': {is_missing[node]}}}" for node in node_aliases])}] AS tests
    FROM (SELECT {passthrough_cols}, [{numeric_exprs}] AS numbers, [{categorical_exprs}] AS texts FROM {source}) r
    JOIN nodes n0 ON n0.store_id = r.store_id AND n0.node_depth = 0 {joins}"""


def scoring_query(source: str, passthrough_cols: str = "id, d, store_id, sales") -> str:
    """Return a query for each row's ``passthrough_cols`` and ``prediction``.

    ``passthrough_cols`` must uniquely identify a row and include ``store_id``.
    """
    return f"SELECT {passthrough_cols}, exp(sum(leaf_value)) AS prediction FROM ({tree_traversal_query(source, passthrough_cols)}) GROUP BY {passthrough_cols}"


def forecast_query(
    last_day: int = 1913, prices: str = PRICES, cells: str = CELLS
) -> str:
    """Return a query for the forecast horizon's feature rows, with their ``step`` and recursive ``prediction``."""
    window_slices = {
        name: (f"history[-{shift + window_size - 1}:-{shift}]", window_size)
        for name, (shift, window_size) in RECENT_MEAN_WINDOWS.items()
    }
    mean_exprs = ", ".join(
        f"if(list_count({slice_expr}) = {window_size}, list_sum({slice_expr}) / {window_size}, NULL) AS {name}"
        for name, (slice_expr, window_size) in window_slices.items()
    )
    next_day_query = f"""(
        SELECT horizon.* REPLACE ({mean_exprs}), history
        FROM days JOIN horizon ON horizon.id = days.id AND horizon.d = days.d + 1
    )"""
    return f"""
WITH RECURSIVE {feature_ctes(1, last_day, prices, cells)}, {TREE_NODES},
horizon AS MATERIALIZED (SELECT * FROM features WHERE d > {last_day}),
days (id, d, history) AS (
    SELECT id, greatest(min(d) - 1, {last_day}),
           list_concat(list_resize([]::DOUBLE[], 73), list(sales ORDER BY d) FILTER (d <= {last_day}))[-73:]
    FROM grid GROUP BY id
    UNION ALL
    SELECT id, d, list_append(history, prediction) FROM ({scoring_query(next_day_query, "id, d, store_id, history")})
)
SELECT horizon.*, d - {last_day} AS step, history[-1] AS prediction FROM horizon JOIN days USING (id, d)"""


FORECAST = f"""
forecast AS MATERIALIZED ({forecast_query()})"""
