"""DuckDB reference queries for the forecasting jobs."""

from shelfcast.jobs import shared_sql
from shelfcast.jobs.shared_sql import (
    CELLS,
    ERROR_METRICS,
    FORECAST,
    GRID,
    HIERARCHY_LEVELS,
    SERIES,
    LATEST_REPORTS,
    forecast_query,
    names,
)

RECURSIVE_FORECAST = (
    f"WITH {FORECAST} SELECT id, d, step, store_id, prediction FROM forecast"
)

WIDE_FORECAST = f"""
WITH {FORECAST}
SELECT id, {names([f"coalesce(max(prediction) FILTER (step = {step}), 0) AS f{step}" for step in range(1, 29)])}
FROM (SELECT id FROM forecast_template)
LEFT JOIN (SELECT * FROM forecast WHERE id IN (SELECT id FROM forecast WHERE step = 1)) USING (id)
GROUP BY id
"""

DAY_TOTALS = f"""
WITH {FORECAST},
earlier AS (WITH {GRID} SELECT id, d + 28 AS d, sales AS earlier FROM grid)
SELECT d, 'F' || step AS step_label, count(*) AS n_series, sum(prediction) AS total_prediction,
       coalesce(sum(earlier), 0)::BIGINT AS earlier_sales
FROM forecast LEFT JOIN earlier USING (id, d) GROUP BY ALL
"""

HIERARCHY_FORECAST = f"""
WITH {FORECAST}, {SERIES}
SELECT level_name, key_1, key_2, d, count(*) AS n_series, sum(prediction) AS prediction
FROM (SELECT d, prediction, {HIERARCHY_LEVELS} FROM (SELECT id, d, prediction FROM forecast) JOIN series USING (id))
GROUP BY ALL
"""

_BACKTEST_FORECASTS = " UNION ALL ".join(
    f"SELECT {origin} AS origin, id, d, store_id, step, prediction FROM ({forecast_query(origin)})"
    for origin in (1829, 1857, 1885)
)

ERRORS_BY_ORIGIN = f"""
WITH replays AS ({_BACKTEST_FORECASTS}), {CELLS}
SELECT origin, store_id, step, {ERROR_METRICS}
FROM replays JOIN cells USING (id, d) WHERE sales IS NOT NULL GROUP BY ALL
"""

WEIGHTED_SCALED_ERROR = f"""
WITH {FORECAST}, {GRID}, {LATEST_REPORTS},
series_days AS (
    SELECT d, coalesce(if(d <= 1913, grid.sales, reported), 0) AS actual, prediction,
           if(d BETWEEN 1886 AND 1913 AND sales > 0 AND sell_price > 0, sales * sell_price, 0) AS revenue, {HIERARCHY_LEVELS}
    FROM grid
    LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
    LEFT JOIN (SELECT id, d, sales AS reported FROM standing) USING (id, d)
    LEFT JOIN (SELECT id, d, prediction FROM forecast) USING (id, d)
    WHERE id IN (SELECT id FROM forecast WHERE step = 1)
),
group_days AS (
    SELECT level_name, key_1, key_2, d, sum(actual) AS actual, sum(prediction) AS prediction, sum(revenue) AS revenue
    FROM series_days GROUP BY ALL
),
changes AS (
    SELECT *, actual - lag(actual) OVER (own ORDER BY d) AS change,
           min(if(actual != 0, d, NULL)) OVER own AS first_sale
    FROM group_days WINDOW own AS (PARTITION BY level_name, key_1, key_2)
),
measured AS (
    SELECT level_name, sum(revenue) AS weight, avg((prediction - actual) ** 2) AS squared_error,
           avg(change ** 2) FILTER (d > first_sale AND d <= 1913) AS scale
    FROM changes GROUP BY level_name, key_1, key_2
)
SELECT level_name, count(*) AS n_groups,
       sum(weight * sqrt(squared_error / scale)) / nullif(sum(weight), 0) AS scaled_error
FROM measured WHERE scale > 0 GROUP BY level_name
"""

_SCENARIO_TOTALS = "id, store_id, count(*)::INT AS n_days, sum(prediction) AS units, sum(prediction * sell_price) AS revenue"

PRICE_SCENARIOS = f"""
SELECT id, store_id, coalesce(now.n_days, 0) AS base_days, coalesce(planned.n_days, 0) AS plan_days,
       coalesce(now.units, 0) AS base_units, coalesce(planned.units, 0) AS plan_units,
       coalesce(now.revenue, 0) AS base_revenue, coalesce(planned.revenue, 0) AS plan_revenue
FROM (SELECT {_SCENARIO_TOTALS} FROM ({forecast_query()}) GROUP BY ALL) now
FULL JOIN (SELECT {_SCENARIO_TOTALS} FROM ({forecast_query(prices=shared_sql.MERGED_PRICES)}) GROUP BY ALL) planned
USING (id, store_id)
"""

_REPORTED_CELLS = f"""{LATEST_REPORTS},
cells AS (
    SELECT id, d, sales FROM standing
    UNION ALL SELECT * FROM ({shared_sql.WIDE_CELLS}) ANTI JOIN standing USING (id, d)
)"""

NEXT_CYCLE_FORECAST = f"SELECT id, d, step, store_id, prediction FROM ({forecast_query(1941, cells=_REPORTED_CELLS)})"
