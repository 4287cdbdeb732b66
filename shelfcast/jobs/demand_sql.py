"""DuckDB reference queries for the demand reports."""

from shelfcast.jobs.shared_sql import GRID, HIERARCHY_LEVELS

_HISTORY_CTES = f"""{GRID},
history AS (SELECT * FROM grid LEFT JOIN prices USING (store_id, item_id, wm_yr_wk) WHERE d <= 1913)"""

HIERARCHY_SALES = f"""
WITH {_HISTORY_CTES}
SELECT level_name, key_1, key_2, wm_yr_wk, count(*) AS n_rows, coalesce(sum(sales), 0)::BIGINT AS units,
       round(coalesce(sum(sales * sell_price), 0), 2) AS revenue
FROM (SELECT wm_yr_wk, sales, sell_price, {HIERARCHY_LEVELS} FROM history) GROUP BY ALL
"""

SALES_QUANTILES = f"""
WITH {GRID}
SELECT level_name, key_1, key_2, count(*) AS n_values,
       quantile_disc(sales, 0.5) AS p50, quantile_disc(sales, 0.9) AS p90, quantile_disc(sales, 0.99) AS p99
FROM (SELECT sales, {HIERARCHY_LEVELS} FROM grid WHERE d <= 1885 AND sales IS NOT NULL) GROUP BY ALL
"""

EVENT_LIFT = f"""
WITH {GRID},
events AS (
    SELECT d, event_name_1 AS event_name FROM calendar WHERE event_name_1 IS NOT NULL
    UNION SELECT d, event_name_2 FROM calendar WHERE event_name_2 IS NOT NULL
)
SELECT event_name, today.state_id, today.cat_id, count(*) AS n_pairs,
       sum(today.sales)::BIGINT AS event_units, sum(plain.sales)::BIGINT AS plain_units,
       CASE WHEN sum(plain.sales) > 0 THEN sum(today.sales) / sum(plain.sales) END AS lift
FROM grid today JOIN events USING (d) JOIN grid plain ON plain.id = today.id AND plain.d = today.d - 7
WHERE today.sales IS NOT NULL AND plain.sales IS NOT NULL AND plain.d NOT IN (SELECT d FROM events)
GROUP BY ALL
"""

BENEFIT_DAY_LIFT = f"""
WITH {GRID}
SELECT store_id, dept_id, count(*) FILTER (flag = 1) AS benefit_rows, count(*) FILTER (flag != 1) AS other_rows,
       avg(sales) FILTER (flag = 1) AS benefit_mean, avg(sales) FILTER (flag != 1) AS other_mean,
       CASE WHEN other_mean > 0 THEN benefit_mean / other_mean END AS lift
FROM (
    SELECT *, CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi ELSE 0 END AS flag
    FROM grid JOIN calendar USING (d) WHERE sales IS NOT NULL
)
GROUP BY store_id, dept_id
"""

PRICE_ELASTICITY = f"""
WITH {_HISTORY_CTES},
weeks AS (
    SELECT id, item_id, wm_yr_wk, sell_price, sum(sales) AS sold FROM history
    WHERE sell_price > 0 GROUP BY ALL HAVING count(sales) = 7 AND sum(sales) > 0
),
centred AS (
    SELECT id, item_id, ln(sell_price) - avg(ln(sell_price)) OVER own AS x, ln(sold) - avg(ln(sold)) OVER own AS y,
           min(sell_price) OVER own < max(sell_price) OVER own AS varies
    FROM weeks WINDOW own AS (PARTITION BY id)
)
SELECT item_id, count(DISTINCT id) AS n_series, count(*) AS n_weeks,
       CASE WHEN bool_or(varies) THEN round(sum(x * y) / sum(x * x), 9) END AS elasticity
FROM centred GROUP BY item_id
"""

ZERO_SALES_RUNS = f"""
WITH {_HISTORY_CTES}
SELECT id, min(d) AS first_day, max(d) AS last_day, count(*)::INT AS n_days,
       (count(*) FILTER (sell_price > 0))::INT AS priced_days, max(d) = 1913 AS ongoing
FROM (SELECT *, sum((sales IS DISTINCT FROM 0)::INT) OVER (PARTITION BY id ORDER BY d) AS breaks FROM history)
WHERE sales = 0 GROUP BY id, breaks HAVING count(*) >= 28
"""

SERIES_INTERMITTENCY = f"""
WITH {GRID}
SELECT id, count(*)::INT AS n_days, (count(*) FILTER (sales > 0))::INT AS selling_days,
       avg((sales = 0)::INT) AS zero_share, n_days / nullif(selling_days, 0) AS mean_interval,
       avg(sales) FILTER (sales > 0) AS mean_size, var_samp(sales) FILTER (sales > 0) / mean_size ** 2 AS size_cv2
FROM grid WHERE sales >= 0 GROUP BY id
"""

BASELINE_ERRORS = f"""
WITH RECURSIVE {GRID},
pasts AS (
    SELECT id, list(sales ORDER BY d) AS past FROM grid
    WHERE d BETWEEN 1858 AND 1885 GROUP BY id HAVING count(sales) = 28
),
rolled (id, step, past, week) AS (
    SELECT id, 0, past, past[22:28] FROM pasts
    UNION ALL
    SELECT id, step + 1, past, list_append(week[2:], list_avg(week)) FROM rolled WHERE step < 28
),
predictions AS (
    SELECT id, 1885 + step AS d, unnest(['lag_28', 'last_week', 'mean_28', 'recursive_mean_7']) AS baseline,
           unnest([past[step], past[22 + (step - 1) % 7], list_avg(past), week[7]]) AS prediction
    FROM rolled WHERE step > 0
)
SELECT id, baseline, count(sales)::INT AS n_days, sum(prediction) AS total_prediction,
       sqrt(avg((prediction - sales) ** 2)) AS rmse, avg(abs(prediction - sales)) AS mae
FROM predictions JOIN grid USING (id, d) GROUP BY ALL
"""
