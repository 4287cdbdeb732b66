"""DuckDB reference queries for the data quality jobs."""

from shelfcast.jobs.shared_sql import (
    FEATURES,
    GRID,
    NUMERIC_FEATURE_NAMES,
    RECENT_MEAN_WINDOWS,
    names,
)


def _unpivot_features(numeric_columns: list[str]) -> str:
    values = names([f"{name}::DOUBLE" for name in numeric_columns])
    return f"(SELECT store_id, d, sales, unnest({numeric_columns}) AS name, unnest([{values}]) AS value FROM features)"


INPUT_AUDIT = f"""
WITH {GRID}
SELECT store_id,
       (SELECT count(*) FROM series x WHERE x.store_id = s.store_id) AS n_series,
       (SELECT count(*) - count(DISTINCT id) FROM sales_wide x WHERE x.store_id = s.store_id) AS extra_series_rows,
       (SELECT count(*) - count(DISTINCT (item_id, wm_yr_wk)) FROM weekly_prices x
        WHERE x.store_id = s.store_id) AS extra_price_rows,
       (SELECT count(*) FROM series x JOIN cells USING (id)
        WHERE x.store_id = s.store_id AND sales IS NULL) AS missing_cells,
       (SELECT count(*) FROM series x JOIN cells USING (id)
        WHERE x.store_id = s.store_id AND sales < 0) AS negative_cells,
       (SELECT count(*) FROM (FROM series ANTI JOIN prices USING (store_id, item_id)) x
        WHERE x.store_id = s.store_id) AS unpriced_series,
       (SELECT count(*) FROM (FROM series ANTI JOIN forecast_template USING (id)) x
        WHERE x.store_id = s.store_id) AS unrequested_series,
       (SELECT count(*) FROM (FROM releases ANTI JOIN series USING (store_id, item_id)) x
        WHERE x.store_id = s.store_id) AS orphan_items,
       (SELECT count(*) FROM prices x
        WHERE x.store_id = s.store_id AND coalesce(sell_price, 0) <= 0) AS unusable_prices,
       (SELECT count(*) FROM (FROM prices ANTI JOIN calendar USING (wm_yr_wk)) x
        WHERE x.store_id = s.store_id) AS off_calendar_prices,
       (SELECT count(*) FROM (FROM series JOIN cells USING (id) JOIN calendar USING (d)
                              ANTI JOIN prices USING (store_id, item_id, wm_yr_wk)) x
        WHERE x.store_id = s.store_id AND sales > 0) AS unpriced_sale_days
FROM (SELECT store_id FROM series UNION SELECT store_id FROM prices) s
"""

RELEASE_REPORT = f"""
WITH {GRID}
SELECT id, store_id, release_week, min(d) FILTER (kept) AS first_day,
       (count(*) FILTER (kept))::INT AS days_kept, (count(*) FILTER (NOT kept))::INT AS days_dropped,
       coalesce(sum(sales) FILTER (NOT kept), 0)::BIGINT AS units_dropped
FROM (
    SELECT *, coalesce(wm_yr_wk >= release_week, false) AS kept
    FROM (SELECT *, unnest(range(1, 1942))::INT AS d FROM series)
    JOIN calendar USING (d) LEFT JOIN cells USING (id, d) LEFT JOIN releases USING (store_id, item_id)
)
GROUP BY ALL
"""

TEMPLATE_COVERAGE = f"""
WITH {GRID}
SELECT id, store_id, CASE
    WHEN id NOT IN (SELECT id FROM forecast_template) THEN 'not_requested'
    WHEN store_id IS NULL THEN 'unknown_id'
    WHEN release_week IS NULL THEN 'never_priced'
    WHEN release_week > (SELECT wm_yr_wk FROM calendar WHERE d = 1914) THEN 'released_late'
    WHEN store_id NOT IN (SELECT store_id FROM store_trees) THEN 'no_model'
    ELSE 'forecast' END AS status
FROM (SELECT id FROM series UNION SELECT id FROM forecast_template)
LEFT JOIN series USING (id) LEFT JOIN releases USING (store_id, item_id)
"""

DUPLICATE_REPORT_KEYS = f"""
WITH {GRID}
SELECT id, d, copies, n_values, grid.store_id IS NOT NULL AS in_spine
FROM (
    SELECT id, d, count(*) AS copies, count(DISTINCT sales) + (count(sales) < count(*))::INT AS n_values
    FROM sales_reports WHERE id IS NOT NULL AND d IS NOT NULL GROUP BY id, d HAVING count(*) > 1
) LEFT JOIN grid USING (id, d)
"""

COLUMN_PROFILE = f"""
WITH {FEATURES}
SELECT name AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       min(value) AS min_value, max(value) AS max_value
FROM {_unpivot_features(["d", "sales", *NUMERIC_FEATURE_NAMES])} GROUP BY name
"""

TARGET_CORRELATION = f"""
WITH {FEATURES}
SELECT name AS feature, count(value) AS n_pairs, avg(value) AS input_mean,
       CASE WHEN min(value) < max(value) AND min(sales + 0 * value) < max(sales + 0 * value)
            THEN corr(value, sales) END AS correlation
FROM {_unpivot_features(NUMERIC_FEATURE_NAMES)} WHERE d <= 1913 AND sales >= 0 GROUP BY name
"""

HORIZON_DRIFT = f"""
WITH {FEATURES}
SELECT store_id, name AS feature,
       count(*) FILTER (d <= 1913) AS recent_rows, count(*) FILTER (d <= 1913 AND value IS NULL) AS recent_nulls,
       avg(value) FILTER (d <= 1913) AS recent_mean,
       count(*) FILTER (d > 1913) AS horizon_rows, count(*) FILTER (d > 1913 AND value IS NULL) AS horizon_nulls,
       avg(value) FILTER (d > 1913) AS horizon_mean
FROM {_unpivot_features([name for name in NUMERIC_FEATURE_NAMES if name not in RECENT_MEAN_WINDOWS])} WHERE d >= 1886 GROUP BY ALL
"""
