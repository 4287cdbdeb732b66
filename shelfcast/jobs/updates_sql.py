"""DuckDB SQL that computes the results of the incremental update jobs from scratch."""

from shelfcast.jobs import shared_sql
from shelfcast.jobs.shared_sql import (
    CELLS,
    LAGS,
    MERGED_PRICES,
    RECENT,
    ROLLING,
    LATEST_REPORTS,
    WIDE_CELLS,
)

MERGED_SALES_HISTORY = f"""
WITH {CELLS}, {LATEST_REPORTS}
SELECT id, d, sales, report_id FROM standing
UNION ALL SELECT id, d, sales, NULL FROM cells ANTI JOIN standing USING (id, d)
"""

MERGED_PRICE_TABLE = f"""
WITH {MERGED_PRICES} SELECT *, min(wm_yr_wk) OVER (PARTITION BY store_id, item_id) AS release_week FROM prices
"""


def _corrected_cells_ctes(condition: str) -> str:
    return f"""{LATEST_REPORTS},
applied AS (SELECT id, d, sales FROM standing WHERE {condition}),
cells AS (SELECT * FROM applied UNION ALL SELECT * FROM ({WIDE_CELLS}) ANTI JOIN applied USING (id, d))"""


REFRESHED_WINDOW_FEATURES = f"""
WITH {shared_sql.grid(last_day=1941, cells=_corrected_cells_ctes("d <= 1941"))}
SELECT id, d, sales, {LAGS}, {ROLLING}, {RECENT}
FROM grid LEFT JOIN (SELECT id, d, true AS reported FROM applied) USING (id, d)
QUALIFY d > 1941 OR count(reported) OVER (PARTITION BY id ORDER BY d ROWS 207 PRECEDING) > 0
"""

LARGEST_STORE = """
largest AS (SELECT store_id FROM sales_wide GROUP BY store_id ORDER BY count(DISTINCT id) DESC, store_id LIMIT 1)"""
LARGEST_STORE_CORRECTED_CELLS = _corrected_cells_ctes(
    "id IN (SELECT id FROM series JOIN largest USING (store_id))"
)

FEATURES_AFTER_REBUILD = f"""
WITH {LARGEST_STORE}, {shared_sql.feature_ctes(cells=LARGEST_STORE_CORRECTED_CELLS)}
SELECT id, store_id, store_id IN (FROM largest) AS rebuilt, count(*) OVER own AS n_rows,
       coalesce(sum(sales) OVER own, 0)::BIGINT AS total_sales,
       enc_dept_id_mean, enc_item_id_std, sales_lag_28, rolling_mean_60
FROM features WINDOW own AS (PARTITION BY id) QUALIFY d = 1941
"""
