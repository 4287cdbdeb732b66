"""DuckDB SQL that computes the streaming jobs' final tables from all reports in a single batch."""

from shelfcast.jobs.shared_sql import (
    CALENDAR,
    ERROR_METRICS,
    FORECAST,
    PRICES,
    RECENT_MEAN_WINDOWS,
    LATEST_REPORTS,
    names,
)

_DISTINCT_REPORTS = "(SELECT DISTINCT report_id, id, store_id, item_id, d, sales, reported_at FROM sales_reports)"

LATEST_COUNTS = f"""
WITH {LATEST_REPORTS}
SELECT id, d, report_id, store_id, sales, n_reports
FROM standing JOIN (SELECT id, d, count(*) AS n_reports FROM {_DISTINCT_REPORTS} GROUP BY ALL) USING (id, d)
"""

STORE_DAY_TOTALS = f"""
WITH {LATEST_REPORTS}
SELECT store_id, d, count(*) AS n_series, count(*) - count(sales) AS n_missing,
       count(*) FILTER (sales > 0) AS n_selling, coalesce(sum(sales), 0)::BIGINT AS units
FROM standing GROUP BY ALL
"""

_WINDOW_FILTERS = {
    name: (
        f"FILTER (d > next_day - {shift + window_size} AND d <= next_day - {shift})",
        window_size,
    )
    for name, (shift, window_size) in RECENT_MEAN_WINDOWS.items()
}
_ROLLING_MEAN_EXPRS = [
    f"if(count(sales) {filter_clause} = {window_size}, avg(sales) {filter_clause}, NULL) AS {name}"
    for name, (filter_clause, window_size) in _WINDOW_FILTERS.items()
]

NEXT_DAY_MEANS = f"""
WITH {LATEST_REPORTS}
SELECT id, next_day, {names(_ROLLING_MEAN_EXPRS)}
FROM standing JOIN (SELECT id, max(d) + 1 AS next_day FROM standing GROUP BY id) USING (id) GROUP BY id, next_day
"""

ENRICHED_REPORTS = f"""
WITH {CALENDAR}, {PRICES}
SELECT report_id, id, d, sales, __date, wm_yr_wk, event_name_1, sell_price, sales * sell_price AS revenue
FROM {_DISTINCT_REPORTS} LEFT JOIN calendar USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
"""

REPORTED_FORECAST_ERRORS = f"""
WITH {FORECAST}, {LATEST_REPORTS}
SELECT store_id, d, {ERROR_METRICS}
FROM (SELECT id, d, store_id, prediction FROM forecast) JOIN (SELECT id, d, sales FROM standing) USING (id, d)
WHERE sales IS NOT NULL GROUP BY ALL
"""

REPORT_DELAYS = f"""
WITH {CALENDAR}
SELECT store_id, sent_date, count(*) AS n_reports, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay > 1) AS n_late, count(*) FILTER (d <= 1913) AS n_recounts, max(delay)::INT AS max_delay
FROM (
    SELECT *, reported_at::DATE AS sent_date, reported_at::DATE - __date AS delay
    FROM {_DISTINCT_REPORTS} LEFT JOIN calendar USING (d)
)
GROUP BY store_id, sent_date
"""
