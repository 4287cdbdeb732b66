"""DuckDB reference queries for the ingest jobs."""

from shelfcast.jobs.shared_sql import CALENDAR, CELLS, SERIES, UPLOADED_LINES

SERIES_SUMMARY = f"""
WITH {SERIES}, {CELLS}
SELECT series.*, copies, count(*)::INT AS n_days, (count(*) - count(sales))::INT AS n_missing,
       (count(*) FILTER (sales < 0))::INT AS n_negative, coalesce(sum(sales), 0)::BIGINT AS total_sales,
       min(d) FILTER (sales > 0) AS first_sale_day, max(d) FILTER (sales > 0) AS last_sale_day
FROM series JOIN cells USING (id) JOIN (SELECT id, count(*) AS copies FROM sales_wide GROUP BY id) USING (id)
GROUP BY ALL
"""

PARSED_PRICE_LINES = f"WITH {UPLOADED_LINES} SELECT * FROM uploaded"

TYPED_CALENDAR = f"""
WITH {CALENDAR}
SELECT d, __date, wm_yr_wk, first(month_no) OVER week AS week_month, first(year_no) OVER week AS week_year,
       nullif(event_name_1, '') AS event_name_1, nullif(event_type_1, '') AS event_type_1,
       nullif(event_name_2, '') AS event_name_2, nullif(event_type_2, '') AS event_type_2, snap_ca, snap_tx, snap_wi
FROM calendar WINDOW week AS (PARTITION BY wm_yr_wk ORDER BY d)
"""

LONG_SALES = f"""
WITH {SERIES}, {CELLS}
SELECT id, d, 'd_' || d AS d_label, series.* EXCLUDE (id), sales::DOUBLE AS sales FROM series JOIN cells USING (id)
"""
