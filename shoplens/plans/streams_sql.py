"""DuckDB SQL that states what the streaming queries hold once all lines are read."""

from shoplens.plans.sales_sql import MONTHLY_CTE, RICH_CTE, parse_day_sql

MONTH_TOTALS_STREAM_SQL = "WITH " + MONTHLY_CTE + """
SELECT date_block_num, max(max_date) AS date, sum(avg_item_price) AS total_value,
       sum(item_cnt_month) AS total_items
FROM monthly GROUP BY date_block_num
"""

SALES_AUDIT_STREAM_SQL = "WITH " + RICH_CTE + """
SELECT (SELECT count(*) FROM daily_sales) AS lines_read,
       (SELECT count(*) FROM daily_sales WHERE item_cnt_day > 0) AS lines_kept,
       (SELECT count(*) FROM rich) AS rows_written
"""

STOPPED_SELLING_STREAM_SQL = f"""
WITH days AS (
  SELECT DISTINCT shop_id, item_id, {parse_day_sql('date')} AS day FROM daily_sales WHERE item_cnt_day > 0),
counted AS (
  SELECT shop_id, item_id, day, lead(day) OVER (PARTITION BY shop_id, item_id ORDER BY day) AS following,
         count(*) OVER (PARTITION BY shop_id, item_id ORDER BY day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS recent
  FROM days WHERE day <= DATE '2015-10-31')
SELECT shop_id, item_id, day AS last_sale_day, CAST(day + 14 AS DATE) AS alert_day, following AS resumed_day
FROM counted WHERE recent >= 8 AND (following IS NULL OR following > day + 14) AND day + 14 <= DATE '2015-10-31'
"""
