"""DuckDB SQL that states what the monthly profiles return."""

from shoplens.plans.sales_sql import MONTHLY_CTE, RICH_CTE

MONTHLY_TREND_SQL = "WITH " + MONTHLY_CTE + """,
totals AS (
  SELECT date_block_num, max(max_date) AS date, sum(avg_item_price) AS total_value,
         sum(item_cnt_month) AS total_items
  FROM monthly GROUP BY date_block_num)
SELECT date_block_num, date, total_value, total_items,
       CASE WHEN max(total_value) OVER () <> 0 THEN total_value / max(total_value) OVER () END
         AS value_peak_share,
       CASE WHEN max(total_items) OVER () <> 0 THEN total_items / max(total_items) OVER () END
         AS items_peak_share
FROM totals ORDER BY date_block_num NULLS FIRST
"""

# The p-quantile is the smallest value with at least p * n values at or below it.
def _ranked(column: str) -> str:
    return (f"SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rk, "
            f"count(*) OVER () AS n FROM monthly WHERE {column} IS NOT NULL")


MONTHLY_SUMMARY_SQL = "WITH " + MONTHLY_CTE + f""",
rp AS ({_ranked('avg_item_price')}),
rl AS ({_ranked('item_cnt_month')}),
qp AS (SELECT min(v) FILTER (WHERE rk >= 0.25 * n) AS p25, min(v) FILTER (WHERE rk >= 0.5 * n) AS p50,
              min(v) FILTER (WHERE rk >= 0.75 * n) AS p75 FROM rp),
ql AS (SELECT min(v) FILTER (WHERE rk >= 0.25 * n) AS l25, min(v) FILTER (WHERE rk >= 0.5 * n) AS l50,
              min(v) FILTER (WHERE rk >= 0.75 * n) AS l75 FROM rl),
m AS (
  SELECT count(avg_item_price) AS pc, avg(avg_item_price) AS pm, stddev_samp(avg_item_price) AS ps,
         min(avg_item_price) AS pmin, max(avg_item_price) AS pmax,
         count(item_cnt_month) AS lc, avg(item_cnt_month) AS lm, stddev_samp(item_cnt_month) AS ls,
         min(item_cnt_month) AS lmin, max(item_cnt_month) AS lmax
  FROM monthly),
s AS (SELECT * FROM m, qp, ql)
SELECT 'count' AS summary, CAST(nullif(pc, 0) AS DOUBLE) AS avg_item_price,
       CAST(nullif(lc, 0) AS DOUBLE) AS item_cnt_month FROM s
UNION ALL SELECT 'mean', pm, lm FROM s
UNION ALL SELECT 'stddev', ps, ls FROM s
UNION ALL SELECT 'min', pmin, lmin FROM s
UNION ALL SELECT '25%', p25, l25 FROM s
UNION ALL SELECT '50%', p50, l50 FROM s
UNION ALL SELECT '75%', p75, l75 FROM s
UNION ALL SELECT 'max', pmax, lmax FROM s
"""

MONTHLY_LABEL_QUARTILES_SQL = "WITH " + MONTHLY_CTE + """,
r AS (SELECT date_block_num, item_cnt_month AS v,
             row_number() OVER (PARTITION BY date_block_num ORDER BY item_cnt_month) AS rk,
             count(*) OVER (PARTITION BY date_block_num) AS n
      FROM monthly WHERE item_cnt_month IS NOT NULL),
q AS (SELECT date_block_num, min(v) FILTER (WHERE rk >= 0.25 * n) AS q25,
             min(v) FILTER (WHERE rk >= 0.5 * n) AS q50, min(v) FILTER (WHERE rk >= 0.75 * n) AS q75
      FROM r GROUP BY date_block_num),
k AS (SELECT date_block_num, count(item_cnt_month) AS rows FROM monthly GROUP BY date_block_num)
SELECT k.date_block_num, k.rows, q.q25, q.q50, q.q75
FROM k LEFT JOIN q ON k.date_block_num IS NOT DISTINCT FROM q.date_block_num
"""

SALES_LEVEL_TOTALS_SQL = "WITH " + RICH_CTE + """
SELECT date_block_num,
       CASE WHEN grouping(shop_id) = 0 THEN 'shop' WHEN grouping(city_name) = 0 THEN 'city' WHEN grouping(item_id) = 0 THEN 'item'
            WHEN grouping(item_category_name) = 0 THEN 'category' ELSE 'total' END AS level,
       item_category_name, item_id, city_name, shop_id, sum(item_cnt_day) AS units, count(*) AS lines,
       count(DISTINCT item_id) AS items, count(DISTINCT shop_id) AS shops
FROM rich
GROUP BY GROUPING SETS ((date_block_num), (date_block_num, item_category_name), (date_block_num, item_category_name, item_id),
                        (date_block_num, city_name), (date_block_num, city_name, shop_id))
"""
