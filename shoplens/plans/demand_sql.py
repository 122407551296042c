"""SQL that states what the demand queries return."""

DEMAND_HISTORY_SQL = """
WITH sold AS (
  SELECT shop_id, item_id, date_block_num AS m, sum(item_cnt_day) AS units, avg(item_price) AS price
  FROM daily_sales WHERE item_cnt_day > 0 AND date_block_num BETWEEN 0 AND 33
  GROUP BY shop_id, item_id, date_block_num),
spans AS (SELECT shop_id, item_id, min(m) AS first_month FROM sold GROUP BY shop_id, item_id),
months AS (SELECT shop_id, item_id, CAST(unnest(range(first_month, 34)) AS INT) AS m FROM spans),
items AS (SELECT item_id, m, sum(units) AS units FROM sold GROUP BY item_id, m)
SELECT g.m AS date_block_num, g.shop_id, g.item_id, coalesce(s.units, 0) AS item_cnt_month,
       CASE WHEN g.m >= 1 THEN coalesce(a.units, 0) END AS units_lag_1,
       CASE WHEN g.m >= 2 THEN coalesce(b.units, 0) END AS units_lag_2,
       CASE WHEN g.m >= 3 THEN coalesce(c.units, 0) END AS units_lag_3,
       CASE WHEN g.m >= 12 THEN coalesce(d.units, 0) END AS units_lag_12,
       CASE WHEN g.m >= 1 THEN coalesce(i.units, 0) END AS item_units_lag_1,
       last_value(s.price IGNORE NULLS) OVER (PARTITION BY g.shop_id, g.item_id ORDER BY g.m
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_price
FROM months g
LEFT JOIN sold s ON s.shop_id = g.shop_id AND s.item_id = g.item_id AND s.m = g.m
LEFT JOIN sold a ON a.shop_id = g.shop_id AND a.item_id = g.item_id AND a.m = g.m - 1
LEFT JOIN sold b ON b.shop_id = g.shop_id AND b.item_id = g.item_id AND b.m = g.m - 2
LEFT JOIN sold c ON c.shop_id = g.shop_id AND c.item_id = g.item_id AND c.m = g.m - 3
LEFT JOIN sold d ON d.shop_id = g.shop_id AND d.item_id = g.item_id AND d.m = g.m - 12
LEFT JOIN items i ON i.item_id = g.item_id AND i.m = g.m - 1
"""
