"""SQL that states what the assortment queries return."""

ITEM_ABC_CLASSES_SQL = """
WITH items AS (
  SELECT item_id, CAST(round(sum(CAST(item_price * item_cnt_day AS DECIMAL(28, 6))), 2) AS DECIMAL(28, 2)) AS revenue
  FROM daily_sales WHERE item_cnt_day > 0 AND item_price > 0 GROUP BY item_id),
ranked AS (
  SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS running, sum(revenue) OVER () AS total
  FROM items WINDOW best AS (ORDER BY revenue DESC, item_id ROWS UNBOUNDED PRECEDING))
SELECT item_id, CAST(revenue AS DOUBLE) AS revenue, rank AS revenue_rank, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A' WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

# The exact numbers that the sketches estimate.
ITEM_VARIETY_EXACT_SQL = """
WITH months AS (SELECT CAST(unnest(range(34)) AS INT) AS m),
sold AS (SELECT DISTINCT shop_id, item_id, date_block_num AS m FROM daily_sales WHERE item_cnt_day > 0 AND date_block_num BETWEEN 0 AND 33)
SELECT shop_id, a.m AS first_month, b.m AS last_month, count(DISTINCT item_id) AS items
FROM months a JOIN months b ON a.m <= b.m JOIN sold s ON s.m BETWEEN a.m AND b.m
GROUP BY ALL
"""
