"""SQL that states what the basket queries return."""

ITEMS_SOLD_TOGETHER_SQL = r"""
WITH sold AS (
  SELECT DISTINCT shop_id, item_id, CASE WHEN regexp_matches(date, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
                                         THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS day
  FROM daily_sales WHERE item_cnt_day > 0),
lines AS (SELECT * FROM sold WHERE day IS NOT NULL),
sizes AS (SELECT shop_id, count(DISTINCT day) AS n FROM lines GROUP BY shop_id),
items AS (SELECT item_id, count(*) AS n FROM lines GROUP BY item_id),
shop_items AS (SELECT shop_id, item_id, count(*) AS n FROM lines GROUP BY shop_id, item_id),
pairs AS (
  SELECT x.item_id AS a, y.item_id AS b, count(*) AS n
  FROM lines x JOIN lines y ON x.shop_id = y.shop_id AND x.day = y.day AND x.item_id < y.item_id
  GROUP BY a, b HAVING 1000 * count(*) >= 2 * (SELECT sum(n) FROM sizes)),
chance AS (
  SELECT a, b, sum(x.n * y.n / s.n) AS expected
  FROM pairs JOIN shop_items x ON x.item_id = a JOIN shop_items y ON y.item_id = b AND y.shop_id = x.shop_id
  JOIN sizes s ON s.shop_id = x.shop_id GROUP BY a, b)
SELECT a AS item_id_a, b AS item_id_b, x.n AS baskets_a, y.n AS baskets_b, p.n AS baskets_both,
       expected AS expected_both, p.n / expected AS lift
FROM pairs p JOIN chance USING (a, b) JOIN items x ON x.item_id = a JOIN items y ON y.item_id = b
"""
