"""SQL that states what the price queries return."""

_DAY = r"""CASE WHEN regexp_matches(date, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
            THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END"""

REVENUE_USD_SQL = f"""
WITH rates AS (
  SELECT {_DAY} AS day, max(cur_rate) AS rate FROM usd_rates WHERE cur_rate > 0 GROUP BY 1),
lines AS (
  SELECT date_block_num, shop_id, item_id, {_DAY} AS day, item_cnt_day > 0 AS sale,
         item_price * abs(item_cnt_day) AS value
  FROM daily_sales WHERE item_price > 0 AND item_cnt_day <> 0),
rated AS (
  SELECT l.*, r.rate FROM lines l
  ASOF LEFT JOIN (SELECT * FROM rates WHERE day IS NOT NULL) r ON l.day >= r.day)
SELECT date_block_num, shop_id, item_id,
       coalesce(sum(value) FILTER (sale), 0) AS sales_value,
       coalesce(sum(value) FILTER (NOT sale), 0) AS returns_value,
       coalesce(sum(value / rate) FILTER (sale), 0) AS sales_value_usd,
       coalesce(sum(value / rate) FILTER (NOT sale), 0) AS returns_value_usd,
       count(*) FILTER (rate IS NULL) AS unrated_lines
FROM rated GROUP BY date_block_num, shop_id, item_id
"""

PRICE_OUTLIER_LINES_SQL = """
WITH ranked AS (
  SELECT item_id, item_price, count(*) OVER (PARTITION BY item_id) AS lines,
         count(*) OVER (PARTITION BY item_id ORDER BY item_price) AS rank
  FROM daily_sales WHERE item_price > 0),
usual AS (
  SELECT item_id, min(item_price) AS usual_price FROM ranked WHERE 2 * rank >= lines GROUP BY item_id)
SELECT d.date, d.date_block_num, d.shop_id, d.item_id, d.item_price, d.item_cnt_day, u.usual_price
FROM daily_sales d JOIN usual u ON d.item_id = u.item_id
WHERE d.item_price > 0 AND (d.item_price > 10 * u.usual_price OR d.item_price * 10 < u.usual_price)
"""

_PERIODS = f"""
days AS (
  SELECT shop_id, item_id, {_DAY} AS day, min(item_price) AS price FROM daily_sales
  WHERE item_cnt_day > 0 AND item_price > 0 AND {_DAY} IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER pair AS changed FROM days
  WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY day)),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY shop_id, item_id ORDER BY day) AS period FROM changes),
periods AS (
  SELECT shop_id, item_id, min(day) AS valid_from, max(day) AS last_sale_day, min(price) AS price, count(*) AS sale_days
  FROM numbered GROUP BY shop_id, item_id, period)
"""

PRICE_HISTORY_SQL = f"""
WITH {_PERIODS}
SELECT shop_id, item_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY shop_id, item_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       last_sale_day, price, sale_days
FROM periods
"""

REFUND_PRICE_CHECK_SQL = f"""
WITH {_PERIODS},
refunds AS (SELECT *, {_DAY} AS day FROM daily_sales WHERE item_cnt_day < 0)
SELECT r.date, r.date_block_num, r.shop_id, r.item_id, r.item_price, r.item_cnt_day, p.price AS valid_price,
       r.item_price - p.price AS refund_gap
FROM refunds r ASOF LEFT JOIN periods p
  ON r.shop_id = p.shop_id AND r.item_id = p.item_id AND r.day >= p.valid_from
"""
