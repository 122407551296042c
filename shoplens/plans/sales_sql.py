"""DuckDB SQL that states what the sales queries return, over the input tables as views.

These are independent checks of the Spark plans in :mod:`shoplens.plans.sales`.
"""

from shoplens.functions.categories import relabel_sql

# Day text parsed as day.month.year with one or two digits for day and month.
_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
          "THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END")


def parse_day_sql(column: str) -> str:
    return _PARSE.format(c=column)


RICH_CTE = f"""
pos AS (SELECT * FROM daily_sales WHERE item_cnt_day > 0),
dated AS (SELECT *, {parse_day_sql('date')} AS sale_day FROM pos),
cats AS (SELECT item_category_id,
                {relabel_sql('item_category_id', 'item_category_name')} AS item_category_name
         FROM item_categories),
cal AS (SELECT * FROM (SELECT {parse_day_sql('date')} AS day, holiday, weekend FROM holiday_calendar)
        WHERE day IS NOT NULL),
fx AS (SELECT * FROM (SELECT {parse_day_sql('date')} AS day, cur_rate FROM usd_rates)
       WHERE day IS NOT NULL),
rich AS (
  SELECT s.date_block_num, s.sale_day AS date, c.holiday, c.weekend,
         CAST(dayofyear(s.sale_day) AS INTEGER) AS dayofyear,
         CAST(weekofyear(s.sale_day) AS INTEGER) AS weekofyear,
         s.shop_id, p.type AS shop_type, p.name AS shop_name, ci.city_name, g.lat, g.long,
         s.item_id, n.item_name_translated AS item_name, cat.item_category_name,
         s.item_cnt_day, s.item_price, r.cur_rate AS usd_rate
  FROM dated s
  LEFT JOIN shop_profiles p ON s.shop_id = p.shop_id
  LEFT JOIN shop_cities ci ON s.shop_id = ci.shop_id
  LEFT JOIN shop_coords g ON s.shop_id = g.shop_id
  LEFT JOIN item_names_en n ON s.item_id = n.item_id
  LEFT JOIN item_catalog ic ON s.item_id = ic.item_id
  LEFT JOIN cats cat ON ic.item_category_id = cat.item_category_id
  LEFT JOIN cal c ON s.sale_day = c.day
  LEFT JOIN fx r ON s.sale_day = r.day
)"""

MONTHLY_CTE = RICH_CTE + """,
monthly AS (
  SELECT date_block_num, shop_id, item_id,
         min(shop_name) AS shop_name, min(shop_type) AS shop_type, min(city_name) AS city_name,
         min(lat) AS lat, min(long) AS long, min(item_name) AS item_name,
         min(item_category_name) AS item_category_name,
         min(date) AS min_date, max(date) AS max_date,
         CAST(sum(holiday) AS BIGINT) AS holidays, CAST(sum(weekend) AS BIGINT) AS weekend_sales,
         round(avg(dayofyear)) AS dayofyear, round(avg(weekofyear)) AS weekofyear,
         avg(usd_rate) AS usd_rate, avg(item_price) AS avg_item_price,
         sum(item_cnt_day) AS item_cnt_month,
         CAST(year(max(date)) AS INTEGER) AS year, CAST(month(max(date)) AS INTEGER) AS month,
         CAST(max(date) - min(date) AS INTEGER) AS days_range
  FROM rich GROUP BY date_block_num, shop_id, item_id
)"""

MONTHLY_UNITS_PRICE_SQL = """
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month,
       avg(item_price) AS avg_item_price
FROM daily_sales WHERE item_cnt_day > 0
GROUP BY date_block_num, shop_id, item_id
"""

NATIVE_SHOP_NAME_LOOKUP_SQL = """
SELECT s.date, s.date_block_num, s.shop_id, s.item_id, s.item_price, s.item_cnt_day, n.shop_name
FROM daily_sales s LEFT JOIN shop_names n ON s.shop_id = n.shop_id
"""

RICH_SALES_SQL = "WITH " + RICH_CTE + "\nSELECT * FROM rich"

MONTHLY_SALES_SQL = "WITH " + MONTHLY_CTE + "\nSELECT * FROM monthly"

MONTHLY_FIRST_ROWS_SQL = "WITH " + MONTHLY_CTE + """
SELECT date_block_num, shop_id, item_id, avg_item_price, item_cnt_month FROM monthly
ORDER BY date_block_num NULLS FIRST, shop_id NULLS FIRST, item_id NULLS FIRST LIMIT 10
"""

CATEGORY_MONTH_UNITS_SQL = "WITH " + RICH_CTE + """
SELECT date_block_num, item_category_name, sum(item_cnt_day) AS units, count(*) AS lines
FROM rich GROUP BY date_block_num, item_category_name
"""

SHOP_MONTH_UNITS_SQL = "WITH " + RICH_CTE + """
SELECT date_block_num, shop_id, min(shop_type) AS shop_type, min(city_name) AS city_name,
       sum(item_cnt_day) AS units, count(*) AS lines, avg(item_price) AS avg_item_price
FROM rich GROUP BY date_block_num, shop_id
"""

CITY_MONTH_UNITS_SQL = "WITH " + RICH_CTE + """
SELECT date_block_num, city_name, sum(item_cnt_day) AS units, count(*) AS lines
FROM rich GROUP BY date_block_num, city_name
"""

MONTH_LOOKUP_COVERAGE_SQL = "WITH " + RICH_CTE + """
SELECT date_block_num, count(*) AS lines,
       CAST(coalesce(sum(holiday), 0) AS BIGINT) AS holiday_lines,
       CAST(coalesce(sum(weekend), 0) AS BIGINT) AS weekend_lines,
       count(*) FILTER (WHERE holiday IS NULL) AS no_calendar_lines,
       count(*) FILTER (WHERE usd_rate IS NULL) AS no_rate_lines
FROM rich GROUP BY date_block_num
"""

CATEGORY_FIX_SQL = f"""
SELECT item_category_id, {relabel_sql('item_category_id', 'item_category_name')} AS item_category_name
FROM item_categories
"""

SHOP_DIMENSION_BUILD_SQL = """
WITH ids AS (
  SELECT shop_id FROM shop_names UNION SELECT shop_id FROM shop_profiles
  UNION SELECT shop_id FROM shop_cities UNION SELECT shop_id FROM shop_coords)
SELECT i.shop_id, n.shop_name AS native_name, p.type AS shop_type, p.name AS shop_name,
       c.city_name, g.lat, g.long
FROM ids i
LEFT JOIN shop_names n ON i.shop_id = n.shop_id
LEFT JOIN shop_profiles p ON i.shop_id = p.shop_id
LEFT JOIN shop_cities c ON i.shop_id = c.shop_id
LEFT JOIN shop_coords g ON i.shop_id = g.shop_id
WHERE i.shop_id IS NOT NULL
"""

ITEM_DIMENSION_BUILD_SQL = f"""
WITH cats AS (
  SELECT item_category_id,
         {relabel_sql('item_category_id', 'item_category_name')} AS item_category_name
  FROM item_categories)
SELECT c.item_id, c.item_name AS native_name, n.item_name_translated AS item_name,
       c.item_category_id, k.item_category_name
FROM item_catalog c
LEFT JOIN item_names_en n ON c.item_id = n.item_id
LEFT JOIN cats k ON c.item_category_id = k.item_category_id
"""

SHOP_ITEM_ACTIVITY_SQL = """
WITH m AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units
  FROM daily_sales WHERE item_cnt_day > 0 AND date_block_num IS NOT NULL
  GROUP BY date_block_num, shop_id, item_id)
SELECT shop_id, item_id, min(date_block_num) AS first_month, max(date_block_num) AS last_month,
       count(*) AS active_months,
       CAST(max(date_block_num) - min(date_block_num) + 1 - count(*) AS BIGINT) AS gap_months,
       sum(units) AS units
FROM m GROUP BY shop_id, item_id
"""
