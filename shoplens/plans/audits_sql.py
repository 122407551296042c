"""DuckDB SQL that states what the audits return."""

from shoplens.plans.sales_sql import parse_day_sql

_DAY = parse_day_sql("date")

SALES_QUALITY_AUDIT_SQL = f"""
WITH d AS (
  SELECT s.*, {_DAY} AS day,
         EXISTS (SELECT 1 FROM shop_profiles p WHERE p.shop_id = s.shop_id) AS known_shop,
         EXISTS (SELECT 1 FROM item_catalog c WHERE c.item_id = s.item_id) AS known_item
  FROM daily_sales s),
m AS (SELECT *, CAST((year(day) - 2013) * 12 + month(day) - 1 AS INTEGER) AS idx FROM d)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE item_cnt_day > 0) AS positive_lines,
       count(*) FILTER (WHERE item_cnt_day <= 0) AS nonpositive_lines,
       count(*) FILTER (WHERE item_cnt_day IS NULL) AS null_quantity_lines,
       count(*) FILTER (WHERE day IS NULL) AS unparsed_date_lines,
       count(*) FILTER (WHERE date_block_num IS NULL) AS null_month_lines,
       count(*) FILTER (WHERE idx <> date_block_num) AS month_mismatch_lines,
       count(*) FILTER (WHERE item_price IS NULL) AS null_price_lines,
       count(*) FILTER (WHERE item_price <= 0) AS nonpositive_price_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sales)) AS repeated_lines,
       count(*) FILTER (WHERE NOT known_shop) AS unknown_shop_lines,
       count(*) FILTER (WHERE NOT known_item) AS unknown_item_lines
FROM m
"""

SALES_QUARANTINE_SQL = f"""
WITH d AS (SELECT *, {_DAY} AS day FROM daily_sales WHERE item_cnt_day > 0),
m AS (SELECT *, CAST((year(day) - 2013) * 12 + month(day) - 1 AS INTEGER) AS idx FROM d),
r AS (SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
             CASE WHEN day IS NULL THEN 'unparsed_date'
                  WHEN date_block_num IS NULL THEN 'null_month'
                  WHEN idx <> date_block_num THEN 'month_mismatch' END AS reason
      FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _repeats(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
            f"count(*) AS rows, count(DISTINCT {table}) AS distinct_rows "
            f"FROM {table} GROUP BY {key} HAVING count(*) > 1")


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_repeats(t, k) for t, k in [
    ("shop_names", "shop_id"), ("shop_profiles", "shop_id"), ("shop_cities", "shop_id"),
    ("shop_coords", "shop_id"), ("item_catalog", "item_id"), ("item_names_en", "item_id"),
    ("item_categories", "item_category_id"), ("holiday_calendar", "date"), ("usd_rates", "date"),
])


def _days(table: str) -> str:
    return f"(SELECT {_DAY} AS day FROM {table})"


UNMATCHED_LOOKUP_REPORT_SQL = f"""
WITH s AS (SELECT *, {_DAY} AS day FROM daily_sales WHERE item_cnt_day > 0),
cat_items AS (SELECT c.item_id FROM item_catalog c
              WHERE c.item_category_id IN (SELECT item_category_id FROM item_categories))
SELECT 'shop_profiles' AS table_name,
       count(*) FILTER (WHERE shop_id NOT IN (SELECT shop_id FROM shop_profiles) OR shop_id IS NULL)
         AS unmatched_lines FROM s
UNION ALL SELECT 'shop_cities', count(*) FILTER (WHERE shop_id NOT IN (SELECT shop_id FROM shop_cities) OR shop_id IS NULL) FROM s
UNION ALL SELECT 'shop_coords', count(*) FILTER (WHERE shop_id NOT IN (SELECT shop_id FROM shop_coords) OR shop_id IS NULL) FROM s
UNION ALL SELECT 'item_names_en', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM item_names_en) OR item_id IS NULL) FROM s
UNION ALL SELECT 'item_catalog', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM item_catalog) OR item_id IS NULL) FROM s
UNION ALL SELECT 'item_categories', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM cat_items) OR item_id IS NULL) FROM s
UNION ALL SELECT 'holiday_calendar', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {_days('holiday_calendar')} h WHERE h.day = s.day)) FROM s
UNION ALL SELECT 'usd_rates', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {_days('usd_rates')} r WHERE r.day = s.day)) FROM s
"""
