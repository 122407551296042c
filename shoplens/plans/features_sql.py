"""DuckDB SQL that states what the feature queries return, where SQL can say it.

Hash-based queries (term hashing, IDF weights, the holdout split) use hash
functions DuckDB does not have; they are checked against independent
implementations in the tests instead.
"""

from shoplens.plans.sales_sql import MONTHLY_CTE

NUMERIC = ["lat", "long", "holidays", "weekend_sales", "month", "year", "dayofyear",
           "weekofyear", "usd_rate", "days_range", "avg_item_price"]
CATEGORIES = ["shop_type", "city_name", "item_category_name"]


def _fill_num(c: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0 ELSE CAST({c} AS DOUBLE) END, 0)"


def _fill_text(c: str) -> str:
    s = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN 'NA' ELSE {s} END"


PERIOD_KEY_SQL = "WITH " + MONTHLY_CTE + """
SELECT date_block_num, shop_id, item_id,
       CAST(year(min_date) * 100 + month(min_date) AS INTEGER) AS date
FROM monthly
"""

_FILLED_NUM = "filled AS (SELECT date_block_num, shop_id, item_id, " + ", ".join(
    f"{_fill_num(c)} AS {c}" for c in NUMERIC) + " FROM monthly)"

NUMERIC_FEATURE_SCALING_SQL = "WITH " + MONTHLY_CTE + ",\n" + _FILLED_NUM + """
SELECT date_block_num, shop_id, item_id, """ + ",\n       ".join(
    f"coalesce(CASE WHEN stddev_samp({c}) OVER () > 0 THEN {c} / stddev_samp({c}) OVER () END, 0)"
    f" AS scaled_features_{i}" for i, c in enumerate(NUMERIC)) + "\nFROM filled\n"

NUMERIC_SCALER_STATE_SQL = "WITH " + MONTHLY_CTE + ",\n" + _FILLED_NUM + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS slot, '{c}' AS input_name, stddev_samp({c}) AS std FROM filled"
    for i, c in enumerate(NUMERIC))

_VALUES = "vals AS (" + " UNION ALL ".join(
    f"SELECT date_block_num, shop_id, item_id, '{c}' AS column_name, {_fill_text(c)} AS value "
    f"FROM {{src}}" for c in CATEGORIES) + ")"

_VOCAB = """counts AS (SELECT column_name, value, count(*) AS row_count FROM vals
                GROUP BY column_name, value),
vocab AS (SELECT column_name, value, row_count,
                 CAST(row_number() OVER (PARTITION BY column_name
                                         ORDER BY row_count DESC, value) - 1 AS INTEGER) AS index
          FROM counts)"""

CATEGORY_INDEXING_SQL = ("WITH " + MONTHLY_CTE + ",\n" + _VALUES.format(src="monthly") + ",\n"
                         + _VOCAB + "\nSELECT column_name, value, row_count, index FROM vocab\n")

_SLOTS = """sizes AS (SELECT column_name, count(*) AS k FROM vocab GROUP BY column_name),
offs AS (SELECT column_name, k,
                coalesce(sum(k - 1) OVER (ORDER BY CASE column_name WHEN 'shop_type' THEN 0
                          WHEN 'city_name' THEN 1 ELSE 2 END
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM sizes),
slots AS (SELECT v.column_name, v.value, CAST(11 + o.off + v.index AS INTEGER) AS slot
          FROM vocab v JOIN offs o ON v.column_name = o.column_name WHERE v.index < o.k - 1)"""

CATEGORY_ONE_HOT_SLOTS_SQL = ("WITH " + MONTHLY_CTE + ",\n" + _VALUES.format(src="monthly") + ",\n"
                              + _VOCAB + ",\n" + _SLOTS + """
SELECT x.date_block_num, x.shop_id, x.item_id, x.column_name, x.value, s.slot
FROM vals x JOIN slots s ON x.column_name = s.column_name AND x.value = s.value
""")

UNSEEN_CATEGORY_CHECK_SQL = ("WITH " + MONTHLY_CTE + ",\n"
                             + "early AS (SELECT * FROM monthly WHERE date_block_num < 33),\n"
                             + "late AS (SELECT * FROM monthly WHERE date_block_num = 33),\n"
                             + _VALUES.format(src="early") + ",\n"
                             + _VALUES.replace("vals AS", "newvals AS").format(src="late") + """
SELECT column_name, value, count(*) AS new_rows FROM newvals n
WHERE NOT EXISTS (SELECT 1 FROM vals v WHERE v.column_name = n.column_name AND v.value = n.value)
GROUP BY column_name, value
""")


def _tokens(c: str) -> str:
    return f"string_split_regex(lower({_fill_text(c)}), '[ \\t\\n\\x0B\\f\\r]')"


NAME_TOKENS_SQL = "WITH " + MONTHLY_CTE + f"""
SELECT date_block_num, shop_id, item_id, {_tokens('shop_name')} AS shop_name_tokens,
       {_tokens('item_name')} AS item_name_tokens
FROM monthly
"""

FEATURE_SLOT_LAYOUT_SQL = ("WITH " + MONTHLY_CTE + ",\n" + _VALUES.format(src="monthly") + ",\n"
                           + _VOCAB + ",\n" + _SLOTS + """,
raw AS (
  SELECT CAST(i AS INTEGER) AS slot, 'scaled_features_' || CAST(i AS VARCHAR) AS name,
         ['lat', 'long', 'holidays', 'weekend_sales', 'month', 'year', 'dayofyear', 'weekofyear',
          'usd_rate', 'days_range', 'avg_item_price'][i + 1] AS source_column
  FROM range(11) t(i)
  UNION ALL
  SELECT slot, 'categorical_features_' || column_name || '_oh_' || value, column_name FROM slots
  UNION ALL
  SELECT CAST((SELECT 11 + count(*) FROM slots) + b AS INTEGER),
         'nlp_features_shop_name_idf_' || CAST(b AS VARCHAR), 'shop_name' FROM range(5) t(b)
  UNION ALL
  SELECT CAST((SELECT 16 + count(*) FROM slots) + b AS INTEGER),
         'nlp_features_item_name_idf_' || CAST(b AS VARCHAR), 'item_name' FROM range(5) t(b))
SELECT slot,
       CASE WHEN row_number() OVER (PARTITION BY lower(name) ORDER BY slot) > 1
            THEN name || '_' || CAST(slot AS VARCHAR) ELSE name END AS name,
       source_column
FROM raw
""")

MONTHLY_FEATURE_DRIFT_SQL = "WITH " + MONTHLY_CTE + ",\n" + _FILLED_NUM + """,
scaled AS (
  SELECT date_block_num, """ + ",\n         ".join(
    f"coalesce(CASE WHEN stddev_samp({c}) OVER () > 0 THEN {c} / stddev_samp({c}) OVER () END, 0)"
    f" AS {c}" for c in NUMERIC) + """
  FROM filled),
long AS (""" + " UNION ALL ".join(
    f"SELECT date_block_num, '{c}' AS input_name, {c} AS v FROM scaled" for c in NUMERIC) + """)
SELECT date_block_num, input_name, count(v) AS rows, avg(v) AS mean_scaled,
       stddev_samp(v) AS std_scaled
FROM long GROUP BY date_block_num, input_name
"""
