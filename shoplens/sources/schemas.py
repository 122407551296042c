"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DAILY_SALES = _struct(
    ("date", S), ("date_block_num", I), ("shop_id", L), ("item_id", L),
    ("item_price", D), ("item_cnt_day", D),
)

INPUT_SCHEMAS = {
    "daily_sales": DAILY_SALES,
    "item_catalog": _struct(("item_id", L), ("item_name", S), ("item_category_id", L)),
    "item_names_en": _struct(("item_id", L), ("item_name_translated", S)),
    "item_categories": _struct(("item_category_id", L), ("item_category_name", S)),
    "shop_names": _struct(("shop_id", L), ("shop_name", S)),
    "shop_profiles": _struct(("shop_id", L), ("type", S), ("name", S)),
    "shop_cities": _struct(("shop_id", L), ("city_name", S)),
    "shop_coords": _struct(("shop_id", L), ("lat", D), ("long", D)),
    "holiday_calendar": _struct(("date", S), ("holiday", I), ("weekend", I)),
    "usd_rates": _struct(("date", S), ("cur_rate", D)),
}

RICH = _struct(
    ("date_block_num", I), ("date", DT), ("holiday", I), ("weekend", I),
    ("dayofyear", I), ("weekofyear", I), ("shop_id", L), ("shop_type", S),
    ("shop_name", S), ("city_name", S), ("lat", D), ("long", D), ("item_id", L),
    ("item_name", S), ("item_category_name", S), ("item_cnt_day", D),
    ("item_price", D), ("usd_rate", D),
)

MONTHLY = _struct(
    ("date_block_num", I), ("shop_id", L), ("item_id", L), ("shop_name", S),
    ("shop_type", S), ("city_name", S), ("lat", D), ("long", D), ("item_name", S),
    ("item_category_name", S), ("min_date", DT), ("max_date", DT), ("holidays", L),
    ("weekend_sales", L), ("dayofyear", D), ("weekofyear", D), ("usd_rate", D),
    ("avg_item_price", D), ("item_cnt_month", D), ("year", I), ("month", I),
    ("days_range", I),
)

MONTHLY_KEYS = ["date_block_num", "shop_id", "item_id"]
