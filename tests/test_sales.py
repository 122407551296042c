import datetime as dt

import pytest
from helpers import fresh_dir, write_tables
from oracle import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from shoplens.plans import sales
from shoplens.plans import sales_sql as S

ORACLES = [
    (sales.monthly_units_price, S.MONTHLY_UNITS_PRICE_SQL),
    (sales.native_shop_name_lookup, S.NATIVE_SHOP_NAME_LOOKUP_SQL),
    (sales.rich_table, S.RICH_SALES_SQL),
    (sales.monthly_table, S.MONTHLY_SALES_SQL),
    (sales.category_month_units, S.CATEGORY_MONTH_UNITS_SQL),
    (sales.shop_month_units, S.SHOP_MONTH_UNITS_SQL),
    (sales.city_month_units, S.CITY_MONTH_UNITS_SQL),
    (sales.month_lookup_coverage, S.MONTH_LOOKUP_COVERAGE_SQL),
    (sales.shop_dimension_build, S.SHOP_DIMENSION_BUILD_SQL),
    (sales.item_dimension_build, S.ITEM_DIMENSION_BUILD_SQL),
    (sales.shop_item_activity, S.SHOP_ITEM_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).collect(), duck_rows(odd, sql))


def test_first_rows_in_key_order(spark, small):
    got = [tuple(r) for r in sales.monthly_first_rows(spark, small).collect()]
    assert_same_rows(got, duck_rows(small, S.MONTHLY_FIRST_ROWS_SQL), ordered=True)


def _golden_tables():
    # Made-up sales lines and lookups pinning the roll-up rules.
    return {
        "daily_sales": [
            ("05.01.2013", 0, 1, 10, 100.0, 1.0),   # holiday on a Saturday, no rate
            ("08.01.2013", 0, 1, 10, 200.0, 3.0),   # holiday on a Tuesday
            ("09.01.2013", 0, 1, 10, 200.0, -1.0),  # return: dropped, not netted
            ("09.01.2013", 0, 1, 11, 50.0, 0.0),    # zero: the group disappears
            ("30.12.2013", 11, 2, 10, 80.0, 2.0),   # ISO week 1 in December, no calendar row
            ("31.02.2013", 1, 2, 12, 5.0, 1.0),     # impossible day: null date, line kept
            ("1.2.2013", None, 2, 12, None, 2.0),   # null month forms its own group
        ],
        "item_catalog": [(10, "native ten", 37), (12, "native twelve", 86)],
        "item_names_en": [(10, "Ten A"), (10, "Ten B")],
        "item_categories": [(37, "raw movie"), (86, "raw other")],
        "shop_profiles": [(1, "Mall", "Shop One")],
        "shop_cities": [(1, "City")],
        "shop_coords": [(1, 50.0, 30.0)],
        "holiday_calendar": [("05.01.2013", 1, 1), ("08.01.2013", 1, 0), ("01.02.2013", 0, 0)],
        "usd_rates": [("08.01.2013", 30.5), ("08.01.2013", 30.5)],
        "shop_names": [(1, "Native One")],
    }


def test_golden_monthly_rows(spark):
    folder = write_tables(spark, fresh_dir(), _golden_tables())
    rows = {(r.date_block_num, r.shop_id, r.item_id): r
            for r in sales.monthly_table(spark, folder).collect()}
    assert set(rows) == {(0, 1, 10), (11, 2, 10), (1, 2, 12), (None, 2, 12)}
    a = rows[(0, 1, 10)]
    # Two translations double both lines; the repeated rate row doubles the
    # 08.01 line again: 2 rows of the Saturday line, 4 of the Tuesday line.
    assert (a.min_date, a.max_date) == (dt.date(2013, 1, 5), dt.date(2013, 1, 8))
    # Day 5 twice and day 8 four times average to 7; ISO weeks 1 and 2 to 1.67, rounded to 2.
    assert (a.holidays, a.weekend_sales, a.dayofyear, a.weekofyear) == (6, 2, 7.0, 2.0)
    # The mean price is per rich row, not weighted by units.
    assert a.avg_item_price == pytest.approx((2 * 100.0 + 4 * 200.0) / 6)
    assert (a.usd_rate, a.item_cnt_month) == (30.5, 14.0)
    assert (a.item_name, a.item_category_name, a.shop_type, a.city_name) == (
        "Ten A", "Movie", "Mall", "City")
    assert (a.year, a.month, a.days_range) == (2013, 1, 3)
    b = rows[(11, 2, 10)]
    assert (b.holidays, b.weekend_sales, b.usd_rate, b.dayofyear, b.weekofyear) == (
        None, None, None, 364.0, 1.0)
    assert (b.shop_name, b.item_cnt_month, b.days_range, b.year, b.month) == (None, 4.0, 0, 2013, 12)
    c = rows[(1, 2, 12)]
    assert (c.min_date, c.year, c.days_range, c.item_category_name) == (None, None, None, "raw other")
    assert rows[(None, 2, 12)].item_cnt_month == 2.0 and rows[(None, 2, 12)].avg_item_price is None


def test_units_law_and_key_uniqueness(spark, small):
    monthly = sales.monthly_table(spark, small)
    keys = monthly.groupBy("date_block_num", "shop_id", "item_id").count()
    assert keys.where(F.col("count") > 1).count() == 0
    rich_units = sales.rich_table(spark, small).agg(F.sum("item_cnt_day")).first()[0]
    assert monthly.agg(F.sum("item_cnt_month")).first()[0] == pytest.approx(rich_units)


def test_shuffle_and_hot_key_paths_give_the_same_tables(spark, small, capsys):
    from shoplens.operators.enrich import monthly_sales, rich_sales
    from shoplens.operators.joins import BroadcastLimit
    from shoplens.sources.tables import Tables

    # No dimension fits this limit, so every lookup is a shuffle join and the
    # best-selling item (about a tenth of the lines) is split off as a hot key.
    tiny = BroadcastLimit(max_rows=5)
    tables = Tables(spark, small)
    rich = rich_sales(tables, limit=tiny)
    rich.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
    assert_same_rows(rich.collect(), duck_rows(small, S.RICH_SALES_SQL))
    assert_same_rows(monthly_sales(tables, limit=tiny).collect(), duck_rows(small, S.MONTHLY_SALES_SQL))


def test_salted_hot_key_path_gives_the_same_rich_table(spark, small):
    from shoplens.operators.enrich import rich_sales
    from shoplens.operators.joins import BroadcastLimit
    from shoplens.sources.tables import Tables

    # Nothing may be broadcast, not even the hot keys' own lookup rows, so the
    # best-selling item is spread over salted sub-keys.
    rich = rich_sales(Tables(spark, small), limit=BroadcastLimit(max_rows=0))
    assert_same_rows(rich.collect(), duck_rows(small, S.RICH_SALES_SQL))
