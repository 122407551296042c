import pytest
from helpers import fresh_dir, write_tables
from oracle import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from shoplens.plans import demand, prices
from shoplens.plans.demand_sql import DEMAND_HISTORY_SQL
from shoplens.plans.prices_sql import PRICE_OUTLIER_LINES_SQL, REVENUE_USD_SQL

ORACLES = [
    (demand.demand_history_job, DEMAND_HISTORY_SQL),
    (prices.revenue_usd_job, REVENUE_USD_SQL),
    (prices.price_outlier_lines, PRICE_OUTLIER_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_sql(spark, odd, small, query, sql):
    for folder in (odd, small):
        assert_same_rows(query(spark, folder).collect(), duck_rows(folder, sql))


def test_old_rates_still_hold_and_returns_are_valued_apart(spark):
    # Made-up lines: a sale and a return months after the only positive rate, and one before it.
    folder = write_tables(spark, fresh_dir(), {
        "daily_sales": [("10.06.2013", 5, 1, 7, 60.0, 2.0), ("11.06.2013", 5, 1, 7, 60.0, -1.0),
                        ("01.01.2013", 5, 1, 7, 60.0, 1.0)],
        "usd_rates": [("02.01.2013", 30.0), ("02.01.2013", 20.0), ("05.06.2013", 0.0)],
    })
    row = prices.revenue_usd_job(spark, folder).first()
    assert tuple(row) == (5, 1, 7, 180.0, 60.0, 4.0, 2.0, 1)


def test_forecast_ignores_the_month_it_forecasts(spark, medium):
    sales = spark.read.parquet(f"{medium}/daily_sales.parquet").where("shop_id % 4 = 1")
    month = F.col("date_block_num") == demand.LAST_MONTH
    changed = sales.withColumn("item_cnt_day", F.when(month, F.col("item_cnt_day") * 5).otherwise(F.col("item_cnt_day")))
    results = []
    for lines in (sales, changed):
        folder = fresh_dir()
        lines.write.parquet(f"{folder}/daily_sales.parquet")
        results.append(demand.next_month_forecast_job(spark, folder))
    a, b = ({(r.shop_id, r.item_id): r.forecast for r in x.collect()} for x in results)
    assert a and a == b
    errors = demand.forecast_errors(results[0]).first()
    assert errors.forecast_rmse < errors.previous_rmse


def test_forecast_without_a_past_repeats_the_month_before(spark):
    folder = write_tables(spark, fresh_dir(), {"daily_sales": [("01.09.2015", 32, 1, 7, 5.0, 3.0)]})
    assert [tuple(r) for r in demand.next_month_forecast_job(spark, folder).collect()] == [(1, 7, 3.0, 0.0, 3.0)]
