"""Monthly demand per shop and item without gaps, and a forecast of the next month from it.

The monthly table lists only months with sales.  Here a month in which a shop sold nothing of an
item it sold before is a row of 0 units, so that a model can learn that demand ends or returns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import run_folder
from shoplens.sources.schemas import MONTHLY_KEYS
from shoplens.sources.sinks import materialize, write_table
from shoplens.sources.tables import Tables

LAST_MONTH = 33
LAGS = (1, 2, 3, 12)
PAIR = ["shop_id", "item_id"]
FORECAST_INPUTS = [*[f"units_lag_{k}" for k in LAGS], "item_units_lag_1"]
TRAINING_MONTHS = 12


def demand_history(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """One row per shop, item and month from their first month with sales through ``last_month``.

    Earlier months' units are 0 where nothing was sold and null before month 0.  ``last_price``
    is the mean price of the latest earlier month that has one.  ``first_month`` is the first
    month with sales.  A pair has at most ``last_month + 1`` rows, so its windows stay small.
    """
    sold = sales.where((F.col("item_cnt_day") > 0) & F.col("date_block_num").between(0, last_month))
    months = sold.groupBy(*PAIR, "date_block_num").agg(
        F.sum("item_cnt_day").alias("units"), F.avg("item_price").alias("price"))
    # All months of a pair in one row, then one row per month of its span: a single shuffle by pair.
    pairs = months.groupBy(*PAIR).agg(
        F.min("date_block_num").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct("date_block_num", F.struct("units", "price")))).alias("sold"))
    rows = pairs.select(*PAIR, "first_month", "sold",
                        F.explode(F.sequence("first_month", F.lit(last_month))).alias("date_block_num"))
    month = F.col("date_block_num")

    def units(k: int):
        return F.coalesce(F.col("sold")[month - k]["units"], F.lit(0.0))

    earlier = Window.partitionBy(*PAIR).orderBy("date_block_num").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "date_block_num", *PAIR, "first_month", units(0).alias("item_cnt_month"),
        *[F.when(month >= k, units(k)).alias(f"units_lag_{k}") for k in LAGS],
        F.col("sold")[month]["price"].alias("price"),
    ).withColumn("last_price", F.last("price", ignorenulls=True).over(earlier))
    items = sold.groupBy(F.col("item_id").alias("sold_item"), (month + 1).alias("next_month")).agg(
        F.sum("item_cnt_day").alias("item_units"))
    joined = rows.join(items, (F.col("item_id") == F.col("sold_item")) & (month == F.col("next_month")), "left")
    item_lag = F.when(month >= 1, F.coalesce("item_units", F.lit(0.0)))
    return joined.select(*MONTHLY_KEYS, "first_month", "item_cnt_month", *[f"units_lag_{k}" for k in LAGS],
                         item_lag.alias("item_units_lag_1"), "last_price")


def demand_history_job(spark: SparkSession, folder: str, last_month: int = LAST_MONTH) -> DataFrame:
    """The demand history of all sales lines, written for training jobs and read back."""
    out = run_folder(spark, "demand_history")
    write_table(demand_history(Tables(spark, folder).daily_sales, last_month).drop("first_month"), out)
    return spark.read.parquet(out)


def fit_forecast(history: DataFrame, month: int) -> PipelineModel | None:
    """A linear model of a month's units, fitted on up to TRAINING_MONTHS months before ``month``; None without any.

    A pair's first month is left out: it always has sales, which the months to forecast need not have.
    The normal equations take one pass over the rows and no random start.
    """
    known = history.where((F.col("date_block_num") < month) & (F.col("date_block_num") >= month - TRAINING_MONTHS)
                          & (F.col("date_block_num") > F.col("first_month")))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="item_cnt_month", predictionCol="forecast", solver="normal"),
    ]).fit(known.fillna(0.0, FORECAST_INPUTS))


def next_month_forecast_job(spark: SparkSession, folder: str, month: int = LAST_MONTH) -> DataFrame:
    """Units that each shop is expected to sell of each item in ``month``, next to what it sold.

    The model and its inputs see only lines of earlier months.  The model, the forecasts and their
    error, beside that of repeating the month before, are written to the run's folder.
    """
    root = run_folder(spark, "next_month_forecast")
    sales = Tables(spark, folder).daily_sales
    before = sales.where(F.col("date_block_num") < month)
    history = materialize(spark, demand_history(before, month), f"{root}/history")
    model = fit_forecast(history, month)
    rows = history.where(F.col("date_block_num") == month).drop("item_cnt_month").fillna(0.0, FORECAST_INPUTS)
    if model is None:
        rows = rows.withColumn("forecast", F.col("units_lag_1"))
    else:
        model.save(f"{root}/model")
        rows = model.transform(rows)
    sold = sales.where((F.col("item_cnt_day") > 0) & (F.col("date_block_num") == month)).groupBy(*PAIR).agg(
        F.sum("item_cnt_day").alias("sold"))
    out = rows.join(sold, PAIR, "left").select(
        *PAIR, F.col("units_lag_1").alias("previous_units"), F.coalesce("sold", F.lit(0.0)).alias("actual_units"),
        F.round("forecast", 6).alias("forecast"))
    out = materialize(spark, out, f"{root}/forecasts")
    write_table(forecast_errors(out), f"{root}/errors")
    return out


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: pairs, and the root mean squared errors of the forecast and of the month before."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_units"), F.lit(2))))
    return forecasts.agg(F.count(F.lit(1)).alias("pairs"), error("forecast").alias("forecast_rmse"),
                         error("previous_units").alias("previous_rmse"))
