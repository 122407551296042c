"""Queries about money: turnover in two currencies, and lines with unlikely prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_sale_day
from shoplens.operators.joins import lookup_join
from shoplens.session import run_folder
from shoplens.sources.schemas import MONTHLY_KEYS
from shoplens.sources.sinks import write_table
from shoplens.sources.tables import Tables

FAR = 10  # times the usual price


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written and read back, so that what it is made of is read once."""
    out = run_folder(table.sparkSession, name)
    write_table(table, out)
    return table.sparkSession.read.parquet(out)


def latest_rates(days: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """For each distinct ``day``, the positive rate of the latest day up to it, however old.

    One window runs over all days in order.  It holds one row per calendar day, so its size
    does not grow with the number of sales lines.
    """
    rates = (usd_rates.where("cur_rate > 0").select(parse_sale_day("date").alias("day"), "cur_rate")
             .where("day is not null").groupBy("day").agg(F.max("cur_rate").alias("rate")))
    every = (days.where("day is not null").distinct().withColumn("rate", F.lit(None).cast("double"))
             .unionByName(rates).groupBy("day").agg(F.max("rate").alias("rate")))
    return every.select("day", F.last("rate", ignorenulls=True).over(Window.orderBy("day")).alias("rate"))


def revenue_usd(sales: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Value of sales and of returns per month, shop and item, in local currency and in dollars.

    Lines without a rate up to their day count in ``unrated_lines`` and are left out of the dollar sums.
    """
    lines = sales.where("item_price > 0 and item_cnt_day <> 0").select(
        *MONTHLY_KEYS, parse_sale_day("date").alias("day"), (F.col("item_cnt_day") > 0).alias("sale"),
        (F.col("item_price") * F.abs("item_cnt_day")).alias("value"))
    rated = lookup_join(lines, _stored(latest_rates(lines.select("day"), usd_rates), "day_rates"), "day")

    def total(kept, value):
        return F.coalesce(F.sum(F.when(kept, value)), F.lit(0.0))

    sale, value, dollars = F.col("sale"), F.col("value"), F.col("value") / F.col("rate")
    return rated.groupBy(*MONTHLY_KEYS).agg(
        total(sale, value).alias("sales_value"), total(~sale, value).alias("returns_value"),
        total(sale, dollars).alias("sales_value_usd"), total(~sale, dollars).alias("returns_value_usd"),
        F.count_if(F.col("rate").isNull()).alias("unrated_lines"))


def revenue_usd_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover per month, shop and item, written and read back."""
    tables = Tables(spark, folder)
    return _stored(revenue_usd(tables.daily_sales, tables.usd_rates), "revenue_usd")


def usual_prices(priced: DataFrame) -> DataFrame:
    """Each item's median price: the smallest that at least half of its lines do not exceed.

    Lines are counted per price first, so a window reads an item's distinct prices, not its lines.
    """
    counts = priced.groupBy("item_id", "item_price").agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("item_id")
    up_to = item.orderBy("item_price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("item_id", "item_price", F.sum("n").over(up_to).alias("rank"), F.sum("n").over(item).alias("lines"))
    return ranked.where(F.col("rank") * 2 >= F.col("lines")).groupBy("item_id").agg(F.min("item_price").alias("usual_price"))


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines priced more than ten times above or below their item's median price."""
    priced = Tables(spark, folder).daily_sales.where("item_price > 0")
    price, usual = F.col("item_price"), F.col("usual_price")
    return lookup_join(priced, _stored(usual_prices(priced), "usual_prices"), "item_id").where((price > FAR * usual) | (price * FAR < usual))


PAIR = ["shop_id", "item_id"]


def price_history(sales: DataFrame) -> DataFrame:
    """The dated price list of each shop and item: one row for each run of sale days with the same price.

    A day's price is the lowest of its lines.  ``valid_to`` is the day before the next period, null for the
    last one.  A window holds the sale days of one shop and item, at most one row a day.
    """
    lines = sales.where("item_cnt_day > 0 and item_price > 0").select(*PAIR, parse_sale_day("date").alias("day"), "item_price")
    days = lines.where("day is not null").groupBy(*PAIR, "day").agg(F.min("item_price").alias("price"))
    pair = Window.partitionBy(*PAIR)
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(pair.orderBy("day")))
    periods = (days.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(pair.orderBy("day")))
               .groupBy(*PAIR, "period").agg(F.min("day").alias("valid_from"), F.max("day").alias("last_sale_day"),
                                             F.min("price").alias("price"), F.count(F.lit(1)).alias("sale_days")))
    valid_to = F.date_sub(F.lead("valid_from").over(pair.orderBy("valid_from")), 1)
    return periods.select(*PAIR, "valid_from", valid_to.alias("valid_to"), "last_sale_day", "price", "sale_days")


def price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price list of all sales lines, written for later jobs and read back."""
    return _stored(price_history(Tables(spark, folder).daily_sales), "price_history")


def with_valid_price(lines: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """``lines`` with ``valid_price``, the price of the period of their shop and item that holds ``day``; else null.

    Periods are cut at the ends of months, and lines meet those of their own month only: a shop's
    best-selling item so spreads over as many groups as there are months.
    """
    month = lambda c: F.trunc(c, "month")
    upto = lines.agg(F.max(day)).first()[0]  # a last period is cut for no month after this
    if upto is None:
        return lines.withColumn("valid_price", F.lit(None).cast("double"))
    last = F.least(F.coalesce("valid_to", F.lit(upto)), F.lit(upto))
    needed = periods.join(lines.select(*PAIR).distinct(), PAIR, "left_semi").where(F.col("valid_from") <= last)
    cut = needed.select(
        *[F.col(k).alias(f"_{k}") for k in PAIR], "valid_from", last.alias("last"), F.col("price").alias("valid_price"),
        F.explode(F.sequence(month("valid_from"), month(last), F.expr("interval 1 month"))).alias("month"))
    same = [F.col(k) == F.col(f"_{k}") for k in PAIR] + [month(day) == F.col("month"), F.col(day).between(F.col("valid_from"), F.col("last"))]
    return lines.join(cut, same, "left").select(*lines.columns, "valid_price")


def refund_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every return with the price at which its shop was selling the item that day, and the gap to it."""
    sales = Tables(spark, folder).daily_sales
    periods = price_history_job(spark, folder)
    returns = sales.where("item_cnt_day < 0").withColumn("day", parse_sale_day("date"))
    return with_valid_price(returns, periods, "day").drop("day").withColumn("refund_gap", F.col("item_price") - F.col("valid_price"))
