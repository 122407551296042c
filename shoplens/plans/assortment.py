"""Queries about the range of items: which ones matter, how many a shop sells, and what it might sell."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked_with_totals
from shoplens.session import run_folder
from shoplens.sources.sinks import list_children, materialize, write_table
from shoplens.sources.tables import Tables

PAIR = ["shop_id", "item_id"]
LAST_MONTH = 33
CENTS = "decimal(38,6)"  # sums of exact amounts do not depend on the order of lines


def abc_classes(sales: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Items by revenue: those that bring the first ``a_share`` percent of it are A, up to ``b_share`` B, the rest C."""
    amount = (F.col("item_price") * F.col("item_cnt_day")).cast(CENTS)
    items = (sales.where("item_cnt_day > 0 and item_price > 0").groupBy("item_id").agg(F.sum(amount).alias("revenue"))
             .select("item_id", F.round("revenue", 2).cast("decimal(28,2)").alias("revenue")))
    ranked = ranked_with_totals(items, [F.desc("revenue"), F.asc("item_id")], "revenue")
    before, total = (F.col("running") - F.col("revenue")) * 100, F.col("total")
    kind = F.when(before < total * a_share, "A").when(before < total * b_share, "B").otherwise("C")
    return ranked.select("item_id", F.col("revenue").cast("double").alias("revenue"), F.col("rank").alias("revenue_rank"),
                         (F.col("running").cast("double") / total.cast("double")).alias("cumulative_share"), kind.alias("abc_class"))


def item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every item sold, with its revenue, its rank and its class."""
    return abc_classes(Tables(spark, folder).daily_sales)


# Sketches of 2 ** 14 registers are off by 0.8% typically; small numbers are counted exactly.
SKETCH_BITS = 14


def add_month_summaries(sales: DataFrame, path: str) -> list[int]:
    """Write a sketch of each shop's different items for each month of ``sales``; returns the months written.

    Each month has a folder of its own under ``path``.  A month that is already there is refused, so
    earlier summaries never change.
    """
    sold = sales.where((F.col("item_cnt_day") > 0) & F.col("date_block_num").isNotNull())
    months = sorted(r[0] for r in sold.select("date_block_num").distinct().collect())
    stored = set(list_children(sales.sparkSession, path))
    if again := [m for m in months if f"date_block_num={m}" in stored]:
        raise ValueError(f"months {again} have summaries already")
    sketches = sold.groupBy("shop_id", "date_block_num").agg(F.hll_sketch_agg("item_id", F.lit(SKETCH_BITS)).alias("items"))
    sketches.write.mode("append").partitionBy("date_block_num").parquet(path)
    return months


def month_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches, one row for each shop and month."""
    return spark.read.schema("shop_id long, items binary, date_block_num int").parquet(path)


def variety_by_span(summaries: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Different items of each shop over every span of months up to ``last_month``, from the monthly summaries alone.

    For each first month the summaries are merged one after the other, so a span costs one merge.
    """
    shops = summaries.select("shop_id").distinct()
    month = F.explode(F.sequence(F.lit(0), F.lit(last_month)))
    grid = shops.withColumn("date_block_num", month).join(summaries, ["shop_id", "date_block_num"], "left")
    spans = grid.select("shop_id", F.explode(F.sequence(F.lit(0), F.col("date_block_num"))).alias("first_month"),
                        F.col("date_block_num").alias("last_month"), "items")
    upto = Window.partitionBy("shop_id", "first_month").orderBy("last_month")
    merged = spans.select("shop_id", "first_month", "last_month", F.count("items").over(upto).alias("months"),
                          F.hll_union_agg("items").over(upto).alias("items"))
    return merged.where("months > 0").select("shop_id", "first_month", "last_month", F.hll_sketch_estimate("items").alias("items"))


def item_variety_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """How many different items each shop sold in any span of months."""
    path = run_folder(spark, "item_summaries")
    add_month_summaries(Tables(spark, folder).daily_sales.where(F.col("date_block_num").between(0, LAST_MONTH)), path)
    return variety_by_span(month_summaries(spark, path))


RECENT = 3  # months that tell how well an item sells now
DEMAND_INPUTS = ["item_units", "item_shops", "shop_units", "affinity"]
FACTORS = {"rank": 8, "maxIter": 8, "regParam": 0.1, "alpha": 5.0}


def _units_by_pair(sales: DataFrame, first: int, last: int) -> DataFrame:
    sold = sales.where((F.col("item_cnt_day") > 0) & F.col("date_block_num").between(first, last))
    return sold.groupBy(*PAIR).agg(F.sum("item_cnt_day").alias("units"))


def unsold_pairs(sales: DataFrame, factors: ALSModel, month: int) -> DataFrame:
    """Every shop and item that sold before ``month``, but not together, with DEMAND_INPUTS from the months before.

    The result holds every such pair, so it is built from all shops for each item.
    """
    before, recent = _units_by_pair(sales, 0, month - 1), _units_by_pair(sales, month - RECENT, month - 1)
    items = before.select("item_id").distinct().join(
        recent.groupBy("item_id").agg(F.log1p(F.sum("units")).alias("item_units"), F.count(F.lit(1)).alias("item_shops")), "item_id", "left")
    shops = before.select("shop_id").distinct().join(
        recent.groupBy("shop_id").agg(F.log1p(F.sum("units")).alias("shop_units")), "shop_id", "left")
    shops = shops.join(factors.userFactors.select(F.col("id").cast("long").alias("shop_id"), F.col("features").alias("_shop")), "shop_id", "left")
    items = items.join(factors.itemFactors.select(F.col("id").cast("long").alias("item_id"), F.col("features").alias("_item")), "item_id", "left")
    affinity = F.aggregate(F.zip_with("_shop", "_item", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda s, x: s + x)
    pairs = items.join(shops).join(before.select(*PAIR), PAIR, "left_anti")
    return pairs.select(*PAIR, "item_units", "item_shops", "shop_units", affinity.alias("affinity")).fillna(0.0, DEMAND_INPUTS)


def fit_unsold_demand(sales: DataFrame, month: int, root: str, seed: int = 7) -> None:
    """Learn from the lines before ``month`` what shops sell of items new to them; save both models under ``root``.

    Factors of shops and items tell how well the two match.  What they and recent sales say about units
    is learned from the month before ``month``, seen from the months before that one.
    """
    spark, past = sales.sparkSession, month - 2
    known = _units_by_pair(sales, 0, past).select(*[F.col(c).cast("int").alias(c) for c in PAIR], F.log1p("units").alias("units"))
    known = materialize(spark, known.repartition(*PAIR).sortWithinPartitions(*PAIR), f"{root}/known")
    factors = ALS(userCol="shop_id", itemCol="item_id", ratingCol="units", implicitPrefs=True, seed=seed, **FACTORS).fit(known)
    factors.save(f"{root}/factors")
    pairs = unsold_pairs(sales, factors, month - 1).join(_units_by_pair(sales, month - 1, month - 1), PAIR, "left").fillna(0.0, ["units"])
    Pipeline(stages=[VectorAssembler(inputCols=DEMAND_INPUTS, outputCol="inputs"),
                     LinearRegression(featuresCol="inputs", labelCol="units", predictionCol="forecast", solver="normal", regParam=1e-6)]
             ).fit(pairs).save(f"{root}/units")


def forecast_unsold(sales: DataFrame, month: int, root: str) -> DataFrame:
    """``shop_id``, ``item_id`` and ``forecast`` units in ``month`` for pairs never sold before, by the models saved under ``root``."""
    pairs = unsold_pairs(sales, ALSModel.load(f"{root}/factors"), month)
    return PipelineModel.load(f"{root}/units").transform(pairs).select(*PAIR, "forecast")


def right_comparisons(forecasts: DataFrame) -> DataFrame:
    """One row: how often a pair that did sell has a higher forecast than one that did not, ties counting half.

    Forecasts are counted by value first; ``sold`` is the number of pairs that did sell.
    """
    sold = F.col("actual_units") > 0
    values = forecasts.groupBy("forecast").agg(F.count_if(sold).cast("double").alias("yes"), F.count_if(~sold).cast("double").alias("no"))
    ranked = ranked_with_totals(values, [F.asc("forecast")], "no")
    return ranked.agg(F.sum("yes").cast("long").alias("sold"), (
        F.sum(F.col("yes") * (F.col("running") - F.col("no") / 2)) / (F.sum("yes") * F.max("total"))).alias("right_share"))


def unsold_item_demand_job(spark: SparkSession, folder: str, month: int = LAST_MONTH) -> DataFrame:
    """Units that each shop would sell in ``month`` of items new to it, next to what it did sell.

    The models see no line of ``month``.  They, the forecasts and the share of right comparisons are written to the run's folder.
    """
    root, sales = run_folder(spark, "unsold_item_demand"), Tables(spark, folder).daily_sales
    before = sales.where(F.col("date_block_num") < month)
    fit_unsold_demand(before, month, root)
    actual = _units_by_pair(sales, month, month).withColumnRenamed("units", "actual_units")
    rows = forecast_unsold(before, month, root).join(actual, PAIR, "left").fillna(0.0, ["actual_units"])
    out = materialize(spark, rows, f"{root}/forecasts")
    write_table(right_comparisons(out), f"{root}/right_comparisons")
    return out
