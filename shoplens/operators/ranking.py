"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import run_folder
from shoplens.sources.sinks import materialize


def ranked_with_totals(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``df`` with ``rank`` (from 1, in the given order), ``running`` and ``total`` sums of ``value``.

    Rows are split into ranges of the order, and each range is ranked by itself, on top of the counts
    and sums of the ranges before it.  ``order`` should tell all rows apart.
    """
    spark = df.sparkSession
    # Written with their range, so that every step below sees the same ranges.
    ranges = materialize(spark, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), run_folder(spark, "ranges"))
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    every = Window.orderBy("_range")  # one row for each range
    before = sums.select("_range", (F.sum("_rows").over(every) - F.col("_rows")).alias("_rows"),
                         (F.sum("_sum").over(every) - F.col("_sum")).alias("_sum"), F.sum("_sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("rank", F.row_number().over(inside)).withColumn("running", F.sum(value).over(upto))
            .join(F.broadcast(before), "_range")
            .select(*df.columns, (F.col("rank") + F.col("_rows")).alias("rank"), (F.col("running") + F.col("_sum")).alias("running"), "total"))
