"""Months in which an item's demand moved to another level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.segments import best_cuts
from shoplens.sources.tables import Tables

LAST_MONTH = 33


def _segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for n, same_length in frame.groupby(frame["units"].map(len)):
            series = np.stack(same_length["units"].to_list()).astype(float)
            rows = []
            for item, first, units, starts in zip(same_length["item_id"], same_length["first_month"], series, best_cuts(series)):
                for a, b in zip(starts, [*starts[1:], n]):
                    rows.append((item, first + a, first + b - 1, units[a:b].mean()))
            yield pd.DataFrame(rows, columns=["item_id", "first_month", "last_month", "mean_units"])


def demand_levels(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Each item's monthly units over all shops, from its first month with sales through ``last_month``, cut into levels.

    One row for each level: ``first_month``, ``last_month`` and ``mean_units``.  A series has one number a month, so it
    is handled whole; items are spread over all tasks.
    """
    sold = sales.where((F.col("item_cnt_day") > 0) & F.col("date_block_num").between(0, last_month))
    months = sold.groupBy("item_id", "date_block_num").agg(F.sum("item_cnt_day").alias("units"))
    series = months.groupBy("item_id").agg(F.min("date_block_num").alias("first_month"),
                                           F.map_from_entries(F.collect_list(F.struct("date_block_num", "units"))).alias("sold"))
    every = F.transform(F.sequence("first_month", F.lit(last_month)), lambda m: F.coalesce(F.col("sold")[m], F.lit(0.0)))
    return series.select("item_id", "first_month", every.alias("units")).mapInPandas(
        _segments, "item_id long, first_month int, last_month int, mean_units double")


def demand_break_points(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of every item's demand."""
    return demand_levels(Tables(spark, folder).daily_sales)
