"""Exact quantiles of a column without gathering it into one task.

The exact p-quantile is the smallest value v with at least p * n of the n
non-null values at or below v, so it is always a value of the column.  The
column is first reduced to (value, count) pairs by a hash aggregation, which
also collapses a value repeated on a large share of the rows.  The pairs are
range-partitioned by value and written with their partition's number, so
that every later step sees the same ranges; per-partition totals (one row per partition)
give each partition's starting rank, and a running count inside each
partition finds the first value whose rank reaches p * n.  No task or the
driver ever holds more than one partition's share of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def exact_quantiles(df: DataFrame, column: str, probabilities: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """One row with a column per entry of ``probabilities`` holding that exact quantile.

    Quantiles of a column without non-null values are null.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .repartitionByRange(partitions, "v")
        .withColumn("pid", F.spark_partition_id())
    )
    checkpoint_root(spark)
    counts = counts.checkpoint()
    within = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: its count and the count of all earlier partitions.
    offsets = (
        counts.groupBy("pid").agg(F.sum("c").alias("pc"))
        .withColumn("start", F.coalesce(F.sum("pc").over(before), F.lit(0)))
        .withColumn("n", F.sum("pc").over(Window.partitionBy()))
        .select("pid", "start", "n")
    )
    ranked = (
        counts.withColumn("run", F.sum("c").over(within))
        .join(F.broadcast(offsets), "pid")
        .select("v", (F.col("start") + F.col("run")).alias("rank"), "n")
    )
    return ranked.agg(*[
        F.min(F.when(F.col("rank") >= F.lit(float(p)) * F.col("n"), F.col("v"))).alias(name)
        for name, p in probabilities.items()
    ])
