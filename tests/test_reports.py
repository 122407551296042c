import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators.quantiles import exact_quantiles


def _brute_quantile(values, p):
    values = sorted(values)
    need = p * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need:
            return v
    return None


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rng = random.Random(7)
    # Made-up values: a value holding a third of the rows, ties, negatives and nulls.
    values = [5.0] * 300 + [rng.choice([-2.0, 0.0, 1.5, 7.0, 9.25]) for _ in range(300)]
    values += [rng.uniform(-10, 10) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 17, "x double")
    probs = {"a": 0.25, "b": 0.5, "c": 0.75, "d": 0.001, "e": 1.0}
    got = exact_quantiles(df, "x", probs, partitions=partitions).first().asDict()
    assert got == {k: _brute_quantile(values, p) for k, p in probs.items()}


def test_exact_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, "x", {"q": 0.5}).first().q is None


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i for i, v in enumerate(values, start=1) if v == q]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(300_000).select((F.pmod(F.col("id") * 7919, F.lit(300_000)) / 4).alias("x"))
    probs = {"a": 0.25, "b": 0.5, "c": 0.75}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(df, "x", probs).first().asDict()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {"a": 74_999 / 4, "b": 149_999 / 4, "c": 224_999 / 4}
