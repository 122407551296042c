import datetime
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from helpers import fresh_dir, write_tables
from oracle import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked_with_totals
from shoplens.operators.segments import best_cuts
from shoplens.plans import assortment, breaks, prices
from shoplens.plans.assortment_sql import ITEM_ABC_CLASSES_SQL, ITEM_VARIETY_EXACT_SQL
from shoplens.plans.prices_sql import PRICE_HISTORY_SQL, REFUND_PRICE_CHECK_SQL

ORACLES = [
    (prices.price_history_job, PRICE_HISTORY_SQL),
    (prices.refund_price_check, REFUND_PRICE_CHECK_SQL),
    (assortment.item_abc_classes, ITEM_ABC_CLASSES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).collect(), duck_rows(odd, sql))


@pytest.mark.parametrize("query", [q for q, _ in ORACLES] + [breaks.demand_break_points, assortment.item_variety_by_span])
def test_no_sales_give_no_rows(spark, query):
    assert query(spark, write_tables(spark, fresh_dir(), {})).count() == 0


def test_price_periods_and_refunds(spark):
    # Made-up lines: two prices on one day, a price that comes back, a gap, and returns around them.
    sale = lambda day, price: (day, 0, 1, 7, price, 1.0)
    folder = write_tables(spark, fresh_dir(), {"daily_sales": [
        sale("05.01.2013", 10.0), sale("05.01.2013", 12.0), sale("07.03.2013", 10.0), sale("08.03.2013", 9.0), sale("09.03.2013", 10.0),
        *[(day, 0, 1, 7, 10.0, -1.0) for day in ("04.01.2013", "05.01.2013", "28.02.2013", "8.3.2013", "01.01.2015", "junk")],
        ("05.01.2013", 0, 2, 7, 10.0, -1.0)]})
    periods = [[str(v) for v in r] for r in prices.price_history_job(spark, folder).orderBy("valid_from").collect()]
    assert [p[2:] for p in periods] == [
        ["2013-01-05", "2013-03-07", "2013-03-07", "10.0", "2"], ["2013-03-08", "2013-03-08", "2013-03-08", "9.0", "1"],
        ["2013-03-09", "None", "2013-03-09", "10.0", "1"]]
    found = {(r.shop_id, r.date): r.valid_price for r in prices.refund_price_check(spark, folder).collect()}
    assert found == {(1, "04.01.2013"): None, (1, "05.01.2013"): 10.0, (1, "28.02.2013"): 10.0, (1, "8.3.2013"): 9.0,
                     (1, "01.01.2015"): 10.0, (1, "junk"): None, (2, "05.01.2013"): None}


def test_ranks_run_on_over_ranges(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 1, 5, rng.randint(0, 99)])) for i in range(500)]
    got = ranked_with_totals(spark.createDataFrame(rows, "id long, v long"), [F.desc("v"), F.asc("id")], "v").collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    upto = list(itertools.accumulate(v for _, v in order))
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [(*r, i + 1, upto[i], upto[-1]) for i, r in enumerate(order)]


def test_item_numbers_of_spans_stay_within_their_error(spark, odd):
    exact = {r[:3]: r[3] for r in duck_rows(odd, ITEM_VARIETY_EXACT_SQL)}
    got = {tuple(r)[:3]: r[3] for r in assortment.item_variety_by_span(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_large_item_numbers_and_new_months(spark):
    # A made-up shop that sells 60,000 items a month, half of them also in the next.
    items = spark.range(120_000).select(
        F.explode(F.array((F.col("id") / 30_000).cast("int"), (F.col("id") / 30_000).cast("int") + 1)).alias("date_block_num"),
        F.lit(1).cast("long").alias("shop_id"), F.col("id").alias("item_id"), F.lit(1.0).alias("item_cnt_day"))
    path = f"{fresh_dir()}/summaries"
    assert assortment.add_month_summaries(items.where("date_block_num < 4"), path) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="summaries already"):
        assortment.add_month_summaries(items.where("date_block_num >= 3"), path)
    assert assortment.add_month_summaries(items.where("date_block_num = 4"), path) == [4]
    got = assortment.variety_by_span(assortment.month_summaries(spark, path), 4).toPandas().set_index(["first_month", "last_month"])["items"]
    for (a, b), n in got.items():
        exact = items.where(F.col("date_block_num").between(a, b)).select("item_id").distinct().count()
        assert abs(n - exact) <= 0.05 * exact


def brute_cuts(x):
    n, best = len(x), []
    spread = lambda v: float(((v - v.mean()) ** 2).sum())
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                best.append((sum(spread(x[a:b]) for a, b in zip(edges, edges[1:])) + 2 * math.log(n) * spread(x) / n * k, k, edges[:-1]))
    least = min(b[0] for b in best) if best else 0
    return min((b[1:] for b in best if b[0] <= least + 1e-9 * spread(x)), default=(0, [0]))[1]


@pytest.mark.parametrize("n", [1, 5, 6, 7, 11, 14])
def test_cuts_match_brute_force(n):
    rng = np.random.default_rng(n)
    series = np.concatenate([rng.integers(0, 4, (60, n)), np.repeat(rng.integers(0, 99, (40, n)), 4, axis=1)[:, :n], np.full((2, n), 3),
                             np.tile([0, 0, 0, 5, 5, 5], (1, 3))[:, :n]]).astype(float)
    want = [brute_cuts(x) for x in series]
    assert best_cuts(series) == want == best_cuts(series * 1e6)
    assert best_cuts(np.full((2, n), 0.1)) == [[0], [0]]


def test_demand_levels_cover_each_series(spark, odd):
    rows = breaks.demand_break_points(spark, odd).toPandas().sort_values(["item_id", "first_month"])
    for _, levels in rows.groupby("item_id"):
        assert levels["last_month"].iloc[-1] == 33
        assert (levels["first_month"].iloc[1:].to_numpy() == levels["last_month"].iloc[:-1].to_numpy() + 1).all()


def test_unsold_demand_ignores_its_month_and_ranks_well(spark, medium):
    sales = spark.read.parquet(f"{medium}/daily_sales.parquet")
    changed = sales.where("date_block_num < 33 or item_id % 2 = 0")
    results = []
    for lines in (sales, changed):
        folder = fresh_dir()
        lines.coalesce(1).write.parquet(f"{folder}/daily_sales.parquet")
        results.append(assortment.unsold_item_demand_job(spark, folder))
    a, b = (r.toPandas().set_index(["shop_id", "item_id"]).sort_index() for r in results)
    pd.testing.assert_series_equal(a["forecast"], b["forecast"])
    assert np.isfinite(a["forecast"]).all()
    sold, rest = a[a["actual_units"] > 0]["forecast"].to_numpy(), a[a["actual_units"] == 0]["forecast"].to_numpy()
    share = ((sold[:, None] > rest).sum() + (sold[:, None] == rest).sum() / 2) / (len(sold) * len(rest))
    found = assortment.right_comparisons(results[0]).first()
    assert found.sold == len(sold) and math.isclose(found.right_share, share)
    assert share > 0.55
