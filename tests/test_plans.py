import re

from shoplens.ml.encoders import fit_features
from shoplens.plans import sales

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_core_plans_stay_in_the_jvm_without_pair_products(spark, small, capsys):
    monthly = sales.monthly_table(spark, small)
    plans = {
        "rich": _plan(sales.rich_table(spark, small), capsys),
        "monthly": _plan(monthly, capsys),
        "reports": _plan(sales.category_month_units(spark, small), capsys),
        "vectors": _plan(fit_features(monthly).transform(monthly), capsys),
    }
    for name, plan in plans.items():
        for word in FORBIDDEN:
            assert word not in plan, (name, word)
    # The sales lines meet the lookups through broadcast hash joins, not shuffles.
    assert plans["rich"].count("BroadcastHashJoin") >= 3
    assert "HashAggregate" in plans["monthly"]


def test_scan_is_pruned_and_filtered(spark, small, capsys):
    plan = _plan(sales.monthly_units_price(spark, small), capsys)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "daily_sales" in line)
    assert "GreaterThan(item_cnt_day,0.0)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "date:" not in read.replace("date_block_num:", "")
