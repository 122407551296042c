import os

import pytest
from helpers import fresh_dir
from oracle import assert_same_rows, duck_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.joins import BroadcastLimit
from shoplens.operators.rollup import monthly_rollup, sorted_monthly_rollup, stored_attributes
from shoplens.plans import jobs
from shoplens.plans.audits import run_quarantine
from shoplens.plans.sales_sql import MONTHLY_SALES_SQL
from shoplens.plans.upsert import MonthlyStore
from shoplens.sources.schemas import INPUT_SCHEMAS
from shoplens.sources.sinks import list_children
from shoplens.sources.tables import SchemaMismatch, Tables, conform


def test_rich_job_counts_and_refuses_existing_target(spark, small):
    out = os.path.join(fresh_dir(), "rich")
    report = jobs.run_rich_sales(spark, small, out)
    assert report.rows_read == Tables(spark, small).daily_sales.count()
    assert report.rows_written == spark.read.parquet(out).count()
    with pytest.raises(Exception, match="already exists"):
        jobs.run_rich_sales(spark, small, out)
    again = jobs.run_rich_sales(spark, small, out, mode="overwrite")
    assert again.rows_written == report.rows_written


def test_missing_sales_column_is_an_error(spark):
    df = spark.createDataFrame([("01.01.2013", 0, 1, 2, 1.0)],
                               "date string, date_block_num int, shop_id bigint, item_id bigint, "
                               "item_price double")
    from shoplens.sources.schemas import DAILY_SALES
    with pytest.raises(SchemaMismatch, match="item_cnt_day"):
        conform(df, DAILY_SALES, "daily_sales")


def test_monthly_job_writes_sorted_rows(spark, small):
    root = fresh_dir()
    jobs.run_rich_sales(spark, small, f"{root}/rich")
    report = jobs.run_monthly_sales(spark, f"{root}/rich", f"{root}/monthly")
    rows = spark.read.parquet(f"{root}/monthly").collect()
    assert report.rows_written == len(rows)
    keys = [(r.date_block_num is not None, r.date_block_num or 0, r.shop_id, r.item_id) for r in rows]
    assert keys == sorted(keys)


def test_monthly_rollup_shuffles_numbers_in_place_of_texts(spark):
    # Made-up rich rows: two names for an item, texts that move between columns, and missing values.
    keys = [(0, 1, 1, "A", None), (0, 1, 1, None, "A"), (0, 1, 1, "A", None), (None, 2, 1, "B", "x"), (0, 3, 2, None, None)]
    rich = spark.createDataFrame([(*k, n) for k in keys for n in ("later", "earlier", None)],
                                 "date_block_num int, shop_id long, item_id long, shop_name string, shop_type string, item_name string").selectExpr(
        "*", "date '2013-01-02' date", "1 holiday", "0 weekend", "2 dayofyear", "1 weekofyear", "'C' city_name", "1.5D lat", "2D long",
        "item_name item_category_name", "2D item_cnt_day", "3D item_price", "30D usd_rate").localCheckpoint()
    expected = sorted(map(str, monthly_rollup(rich).collect()))
    for rows in (100, 1):
        monthly = sorted_monthly_rollup(rich, *stored_attributes(rich), BroadcastLimit(max_rows=rows))
        assert sorted(map(str, monthly.collect())) == expected
    monthly = sorted_monthly_rollup(rich, *stored_attributes(rich))
    plan = monthly._jdf.queryExecution().optimizedPlan().toString().splitlines()
    [moved] = [plan[i + 1] for i, line in enumerate(plan) if "RepartitionByExpression" in line]
    assert "Aggregate" in moved and "item_name" not in moved and "shop_name" not in moved


def test_chain_resumes_after_a_partial_stage(spark, small):
    root = fresh_dir()
    jobs.run_chain(spark, small, root, stages=("category_fix",))
    # A rich stage that stopped midway: an attempt folder without a commit marker.
    partial = f"{root}/rich_sales/attempt-stopped"
    spark.range(3).write.parquet(partial)
    outputs = jobs.run_chain(spark, small, root)
    assert not outputs["rich_sales"].endswith("attempt-stopped")
    got = spark.read.parquet(outputs["monthly_sales"]).collect()
    assert_same_rows(got, duck_rows(small, MONTHLY_SALES_SQL))
    before = {s: list_children(spark, f"{root}/{s}") for s in jobs.CHAIN_STAGES}
    assert jobs.run_chain(spark, small, root) == outputs
    assert {s: list_children(spark, f"{root}/{s}") for s in jobs.CHAIN_STAGES} == before


def _slices(sales, cuts):
    ordered = sales.withColumn("__pos", F.monotonically_increasing_id())
    n = ordered.count()
    bounds = [int(n * c) for c in cuts]
    # Numbering the lines of the small test table in one window is fine here.
    ranked = ordered.withColumn("__i", F.row_number().over(Window.orderBy("__pos")) - 1)
    edges = [0, *bounds, n]
    return [ranked.where((F.col("__i") >= lo) & (F.col("__i") < hi)).drop("__pos", "__i")
            for lo, hi in zip(edges, edges[1:])]


def test_upsert_equals_full_build_and_ignores_replays(spark, small):
    tables = Tables(spark, small)
    expected = duck_rows(small, MONTHLY_SALES_SQL)
    for cuts, part_rows in (([0.5], 2_000_000), ([0.2, 0.6, 0.9], 40)):
        store = MonthlyStore(spark, fresh_dir(), tables, part_rows)
        parts = _slices(tables.daily_sales, cuts)
        for i, part in enumerate(parts):
            assert store.merge(f"b{i}", part)
        assert not store.merge("b1", parts[1])
        assert_same_rows(store.monthly().collect(), expected)
        # One file for each part, however many batches came before, and more buckets for grown months.
        parts = store.manifest()["parts"]
        assert all(len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1 for folder, _ in parts.values())
        assert max(rows for _, rows in parts.values()) < 4 * part_rows
        assert sum(rows for _, rows in parts.values()) == store.partials().count()


def test_upsert_left_whole_when_a_merge_stops(spark, small):
    tables = Tables(spark, small)
    parts = _slices(tables.daily_sales, [0.5])
    store = MonthlyStore(spark, fresh_dir(), tables)
    store.merge("first", parts[0])
    before = sorted(map(tuple, store.monthly().collect()), key=repr)
    # Parts are (month, bucket) pairs; a merge rewrites only those its lines fall into.
    assert all("-" in p for p in store.manifest()["parts"])
    # Stop midway: new month files written, but the manifest never committed.
    spark.range(1).write.parquet(f"{store.root}/data/stopped")
    assert sorted(map(tuple, store.monthly().collect()), key=repr) == before
    assert store.merge("second", parts[1])
    assert_same_rows(store.monthly().collect(), duck_rows(small, MONTHLY_SALES_SQL))


def _csv(tmp_path, text):
    path = tmp_path / "sales.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


# Made-up delivery: quoted commas and quotes, empty text, null fields, edge spaces,
# a non-numeric month and a short line.
CSV = (
    "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n"
    '"01.01.2013",0,1,2,10.5,1.0\n'
    '"a,b ""c""",1,2,3,,2.0\n'
    '"",2,3,4,1.0,\n'
    ',3,4,5,1.0,1.0\n'
    '" 05.03.2014 ",x,5,6,2.0,1.0\n'
    '09.01.2013,4\n'
)


def test_quarantine_and_enrichment_share_all_positive_lines(spark, odd):
    root = fresh_dir()
    counts = run_quarantine(spark, odd, f"{root}/held", f"{root}/rich")
    assert counts["held"] + counts["passed_on"] == Tables(spark, odd).daily_sales.where("item_cnt_day > 0").count()
    assert counts["rich_rows"] == jobs.read_rich(spark, f"{root}/rich").where("date is not null").count()


def test_stored_rich_lines_of_an_item_share_a_file(spark, small):
    folder = fresh_dir()
    for name in INPUT_SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    jobs.run_rich_sales(spark, folder, f"{folder}/rich")
    places = spark.read.parquet(f"{folder}/rich").select("item_id", F.input_file_name()).distinct()
    assert places.count() == places.select("item_id").distinct().count()
