import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.categories import CATEGORY_LABELS, relabel_category, relabel_sql
from shoplens.functions.dates import month_index, parse_day, parse_sale_day, period_key
from shoplens.ml.encoders import fill_text_sql


def test_parse_sale_day_accepts_only_day_month_year(spark):
    cases = {
        "05.01.2013": dt.date(2013, 1, 5), "5.1.2013": dt.date(2013, 1, 5),
        "29.02.2016": dt.date(2016, 2, 29), "005.01.2013": None, "31.02.2014": None,
        "junk": None, " 5.3.2014": None, "5.3.2014 ": None, "2014-03-05": None,
        "05.01.13": None, "05.01.20135": None, "": None, "N/A": None, "??.??.????": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string").select(
        "d", parse_sale_day("d").alias("p")).collect()
    got = {r.d: r.p for r in rows}
    assert got.pop(None) is None
    assert got == cases


def test_month_index_and_period_key(spark):
    row = spark.createDataFrame([(dt.date(2014, 11, 3),)], "d date").select(
        month_index("d").alias("m"), period_key("d").alias("p")).first()
    assert (row.m, row.p) == (22, 201411)


def test_fill_text_strips_control_edges_and_keeps_inner_text(spark):
    values = [" a\t", "\x01Mall ", "", "  ", None, "A  b ", "x ", " y"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    sql = df.selectExpr(f"{fill_text_sql('c')} AS f").collect()
    expected = ["a", "Mall", "NA", "NA", "NA", "A  b", "x ", " y"]
    assert [r.f for r in sql] == expected


def test_relabel_by_id_ranges_and_keep_other_names(spark):
    ids = [lo for lo, _, _ in CATEGORY_LABELS] + [hi for _, hi, _ in CATEGORY_LABELS] + [84, 85, None]
    df = spark.createDataFrame([(i, f"raw {i}") for i in ids], "item_category_id bigint, n string")
    rows = df.select("item_category_id", relabel_category("item_category_id", "n").alias("l"),
                     F.expr(relabel_sql("item_category_id", "n")).alias("s")).collect()
    labels = {}
    for lo, hi, name in CATEGORY_LABELS:
        for i in range(lo, hi + 1):
            labels[i] = name
    for r in rows:
        want = labels.get(r.item_category_id, f"raw {r.item_category_id}")
        assert r.l == want and r.s == want


def test_day_lookups_in_other_formats_join_on_dates(spark):
    from shoplens.operators.enrich import day_dimension

    cal = spark.createDataFrame([("2013-01-05", 1, 1)], "date string, holiday int, weekend int")
    fx = spark.createDataFrame([("05.01.2013", 30.5), ("5.1.2013", 31.0)], "date string, cur_rate double")
    rows = day_dimension(cal, fx, calendar_format="yyyy-MM-dd").collect()
    assert sorted((r.day, r.holiday, r.usd_rate) for r in rows) == [
        (dt.date(2013, 1, 5), 1, 30.5), (dt.date(2013, 1, 5), 1, 31.0)]
    assert spark.range(1).select(parse_day(F.lit("2013-02-31"), "yyyy-MM-dd")).first()[0] is None


def test_fill_text_keeps_a_closing_line_separator(spark):
    df = spark.createDataFrame([("z  ",), (" z \u0085",)], "c string")
    assert [r.f for r in df.selectExpr(f"{fill_text_sql('c')} AS f").collect()] == ["z  ", "z \u0085"]


def test_fill_text_matches_no_pattern_against_whole_names(spark):
    df = spark.createDataFrame([("a b",)], "c string").selectExpr(f"{fill_text_sql('c')} AS f")
    assert "regexp" not in df._jdf.queryExecution().toString().lower()
