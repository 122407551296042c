import re

from shoplens.operators.joins import BroadcastLimit, fits_broadcast, fits_broadcast_all, lookup_join


def _frames(spark):
    fact = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "c"), (1, "d"), (2, "e"), (3, "f"), (None, "g"), (1, "a")],
        "k bigint, v string")
    dim = spark.createDataFrame(
        [(1, "one"), (2, "two"), (2, "deux"), (4, "four"), (None, "none")], "k bigint, name string")
    return fact, dim


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_join_paths_agree(spark):
    fact, dim = _frames(spark)
    expected = _rows(fact.join(dim, "k", "left").select("k", "v", "name"))
    broadcast = lookup_join(fact, dim, "k")
    shuffled = lookup_join(fact, dim, "k", limit=BroadcastLimit(max_rows=0))
    # A tiny hot share makes key 1 (half of the lines) a hot key joined on its own.
    split = lookup_join(fact, dim, "k", limit=BroadcastLimit(max_rows=1), hot_share=0.3)
    # With nothing broadcastable, the hot key is salted over sub-keys instead.
    salted = lookup_join(fact, dim, "k", limit=BroadcastLimit(max_rows=0), hot_share=0.3)
    assert len(expected) == 9
    for df in (broadcast, shuffled, split, salted):
        assert df.columns == ["k", "v", "name"]
        assert _rows(df) == expected


def test_size_checks_are_bounded(spark):
    df = spark.range(1000)
    assert fits_broadcast(df, BroadcastLimit(max_rows=1000))
    assert not fits_broadcast(df, BroadcastLimit(max_rows=999))
    assert not fits_broadcast(df, BroadcastLimit(max_rows=10_000, max_bytes=100))
    assert fits_broadcast_all([df, spark.range(5)], BroadcastLimit(max_rows=10)) == [False, True]


def test_large_lookups_read_the_sales_lines_once(spark, small):
    from shoplens.operators.enrich import rich_sales
    from shoplens.sources.tables import Tables

    plan = rich_sales(Tables(spark, small), limit=BroadcastLimit(max_rows=0))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[date#\d+,date_block_num#", plan)) == 1
