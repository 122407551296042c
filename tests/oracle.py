"""Run checking SQL in DuckDB over the input tables and compare rows with Spark's."""

import math

import duckdb

INPUT_TABLES = [
    "daily_sales", "item_catalog", "item_names_en", "item_categories", "shop_names",
    "shop_profiles", "shop_cities", "shop_coords", "holiday_calendar", "usd_rates",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((True, "f", round(v, 4)) if isinstance(v, float) else (v is not None, str(type(v)), v)
                 for v in row)


def assert_same_rows(spark_rows, duck, rel=1e-9, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck]
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
