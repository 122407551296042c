"""Validation of raw sales lines and lookup tables before enrichment.

All checks run as distributed aggregations.  Key sets of the lookups are
reduced to distinct keys before they meet the sales lines, so a check flags a
line instead of multiplying it, and each key set is broadcast only after a
bounded size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_index, parse_sale_day
from shoplens.operators.enrich import positive_sales, rich_sales
from shoplens.operators.joins import fits_broadcast_all, lookup_join
from shoplens.session import run_folder
from shoplens.sources.schemas import DAILY_SALES
from shoplens.sources.sinks import counted, observed_rows, write_table
from shoplens.sources.tables import Tables

SALES_COLUMNS = [f.name for f in DAILY_SALES.fields]


def _key_set(keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    return (keys.select(F.col(key_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))


def flag_all(fact: DataFrame, checks: list[tuple[DataFrame, str | dict[str, str], str]]) -> DataFrame:
    """``fact`` with one boolean per (keys, on, flag): whether its key occurs in ``keys``.

    Key sets are reduced to distinct keys, so a line is flagged, never
    multiplied; null keys never match.  The sizes of all key sets are checked
    in one bounded job before each is broadcast or joined by shuffle.
    """
    parsed = []
    for keys, on, flag in checks:
        mapping = {on: on} if isinstance(on, str) else on
        (fact_key, key_col), = mapping.items()
        parsed.append((_key_set(keys, key_col, flag), fact_key, flag))
    small = fits_broadcast_all([k for k, _, _ in parsed])
    for (key_set, fact_key, flag), fits in zip(parsed, small):
        fact = lookup_join(fact, key_set, {fact_key: "__k"}, small=fits).withColumn(
            flag, F.coalesce(F.col(flag), F.lit(False)))
    return fact


def flag_matches(fact: DataFrame, keys: DataFrame, on: str | dict[str, str], flag: str) -> DataFrame:
    """``fact`` with boolean ``flag``: whether its key occurs in ``keys``; null keys never match."""
    return flag_all(fact, [(keys, on, flag)])


def with_day_checks(sales: DataFrame) -> DataFrame:
    """Sales lines with the parsed day and the month index it implies."""
    day = parse_sale_day("date")
    return sales.withColumn("__day", day).withColumn("__month", month_index("__day"))


def sales_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report: returns, nulls, bad days, month mismatches, bad prices, repeats, unknown keys.

    Lines are first reduced to distinct lines with their multiplicity, which
    counts repeats and collapses a heavily repeated line before the shuffle;
    every other measure is then a sum weighted by that multiplicity.
    """
    t = Tables(spark, folder)
    lines = flag_all(t.daily_sales, [(t.shop_profiles, "shop_id", "known_shop"),
                                     (t.item_catalog, "item_id", "known_item")])
    distinct = lines.groupBy(*SALES_COLUMNS, "known_shop", "known_item").agg(
        F.count(F.lit(1)).alias("n"))
    d = with_day_checks(distinct)

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    qty, price = F.col("item_cnt_day"), F.col("item_price")
    return d.agg(
        F.sum("n").cast("bigint").alias("lines"),
        weighted(qty > 0).alias("positive_lines"),
        weighted(qty <= 0).alias("nonpositive_lines"),
        weighted(qty.isNull()).alias("null_quantity_lines"),
        weighted(F.col("__day").isNull()).alias("unparsed_date_lines"),
        weighted(F.col("date_block_num").isNull()).alias("null_month_lines"),
        weighted(F.col("__month") != F.col("date_block_num")).alias("month_mismatch_lines"),
        weighted(price.isNull()).alias("null_price_lines"),
        weighted(price <= 0).alias("nonpositive_price_lines"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_lines"),
        weighted(~F.col("known_shop")).alias("unknown_shop_lines"),
        weighted(~F.col("known_item")).alias("unknown_item_lines"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
            "lines", "positive_lines", "nonpositive_lines", "null_quantity_lines",
            "unparsed_date_lines", "null_month_lines", "month_mismatch_lines",
            "null_price_lines", "nonpositive_price_lines", "repeated_lines",
            "unknown_shop_lines", "unknown_item_lines"]]
    )


def quarantine_reason() -> F.Column:
    """Why a line is set aside: unparsed_date, null_month or month_mismatch (else null)."""
    return (
        F.when(F.col("__day").isNull(), F.lit("unparsed_date"))
        .when(F.col("date_block_num").isNull(), F.lit("null_month"))
        .when(F.col("__month") != F.col("date_block_num"), F.lit("month_mismatch"))
    )


def split_quarantine(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positive lines split into (clean lines, quarantined lines with their reason)."""
    checked = with_day_checks(positive_sales(sales)).withColumn("reason", quarantine_reason())
    clean = checked.where(F.col("reason").isNull()).select(*SALES_COLUMNS)
    held = checked.where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason")
    return clean, held


def run_quarantine(spark: SparkSession, folder: str, quarantine_path: str, rich_path: str,
                   mode: str = "errorifexists") -> dict[str, int]:
    """Write quarantined lines to ``quarantine_path`` and the rich table of all other positive lines to ``rich_path``.

    Returns the lines ``held`` and ``passed_on``, which together are all positive lines, and the ``rich_rows``.
    """
    tables = Tables(spark, folder)
    clean, held = split_quarantine(tables.daily_sales)
    clean, passed_on = counted(clean, "lines passed on")
    kept = write_table(held, quarantine_path, mode)
    rich = write_table(rich_sales(tables, sales=clean), rich_path, mode)
    return {"held": kept, "passed_on": observed_rows(passed_on), "rich_rows": rich}


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Positive lines whose day does not parse or disagrees with the month index, with the reason.

    The other positive lines are enriched and written beside them.
    """
    root = run_folder(spark, "quarantine")
    run_quarantine(spark, folder, f"{root}/quarantine", f"{root}/rich")
    return spark.read.parquet(f"{root}/quarantine")


# Lookup tables and the key that enrichment joins them on.
LOOKUP_KEYS = [
    ("shop_names", "shop_id"), ("shop_profiles", "shop_id"), ("shop_cities", "shop_id"),
    ("shop_coords", "shop_id"), ("item_catalog", "item_id"), ("item_names_en", "item_id"),
    ("item_categories", "item_category_id"), ("holiday_calendar", "date"), ("usd_rates", "date"),
]


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys held by more than one row of ``df``, with row and distinct-row counts."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
    )


def dimension_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once in a lookup table, each repeat multiplying sales lines."""
    t = Tables(spark, folder)
    return reduce(DataFrame.unionByName, [repeated_keys(t[name], name, key)
                                          for name, key in LOOKUP_KEYS])


ENRICHMENT_LOOKUPS = ["shop_profiles", "shop_cities", "shop_coords", "item_names_en",
                      "item_catalog", "item_categories", "holiday_calendar", "usd_rates"]


def unmatched_lookup_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the eight lookups, the positive lines that find no matching row."""
    t = Tables(spark, folder)
    lines = positive_sales(t.daily_sales).withColumn("__day", parse_sale_day("date"))
    # Items whose catalog row names a category that exists.
    categorised = t.item_catalog.join(
        t.item_categories.select("item_category_id").distinct(), "item_category_id", "left_semi")
    checks = [(t[name], "shop_id", name) for name in ("shop_profiles", "shop_cities", "shop_coords")]
    checks += [(t[name], "item_id", name) for name in ("item_names_en", "item_catalog")]
    checks.append((categorised, "item_id", "item_categories"))
    checks += [(t[name].select(parse_sale_day("date").alias("__d")), {"__day": "__d"}, name)
               for name in ("holiday_calendar", "usd_rates")]
    lines = flag_all(lines, checks)
    counts = lines.agg(*[F.count_if(~F.col(n)).alias(n) for n in ENRICHMENT_LOOKUPS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(n).cast("bigint").alias("unmatched_lines"))
        for n in ENRICHMENT_LOOKUPS
    ])).alias("r")).select("r.*")
