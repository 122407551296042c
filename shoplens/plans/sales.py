"""Queries over sales lines and the rich table.

Each public function of ``(spark, folder)`` reads the input tables from
``folder`` and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import enrich as E
from shoplens.operators.joins import lookup_join
from shoplens.operators.rollup import units_price_rollup
from shoplens.sources.schemas import MONTHLY_KEYS
from shoplens.sources.tables import Tables


def rich_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 18-column rich table of the tables in ``folder``, as a lazy plan."""
    return E.rich_sales(Tables(spark, folder))


def monthly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column monthly table of the tables in ``folder``, as a lazy plan.

    It equals rolling up :func:`rich_table`, but aggregates the sales lines
    before the shop and item attributes attach, so the large shuffle carries
    only numbers.
    """
    return E.monthly_sales(Tables(spark, folder))


def monthly_units_price(spark: SparkSession, folder: str) -> DataFrame:
    """Units and mean price per month, shop and item, straight from positive sales lines."""
    return units_price_rollup(Tables(spark, folder).daily_sales).select(
        *MONTHLY_KEYS, "item_cnt_month", "avg_item_price"
    )


def native_shop_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line, returns included, with its untranslated shop name."""
    t = Tables(spark, folder)
    return lookup_join(t.daily_sales, t.shop_names.select("shop_id", "shop_name"), "shop_id")


def monthly_first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` monthly rows in key order, with mean price and label."""
    order = [F.col(k).asc_nulls_first() for k in MONTHLY_KEYS]
    return (
        monthly_table(spark, folder)
        .select(*MONTHLY_KEYS, "avg_item_price", "item_cnt_month")
        .orderBy(*order)
        .limit(n)
    )


def category_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units and sales lines per relabelled item category per month."""
    return rich_table(spark, folder).groupBy("date_block_num", "item_category_name").agg(
        F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def shop_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales lines and mean line price per shop per month, with type and city.

    Type and city are fixed by the shop, so they are grouping keys rather than
    string aggregates, which keeps the aggregation hash-based.
    """
    return (
        rich_table(spark, folder)
        .groupBy("date_block_num", "shop_id", "shop_type", "city_name")
        .agg(
            F.sum("item_cnt_day").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.avg("item_price").alias("avg_item_price"),
        )
        .select("date_block_num", "shop_id", "shop_type", "city_name", "units", "lines",
                "avg_item_price")
    )


def city_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units and sales lines per city per month; city names compared exactly as stored."""
    return rich_table(spark, folder).groupBy("date_block_num", "city_name").agg(
        F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def month_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rich lines, holiday and weekend lines, and lines lacking calendar or rate."""
    return rich_table(spark, folder).groupBy("date_block_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("holiday"), F.lit(0)).cast("bigint").alias("holiday_lines"),
        F.coalesce(F.sum("weekend"), F.lit(0)).cast("bigint").alias("weekend_lines"),
        F.count_if(F.col("holiday").isNull()).alias("no_calendar_lines"),
        F.count_if(F.col("usd_rate").isNull()).alias("no_rate_lines"),
    )


def shop_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shop (per combination of its rows) across the four shop files."""
    t = Tables(spark, folder)
    return E.shop_dimension(t.shop_profiles, t.shop_cities, t.shop_coords, t.shop_names)


def item_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog items with native and translated names and relabelled category."""
    t = Tables(spark, folder)
    return E.item_dimension(t.item_catalog, t.item_names_en, E.fix_categories(t.item_categories),
                            native_name=True, catalog_items_only=True)


def shop_item_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and item: first and last month with positive sales, months with sales, the
    months without any sales line in between, and total units.

    Gap months inside an item's active span are months of zero demand (or of
    missing data), which the monthly table does not list as rows; a model of
    monthly units needs to know them before it treats absent rows as zeros.
    """
    monthly = units_price_rollup(Tables(spark, folder).daily_sales).where(
        F.col("date_block_num").isNotNull())
    return (
        monthly.groupBy("shop_id", "item_id")
        .agg(
            F.min("date_block_num").alias("first_month"),
            F.max("date_block_num").alias("last_month"),
            F.count(F.lit(1)).alias("active_months"),
            F.sum("item_cnt_month").alias("units"),
        )
        .select("shop_id", "item_id", "first_month", "last_month", "active_months",
                (F.col("last_month") - F.col("first_month") + 1 - F.col("active_months"))
                .cast("bigint").alias("gap_months"),
                "units")
    )
