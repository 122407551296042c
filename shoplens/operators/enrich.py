"""Enrichment of sales lines with shop, item, category and day attributes.

The eight lookups of the rich table are left joins on one key each: a line
is repeated once per combination of matching lookup rows, and a lookup
without the key contributes nulls.  Lookups that share a key are first
combined into one dimension with a full outer join, which keeps exactly that
multiplicity, so every sales line meets three dimensions (shop, item, day)
instead of eight: three hash probes per line rather than eight, which is
what counts when the sales lines outnumber the lookups by orders of
magnitude.  The sizes of the three dimensions are checked in one bounded
job; a dimension within the broadcast limit becomes a hash lookup inside the
scan's pipeline (no shuffle of the sales lines), and a larger one is joined
by shuffle with its hot keys split off (see :mod:`shoplens.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.categories import relabel_category
from shoplens.functions.dates import parse_day, parse_sale_day
from shoplens.operators.joins import DEFAULT_LIMIT, BroadcastLimit, fits_broadcast_all, lookup_join
from shoplens.operators.rollup import attach_attributes, attribute_variants, line_partials
from shoplens.sources.tables import Tables

def positive_sales(sales: DataFrame) -> DataFrame:
    """Sales lines with a positive quantity; returns, zeros and null quantities drop out."""
    return sales.where(F.col("item_cnt_day") > 0)


def clustered_by_item(sales: DataFrame) -> DataFrame:
    """Positive sales lines with the lines of each item in the same task, for tables that are stored.

    A file then holds few different items, so a stored item name takes a few bits a line instead of
    its whole text.  The narrow lines are moved, before any attribute joins them; the lines of a very
    frequent item are split over several tasks.
    """
    return positive_sales(sales).hint("rebalance", "item_id")


def fix_categories(categories: DataFrame) -> DataFrame:
    """The fixed category table: each raw name replaced by its coarse label by id."""
    return categories.select(
        "item_category_id",
        relabel_category("item_category_id", "item_category_name").alias("item_category_name"),
    )


def _combine(frames: list[DataFrame], key: str) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "full_outer")
    return out


def shop_dimension(
    shop_profiles: DataFrame,
    shop_cities: DataFrame,
    shop_coords: DataFrame,
    shop_names: DataFrame | None = None,
) -> DataFrame:
    """One row per combination of matching shop rows, for every shop id in any input.

    Columns: shop_id, [native_name,] shop_type, shop_name, city_name, lat, long.
    """
    frames = []
    if shop_names is not None:
        frames.append(shop_names.select("shop_id", F.col("shop_name").alias("native_name")))
    frames += [
        shop_profiles.select("shop_id", F.col("type").alias("shop_type"), F.col("name").alias("shop_name")),
        shop_cities.select("shop_id", "city_name"),
        shop_coords.select("shop_id", "lat", "long"),
    ]
    cols = ["shop_id"] + (["native_name"] if shop_names is not None else []) + [
        "shop_type", "shop_name", "city_name", "lat", "long"]
    return _combine(frames, "shop_id").where(F.col("shop_id").isNotNull()).select(cols)


def item_dimension(
    item_catalog: DataFrame,
    item_names_en: DataFrame,
    fixed_categories: DataFrame,
    native_name: bool = False,
    catalog_items_only: bool = False,
) -> DataFrame:
    """Items with translated name and relabelled category name.

    A catalog row meets its category by id (null when no category row
    matches); each item then pairs with each of its translated names.  Items
    present only in the translation file keep a null category, unless
    ``catalog_items_only`` restricts the result to catalog items.
    """
    catalog = item_catalog.select(
        "item_id", F.col("item_name").alias("native_name"), "item_category_id"
    )
    # Both sides are lookups, so Spark's own size estimate picks the join.
    categorised = catalog.join(fixed_categories, "item_category_id", "left")
    names = item_names_en.select("item_id", F.col("item_name_translated").alias("item_name"))
    how = "left" if catalog_items_only else "full_outer"
    out = categorised.join(names, "item_id", how).where(F.col("item_id").isNotNull())
    cols = ["item_id"] + (["native_name"] if native_name else []) + [
        "item_name", "item_category_id", "item_category_name"]
    return out.select(cols)


def day_dimension(holiday_calendar: DataFrame, usd_rates: DataFrame,
                  calendar_format: str | None = None, rates_format: str | None = None) -> DataFrame:
    """Calendar flags and dollar rate by parsed day; rows whose day text fails to parse drop out.

    Each file's day text is parsed with its own format (default: the sale-day
    shape), and the join is on dates, so files in different formats still match.
    """
    cal = holiday_calendar.select(
        parse_day("date", calendar_format).alias("day"), "holiday", "weekend"
    ).where(F.col("day").isNotNull())
    fx = usd_rates.select(
        parse_day("date", rates_format).alias("day"), F.col("cur_rate").alias("usd_rate")
    ).where(F.col("day").isNotNull())
    return cal.join(fx, "day", "full_outer")


def enrich(sales: DataFrame, lookups: list[tuple[DataFrame, str | dict[str, str]]],
           limit: BroadcastLimit = DEFAULT_LIMIT) -> DataFrame:
    """The 18-column rich table from positive sales lines and (dimension, key) pairs.

    A key given as a mapping joins a fact column (such as the parsed day) to a
    differently named dimension column.
    """
    out = sales.withColumn("sale_day", parse_sale_day("date"))
    small = fits_broadcast_all([dim for dim, _ in lookups], limit)
    for (dim, on), fits in zip(lookups, small):
        out = lookup_join(out, dim, on, limit, small=fits)
    return out.select(
        "date_block_num",
        F.col("sale_day").alias("date"),
        "holiday",
        "weekend",
        F.dayofyear("sale_day").alias("dayofyear"),
        F.weekofyear("sale_day").alias("weekofyear"),
        "shop_id", "shop_type", "shop_name", "city_name", "lat", "long",
        "item_id", "item_name", "item_category_name",
        "item_cnt_day", "item_price", "usd_rate",
    )


def _lookups(tables: Tables, fixed_categories: DataFrame | None):
    cats = fix_categories(tables.item_categories) if fixed_categories is None else fixed_categories
    shops = shop_dimension(tables.shop_profiles, tables.shop_cities, tables.shop_coords)
    items = item_dimension(tables.item_catalog, tables.item_names_en, cats).select(
        "item_id", "item_name", "item_category_name")
    days = day_dimension(tables.holiday_calendar, tables.usd_rates)
    return shops, items, days


def monthly_sales(tables: Tables, limit: BroadcastLimit = DEFAULT_LIMIT,
                  sales: DataFrame | None = None,
                  fixed_categories: DataFrame | None = None) -> DataFrame:
    """The monthly table straight from sales lines, equal to rolling up :func:`rich_sales`.

    The day lookups join the lines (they change the measures); the lines are
    then aggregated on the numeric keys and only the aggregated rows meet the
    shop and item attributes (see :func:`shoplens.operators.rollup.attach_attributes`).
    The three lookups' sizes are checked together in one bounded job.
    """
    sales = tables.daily_sales if sales is None else sales
    shops, items, days = _lookups(tables, fixed_categories)
    shop_v, item_v = attribute_variants(shops, items)
    small = fits_broadcast_all([days, shop_v, item_v], limit)
    lines = _dated(sales, days, limit, small[0])
    partials = line_partials(lines)
    return attach_attributes(partials, shop_v, item_v, _joiner(limit, small[1:]))


def _joiner(limit: BroadcastLimit, small: list[bool]):
    flags = iter(small)

    def join(fact, dim, key):
        return lookup_join(fact, dim, key, limit, small=next(flags))

    return join


def _dated(sales: DataFrame, days: DataFrame, limit: BroadcastLimit, small: bool | None) -> DataFrame:
    lines = lookup_join(positive_sales(sales).withColumn("sale_day", parse_sale_day("date")),
                        days, {"sale_day": "day"}, limit, small=small)
    return lines.select(
        "date_block_num", "shop_id", "item_id", F.col("sale_day").alias("date"), "holiday",
        "weekend", F.dayofyear("sale_day").alias("dayofyear"),
        F.weekofyear("sale_day").alias("weekofyear"), "item_cnt_day", "item_price", "usd_rate")


def dated_lines(tables: Tables, sales: DataFrame, limit: BroadcastLimit = DEFAULT_LIMIT) -> DataFrame:
    """Positive sales lines with the parsed day, its date parts and the day lookups."""
    days = day_dimension(tables.holiday_calendar, tables.usd_rates)
    return _dated(sales, days, limit, None)


def attach_monthly_attributes(tables: Tables, partials: DataFrame,
                              limit: BroadcastLimit = DEFAULT_LIMIT,
                              fixed_categories: DataFrame | None = None) -> DataFrame:
    """The monthly table from per-key partial measures and the shop and item lookups."""
    shops, items, _ = _lookups(tables, fixed_categories)
    shop_v, item_v = attribute_variants(shops, items)
    small = fits_broadcast_all([shop_v, item_v], limit)
    return attach_attributes(partials, shop_v, item_v, _joiner(limit, small))


def rich_sales(tables: Tables, limit: BroadcastLimit = DEFAULT_LIMIT,
               sales: DataFrame | None = None,
               fixed_categories: DataFrame | None = None) -> DataFrame:
    """Positive sales lines of ``tables`` enriched into the rich table.

    ``sales`` replaces ``tables.daily_sales`` (a stream or a batch of new lines)
    and ``fixed_categories`` replaces relabelling ``tables.item_categories``
    (for instance with the table the category fix job wrote).
    """
    sales = tables.daily_sales if sales is None else sales
    shops, items, days = _lookups(tables, fixed_categories)
    lookups = [(shops, "shop_id"), (items, "item_id"), (days, {"sale_day": "day"})]
    return enrich(positive_sales(sales), lookups, limit)
