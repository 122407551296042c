"""Roll the rich table up to one row per month, shop and item.

The shop and category attributes are fixed by the (month, shop, item) key,
because every shop and category lookup has unique keys.  They therefore ride
along as extra grouping keys, which keeps the first aggregation a hash
aggregation with map-side combine: numeric partial sums, counts, minima and
maxima cross the shuffle instead of whole sales lines.  The translated item
name is the one attribute that can vary inside a group (an item may have two
translations); a second, small aggregation over the already reduced rows
picks the least name, so reruns agree, and merges the partial measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import DEFAULT_LIMIT, BroadcastLimit, fits_broadcast_all, lookup_join
from shoplens.sources.schemas import MONTHLY_KEYS

SHOP_ATTRIBUTES = ["shop_name", "shop_type", "city_name", "lat", "long"]
FIXED_ATTRIBUTES = [*SHOP_ATTRIBUTES, "item_category_name"]
ITEM_ATTRIBUTES = ["item_category_name", "item_name"]

# Partial measures: (name, aggregate over rich rows, how partials merge).
_PARTIALS = [
    ("min_date", F.min, "date", F.min),
    ("max_date", F.max, "date", F.max),
    ("holidays", F.sum, "holiday", F.sum),
    ("weekend_sales", F.sum, "weekend", F.sum),
    ("doy_sum", F.sum, "dayofyear", F.sum),
    ("doy_n", F.count, "dayofyear", F.sum),
    ("woy_sum", F.sum, "weekofyear", F.sum),
    ("woy_n", F.count, "weekofyear", F.sum),
    ("rate_sum", F.sum, "usd_rate", F.sum),
    ("rate_n", F.count, "usd_rate", F.sum),
    ("price_sum", F.sum, "item_price", F.sum),
    ("price_n", F.count, "item_price", F.sum),
    ("item_cnt_month", F.sum, "item_cnt_day", F.sum),
]


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def monthly_partials(rich: DataFrame) -> DataFrame:
    """Mergeable partial measures per (key, fixed attributes, item name)."""
    return rich.groupBy(*MONTHLY_KEYS, *FIXED_ATTRIBUTES, "item_name").agg(
        *[agg(source).alias(name) for name, agg, source, _ in _PARTIALS]
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial measures to one row per key, picking any one item name."""
    return partials.groupBy(*MONTHLY_KEYS, *FIXED_ATTRIBUTES).agg(
        F.min("item_name").alias("item_name"),
        *[merge(name).alias(name) for name, _, _, merge in _PARTIALS],
    )


def finish_monthly(merged: DataFrame) -> DataFrame:
    """Means, rounded day and week, and the date parts of a merged monthly row."""
    return merged.select(
        *MONTHLY_KEYS, "shop_name", "shop_type", "city_name", "lat", "long", "item_name",
        "item_category_name", "min_date", "max_date",
        F.col("holidays").cast("bigint").alias("holidays"),
        F.col("weekend_sales").cast("bigint").alias("weekend_sales"),
        F.round(_mean("doy_sum", "doy_n")).alias("dayofyear"),
        F.round(_mean("woy_sum", "woy_n")).alias("weekofyear"),
        _mean("rate_sum", "rate_n").alias("usd_rate"),
        _mean("price_sum", "price_n").alias("avg_item_price"),
        "item_cnt_month",
        F.year("max_date").alias("year"),
        F.month("max_date").alias("month"),
        F.datediff("max_date", "min_date").alias("days_range"),
    )


def monthly_rollup(rich: DataFrame) -> DataFrame:
    """The 22-column monthly table: one row per (date_block_num, shop_id, item_id)."""
    return finish_monthly(merge_partials(monthly_partials(rich)))


def _stands_for(*columns: str) -> Column:
    """A number that stands for the values of ``columns``; a null counts as a value of its own."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def stored_attributes(rich: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different shop and item texts of a stored rich table, each with the number that stands for them."""
    return tuple(rich.select(key, *texts).distinct().withColumn(f"{key}_texts", _stands_for(*texts))
                 for key, texts in (("shop_id", SHOP_ATTRIBUTES), ("item_id", ITEM_ATTRIBUTES)))


def sorted_monthly_rollup(rich: DataFrame, shops: DataFrame, items: DataFrame,
                          limit: BroadcastLimit = DEFAULT_LIMIT) -> DataFrame:
    """:func:`monthly_rollup` in ascending order of its key, nulls first.

    ``shops`` and ``items`` are the :func:`stored_attributes` of ``rich``.  Numbers stand for their texts while
    the partial measures are shuffled.  These are dealt out by ranges of the key, which serves both their merge
    and the order; the texts join them afterwards, unless they are too many to broadcast.
    """
    order = [F.col(k).asc_nulls_first() for k in MONTHLY_KEYS]
    partials = rich.withColumns({"shop_id_texts": _stands_for(*SHOP_ATTRIBUTES), "item_id_texts": _stands_for(*ITEM_ATTRIBUTES)}).groupBy(
        *MONTHLY_KEYS, "shop_id_texts", "item_id_texts").agg(*[agg(source).alias(name) for name, agg, source, _ in _PARTIALS])
    small = fits_broadcast_all([shops, items], limit)
    if all(small):
        partials = partials.repartitionByRange(*order)
    for key, texts, fits in (("shop_id", shops, small[0]), ("item_id", items, small[1])):
        partials = lookup_join(partials, texts, [key, f"{key}_texts"], limit, small=fits)
    if not all(small):
        partials = partials.repartitionByRange(*order)
    return finish_monthly(merge_partials(partials)).orderBy(*order)


def units_price_rollup(sales: DataFrame) -> DataFrame:
    """Units and unweighted mean price per month, shop and item, straight from sales lines."""
    return (
        sales.where(F.col("item_cnt_day") > 0)
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("item_cnt_day").alias("item_cnt_month"),
            F.avg("item_price").alias("avg_item_price"),
        )
    )



# Partials that are sums or counts: they scale with the number of copies of a line.
_ADDITIVE = {"holidays", "weekend_sales", "doy_sum", "doy_n", "woy_sum", "woy_n", "rate_sum",
             "rate_n", "price_sum", "price_n", "item_cnt_month"}

def _variants(dim: DataFrame, key: str, fixed: list[str], pick: list[str]) -> DataFrame:
    """Per key and combination of ``fixed`` attributes: how many dimension rows carry it, and
    the least value of each ``pick`` attribute among them."""
    return dim.groupBy(key, *fixed).agg(
        F.count(F.lit(1)).alias(f"__copies_{key}"), *[F.min(c).alias(c) for c in pick])


def attribute_variants(shops: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shop and item attribute variants with their row counts, for :func:`attach_attributes`."""
    return (_variants(shops, "shop_id", SHOP_ATTRIBUTES, []),
            _variants(items, "item_id", ["item_category_name"], ["item_name"]))


def line_partials(lines: DataFrame) -> DataFrame:
    """Mergeable partial measures per (month, shop, item) of day-enriched sales lines."""
    return lines.groupBy(*MONTHLY_KEYS).agg(
        *[agg(source).alias(name) for name, agg, source, _ in _PARTIALS])


def combine_key_partials(partials: DataFrame) -> DataFrame:
    """Merge partial measures per (month, shop, item), as new lines for a group arrive."""
    return partials.groupBy(*MONTHLY_KEYS).agg(
        *[merge(name).alias(name) for name, _, _, merge in _PARTIALS])


def attach_attributes(partials: DataFrame, shop_v: DataFrame, item_v: DataFrame, join) -> DataFrame:
    """The monthly table from per-key partial measures and attribute variants.

    A rich row is a line times one shop row times one item row, so every sum
    and count is scaled by the number of shop rows and item rows sharing the
    attributes of the output row; first and last day and the means are
    unchanged by copies.  ``join`` is the lookup join to use.
    """
    out = join(join(partials, shop_v, "shop_id"), item_v, "item_id")
    copies = (F.coalesce(F.col("__copies_shop_id"), F.lit(1))
              * F.coalesce(F.col("__copies_item_id"), F.lit(1)))
    scaled = out.select(
        *MONTHLY_KEYS, *FIXED_ATTRIBUTES, "item_name",
        *[(F.col(name) * copies).alias(name) if name in _ADDITIVE else F.col(name)
          for name, _, _, _ in _PARTIALS])
    return finish_monthly(scaled)
