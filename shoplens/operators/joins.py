"""Left lookups of a large fact table against dimension tables.

A dimension is broadcast only after its rows and bytes have been counted and
found few; the count is one aggregation that leaves the rows where they are.
A larger dimension is joined by shuffle, and the fact table is still read
once.  Because a single key (a best-selling item, say) may hold a large share
of the fact rows, one bounded-memory pass (Spark's frequent-items sketch,
which keeps at most ``1 / hot_share`` counters) first finds the hot keys.
Their fact rows are spread over ``HOT_KEY_SALTS`` sub-keys by a hash of their
own values (deterministic, so a retried task sends rows to the same place),
and only their dimension rows are repeated, once per sub-key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class BroadcastLimit:
    """Largest dimension, in rows and in estimated bytes, that may be broadcast."""

    max_rows: int = 2_000_000
    max_bytes: int = 64 * 1024 * 1024


DEFAULT_LIMIT = BroadcastLimit()

# A key holding more than this share of the fact rows is hot.
HOT_KEY_SHARE = 0.001
# Sub-keys a hot key is spread over in a shuffle join.
HOT_KEY_SALTS = 64


def _row_width(df: DataFrame) -> Column:
    """Approximate bytes of one row: 8 per fixed-width value, UTF-8 length of text."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    return reduce(lambda a, b: a + b, parts, F.lit(16))


def fits_broadcast(df: DataFrame, limit: BroadcastLimit = DEFAULT_LIMIT) -> bool:
    """True when ``df`` has at most ``limit.max_rows`` rows and ``limit.max_bytes`` bytes."""
    return fits_broadcast_all([df], limit)[0]


def fits_broadcast_all(dfs: list[DataFrame], limit: BroadcastLimit = DEFAULT_LIMIT) -> list[bool]:
    """:func:`fits_broadcast` for several tables at once, in a single job."""
    if not dfs:
        return []
    probes = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_width(df)).alias("b"))
        .select(F.lit(i).alias("i"), "n", "b")
        for i, df in enumerate(dfs)
    ]
    rows = {r["i"]: r for r in reduce(DataFrame.unionByName, probes).collect()}
    return [rows[i]["n"] <= limit.max_rows and (rows[i]["b"] or 0) <= limit.max_bytes
            for i in range(len(dfs))]


def _key_cond(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in keys])


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | dict[str, str],
    limit: BroadcastLimit = DEFAULT_LIMIT,
    hot_share: float = HOT_KEY_SHARE,
    small: bool | None = None,
) -> DataFrame:
    """Left outer equi-join of ``fact`` with ``dim``, keeping the fact's columns first.

    ``on`` names the key columns, shared by both sides, or maps fact columns
    to dimension columns.  Dimension key columns are dropped from the result.
    A fact row with a null or unmatched key keeps null dimension attributes;
    a key that ``k`` dimension rows share yields ``k`` copies of its fact rows.
    ``small`` passes the outcome of an earlier size check of ``dim``.
    """
    if isinstance(on, str):
        on = {on: on}
    elif isinstance(on, list):
        on = {k: k for k in on}
    keys = list(on.items())
    # Rename the dimension keys so both sides can be referenced unambiguously.
    renamed = {rk: f"__dim_{rk}" for _, rk in keys}
    dim_r = dim.select(
        [F.col(f"`{c}`").alias(renamed.get(c, c)) for c in dim.columns]
    )
    rkeys = [(lk, renamed[rk]) for lk, rk in keys]
    out_cols = [F.col(f"`{c}`") for c in fact.columns] + [
        F.col(f"`{c}`") for c in dim_r.columns if c not in renamed.values()
    ]

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, _key_cond(left, right, rkeys), "left").select(out_cols)

    if small is None:
        small = fits_broadcast(dim_r, limit)
    if small:
        return join(fact, F.broadcast(dim_r))
    if len(rkeys) != 1 or fact.isStreaming:
        return join(fact, dim_r)
    return _salted_join(fact, dim_r, rkeys[0], out_cols, hot_share)


def _salted_join(fact: DataFrame, dim: DataFrame, key: tuple[str, str], out_cols: list[Column],
                 hot_share: float) -> DataFrame:
    """Left shuffle join that spreads hot keys over several tasks and reads both sides once."""
    fk, dk = key
    # Every key above the share is returned, with possible false positives; at
    # most 1 / hot_share candidates come back, so the list is bounded.  A false
    # positive is harmless: its rows are only spread without need.
    found = fact.select(fk).stat.freqItems([fk], support=hot_share).first()[0]
    hot = [k for k in found if k is not None]
    if not hot:
        return fact.join(dim, fact[fk] == dim[dk], "left").select(out_cols)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    sub_key = F.when(F.col(fk).isin(hot), F.pmod(row_hash, F.lit(HOT_KEY_SALTS))).otherwise(0)
    copies = F.when(F.col(dk).isin(hot), F.sequence(F.lit(0), F.lit(HOT_KEY_SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = fact.withColumn("__salt", sub_key.cast("int"))
    repeated = dim.withColumn("__dim_salt", F.explode(copies))
    same = (F.col(fk) == F.col(dk)) & (F.col("__salt") == F.col("__dim_salt"))
    return salted.join(repeated, same, "left").select(out_cols)
