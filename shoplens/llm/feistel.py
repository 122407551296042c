"""Keyed permutations of whole numbers as Spark expressions.

A Feistel network keeps a number as two digits, ``left`` in [0, a) and ``right``
in [0, b), and in turn adds to one a hash of the other.  Each round can be undone,
so the whole is a permutation of [0, a * b) for any round hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def permute_pair(left: Column, right: Column, a: Column, b: Column, *key: Column) -> Column:
    """Struct ``l``, ``r``: the permuted digits of a number with digits below ``a`` and ``b``."""
    def step(s: Column, i: Column) -> Column:
        new_l = F.pmod(s.l + F.pmod(F.xxhash64(s.r, i, *key), a), a)
        new_r = F.pmod(s.r + F.pmod(F.xxhash64(s.l, i, *key), b), b)
        return F.struct(F.when(i % 2 == 0, new_l).otherwise(s.l).alias("l"),
                        F.when(i % 2 == 1, new_r).otherwise(s.r).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """A keyed permutation of [0, size), for ``index`` and ``size`` given as columns.

    The network permutes the slightly larger [0, a * b); a value that leaves
    [0, size) is permuted again until it returns.  Fewer than sqrt(size) values lie
    outside, so 64 steps always suffice below 4,096, and beyond that the chance of
    needing more is below 1e-100; such a row would fail the job, not repeat an index.
    """
    size = size.cast("long")
    a = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("long")
    b = F.greatest(F.ceil(size / a), F.lit(1)).cast("long")

    def once(x: Column) -> Column:
        pair = permute_pair(F.pmod(x, a), F.floor(x / a), a, b, *key)
        return F.transform(F.array(pair), lambda p: p.r * a + p.l)[0]

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(64)), once(index.cast("long")),
                         lambda x, _: F.when(x < size, x).otherwise(once(x)))
    return F.transform(F.array(walked), lambda x: F.when(x < size, x).otherwise(
        F.raise_error(F.lit("index permutation left its range")).cast("long")))[0]
