"""Place rows on shards by weighted hash draws down a tree of regions, racks and shards.

At every level a row draws one number per child from a hash of its key and the
child's name, divided by the child's weight, and follows the smallest.  A child is
so chosen in proportion to its weight, and when one weight rises, rows only move
into that child: everything outside the changed subtrees stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import parts_of, whole_row

# region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0 across racks and regions."""
    return {f"region-{g}": {f"rack-{g}-{r}": {(g * racks + r) * shards + s: 1.0 for s in range(shards)}
                            for r in range(racks)} for g in range(regions)}


def with_new_shard(tree: Tree) -> Tree:
    """The tree with one more shard, in a region of its own.

    No older region changes its weight, so the new shard takes rows and no row moves
    between older shards.  (A shard added to an existing rack also draws rows from
    other regions onto that rack's older shards.)
    """
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{new}": {f"rack-of-{new}": {new: 1.0}}}


def _draw(children: dict[str, float], key: list[Column]) -> Column:
    """The place in ``children`` of the child with the smallest weighted draw."""
    def wait(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(name)), 11) + 0.5) / float(2 ** 53)
        return -F.log(uniform) / F.lit(float(weight))

    if len(children) == 1:
        return F.lit(0)
    draws = [F.struct(wait(n, w).alias("wait"), F.lit(i).alias("child"))
             for i, (n, w) in enumerate(children.items())]
    return F.array_min(F.array(*draws)).child


def _pick(choice: Column, branches: list[Column]) -> Column:
    out = branches[-1]
    for i in range(len(branches) - 2, -1, -1):
        out = F.when(choice == i, branches[i]).otherwise(out)
    return out


def shard_of(tree: Tree, *key: Column) -> Column:
    """The shard of a row with this key; it depends on the key and the tree alone.

    Null keys are hashed like a value of their own.  Subtrees without weight get no rows.
    """
    keys = [k for c in key for k in (F.coalesce(c.cast("string"), F.lit("")), c.isNull())]
    racks_weight = lambda racks: {n: sum(s.values()) for n, s in racks.items() if sum(s.values()) > 0}
    regions = {n: sum(racks_weight(r).values()) for n, r in tree.items()}
    regions = {n: w for n, w in regions.items() if w > 0}
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    by_region = []
    for name in regions:
        racks = racks_weight(tree[name])
        by_rack = []
        for rack in racks:
            shards = {s: w for s, w in tree[name][rack].items() if w > 0}
            place = _draw({f"shard-{s}": w for s, w in shards.items()}, keys)
            by_rack.append(F.array(*[F.lit(int(s)) for s in shards])[place])
        by_region.append(_pick(_draw(racks, keys), by_rack))
    return _pick(_draw(regions, keys), by_region)


def number_slots(df: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``slot``.

    A group's rows are spread over many parts by a hash of the ``order`` columns;
    each part is numbered by itself and starts after the rows of the parts before it,
    so a group of any size never has to fit in one task.  Equal rows get different
    slots in no fixed order.  An existing column named like ``slot`` is replaced.
    """
    parts = parts_of(df)
    df = df.drop(slot)
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate(order)]
    rows = df.select(whole_row(df), F.col(group).alias("group"), F.pmod(F.xxhash64(*order), F.lit(parts)).alias("part"), *keys)
    counts = rows.groupBy("group", "part").count()  # at most one row for each group and part
    before = F.sum("count").over(Window.partitionBy("group").orderBy("part")) - F.col("count")
    starts = counts.select(F.col("group").alias("in_group"), F.col("part").alias("in_part"), before.alias("start"))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy(*[f"key{i}" for i in range(len(order))])) - 1
    return (rows.withColumn("place", place)
            .join(starts, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part")))
            .select("row.*", (F.col("start") + F.col("place")).alias(slot)))
