"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved


def forest(links) -> list[tuple[int, int]]:
    """Those of the links that connect nodes not yet connected by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p] if p in parent else p
        return x

    kept = []
    for a, b in links:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b))
    return kept


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    In turn every node ties its larger neighbours, then its smaller ones, to the smallest node
    that it sees, until nothing changes; all chains have then become stars around their smallest
    node.  The smallest neighbours are a table of their own, so that Spark can split the join of a
    node with very many links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _tied(both, both.filter("v > u"))
        edges = _tied(edges, edges, keep_node=True)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _tied(seen: DataFrame, moved: DataFrame, keep_node: bool = False) -> DataFrame:
    """Ties the neighbours ``v`` in ``moved`` to the smallest node that their ``u`` sees, and ``u`` too if asked."""
    least = saved(seen.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
                  .withColumn("least", F.least("node", "least")), "least-neighbours")
    tied = moved.join(least, F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    if keep_node:
        tied = tied.unionByName(least.select(F.col("node").alias("u"), F.col("least").alias("v")))
    return saved(tied.filter("u <> v").distinct(), "links")
